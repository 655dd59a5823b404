"""A small, well-formed synthetic dataset with many ties, nulls and boundary values.

The data is generated as the expected cleaned rows and then serialized to raw lines, so tests can
derive expected results from those rows alone.
"""

import math
import random
import statistics
from collections import defaultdict, namedtuple
from collections.abc import Callable, Iterable
from itertools import combinations

from tests.support import EARLY, to_line_rows

StudyRow = namedtuple("StudyRow", "series line geneid symbol change pvalue padj")
PanelRow = namedtuple("PanelRow", "panel line geneid symbol change")
Effect = namedtuple(
    "Effect", "series geneid line symbol change pvalue padj regulation rivals"
)
Cell = namedtuple("Cell", "accession gene name label value")
Level = namedtuple("Level", "accession gene label name log z is_complete")
Link = namedtuple("Link", "a b escore dscore tscore score")
Sample = namedtuple("Sample", "series tissue status gender")

_rng = random.Random(5)
_FOLD_CHANGES = [-3.5, -1.0, -0.99, 0.0, 0.99, 1.0, 2.0, 2.0, 2.0, 4.25]
_CONTRAST_VALUES = ([*_FOLD_CHANGES, None], [0.01, 0.05, None])
STUDY_HEADER = "geneid,symbol,logFC,pvalue,padj"
PANEL_HEADER = "geneid,symbol,log2foldchange"
TISSUES = [f"t{index:02}" for index in range(11)]


def group_rows(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def _make_study_row(series_id: str, line_no: int) -> StudyRow:
    geneid = _rng.randrange(1, 90)
    return StudyRow(
        series_id,
        line_no,
        _rng.choice([geneid] * 20 + [None]),
        _rng.choice([f"S{geneid}"] * 30 + [f"s{geneid}", f"S{geneid + 1}", None]),
        _rng.choice([*_FOLD_CHANGES, *_FOLD_CHANGES, math.inf, None]),
        _rng.choice([0.0, 0.01, 0.01, 0.01, 0.2, 0.2, 1.0, 1.0, 1.5, None]),
        _rng.choice([0.001, 0.001, 0.001, 0.049, 0.049, 0.049, 0.05, None]),
    )


STUDIES = [
    _make_study_row(series_id, line_no)
    for series_id, num_rows in {"GSE1": 400, "GSE2": 90, "GSE3": 61, "GSE4": 4}.items()
    for line_no in range(2, num_rows + 2)
]
PANELS = [
    PanelRow(
        panel_id, line_no, geneid, f"s{geneid}", _rng.choice([-2.0, 0.0, 1.5, None])
    )
    for panel_id, num_rows in {"NOS1": 30, "NOS2": 12, "NOS3": 1}.items()
    for line_no, geneid in enumerate(_rng.choices([*range(1, 40), 999], k=num_rows), 2)
]
GENE_TO_PROTEIN = {
    geneid: f"P{geneid % 70:02}" for geneid in range(1, 90) if geneid % 9
}
LINKS = [
    Link(a, b, *_rng.choices([0.0, 0.3], k=3), _rng.choice([0.1, 0.399, 0.4, 0.7, 0.9]))
    for a, b in combinations([f"P{index:02}" for index in range(75)], 2)
    if a == "P01" or _rng.random() < 0.06
]
SAMPLES = [
    Sample(
        series_id,
        tissue,
        _rng.choice(["ill", "Fit", "NA", None]),
        _rng.choice(["f", "F", None]),
    )
    for series_id, tissues in {
        "GSE1": ["blood", "Blood", "lung"],
        "GSE2": ["blood", None],
    }.items()
    for tissue in tissues * 4
]

EXPERIMENT_TYPES = {
    "E-BASE": "BASELINE",
    "E-DIFF": "DIFFERENTIAL",
    "E-EMPTY": "BASELINE",
}
SEARCH_ORDER = ["E-DIFF", "E-MOUSE", "E-BASE", "E-DIFF", "E-EMPTY", "E-NOFILE"]
LABELS = {
    "E-BASE": TISSUES,
    "E-DIFF": ["a.foldChange", "a.pValue", "b.foldChange", "b.pValue"],
}
MATRICES = {
    "E-BASE": [
        *(
            (f"g{n}", f"G{n}", _rng.choices([0, 1, 3, 7, 9] * 6 + [None], k=11))
            for n in range(30)
        ),
        ("g1", "G1", [5] * 11),
        ("flat", "G31", [4] * 11),
        ("short", "G32", [1, 2, "1,2", -4] + [None] * 7),
    ],
    "E-DIFF": [
        (
            f"g{n}",
            f"S{n // 2}",
            [_rng.choice(values) for values in _CONTRAST_VALUES * 2],
        )
        for n in range(50)
    ],
}


def _format_line(values: Iterable, separator: str = ",") -> str:
    return separator.join("" if value is None else str(value) for value in values)


def _make_soft_record(index: int, sample: Sample) -> list[str]:
    characteristics = zip(("tissue", "clinical status", "gender"), sample[1:])
    return [
        f"^SAMPLE = GSM{index}",
        f"!Sample_series_id = {sample.series}",
        *(
            f"!Sample_characteristics_ch1 = {key}: {value}"
            for key, value in characteristics
            if value
        ),
    ]


def build_raw_tables() -> dict[str, list]:
    """Serialize the synthetic dataset into raw input tables."""
    csv_files, soft_files = {}, defaultdict(list)
    for rows, header in ((STUDIES, STUDY_HEADER), (PANELS, PANEL_HEADER)):
        for name, file_rows in group_rows(rows, lambda row: row[0]).items():
            csv_files[f"{name}.csv"] = [
                header,
                *(_format_line(row[2:]) for row in file_rows),
            ]
    for index, sample in enumerate(SAMPLES):
        soft_files[f"{sample.series}.soft.gz"] += _make_soft_record(index, sample)
    matrix_files = {
        accession: [
            _format_line([gene, name, *values], "\t")
            for gene, name, values in [("id", "name", LABELS[accession]), *rows]
        ]
        for accession, rows in MATRICES.items()
    }
    experiments = [
        (accession, experiment_type, "Homo sapiens", accession)
        for accession, experiment_type in EXPERIMENT_TYPES.items()
    ]
    experiments += [
        ("E-MOUSE", "BASELINE", "Mus", "m"),
        ("E-NOFILE", "BASELINE", "Homo sapiens", ""),
    ]
    id_hits = [
        (term, protein_id)
        for geneid, protein_id in GENE_TO_PROTEIN.items()
        for term in (str(geneid), f"G{geneid}")
    ]
    return {
        "geo_csv_lines": to_line_rows(csv_files),
        "soft_lines": to_line_rows(soft_files),
        "atlas_matrix_lines": to_line_rows(matrix_files),
        "atlas_search_pages": [
            (0, 6, [{"id": accession, "source": "x"} for accession in SEARCH_ORDER])
        ],
        "atlas_experiments": [
            (
                accession,
                {
                    "type": experiment_type,
                    "species": species,
                    "urls": {"download": path},
                },
            )
            for accession, experiment_type, species, path in experiments
        ],
        "protein_id_hits": [(index, *hit, None) for index, hit in enumerate(id_hits)],
        "protein_links": [
            (index, "9606", link.a, link.b, None, None, *map(str, link[2:]), EARLY)
            for index, link in enumerate(LINKS)
        ],
    }


def expected_effects() -> list[Effect]:
    """Return one effect per study and gene, from the valid row with the lowest p-value."""
    valid_rows = (
        row
        for row in STUDIES
        if None not in (row.geneid, row.change, row.pvalue)
        and row.pvalue <= 1
        and math.isfinite(row.change)
    )
    effects = []
    for key, rows in group_rows(
        valid_rows, lambda row: (row.series, row.geneid)
    ).items():
        best_row = min(rows, key=lambda row: (row.pvalue, row.line))
        is_regulated = (
            best_row.padj is not None
            and best_row.padj < 0.05
            and abs(best_row.change) >= 1
        )
        regulation = (
            ("up" if best_row.change > 0 else "down") if is_regulated else "none"
        )
        effects.append(
            Effect(*key, best_row.line, *best_row[3:], regulation, len(rows))
        )
    return effects


def expected_bronze_cells(accession: str) -> list[Cell]:
    """Return all cells of one matrix, in input order."""
    return [
        Cell(accession, gene, name, label, value)
        for gene, name, values in MATRICES[accession]
        for label, value in zip(LABELS[accession], values)
    ]


def expected_silver_cells(accession: str) -> list[Cell]:
    """Return the first non-null cell for each gene and label, in input order."""
    non_null_cells = (
        cell for cell in expected_bronze_cells(accession) if cell.value is not None
    )
    return [
        cells[0]
        for cells in group_rows(
            non_null_cells, lambda cell: (cell.gene, cell.label)
        ).values()
    ]


def expected_levels() -> list[Level]:
    """Return the log-transformed baseline expression levels with per-gene z-scores."""
    valid_cells = (
        c
        for c in expected_silver_cells("E-BASE")
        if not isinstance(c.value, str) and c.value >= 0
    )
    levels = []
    for cells in group_rows(valid_cells, lambda cell: cell.gene).values():
        log_values = [math.log2(1 + cell.value) for cell in cells]
        if len(log_values) >= 3 and (stddev := statistics.stdev(log_values)) > 1e-6:
            mean, is_complete = statistics.mean(log_values), len(log_values) == len(
                TISSUES
            )
            levels += [
                Level(
                    *cell[:2],
                    cell.label,
                    cell.name,
                    log_value,
                    (log_value - mean) / stddev,
                    is_complete,
                )
                for cell, log_value in zip(cells, log_values)
            ]
    return levels
