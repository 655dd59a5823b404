"""Compare the exact analyses with pure-Python reference implementations on synthetic data.

Each reference function has the same name as the query it checks.
"""

import math
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, combinations, product
from operator import attrgetter as by
from statistics import correlation, fmean, median, stdev

import pytest

from genestrata.catalog import QUERIES
from tests import graphs, invented
from tests.examples import INGESTED_AT
from tests.invented import LINKS, PANELS, GENE_TO_PROTEIN, SAMPLES, STUDIES, group_rows
from tests.support import collect_rows, same_value, write_tables

EFFECTS = invented.expected_effects()
LEVELS = invented.expected_levels()
BY_STUDY = group_rows(EFFECTS, by("series"))
BY_GENE = group_rows(EFFECTS, by("geneid"))
MEMBERS = {
    name: {row.geneid for row in rows}
    for name, rows in group_rows(PANELS, by("panel")).items()
}
LISTED = {row.geneid for row in PANELS}
EDGES = [link for link in LINKS if link.score >= 0.4]
NEIGHBORS = graphs.build_adjacency([(edge.a, edge.b, edge.score) for edge in EDGES])
RESOLVED = {
    row.geneid: GENE_TO_PROTEIN[row.geneid]
    for row in STUDIES
    if row.geneid in GENE_TO_PROTEIN
}


def count_up_down_regulated(effects) -> tuple[int, int]:
    counts = Counter(effect.regulation for effect in effects)
    return counts["up"], counts["down"]


def resolve_proteins(genes) -> set[str]:
    return {RESOLVED[gene] for gene in genes if gene in RESOLVED} & NEIGHBORS.keys()


def study_gene_effects():
    return EFFECTS


def study_regulation_summary():
    for series, effects in BY_STUDY.items():
        in_panel = [effect for effect in effects if effect.geneid in LISTED]
        counts = (
            len(effects),
            *count_up_down_regulated(effects),
            sum(effect.padj is None for effect in effects),
        )
        median_change = median(effect.change for effect in effects)
        yield series, *counts, len(in_panel), sum(
            count_up_down_regulated(in_panel)
        ), median_change


def study_top_genes():
    regulated = group_rows(
        (e for e in EFFECTS if e.regulation != "none"), by("series", "regulation")
    )
    assert max(map(len, regulated.values())) > 25
    for key, effects in regulated.items():
        top_effects = sorted(
            effects, key=lambda e: (-abs(e.change), e.pvalue, e.geneid)
        )[:25]
        yield from (
            (*key, rank, e.geneid, *e[3:7]) for rank, e in enumerate(top_effects, 1)
        )


def gene_meta_analysis():
    for geneid, effects in BY_GENE.items():
        if len(effects) > 1:
            changes = [effect.change for effect in effects]
            half_chi2 = -sum(
                Decimal(max(effect.pvalue, 1e-300)).ln() for effect in effects
            )
            fisher_p = (
                1
                + sum(half_chi2**n / math.factorial(n) for n in range(1, len(effects)))
            ) / half_chi2.exp()
            stats = (
                fmean(changes),
                stdev(changes),
                float(2 * half_chi2),
                float(-fisher_p.log10()),
            )
            yield geneid, len(effects), *count_up_down_regulated(effects), *stats


def gene_symbol_conflicts():
    named_rows = (row for row in STUDIES if row.geneid and row.symbol)
    pairs = group_rows(named_rows, lambda row: (row.geneid, row.symbol.upper()))
    pair_counts = Counter(identifier for pair in pairs for identifier in pair)
    for (geneid, symbol), rows in pairs.items():
        if pair_counts[geneid] > 1 or pair_counts[symbol] > 1:
            num_studies = len({row.series for row in rows})
            yield geneid, symbol, pair_counts[geneid], pair_counts[symbol], len(
                rows
            ), num_studies


def geo_column_profile():
    for rows, headers in (
        (STUDIES, invented.STUDY_HEADER),
        (PANELS, invented.PANEL_HEADER),
    ):
        for name, file_rows in group_rows(rows, lambda row: row[0]).items():
            for position, header in enumerate(headers.split(","), 1):
                non_null = [
                    row[position + 1]
                    for row in file_rows
                    if row[position + 1] is not None
                ]
                column = position, header, header.replace("logFC", "log2foldchange")
                counts = (
                    len(file_rows),
                    len(non_null),
                    len(non_null) * (header != "symbol"),
                    len(set(non_null)),
                )
                yield f"bronze_{name}.csv", *column, *counts, not non_null


def study_layout_catalog():
    yield invented.STUDY_HEADER, 4, len(STUDIES), "", "basemean,description,gb_acc,stat"


def panel_replication():
    for (panel, geneid), (first, *_) in group_rows(
        PANELS, by("panel", "geneid")
    ).items():
        effects = BY_GENE.get(geneid, [])
        counts = count_up_down_regulated(effects if first.change else [])
        concordant, discordant = counts if (first.change or 0) > 0 else counts[::-1]
        concordance = concordant / sum(counts) if sum(counts) else None
        yield panel, geneid, first.change, len(
            effects
        ), concordant, discordant, concordance


def panel_overrepresentation():
    for (series, effects), (panel, genes) in product(BY_STUDY.items(), MEMBERS.items()):
        in_panel = [effect for effect in effects if effect.geneid in genes]
        (measured, regulated), (panel_size, overlap) = (
            (len(e), sum(count_up_down_regulated(e))) for e in (effects, in_panel)
        )
        if panel_size >= 5:
            tail_count = sum(
                math.comb(regulated, n)
                * math.comb(measured - regulated, panel_size - n)
                for n in range(overlap, panel_size + 1)
            )
            neg_log10_p = -math.log10(
                Fraction(tail_count, math.comb(measured, panel_size))
            )
            enrichment = overlap / panel_size / (regulated / measured)
            yield series, panel, measured, regulated, panel_size, overlap, enrichment, neg_log10_p


def panel_rank_enrichment():
    for (series, effects), (panel, genes) in product(BY_STUDY.items(), MEMBERS.items()):
        weights = [abs(effect.change) for effect in effects if effect.geneid in genes]
        if 5 <= len(weights) < len(effects):
            increments = [
                (
                    abs(e.change) / sum(weights)
                    if e.geneid in genes
                    else -1 / (len(effects) - len(weights))
                )
                for e in sorted(effects, key=lambda e: (-e.change, e.geneid))
            ]
            running_sum = list(accumulate(increments, initial=0.0))
            yield series, panel, len(weights), max(running_sum), min(running_sum)


def blood_study_gene_evidence():
    compartments = {"GSE1": "blood", "GSE2": "other"}
    in_panel = (effect for effect in EFFECTS if effect.geneid in LISTED)
    groups = group_rows(
        in_panel, lambda e: (e.geneid, compartments.get(e.series, "unknown"))
    )
    for key, effects in groups.items():
        yield *key, len(effects), *count_up_down_regulated(effects), fmean(
            effect.change for effect in effects
        )


def atlas_ingest_counts():
    baseline, differential = (
        len(invented.expected_bronze_cells(name)) for name in invented.MATRICES
    )
    yield 6, 5, 4, 1, 1, 1, baseline + 2 * differential, max(baseline, differential)


def expression_cleaning_audit():
    for name in invented.MATRICES:
        cells = invented.expected_bronze_cells(name) * invented.SEARCH_ORDER.count(name)
        cleaned, num_missing = invented.expected_silver_cells(name), sum(
            cell.value is None for cell in cells
        )
        num_non_numeric = sum(isinstance(cell.value, str) for cell in cleaned)
        yield name, len(cells), num_missing, len(cells) - num_missing - len(
            cleaned
        ), len(cleaned), num_non_numeric


def expression_preview():
    metadata = ("E-DIFF", "DIFFERENTIAL", "Homo sapiens")
    url = "https://atlas.example/gxa/E-DIFF"
    for row_number, cell in enumerate(invented.expected_silver_cells("E-DIFF")[:10], 1):
        yield row_number, *metadata, *cell[1:4], str(
            cell.value
        ), cell.value, url, INGESTED_AT


def expression_zscores():
    return LEVELS


def expression_quantile_normalized():
    tissues = group_rows(
        (level for level in LEVELS if level.is_complete), by("label")
    ).values()
    sorted_logs = [sorted(level.log for level in levels) for levels in tissues]
    rank_means = [fmean(logs) for logs in zip(*sorted_logs)]
    for levels, logs in zip(tissues, sorted_logs):
        for level in levels:
            normalized = fmean(
                mean for mean, log in zip(rank_means, logs) if log == level.log
            )
            yield *level[:3], level.log, normalized


def gene_tissue_specificity():
    for key, levels in group_rows(LEVELS, by("accession", "gene")).items():
        highest = min(levels, key=lambda level: (-level.log, level.label))
        tau = sum(1 - level.log / highest.log for level in levels) / (len(levels) - 1)
        yield *key, len(levels), highest.label, tau


def panel_atlas_evidence():
    cells = invented.expected_silver_cells("E-DIFF")
    values = {
        (cell.name, cell.gene, *cell.label.split(".")): cell.value for cell in cells
    }
    for panel, symbol in {(row.panel, row.symbol.upper()) for row in PANELS}:
        matches = [key for key in values if key[0] == symbol and key[3] == "foldChange"]
        significant = [
            values[key] for key in matches if values.get((*key[:3], "pValue"), 1) < 0.05
        ]
        counts = sum(change >= 1 for change in significant), sum(
            change <= -1 for change in significant
        )
        mean_change = fmean(values[key] for key in matches) if matches else None
        yield panel, symbol, min(len(matches), 1), len(matches), *counts, mean_change


def characteristic_key_catalog():
    for index, key in enumerate(("tissue", "clinical_status", "gender"), 1):
        annotated = [sample for sample in SAMPLES if sample[index]]
        counts = Counter(sample[index] for sample in annotated)
        most_common = min(counts.items(), key=lambda item: (-item[1], item[0]))
        yield key, len(annotated), len({sample.series for sample in annotated}), len(
            counts
        ), *most_common


def sample_cohort_cube():
    sample_counts, blood_counts = Counter(), Counter()
    for sample in SAMPLES:
        values = [
            "unknown" if value in (None, "NA") else value.lower()
            for value in sample[1:]
        ]
        for group_key in product(*((value, "") for value in values)):
            sample_counts[group_key] += 1
            blood_counts[group_key] += values[0] == "blood"
    return [
        (*group_key, count, blood_counts[group_key])
        for group_key, count in sample_counts.items()
    ]


def edge_threshold_sweep():
    for threshold in range(100, 1000, 100):
        links = [link for link in LINKS if round(link.score * 1000) >= threshold]
        evidence_counts = (
            sum(link[index] > 0 for link in links) for index in (2, 3, 4)
        )
        yield threshold, len(links), len(
            {node for link in links for node in link[:2]}
        ), *evidence_counts


def edge_coexpression():
    z_scores = {}
    for level in LEVELS:
        z_scores.setdefault(GENE_TO_PROTEIN.get(int(level.name[1:])), {})[
            level.label
        ] = level.z
    for a, b, *_, score in EDGES:
        shared_labels = z_scores.get(a, {}).keys() & z_scores.get(b, {}).keys()
        if len(shared_labels) >= 10:
            profiles = (
                [z_scores[node][label] for label in shared_labels] for node in (a, b)
            )
            yield a, b, score, len(shared_labels), correlation(*profiles)


def network_gene_table():
    for geneid, rows in group_rows(STUDIES, by("geneid")).items():
        if geneid in LISTED:
            protein = RESOLVED.get(geneid)
            scores = [
                s
                for n, s in NEIGHBORS.get(protein, {}).items()
                if n in RESOLVED.values()
            ]
            changes = [row.change for row in rows if row.change not in (None, math.inf)]
            yield (
                geneid,
                next((row.symbol for row in rows if row.symbol), ""),
                protein,
                len({row.series for row in rows}),
                sum(geneid in genes for genes in MEMBERS.values()),
                fmean(changes) if changes else None,
                min((row.padj for row in rows if row.padj is not None), default=None),
                len(scores),
                max(scores, default=None),
            )


def studied_subnetwork():
    return [
        (*edge, LINKS.index(edge))
        for edge in EDGES
        if {*edge[:2]} <= {*RESOLVED.values()}
    ]


def panel_connectivity():
    for panel, genes in MEMBERS.items():
        if pairs := list(combinations(resolve_proteins(genes), 2)):
            observed = sum(b in NEIGHBORS[a] for a, b in pairs)
            expected = (
                sum(len(NEIGHBORS[a]) * len(NEIGHBORS[b]) for a, b in pairs)
                / 2
                / len(EDGES)
            )
            yield panel, len(
                resolve_proteins(genes)
            ), observed, expected, observed / expected


def panel_neighbor_candidates():
    for panel, genes in MEMBERS.items():
        proteins = resolve_proteins(genes)
        link_counts = Counter(
            neighbor
            for name in proteins
            for neighbor in NEIGHBORS[name]
            if neighbor not in proteins
        )
        candidates = sorted(
            (-n, len(NEIGHBORS[name]), name) for name, n in link_counts.items() if n > 1
        )[:20]
        yield from (
            (panel, rank, name, -n, degree)
            for rank, (n, degree, name) in enumerate(candidates, 1)
        )


def study_active_modules():
    for series, effects in BY_STUDY.items():
        active = resolve_proteins(
            effect.geneid for effect in effects if effect.regulation != "none"
        )
        subgraph = graphs.build_adjacency(
            [(*e[:2], 1.0) for e in EDGES if {*e[:2]} <= active]
        )
        for name in subgraph:
            module = graphs.search(subgraph, name)[0]
            yield series, name, min(module), len(module), sum(
                len(subgraph[n]) for n in module
            ) // 2


@pytest.fixture(scope="module")
def invented_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("invented"), **invented.build_raw_tables()
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & globals().keys()))
def test_query_matches_reference_implementation(spark, invented_dir, name):
    expected = sorted(
        globals()[name](), key=lambda row: [(value is None, value) for value in row]
    )
    actual = collect_rows(QUERIES[name](spark, invented_dir))
    assert len(actual) == len(expected) > 0
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(same_value, row, expected_row)
        ), (row, expected_row)
