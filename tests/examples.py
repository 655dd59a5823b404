"""Small raw inputs covering edge cases found in real data.

All of the data is synthetic, including the deliberately malformed lines.
"""

from datetime import date

from tests.support import EARLY, LATE, to_line_rows

INGESTED_AT = "2025-07-01T00:00:00+00:00"

CSV_FILES = {
    "GSE1.csv": [
        "GeneID,padj,pvalue,lfcSE,stat,log2FoldChange,baseMean,Symbol,Description",
        '11,0.01,1e-5,0.2,4.1,2.0,150.5, AAA ,"kinase, type ""A"""',
        "12.0,NA,bad,0.3,-1.0,-0.5,20,BBB,not available",
        ",0.5,0.4,0.1,0.2,0.1,3,CCC,orphan",
        "13,0.2,0.1,0.1,1.0,0.7,9,DDD,ligase",
        '14,0.2,"0.1,broken',
        "15,1,1,1,1,1,1,too,many,fields",
        " \t",
        "0011,0.02,1e-5",
    ],
    "GSE2.csv": [
        "",
        '"broken"header',
        "ID,adj.P.Val,P.Value,t,B,logFC,GB_ACC",
        "probe_1,0.04,0.002,3.3,-1.2,1.5,XX_0001",
    ],
    "GSE3.csv": [
        "ID,Symbol,Symbol,geneid,logFC,P.Value,padj,ingested_at",
        "probe_2,aaa,second,11,-3,0,0.001,2020-01-01",
        "probe_3,none,second,12.5,Inf,1,,2020-01-01",
        "probe_4,BBB,,10,-0.0,1,#N/A,2020-01-01",
        ",,,,,,,",
    ],
    "GSE4.csv": ["GeneID,Symbol"],
    "GSE1_family.csv": ["sample_id,title", "GSM1,a sample"],
    "gse5.csv": ["GeneID", "11"],
    "GSE6.csv.bak": ["GeneID", "11"],
    "NOS1.csv": [
        "Symbol, Description ,GeneID,Log2(Fold_Change),-log10(P)",
        "AAA,panel kinase,11,9.9,2.0",
        "BBB,panel channel,12,-9.9,1.5",
        "DDD,alanyl-tRNA synthetase,13,1.0,1.4",
        "EEE,Uncharacterized tRNA protein,14,1.0,1.4",
        "FFF, N/A ,15,1.0,1.4",
        "GGG,no usable id,abc,1.0,1.3",
    ],
    "NOS2.csv": ["GENEID,description,-Log10 (P value),geneid", "13.0,NA,3,99"],
}


def _make_experiment(experiment_type, species, download_url):
    return {
        "type": experiment_type,
        "species": species,
        "urls": {"download": download_url},
    }


def _make_search_entries(*accessions):
    return [{"id": accession, "source": "atlas"} for accession in accessions]


SEARCH_PAGES = [
    (100, 0, _make_search_entries("E-1", "E-UNKNOWN", "E-NOFILE")),
    (25, None, [None, *_make_search_entries("", None, "E-MOUSE", "E-2")]),
    (0, 9, _make_search_entries("E-1")),
    (50, 9, None),
    (75, 9, []),
]
EXPERIMENTS = [
    ("E-1", _make_experiment("RNASEQ_BASELINE", "HOMO SAPIENS", "a/../b?x=1")),
    ("E-2", _make_experiment(None, "Homo sapiens", "//mirror.example/2.tsv")),
    ("E-MOUSE", _make_experiment("RNASEQ_BASELINE", "Mus musculus", "m")),
    ("E-NOFILE", _make_experiment("n/a", "Homo sapiens", "")),
    ("E-UNLISTED", None),
]
MATRICES = {
    "E-1": [
        "# comment",
        "Gene ID\tGene Name\tc1\tc2",
        "g1\tA\t\t2.5",
        "g2\tB\t1,2,3",
        "g3",
        "g1\tA\t7\t8\t9",
        "g4\t\t1\t2",
        'g5\t"broken\t1\t2',
    ],
    "E-2": [
        "id\tname\tx vs y .foldChange\tx vs y.pValue\tx vs y.foldChange",
        ' g1 \t"aaa"\t-2\t0.01\t5',
        "g2\tBBB\t#N/A\t0.5\tinf",
    ],
    "E-MOUSE": ["id\tname\tliver", "m1\tM\t4"],
    "E-NARROW": ["id\tname", "g1\tA\t4"],
}

SOFT_FILES = {
    "GSE1_family.soft.gz": [
        "^SERIES = GSE1",
        "!Sample_title = outside any sample",
        " ^SAMPLE = GSM1",
        "!Sample_title = dose = high",
        "!Sample_geo_accession = GSM1",
        "!Sample_series_id = GSE1",
        "!Sample_series_id = GSE3",
        "!Sample_source_name_ch1 = biopsy",
        "!Sample_description =",
        "!Sample_characteristics_ch1 = tissue: lung",
        "!Sample_characteristics_ch1 = Tissue: Serum || tissue: || no colon",
        "!Sample_characteristics_ch1 = Long-COVID status: NA",
        "!Sample_characteristics_ch1 = time of blood draw: 08:30",
        "!Sample_characteristics_ch1 = age: 45.5 years",
        "!sample_title = wrong case",
        "!Sample_table_begin",
        "^SAMPLE = GSM2",
        "^PLATFORM = GPL1",
        "!Sample_title = also outside",
        "^SAMPLE=GSM9",
        "!Sample_title = after a misspelt marker",
    ],
    "GSE2_family.soft.gz": [
        "^SAMPLE = GSM2",
        "!Sample_geo_accession = GSM2",
        "!Sample_series_id = GSE2",
        "!Sample_source_name_ch1 = PBMC",
        "^SAMPLE =",
        "^SAMPLE = GSM3",
        "!Sample_geo_accession = GSM3",
        "!Sample_series_id = GSE2",
        "!Sample_source_name_ch1 = naïve lung",
        "!Sample_characteristics_ch1 = clinical status: healthy",
    ],
}

ID_HITS = [
    (5, "11", "P9", "late"),
    (1, " 11 ", " ", "blank id"),
    (2, "11", "P1 ", None),
    (3, "AAA", "P8", "unused"),
    (4, "BBB", "P2", " NB2"),
    (6, "ddd", "P3", "other case"),
    (7, None, "P4", "no term"),
]
LINKS = [
    (1, "9606", "P1", "P2", "NA1", "NB2", "0.1", None, None, "0.5", EARLY),
    (2, " 9606", "P2\t", "P1", " ", "NA1", "bad", None, None, "0.9", LATE),
    (3, "9606", "P1", "P2", "NA1", "NB2", "0.3", None, None, "9e-1", EARLY),
    (4, "9606", "P1", "P1", "near", "far", "0.2", None, None, "0.4", EARLY),
    (5, "9606", "P2", "P2", "NB2", "NB2", "0.2", None, None, "0.399", EARLY),
    (6, "10090", "P1", "P2", "NA1", "NB2", "1", None, None, "1", EARLY),
    (7, "9606", "P1", "P7", "NA1", "NC7", "0.5", "0.1", "0.2", "0.8", EARLY),
    (8, "9606", "P7", None, None, None, None, None, None, "0.8", LATE),
    (9, "9606", "P7", "P8", None, None, "0.9", None, None, "NaN", LATE),
    (10, "9606", "P8", "P9", None, None, None, None, None, "1.5", LATE),
    (11, None, "P8", "P9", None, None, None, None, None, None, LATE),
]

VISITS = [
    (1, "Positive ", "fatigue", 60, 10, 40, "f", date(2025, 1, 1)),
    (1, "Positive", "fatigue\xa0", 60, 10, 40, "f", date(2025, 1, 1)),
    (1, "NA", "NONE", 40, 10, 40, "f", date(2025, 1, 1)),
    (1, "negative", None, 30, 20, None, "F", None),
    (2, "negative", None, 5, 3, 30, "m", None),
    (5, "negative", None, None, None, None, None, None),
    (None, "positive", None, 1, 1, None, None, None),
    (None, " n/a", "", None, None, None, None, None),
]

# Each line table has a late-arriving header or record marker, ingested after its dependent lines.
TABLES = {
    "geo_csv_lines": to_line_rows(CSV_FILES, late=[("GSE1.csv", 1), ("GSE2.csv", 4)]),
    "atlas_search_pages": SEARCH_PAGES,
    "atlas_experiments": EXPERIMENTS,
    "atlas_matrix_lines": to_line_rows(MATRICES, late=[("E-1", 3), ("E-2", 1)]),
    "soft_lines": to_line_rows(
        SOFT_FILES, late=[("GSE1_family.soft.gz", n) for n in (10, 18)]
    ),
    "protein_id_hits": ID_HITS,
    "protein_links": LINKS,
    "participant_visits": VISITS,
}
