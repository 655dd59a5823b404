"""Names and schemas of the raw input tables. Landed files are read into the same schemas."""

GEO_CSV_LINES = "geo_csv_lines"
ATLAS_SEARCH_PAGES = "atlas_search_pages"
ATLAS_EXPERIMENTS = "atlas_experiments"
ATLAS_MATRIX_LINES = "atlas_matrix_lines"
SOFT_LINES = "soft_lines"
PROTEIN_ID_HITS = "protein_id_hits"
PROTEIN_LINKS = "protein_links"
PARTICIPANT_VISITS = "participant_visits"

SEARCH_ENTRIES_TYPE = "array<struct<id: string, source: string>>"
EXPERIMENT_TYPE = (
    "struct<type: string, species: string, urls: struct<download: string>>"
)

_LINE_COLUMNS = "line_no bigint, line string, landed_at timestamp"

SCHEMAS = {
    GEO_CSV_LINES: f"file_name string, {_LINE_COLUMNS}",
    ATLAS_SEARCH_PAGES: f"page_start bigint, hit_count bigint, entries {SEARCH_ENTRIES_TYPE}",
    ATLAS_EXPERIMENTS: f"accession string, experiment {EXPERIMENT_TYPE}",
    ATLAS_MATRIX_LINES: f"accession string, {_LINE_COLUMNS}",
    SOFT_LINES: f"file_name string, {_LINE_COLUMNS}",
    PROTEIN_ID_HITS: "hit_seq bigint, query_item string, string_id string, preferred_name string",
    PROTEIN_LINKS: (
        "link_seq bigint, ncbi_taxon_id string, string_id_a string, string_id_b string, "
        "preferred_name_a string, preferred_name_b string, "
        "escore string, dscore string, tscore string, score string, fetched_at timestamp"
    ),
    PARTICIPANT_VISITS: (
        "participant_id bigint, pasc_status string, symptom_cluster string, severity_score int, "
        "days_since_acute_infection int, age int, sex string, collection_date date"
    ),
}
