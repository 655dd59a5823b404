"""Expected results of the expression queries, as DuckDB SQL over the raw tables."""

from genestrata.functions.sql import (
    INGESTED_AT_LITERAL,
    clean_text,
    fields,
    is_well_quoted,
    null_if_marker,
    parse_number,
    trim_text,
    parse_integer_id,
)
from genestrata.studies.sql import SILVER_GENE_PANEL, SILVER_STUDY_GENES

_TAB = "\t"

ATLAS_SEARCH_HITS = """
SELECT row_number() OVER (ORDER BY page_start, entry_no) AS hit_rank, page_start,
       entry_no::INT AS entry_no, entry.id AS experiment_accession
FROM (SELECT page_start, generate_subscripts(entries, 1) AS entry_no, unnest(entries) AS entry
      FROM atlas_search_pages)
WHERE entry.id <> ''
"""

ATLAS_EXPERIMENT_SELECTION = rf"""
WITH described AS (
    SELECT hit_rank, experiment_accession, coalesce(experiment.type, 'unknown') AS experiment_type,
           coalesce(experiment.species, 'unknown') AS species,
           coalesce(experiment.urls.download, '') AS download,
           regexp_extract(download, '(?s)^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(.*)',
                          ['scheme', 'host', 'path', 'rest']) AS url
    FROM ({ATLAS_SEARCH_HITS}) LEFT JOIN atlas_experiments ON accession = experiment_accession),
merged AS (
    SELECT *,
           CASE WHEN url.scheme <> '' THEN url.scheme || url.host
                WHEN url.host <> '' THEN 'https:' || url.host
                ELSE 'https://atlas.example' END AS origin,
           if(url.scheme || url.host <> '' OR url.path[1] = '/', url.path, '/gxa/' || url.path)
               AS full_path
    FROM described)
SELECT hit_rank, experiment_accession, experiment_type, species,
       CASE WHEN lower(species) <> 'homo sapiens' THEN 'skipped_species'
            WHEN download = '' THEN 'no_download' ELSE 'processed' END AS status,
       CASE WHEN status = 'processed' THEN origin || list_reduce(
           split(regexp_replace(full_path, '(/\.\.?)$', '\1/'), '/'),
           lambda walked, step: CASE step WHEN '.' THEN walked
               WHEN '..' THEN regexp_replace(walked, '/[^/]*$', '')
               ELSE walked || '/' || step END) || url.rest END AS source_url
FROM merged
"""

MATRIX_CELLS = f"""
WITH lines AS (
    SELECT accession, line_no, {fields("line", _TAB)} AS cells,
           first(cells) OVER matrix AS header, row_number() OVER matrix AS place
    FROM atlas_matrix_lines WHERE line <> '' AND line[1] <> '#' AND {is_well_quoted("line", _TAB)}
    WINDOW matrix AS (PARTITION BY accession ORDER BY line_no))
SELECT * FROM (
    SELECT accession, line_no, generate_subscripts(cells, 1)::INT AS position,
           cells[1] AS gene_id, cells[2] AS gene_name, unnest(header) AS comparison_label,
           unnest(cells) AS expression_value
    FROM lines WHERE place > 1)
WHERE position >= 3 AND comparison_label IS NOT NULL
"""

MATRIX_CELLS_CAPPED = f"""
SELECT * FROM ({MATRIX_CELLS})
QUALIFY row_number() OVER (PARTITION BY accession ORDER BY line_no, position) <= 5000
"""

ATLAS_LANDING_GAPS = f"""
WITH wanted AS (
    SELECT experiment_accession FROM ({ATLAS_EXPERIMENT_SELECTION}) WHERE status = 'processed'),
landed AS (SELECT accession FROM atlas_matrix_lines)
SELECT *, 'not_landed' AS gap FROM (FROM wanted EXCEPT FROM landed)
UNION ALL SELECT *, 'not_wanted' FROM (FROM landed EXCEPT FROM wanted)
"""

BRONZE_EXPRESSION = f"""
SELECT hit_rank, line_no, position, experiment_accession, experiment_type, species, gene_id,
       gene_name, comparison_label, expression_value, source_url, {INGESTED_AT_LITERAL} AS ingested_at
FROM ({ATLAS_EXPERIMENT_SELECTION}) JOIN ({MATRIX_CELLS}) ON accession = experiment_accession
WHERE status = 'processed'
"""

BRONZE_EXPRESSION_CAPPED = f"""
SELECT * FROM ({BRONZE_EXPRESSION}) WHERE hit_rank <= 20
QUALIFY row_number() OVER (PARTITION BY hit_rank ORDER BY line_no, position) <= 5000
"""

ATLAS_INGEST_COUNTS = f"""
SELECT count(*) AS hits_found, count(DISTINCT experiment_accession) AS distinct_accessions,
       count(*) FILTER (status = 'processed') AS processed,
       count(*) FILTER (status = 'skipped_species') AS skipped_species,
       count(*) FILTER (status = 'no_download') AS no_download,
       count(*) FILTER (status = 'processed' AND cells IS NULL) AS processed_empty,
       coalesce(sum(cells), 0)::BIGINT AS total_rows, coalesce(max(cells), 0) AS max_rows
FROM ({ATLAS_EXPERIMENT_SELECTION})
LEFT JOIN (SELECT hit_rank, count(*) AS cells FROM ({BRONZE_EXPRESSION}) GROUP BY ALL)
USING (hit_rank)
"""


def _clean_column_sql(column: str) -> str:
    return f"{clean_text(null_if_marker(column))} AS {column}"


_CHECKED_CELLS = f"""
WITH cells AS (
    SELECT hit_rank, line_no, position, experiment_accession AS as_landed,
           {_clean_column_sql("experiment_accession")}, {_clean_column_sql("experiment_type")}, {_clean_column_sql("species")},
           {_clean_column_sql("gene_id")}, {_clean_column_sql("gene_name")}, {_clean_column_sql("comparison_label")},
           {_clean_column_sql("expression_value")}, {_clean_column_sql("source_url")}, ingested_at
    FROM ({BRONZE_EXPRESSION})),
checked AS (
    SELECT *, {parse_number("expression_value")} AS expression_value_numeric,
           experiment_accession IS NOT NULL AND gene_id IS NOT NULL AND comparison_label IS NOT NULL
           AND (gene_name IS NOT NULL OR count(gene_name) OVER () = 0)
           AND (expression_value IS NOT NULL OR count(expression_value) OVER () = 0) AS is_valid
    FROM cells)
SELECT *, is_valid AND row_number() OVER (
    PARTITION BY experiment_accession, gene_id, comparison_label, is_valid
    ORDER BY hit_rank, line_no, position) = 1 AS is_kept
FROM checked
"""

_SILVER_COLUMNS = """
experiment_accession, experiment_type, species, gene_id, gene_name, comparison_label,
expression_value, expression_value_numeric, source_url, ingested_at
"""

SILVER_EXPRESSION = f"SELECT {_SILVER_COLUMNS} FROM ({_CHECKED_CELLS}) WHERE is_kept"

EXPRESSION_VALUE_CONFLICTS = f"""
SELECT experiment_accession, gene_id, comparison_label,
       first(expression_value ORDER BY hit_rank, line_no, position) AS kept_value,
       count(DISTINCT expression_value) AS distinct_values, max(finite) - min(finite) AS spread
FROM (SELECT *, if(isfinite(expression_value_numeric), expression_value_numeric, NULL) AS finite
      FROM ({_CHECKED_CELLS}) WHERE is_valid)
GROUP BY ALL HAVING distinct_values > 1
"""

GENE_IDENTIFIER_CROSSWALK = f"""
WITH RECURSIVE mentions AS MATERIALIZED (
    SELECT ['geneid:' || {parse_integer_id("geneid")}, 'symbol:' || upper(symbol),
            'gb_acc:' || upper(gb_acc)] AS names
    FROM ({SILVER_STUDY_GENES})
    UNION SELECT ['geneid:' || geneid, 'symbol:' || upper(symbol)] FROM ({SILVER_GENE_PANEL})
    UNION SELECT ['atlas_id:' || gene_id, 'symbol:' || upper(gene_name)]
    FROM ({SILVER_EXPRESSION})),
arcs AS MATERIALIZED (
    SELECT DISTINCT src, dst FROM mentions, unnest(names) a(src), unnest(names) b(dst)
    WHERE src IS NOT NULL AND dst IS NOT NULL),
labels(name, group_id) USING KEY (name) AS (
    SELECT DISTINCT src, src FROM arcs
    UNION ALL
    SELECT dst, min(sender.group_id)
    FROM labels sender JOIN arcs ON src = sender.name
    JOIN recurring.labels receiver ON dst = receiver.name
    WHERE sender.group_id < receiver.group_id GROUP BY dst),
members AS (
    SELECT split_part(name, ':', 1) AS id_kind, name[length(id_kind) + 2:] AS id_value, group_id,
           if(id_kind = 'geneid', try_cast(id_value AS BIGINT), NULL) AS own_id
    FROM labels)
SELECT id_kind, id_value, group_id, count(*) OVER own AS group_size,
       count(own_id) OVER own AS gene_ids, if(gene_ids = 1, max(own_id) OVER own, NULL) AS geneid
FROM members WINDOW own AS (PARTITION BY group_id)
"""

EXPRESSION_PREVIEW = f"""
SELECT (row_number() OVER (ORDER BY hit_rank, line_no, position))::INT AS row_no, {_SILVER_COLUMNS}
FROM ({_CHECKED_CELLS}) WHERE is_kept QUALIFY row_no <= 10
"""

EXPRESSION_CLEANING_AUDIT = f"""
SELECT as_landed AS experiment_accession, count(*) AS bronze_rows,
       count(*) FILTER (NOT is_valid) AS missing_rows,
       count(*) FILTER (is_valid AND NOT is_kept) AS duplicate_rows,
       count(*) FILTER (is_kept) AS kept_rows,
       count(*) FILTER (is_kept AND expression_value_numeric IS NULL) AS non_numeric_rows
FROM ({_CHECKED_CELLS}) GROUP BY as_landed
"""

EXPRESSION_VALUE_SUMMARY = f"""
SELECT coalesce(accession, '') AS experiment_accession, count(x) AS value_count,
       avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
       max(x) AS max_value
FROM (SELECT experiment_accession AS accession,
             CASE WHEN isfinite(expression_value_numeric) THEN expression_value_numeric END AS x
      FROM ({SILVER_EXPRESSION}))
GROUP BY ROLLUP (accession)
"""


def _profile_table_sql(table_name: str, rows: str) -> str:
    return f"""(
    SELECT '{table_name}' AS table_name, column_name, counts[1] AS row_count,
           (count(*) OVER ())::INT AS column_count, counts[2] AS filled_count,
           counts[3] AS distinct_count
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM ({rows}))
    UNPIVOT (counts FOR column_name IN (COLUMNS(*))))"""


SILVER_TABLE_PROFILE = f"""
SELECT * FROM {_profile_table_sql("silver_study_genes", SILVER_STUDY_GENES)}
UNION ALL {_profile_table_sql("silver_gene_panel", SILVER_GENE_PANEL)}
UNION ALL {_profile_table_sql("silver_expression", SILVER_EXPRESSION)}
"""

EXPRESSION_CONTRASTS = rf"""
SELECT experiment_accession, gene_id, {trim_text("label.stem")} AS contrast,
       min(gene_name) AS gene_name,
       arg_min(x, comparison_label) FILTER (label.ending = 'foldChange') AS log2foldchange,
       arg_min(x, comparison_label) FILTER (label.ending = 'pValue') AS pvalue
FROM (SELECT *, expression_value_numeric AS x,
             regexp_extract(comparison_label, '(?s)^(.*)\.(foldChange|pValue)$',
                            ['stem', 'ending']) AS label
      FROM ({SILVER_EXPRESSION}))
WHERE isfinite(x) AND label.ending <> '' GROUP BY ALL
"""

PANEL_ATLAS_EVIDENCE = f"""
SELECT dataset_id, symbol, count(DISTINCT experiment_accession) AS experiments,
       count(log2foldchange) AS contrasts,
       count(*) FILTER (pvalue < 0.05 AND log2foldchange >= 1) AS up_contrasts,
       count(*) FILTER (pvalue < 0.05 AND log2foldchange <= -1) AS down_contrasts,
       avg(log2foldchange) AS mean_log2foldchange
FROM (SELECT DISTINCT dataset_id, upper(symbol) AS symbol FROM ({SILVER_GENE_PANEL})
      WHERE symbol IS NOT NULL)
LEFT JOIN ({EXPRESSION_CONTRASTS}) ON upper(gene_name) = symbol AND log2foldchange IS NOT NULL
GROUP BY ALL
"""

EXPRESSION_ZSCORES = f"""
WITH logged AS (
    SELECT experiment_accession, gene_id, comparison_label, gene_name,
           log2(1 + expression_value_numeric) AS log_value
    FROM ({SILVER_EXPRESSION})
    WHERE contains(experiment_type, 'BASELINE') AND isfinite(expression_value_numeric)
      AND expression_value_numeric >= 0),
scored AS (
    SELECT *, (log_value - avg(log_value) OVER gene) / stddev_samp(log_value) OVER gene AS z_score
    FROM logged WINDOW gene AS (PARTITION BY experiment_accession, gene_id)
    QUALIFY count(*) OVER gene >= 3 AND stddev_samp(log_value) OVER gene > 1e-6)
SELECT *, count(*) OVER (PARTITION BY experiment_accession, gene_id)
          = count(DISTINCT comparison_label) OVER (PARTITION BY experiment_accession) AS is_complete
FROM scored
"""

GENE_TISSUE_SPECIFICITY = f"""
SELECT experiment_accession, gene_id, count(*) AS tissues,
       first(comparison_label ORDER BY log_value DESC, comparison_label) AS top_tissue,
       sum(1 - log_value / peak) / (count(*) - 1) AS tau
FROM (SELECT *, max(log_value) OVER (PARTITION BY experiment_accession, gene_id) AS peak
      FROM ({EXPRESSION_ZSCORES}))
GROUP BY ALL
"""

EXPRESSION_QUANTILE_NORMALIZED = f"""
WITH placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY experiment_accession, comparison_label ORDER BY log_value) AS place
    FROM ({EXPRESSION_ZSCORES}) WHERE is_complete),
targeted AS (
    SELECT *, avg(log_value) OVER (PARTITION BY experiment_accession, place) AS target FROM placed)
SELECT experiment_accession, gene_id, comparison_label, log_value,
       avg(target) OVER (PARTITION BY experiment_accession, comparison_label, log_value)
           AS normalized_value
FROM targeted
"""
