"""What the study and panel queries return, as DuckDB SQL over the raw tables."""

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
from genestrata.samples.sql import SERIES_COHORT_SUMMARY

_ROUTE = """
CASE WHEN NOT file_name GLOB '*.csv' THEN 'ignored'
     WHEN file_name GLOB 'GSE*.csv' AND NOT file_name GLOB '*_family.csv' THEN 'study'
     WHEN file_name GLOB 'NOS*.csv' THEN 'panel'
     ELSE 'bronze_only' END
"""

_READABLE_LINES = f"""
SELECT *, first(cells) OVER file AS header, row_number() OVER file AS place
FROM (
    SELECT file_name, {_ROUTE} AS route, line_no, line, {fields("line", ",")} AS cells
    FROM geo_csv_lines
    WHERE route <> 'ignored' AND {trim_text("line")} <> '' AND {is_well_quoted("line", ",")})
WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
"""

_DATA_LINES = (
    f"SELECT * FROM ({_READABLE_LINES}) WHERE place > 1 AND len(cells) <= len(header)"
)

_CELLS = f"""
SELECT file_name, route, line_no, position::INT AS position, column_name,
       {null_if_marker("cell")} AS value
FROM (
    SELECT file_name, route, line_no, generate_subscripts(header, 1) AS position,
           unnest(header) AS column_name, unnest(cells) AS cell
    FROM ({_DATA_LINES}))
"""

BRONZE_GEO_TABLES = f"""
SELECT 'bronze_' || file_name AS bronze_source_file, line_no, position, column_name, value,
       {INGESTED_AT_LITERAL} AS ingested_at
FROM ({_CELLS}) WHERE column_name <> 'ingested_at'
"""

_STUDY_HEADERS = """
SELECT silver_column, unnest(headers) AS column_name, generate_subscripts(headers, 1) AS choice
FROM (VALUES
    ('symbol', ['symbol', 'Symbol', 'ID']),
    ('geneid', ['geneid', 'GeneID']),
    ('gb_acc', ['gb_acc', 'GB_ACC']),
    ('description', ['description', 'Description']),
    ('pvalue', ['pvalue', 'P.Value']),
    ('padj', ['padj', 'adj.P.Val']),
    ('log2foldchange', ['log2foldchange', 'log2FoldChange', 'logFC']),
    ('stat', ['stat', 't']),
    ('basemean', ['basemean', 'baseMean', 'B'])) aliases(silver_column, headers)
"""

_PANEL_COLUMN = f"""
list_transform([lower({trim_text("column_name")})], lambda h: CASE
    WHEN h IN ('symbol', 'description', 'geneid', 'log2foldchange', 'neg_log10_pvalue') THEN h
    WHEN replace(h, ' ', '') IN ('log2(foldchange)', 'log2(fold_change)') THEN 'log2foldchange'
    WHEN replace(h, ' ', '') IN ('-log10(pvalue)', '-log10(p)') THEN 'neg_log10_pvalue' END)[1]
"""

SILVER_STUDY_GENES = f"""
WITH leftmost AS (
    SELECT file_name, line_no, silver_column, choice, {clean_text("value")} AS text
    FROM ({_CELLS}) LEFT JOIN ({_STUDY_HEADERS}) USING (column_name)
    WHERE route = 'study'
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no, column_name ORDER BY position) = 1),
texts AS (
    SELECT file_name, line_no,
        arg_min(text, choice) FILTER (silver_column = 'symbol') AS symbol,
        arg_min(text, choice) FILTER (silver_column = 'geneid') AS geneid,
        arg_min(text, choice) FILTER (silver_column = 'gb_acc') AS gb_acc,
        arg_min(text, choice) FILTER (silver_column = 'description') AS description,
        arg_min(text, choice) FILTER (silver_column = 'pvalue') AS pvalue,
        arg_min(text, choice) FILTER (silver_column = 'padj') AS padj,
        arg_min(text, choice) FILTER (silver_column = 'log2foldchange') AS log2foldchange,
        arg_min(text, choice) FILTER (silver_column = 'stat') AS stat,
        arg_min(text, choice) FILTER (silver_column = 'basemean') AS basemean
    FROM leftmost GROUP BY file_name, line_no)
SELECT file_name[:-5] AS series_id, line_no, symbol, geneid, gb_acc, description,
       {parse_number("pvalue")} AS pvalue, {parse_number("padj")} AS padj,
       {parse_number("log2foldchange")} AS log2foldchange, {parse_number("stat")} AS stat,
       {parse_number("basemean")} AS basemean,
       {INGESTED_AT_LITERAL} AS ingested_at, 'bronze_' || file_name AS bronze_source_file
FROM texts
"""

_SCREENED_PANEL_ROWS = f"""
WITH cells AS (
    SELECT file_name, line_no, position, {_PANEL_COLUMN} AS meaning, {clean_text("value")} AS text
    FROM ({_CELLS}) WHERE route = 'panel'),
texts AS (
    SELECT file_name, line_no,
        first(text ORDER BY position) FILTER (meaning = 'symbol') AS symbol,
        first(text ORDER BY position) FILTER (meaning = 'description') AS description,
        first(text ORDER BY position) FILTER (meaning = 'geneid') AS geneid,
        first(text ORDER BY position) FILTER (meaning = 'log2foldchange') AS log2foldchange,
        first(text ORDER BY position) FILTER (meaning = 'neg_log10_pvalue') AS neg_log10_pvalue
    FROM cells GROUP BY file_name, line_no)
SELECT *, CASE WHEN count(description) OVER (PARTITION BY file_name) = 0 THEN NULL
               WHEN description IS NULL THEN 'no_description'
               WHEN description ILIKE '%uncharacterized%' THEN 'uncharacterized'
               WHEN description ILIKE '%trna%' THEN 'trna' END AS reason
FROM texts
"""

SILVER_GENE_PANEL = f"""
SELECT file_name[:-5] AS dataset_id, line_no, symbol, description, {parse_integer_id("geneid")} AS geneid,
       {parse_number("log2foldchange")} AS log2foldchange,
       {parse_number("neg_log10_pvalue")} AS neg_log10_pvalue,
       {INGESTED_AT_LITERAL} AS ingested_at, 'bronze_' || file_name AS bronze_source_file
FROM ({_SCREENED_PANEL_ROWS}) WHERE reason IS NULL
"""

GOLD_GENE_NODES = f"""
WITH s AS (SELECT * REPLACE ({parse_integer_id("geneid")} AS geneid) FROM ({SILVER_STUDY_GENES}))
SELECT series_id, s.line_no,
       if((SELECT count(symbol) FROM s) > 0, s.symbol, p.symbol) AS symbol,
       s.geneid, gb_acc,
       if((SELECT count(description) FROM s) > 0, s.description, p.description) AS description,
       pvalue, padj,
       if((SELECT count(log2foldchange) FROM s) > 0, s.log2foldchange, p.log2foldchange)
           AS log2foldchange,
       stat, basemean, s.ingested_at, s.bronze_source_file, neg_log10_pvalue, dataset_id,
       p.line_no AS panel_line_no
FROM s JOIN ({SILVER_GENE_PANEL}) p ON s.geneid IS NOT DISTINCT FROM p.geneid
"""

IDENTIFIED_GENE_NODES = f"SELECT * FROM ({GOLD_GENE_NODES}) WHERE geneid IS NOT NULL"

GEO_REJECTED_LINES = f"""
SELECT file_name, line_no, 'broken' AS reason, line FROM geo_csv_lines
WHERE file_name GLOB '*.csv' AND NOT {is_well_quoted("line", ",")}
UNION ALL
SELECT file_name, line_no, 'too_wide', line FROM ({_READABLE_LINES}) WHERE len(cells) > len(header)
UNION ALL
SELECT file_name, line_no, reason, line
FROM ({_SCREENED_PANEL_ROWS}) JOIN geo_csv_lines USING (file_name, line_no)
WHERE reason IS NOT NULL
"""

GEO_REJECTED_LINE_CONTEXT = f"""
SELECT file_name, r.line_no AS rejected_line, reason, l.line_no, l.line
FROM ({GEO_REJECTED_LINES}) r JOIN geo_csv_lines l USING (file_name)
WHERE reason IN ('broken', 'too_wide') AND abs(l.line_no - r.line_no) <= 1 AND l.line <> ''
"""

GEO_FILE_VALIDATION = f"""
WITH files AS (
    SELECT file_name, {_ROUTE} AS route, count(*) AS line_count FROM geo_csv_lines GROUP BY ALL),
bronze AS (SELECT file_name, count(*) AS n FROM ({_DATA_LINES}) GROUP BY ALL),
silver AS (
    SELECT bronze_source_file[8:] AS file_name, count(*) AS n, count(geneid) AS with_id
    FROM (SELECT bronze_source_file, {parse_integer_id("geneid")} AS geneid FROM ({SILVER_STUDY_GENES})
          UNION ALL SELECT bronze_source_file, geneid FROM ({SILVER_GENE_PANEL}))
    GROUP BY ALL)
SELECT file_name, route, line_count, coalesce(bronze.n, 0) AS bronze_rows,
       coalesce(silver.n, 0) AS silver_rows, coalesce(with_id, 0) AS rows_with_id,
       CASE WHEN route NOT IN ('study', 'panel') THEN 'ok' WHEN silver_rows = 0 THEN 'no_rows'
            WHEN rows_with_id = 0 THEN 'no_gene_ids' ELSE 'ok' END AS verdict
FROM files LEFT JOIN bronze USING (file_name) LEFT JOIN silver USING (file_name)
"""

GEO_COLUMN_PROFILE = f"""
SELECT 'bronze_' || file_name AS bronze_source_file, position, column_name,
       CASE route WHEN 'study' THEN silver_column WHEN 'panel' THEN {_PANEL_COLUMN} END
           AS silver_column,
       row_count, filled_cells, numeric_cells, distinct_values, filled_cells = 0 AS is_empty
FROM (
    SELECT file_name, route, position, column_name, count(*) AS row_count,
           count({clean_text("value")}) AS filled_cells, count({parse_number("value")}) AS numeric_cells,
           count(DISTINCT {clean_text("value")}) AS distinct_values
    FROM ({_CELLS}) WHERE column_name <> 'ingested_at' GROUP BY ALL)
LEFT JOIN ({_STUDY_HEADERS}) USING (column_name)
"""

STUDY_LAYOUT_CATALOG = f"""
WITH aliases AS ({_STUDY_HEADERS}),
layouts AS (
    SELECT header AS fields, count(DISTINCT file_name) AS files, count(*) AS data_rows,
           (SELECT list(column_name) FROM aliases) AS known
    FROM ({_DATA_LINES}) WHERE route = 'study' GROUP BY header)
SELECT array_to_string(fields, ',') AS header, files, data_rows,
       array_to_string(list_filter(fields, lambda f: NOT list_contains(known, f)), ',')
           AS ignored_headers,
       (SELECT coalesce(string_agg(silver_column, ',' ORDER BY silver_column), '')
        FROM (SELECT silver_column FROM aliases GROUP BY ALL
              HAVING NOT list_has_any(fields, list(column_name)))) AS absent_columns
FROM layouts
"""

GENE_SYMBOL_CONFLICTS = f"""
SELECT geneid, symbol, count(*) OVER (PARTITION BY geneid) AS symbols_of_gene,
       count(*) OVER (PARTITION BY symbol) AS genes_of_symbol,
       count(*) AS study_rows, count(DISTINCT series_id) AS studies
FROM (SELECT series_id, {parse_integer_id("geneid")} AS geneid, upper(symbol) AS symbol
      FROM ({SILVER_STUDY_GENES}))
WHERE geneid IS NOT NULL AND symbol IS NOT NULL
GROUP BY geneid, symbol
QUALIFY symbols_of_gene > 1 OR genes_of_symbol > 1
"""

STUDY_GENE_EFFECTS = f"""
SELECT series_id, geneid, line_no, symbol, log2foldchange, pvalue, padj,
       CASE WHEN padj < 0.05 AND log2foldchange >= 1 THEN 'up'
            WHEN padj < 0.05 AND log2foldchange <= -1 THEN 'down' ELSE 'none' END AS regulation,
       count(*) OVER (PARTITION BY series_id, geneid) AS source_rows
FROM (SELECT * REPLACE ({parse_integer_id("geneid")} AS geneid) FROM ({SILVER_STUDY_GENES}))
WHERE geneid IS NOT NULL AND pvalue BETWEEN 0 AND 1 AND isfinite(log2foldchange)
QUALIFY row_number() OVER (PARTITION BY series_id, geneid ORDER BY pvalue, line_no) = 1
"""

_PANEL_MEMBERS = f"""
SELECT DISTINCT dataset_id, geneid FROM ({SILVER_GENE_PANEL}) WHERE geneid IS NOT NULL
"""

STUDY_REGULATION_SUMMARY = f"""
SELECT series_id, count(*) AS genes,
       count(*) FILTER (regulation = 'up') AS up_genes,
       count(*) FILTER (regulation = 'down') AS down_genes,
       count(*) FILTER (padj IS NULL) AS unadjusted_genes,
       count(*) FILTER (in_panel) AS panel_genes,
       count(*) FILTER (in_panel AND regulation <> 'none') AS regulated_panel_genes,
       median(log2foldchange) AS median_log2foldchange
FROM (SELECT *, geneid IN (SELECT geneid FROM ({_PANEL_MEMBERS})) AS in_panel
      FROM ({STUDY_GENE_EFFECTS}))
GROUP BY series_id
"""

STUDY_TOP_GENES = f"""
SELECT series_id, regulation,
       (row_number() OVER (PARTITION BY series_id, regulation
                           ORDER BY abs(log2foldchange) DESC, pvalue, geneid))::INT AS gene_rank,
       geneid, symbol, log2foldchange, pvalue, padj
FROM ({STUDY_GENE_EFFECTS}) WHERE regulation <> 'none' QUALIFY gene_rank <= 25
"""

STUDY_FDR_ADJUSTMENT = f"""
SELECT *, min(pvalue * tests / p_rank) OVER (PARTITION BY series_id ORDER BY pvalue DESC) AS bh_padj
FROM (
    SELECT series_id, line_no, pvalue, padj, count(*) OVER (PARTITION BY series_id) AS tests,
           count(*) OVER (PARTITION BY series_id ORDER BY pvalue) AS p_rank
    FROM ({SILVER_STUDY_GENES}) WHERE pvalue BETWEEN 0 AND 1)
"""

GENE_META_ANALYSIS = f"""
WITH genes AS (
    SELECT geneid, count(*) AS studies,
           count(*) FILTER (regulation = 'up') AS up_studies,
           count(*) FILTER (regulation = 'down') AS down_studies,
           avg(log2foldchange) AS mean_log2foldchange,
           stddev_samp(log2foldchange) AS sd_log2foldchange,
           -2 * sum(ln(greatest(pvalue, 1e-300))) AS fisher_statistic
    FROM ({STUDY_GENE_EFFECTS}) GROUP BY geneid HAVING studies >= 2),
terms AS (
    SELECT geneid, i * ln(fisher_statistic / 2) - fisher_statistic / 2 - lgamma(i + 1) AS term,
           max(term) OVER (PARTITION BY geneid) AS peak
    FROM (SELECT *, unnest(range(studies)) AS i FROM genes WHERE fisher_statistic > 0)),
tails AS (
    SELECT geneid, -(peak + ln(sum(exp(term - peak)))) / ln(10) AS tail
    FROM terms GROUP BY geneid, peak)
SELECT genes.*, coalesce(tail, 0) AS neg_log10_combined_p FROM genes LEFT JOIN tails USING (geneid)
"""

PANEL_REPLICATION = f"""
WITH claims AS (
    SELECT dataset_id, geneid, first(log2foldchange ORDER BY line_no) AS claim
    FROM ({SILVER_GENE_PANEL}) WHERE geneid IS NOT NULL GROUP BY ALL)
SELECT dataset_id, geneid, claim AS panel_log2foldchange, count(series_id) AS studies,
       count(*) FILTER (claim > 0 AND regulation = 'up' OR claim < 0 AND regulation = 'down')
           AS agreeing,
       count(*) FILTER (claim > 0 AND regulation = 'down' OR claim < 0 AND regulation = 'up')
           AS opposing,
       agreeing / nullif(agreeing + opposing, 0) AS agreement
FROM claims LEFT JOIN ({STUDY_GENE_EFFECTS}) USING (geneid)
GROUP BY dataset_id, geneid, claim
"""

BLOOD_STUDY_GENE_EVIDENCE = f"""
SELECT geneid,
       CASE WHEN samples IS NULL THEN 'unknown' WHEN blood_samples > samples / 2 THEN 'blood'
            ELSE 'other' END AS compartment,
       count(*) AS studies, count(*) FILTER (regulation = 'up') AS up_studies,
       count(*) FILTER (regulation = 'down') AS down_studies,
       avg(log2foldchange) AS mean_log2foldchange
FROM ({STUDY_GENE_EFFECTS}) LEFT JOIN ({SERIES_COHORT_SUMMARY}) USING (series_id)
WHERE geneid IN (SELECT geneid FROM ({_PANEL_MEMBERS}))
GROUP BY ALL
"""

PANEL_OVERREPRESENTATION = f"""
WITH effects AS (
    SELECT *, count(*) OVER study AS measured,
           count(*) FILTER (regulation <> 'none') OVER study AS regulated
    FROM ({STUDY_GENE_EFFECTS}) WINDOW study AS (PARTITION BY series_id)),
counts AS (
    SELECT series_id, dataset_id, measured, regulated, count(*) AS n,
           count(*) FILTER (regulation <> 'none') AS k
    FROM effects JOIN ({_PANEL_MEMBERS}) USING (geneid) GROUP BY ALL HAVING n >= 5),
terms AS (
    SELECT *, lgamma(regulated + 1) - lgamma(i + 1) - lgamma(regulated - i + 1)
              + lgamma(measured - regulated + 1) - lgamma(n - i + 1)
              - lgamma(measured - regulated - n + i + 1)
              - lgamma(measured + 1) + lgamma(n + 1) + lgamma(measured - n + 1) AS term,
           max(term) OVER (PARTITION BY series_id, dataset_id) AS peak
    FROM (SELECT *, unnest(generate_series(k, least(n, regulated))) AS i FROM counts))
SELECT series_id, dataset_id, measured, regulated, n AS panel_measured, k AS panel_regulated,
       (k / n) / nullif(regulated / measured, 0) AS fold_enrichment,
       if(k = 0, 0, -(peak + ln(sum(exp(term - peak)))) / ln(10)) AS neg_log10_p
FROM terms GROUP BY series_id, dataset_id, measured, regulated, n, k, peak
"""

PANEL_RANK_ENRICHMENT = f"""
WITH effects AS (
    SELECT *, count(*) OVER (PARTITION BY series_id) AS measured FROM ({STUDY_GENE_EFFECTS})),
members AS (SELECT *, true AS is_hit FROM ({_PANEL_MEMBERS})),
pairs AS (
    SELECT series_id, dataset_id, count(*) AS n, sum(abs(log2foldchange)) AS w
    FROM effects JOIN members USING (geneid)
    GROUP BY ALL HAVING n >= 5 AND n < max(measured) AND w > 0),
walks AS (
    SELECT series_id, dataset_id, n,
           sum(if(is_hit, abs(log2foldchange) / w, -1 / (measured - n))) OVER (
               PARTITION BY series_id, dataset_id ORDER BY log2foldchange DESC, geneid) AS height
    FROM pairs JOIN effects USING (series_id) LEFT JOIN members USING (dataset_id, geneid))
SELECT series_id, dataset_id, n AS panel_measured,
       greatest(max(height), 0) AS max_score, least(min(height), 0) AS min_score
FROM walks GROUP BY ALL
"""

STUDY_PAIR_CORRELATION = f"""
WITH effects AS (SELECT *, log2foldchange AS change FROM ({STUDY_GENE_EFFECTS}))
SELECT a.series_id AS series_a, b.series_id AS series_b, count(*) AS shared_genes,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
            THEN corr(a.change, b.change) END AS correlation,
       count(*) FILTER (a.regulation || b.regulation IN ('upup', 'downdown')) AS same_direction,
       count(*) FILTER (a.regulation || b.regulation IN ('updown', 'downup')) AS opposite_direction
FROM effects a JOIN effects b ON a.geneid = b.geneid AND a.series_id < b.series_id
GROUP BY ALL HAVING shared_genes >= 30
"""

# Every similar pair. The query may miss a few, so it is tested against this and not equal to it.
ALL_SIMILAR_STUDIES = f"""
WITH signatures AS (
    SELECT *, count(*) OVER (PARTITION BY series_id) AS members
    FROM ({STUDY_GENE_EFFECTS}) WHERE regulation <> 'none' QUALIFY members >= 5)
SELECT a.series_id AS series_a, b.series_id AS series_b, count(*) AS shared_genes,
       count(*) / (a.members + b.members - count(*)) AS jaccard
FROM signatures a JOIN signatures b USING (geneid, regulation)
WHERE a.series_id < b.series_id
GROUP BY a.series_id, b.series_id, a.members, b.members HAVING jaccard >= 0.5
"""
