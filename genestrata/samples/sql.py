"""Reference DuckDB SQL for the sample queries, written against the raw tables."""

from genestrata.functions.sql import (
    WHITESPACE_CLASS,
    INGESTED_AT_LITERAL,
    clean_text,
    trim_text,
)

SOFT_SAMPLES = f"""
WITH lines AS (SELECT file_name, line_no, {trim_text("line")} AS line FROM soft_lines),
sections AS (SELECT * FROM lines WHERE line[1] = '^'),
entries AS (
    SELECT l.file_name, s.line_no AS record_line, l.line_no,
           if(l.line_no = s.line_no, 'sample_id', {trim_text("split_part(l.line, '=', 1)")}[9:])
               AS attribute,
           nullif({trim_text("l.line[strpos(l.line, '=') + 1:]")}, '') AS value
    FROM lines l ASOF JOIN sections s ON l.file_name = s.file_name AND l.line_no >= s.line_no
    WHERE starts_with(s.line, '^SAMPLE =')
      AND (l.line_no = s.line_no OR starts_with(l.line, '!Sample_') AND contains(l.line, '=')))
SELECT file_name, record_line, attribute,
       coalesce(string_agg(value, ' || ' ORDER BY line_no), '') AS value
FROM entries WHERE value IS NOT NULL OR line_no = record_line
GROUP BY file_name, record_line, attribute
"""

SAMPLE_CHARACTERISTICS = f"""
WITH pieces AS (
    SELECT file_name, record_line, unnest(split(value, '||')) AS piece,
           generate_subscripts(split(value, '||'), 1) AS place
    FROM ({SOFT_SAMPLES}) WHERE attribute = 'characteristics_ch1'),
pairs AS (
    SELECT *, lower({trim_text("split_part(piece, ':', 1)")})
                  .regexp_replace('[{WHITESPACE_CLASS}/-]+', '_', 'g')
                  .regexp_replace('[^a-z0-9_]', '', 'g') AS char_key,
           {trim_text("piece[strpos(piece, ':') + 1:]")} AS char_value
    FROM pieces WHERE contains(piece, ':'))
SELECT file_name, record_line, char_key, arg_max(char_value, place) AS char_value
FROM pairs WHERE char_key <> '' AND char_value <> '' GROUP BY ALL
"""

CHARACTERISTIC_KEY_CATALOG = f"""
SELECT char_key, count(*) AS record_count, count(DISTINCT file_name) AS file_count,
       count(DISTINCT char_value) AS distinct_values,
       first(char_value ORDER BY uses DESC, char_value) AS top_value, max(uses) AS top_count
FROM (SELECT *, count(*) OVER (PARTITION BY char_key, char_value) AS uses
      FROM ({SAMPLE_CHARACTERISTICS}))
GROUP BY char_key
"""

_CHECKED_RECORDS = f"""
WITH records AS (
    SELECT file_name, record_line, map_from_entries(list((attribute, {clean_text("value")}))) AS a
    FROM ({SOFT_SAMPLES}) GROUP BY ALL)
SELECT *, row_number() OVER same_id = 1 AS is_first, first(file_name) OVER same_id AS first_file,
    CASE WHEN a['sample_id'] IS NULL THEN 'no_sample_id'
         WHEN NOT is_first THEN 'duplicate'
         WHEN a['geo_accession'] IS NULL AND count(a['geo_accession']) OVER () > 0
             THEN 'no_geo_accession'
         WHEN a['series_id'] IS NULL AND count(a['series_id']) OVER () > 0 THEN 'no_series_id'
         WHEN a['source_name_ch1'] IS NULL AND count(a['source_name_ch1']) OVER () > 0
             THEN 'no_source_name_ch1' END AS reason
FROM records WINDOW same_id AS (PARTITION BY a['sample_id'] ORDER BY file_name, record_line)
"""

SAMPLE_REJECTED_RECORDS = f"""
SELECT file_name, record_line, a['sample_id'] AS sample_id, reason,
       CASE WHEN reason = 'duplicate' THEN first_file END AS first_file_name
FROM ({_CHECKED_RECORDS}) WHERE reason IS NOT NULL
"""

SILVER_SAMPLES = f"""
WITH characteristics AS (
    SELECT file_name, record_line, map_from_entries(list((char_key, char_value))) AS c
    FROM ({SAMPLE_CHARACTERISTICS}) GROUP BY ALL),
firsts AS (
    SELECT *, coalesce(c['pasc_status'], c['current_long_covid_status'], c['long_covid_status'])
                  AS status
    FROM ({_CHECKED_RECORDS}) LEFT JOIN characteristics USING (file_name, record_line)
    WHERE is_first)
SELECT a['sample_id'] AS sample_id, a['geo_accession'] AS geo_accession,
       a['series_id'] AS series_id, a['title'] AS title, a['source_name_ch1'] AS source_name_ch1,
       a['organism_ch1'] AS organism_ch1, a['molecule_ch1'] AS molecule_ch1,
       a['characteristics_ch1'] AS characteristics_ch1, a['description'] AS description,
       a['data_processing'] AS data_processing, a['platform_id'] AS platform_id,
       a['instrument_model'] AS instrument_model, a['library_source'] AS library_source,
       a['library_strategy'] AS library_strategy, a['relation'] AS relation,
       {INGESTED_AT_LITERAL} AS ingested_at,
       regexp_matches(concat_ws(' ', a['source_name_ch1'], c['cell_type'], c['tissue']),
                      'blood|pbmc|plasma|serum', 'i') AS is_blood_sample,
       if((SELECT count(status) FROM firsts) > 0, status, c['clinical_status'])
           AS char_clinical_status,
       c['age'] AS char_age, c['gender'] AS char_gender, c['ethnicity'] AS char_ethnicity,
       c['tissue'] AS char_tissue, c['cell_type'] AS char_cell_type,
       c['timepoint'] AS char_timepoint, c['time_of_blood_draw'] AS char_time_of_blood_draw,
       c['vaccine_product'] AS char_vaccine_product
FROM firsts WHERE reason IS NULL
"""

SERIES_COHORT_SUMMARY = f"""
SELECT series AS series_id, count(*) AS samples, count(*) FILTER (is_blood_sample) AS blood_samples,
       count({clean_text("char_clinical_status")}) AS status_samples,
       count(DISTINCT lower({clean_text("char_tissue")})) AS tissues,
       avg(nullif(regexp_extract(char_age, '^[0-9]+'), '')::DOUBLE) AS mean_age
FROM (
    SELECT DISTINCT * EXCLUDE (piece), {trim_text("piece")} AS series
    FROM (SELECT *, unnest(split(series_id, '||')) AS piece FROM ({SILVER_SAMPLES})))
WHERE series <> '' GROUP BY series
"""

SAMPLE_COHORT_CUBE = f"""
SELECT coalesce(t, '') AS tissue, coalesce(s, '') AS clinical_status, coalesce(g, '') AS gender,
       count(*) AS samples, count(*) FILTER (is_blood_sample) AS blood_samples
FROM (
    SELECT coalesce(lower({clean_text("char_tissue")}), 'unknown') AS t,
           coalesce(lower({clean_text("char_clinical_status")}), 'unknown') AS s,
           coalesce(lower({clean_text("char_gender")}), 'unknown') AS g, is_blood_sample
    FROM ({SILVER_SAMPLES}))
GROUP BY CUBE (t, s, g) HAVING count(*) > 0
"""
