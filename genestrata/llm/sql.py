"""DuckDB reference SQL for the exact corpus queries. Assumes each table has unique ids."""

WORDS_KEPT_AFTER_SUBSTRING_DEDUP = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word, string_agg(word, ' ') OVER ahead AS phrase,
           count(*) OVER ahead = 13 AS is_whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word,
           is_whole AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS is_copy
    FROM windows
), covered AS (
    SELECT doc_id, place, word,
           bool_or(is_copy) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT 'document' AS side, doc_id AS id, text FROM documents
        UNION ALL SELECT 'item', item_id, text FROM benchmark
    )
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size,
           array_to_string(words[place : place + 9], ' ') AS phrase
    FROM texts, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS places(place)
    WHERE side = 'item' AND len(words) > 0
), phrases AS (
    SELECT id AS doc_id, size, unnest(generate_series(1, len(words) - size + 1)) AS place,
           unnest([
               array_to_string(words[i : i + size - 1], ' ')
               FOR i IN generate_series(1, len(words) - size + 1)
           ]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows)
    WHERE side = 'document'
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, unnest(range(place, place + size)) AS hit
    FROM phrases JOIN windows USING (size, phrase)
), found AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found ON doc_id = id
WHERE side = 'document'
"""

# Only valid for pages without aliases.
URL_VERDICTS_BY_OWN_RULE = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict,
       NULL::VARCHAR AS alias_group, NULL::VARCHAR AS blocked_by
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND prefix(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def _assignment_cte(iteration: int) -> str:
    return f"""
assigned_{iteration} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
    FROM points JOIN centroids_{iteration} USING (axis) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
),"""


def _centroid_update_cte(iteration: int) -> str:
    return f"""
centroids_{iteration + 1} AS MATERIALIZED (
    SELECT cluster, axis, coalesce((total - (total % size + size) % size) // size, c)::BIGINT AS c
    FROM centroids_{iteration} LEFT JOIN (
        SELECT cluster, axis, sum(x) AS total, count(*) AS size
        FROM points JOIN assigned_{iteration} USING (vec_id) GROUP BY cluster, axis
    ) USING (cluster, axis)
),"""


CLUSTERS_AFTER_THREE_ROUNDS = f"""
WITH kept AS (
    SELECT vec_id, embedding FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), points AS MATERIALIZED (
    SELECT vec_id, generate_subscripts(embedding, 1) AS axis,
           floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM kept
), centroids_0 AS MATERIALIZED (
    SELECT cluster, axis, x AS c FROM points JOIN (
        SELECT vec_id, (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INT AS cluster
        FROM kept QUALIFY cluster < 16
    ) USING (vec_id)
), {"".join(_assignment_cte(iteration) + _centroid_update_cte(iteration) for iteration in range(3))} {_assignment_cte(3)}
digests AS (
    SELECT cluster, sha256(string_agg(c, ',' ORDER BY axis)) AS centroid_sha256
    FROM centroids_3 GROUP BY cluster
)
SELECT vec_id, cluster, distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned_3 JOIN digests USING (cluster)
"""
