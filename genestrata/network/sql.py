"""Reference DuckDB SQL for the network queries, defined over the raw tables."""

from genestrata.expression.sql import EXPRESSION_ZSCORES
from genestrata.functions.sql import parse_number, trim_text, parse_integer_id
from genestrata.studies.sql import (
    GOLD_GENE_NODES,
    SILVER_GENE_PANEL,
    SILVER_STUDY_GENES,
    STUDY_GENE_EFFECTS,
)

UNIQUE_GENES = f"""
SELECT coalesce({parse_integer_id("geneid")}::VARCHAR, geneid) AS geneid,
       coalesce(any_value(symbol ORDER BY bronze_source_file, line_no), '') AS symbol,
       count(*) AS study_rows
FROM ({SILVER_STUDY_GENES}) WHERE geneid IS NOT NULL GROUP BY 1
"""

BEST_PROTEIN_HITS = f"""
SELECT term, string_id, preferred_name
FROM (SELECT hit_seq, {trim_text("query_item")} AS term, {trim_text("string_id")} AS string_id,
             coalesce({trim_text("preferred_name")}, '') AS preferred_name FROM protein_id_hits)
WHERE term <> '' AND string_id <> ''
QUALIFY row_number() OVER (PARTITION BY term ORDER BY hit_seq) = 1
"""

_LOOKED_UP_GENES = f"""
WITH hits AS ({BEST_PROTEIN_HITS})
SELECT genes.*, coalesce(by_id.string_id, by_symbol.string_id) AS string_id,
       coalesce(by_id.preferred_name, by_symbol.preferred_name) AS preferred_name,
       CASE WHEN by_id.term IS NOT NULL THEN 'geneid'
            WHEN by_symbol.term IS NOT NULL THEN 'symbol' END AS resolved_by
FROM ({UNIQUE_GENES}) genes
LEFT JOIN hits by_id ON by_id.term = geneid LEFT JOIN hits by_symbol ON by_symbol.term = symbol
"""

RESOLVED_GENES = f"""
SELECT * EXCLUDE (study_rows) FROM ({_LOOKED_UP_GENES}) WHERE resolved_by IS NOT NULL
"""

UNMAPPED_GENES = f"""
SELECT geneid, symbol, study_rows, geneid || ':' || symbol AS label,
       row_number() OVER (ORDER BY geneid) <= 10 AS in_preview
FROM ({_LOOKED_UP_GENES}) WHERE resolved_by IS NULL
"""

GENE_RESOLUTION_COUNTS = f"""
SELECT count(*) AS input_genes, count(string_id) AS mapped,
       count(*) FILTER (resolved_by = 'geneid') AS by_geneid,
       count(*) FILTER (resolved_by = 'symbol') AS by_symbol,
       input_genes - mapped AS unmapped, count(DISTINCT string_id) AS proteins,
       count(DISTINCT string_id) FILTER (sharers > 1) AS shared_proteins
FROM (SELECT *, count(*) OVER (PARTITION BY string_id) AS sharers FROM ({_LOOKED_UP_GENES}))
"""

VALID_LINKS = f"""
SELECT link_seq, {trim_text("string_id_a")} AS a, {trim_text("string_id_b")} AS b,
       nullif({trim_text("preferred_name_a")}, '') AS name_a,
       nullif({trim_text("preferred_name_b")}, '') AS name_b,
       coalesce({parse_number("escore")}, 0) AS escore, coalesce({parse_number("dscore")}, 0) AS dscore,
       coalesce({parse_number("tscore")}, 0) AS tscore, coalesce({parse_number("score")}, 0) AS score
FROM protein_links WHERE {trim_text("ncbi_taxon_id")} = '9606' AND a <> '' AND b <> ''
"""

_BEST_LINKS = f"""
SELECT * FROM ({VALID_LINKS})
QUALIFY row_number() OVER (
    PARTITION BY least(a, b), greatest(a, b) ORDER BY score DESC, link_seq) = 1
"""

PROTEIN_NETWORK_EDGES = f"""
SELECT least(a, b) AS protein_a, greatest(a, b) AS protein_b,
       escore, dscore, tscore, score, link_seq
FROM ({_BEST_LINKS}) WHERE a <> b AND score >= 0.4
"""

STUDIED_SUBNETWORK = f"""
WITH proteins AS (SELECT string_id FROM ({RESOLVED_GENES}))
SELECT * FROM ({PROTEIN_NETWORK_EDGES})
WHERE protein_a IN (FROM proteins) AND protein_b IN (FROM proteins)
"""

INTERACTION_EDGES_WITH_NEIGHBORS = f"""
WITH genes AS ({RESOLVED_GENES}), links AS (SELECT * FROM ({_BEST_LINKS}) WHERE score >= 0.4)
SELECT geneid, coalesce(far_name, far) AS node2, near AS node1_string_id, far AS node2_string_id,
       escore AS experimentally_determined_interaction, dscore AS database_annotated,
       tscore AS automated_textmining, score AS combined_score,
       far IN (SELECT string_id FROM genes) AS node2_resolved
FROM (SELECT *, a AS near, b AS far, name_b AS far_name FROM links
      UNION ALL SELECT *, b, a, name_a FROM links WHERE a <> b)
JOIN genes ON string_id = near
"""

GOLD_INTERACTION_EDGES = f"""
SELECT * EXCLUDE (node2_resolved) FROM ({INTERACTION_EDGES_WITH_NEIGHBORS}) WHERE node2_resolved
"""

GOLD_CSV_EXPORT = f"""
SELECT row_number() OVER (ORDER BY geneid, node1_string_id, node2_string_id) AS row_no, *
FROM ({GOLD_INTERACTION_EDGES})
"""

INTERACTION_EDGE_COUNTS = f"""
WITH proteins AS (SELECT string_id FROM ({RESOLVED_GENES}))
SELECT (SELECT count(*) FROM protein_links) AS received_links, count(*) AS valid_links,
       count(*) FILTER (score >= 0.4) AS confident_links, count(*) FILTER (kept) AS resolved_links,
       count(DISTINCT [least(a, b), greatest(a, b)]) FILTER (kept) AS distinct_pairs,
       (SELECT count(*) FROM ({GOLD_INTERACTION_EDGES})) AS final_edges
FROM (SELECT *, score >= 0.4 AND a IN (FROM proteins) AND b IN (FROM proteins) AS kept
      FROM ({VALID_LINKS}))
"""

EDGE_THRESHOLD_SWEEP = f"""
SELECT required_score::INT AS required_score, count(a) AS edge_count,
       len(list_distinct(list(a) || list(b))) AS protein_count,
       count(*) FILTER (escore > 0) AS experimental_edges,
       count(*) FILTER (dscore > 0) AS database_edges,
       count(*) FILTER (tscore > 0) AS textmining_edges
FROM range(100, 1000, 100) thresholds(required_score)
LEFT JOIN ({_BEST_LINKS}) ON a <> b AND score >= required_score / 1000
GROUP BY ALL
"""

NETWORK_GENE_TABLE = f"""
WITH nodes AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, line_no) = 1 AS is_counted
    FROM ({GOLD_GENE_NODES}) WHERE geneid IS NOT NULL),
evidence AS (
    SELECT geneid::VARCHAR AS geneid, count(DISTINCT series_id) AS studies,
           count(DISTINCT dataset_id) AS panels,
           avg(log2foldchange) FILTER (is_counted AND isfinite(log2foldchange))
               AS mean_log2foldchange,
           min(padj) AS min_padj
    FROM nodes GROUP BY 1),
edges AS (
    SELECT geneid, count(*) AS partners, max(combined_score) AS best_score
    FROM ({GOLD_INTERACTION_EDGES}) WHERE node1_string_id <> node2_string_id GROUP BY ALL)
SELECT geneid::BIGINT AS geneid, symbol, string_id, studies, panels, mean_log2foldchange, min_padj,
       coalesce(partners, 0) AS partners, best_score
FROM evidence LEFT JOIN ({_LOOKED_UP_GENES}) USING (geneid) LEFT JOIN edges USING (geneid)
"""

EDGE_COEXPRESSION = f"""
WITH levels AS (
    SELECT string_id, [experiment_accession, comparison_label] AS condition, avg(z_score) AS z
    FROM ({EXPRESSION_ZSCORES}) JOIN ({BEST_PROTEIN_HITS}) ON term = gene_name GROUP BY ALL)
SELECT protein_a, protein_b, score, count(*) AS conditions,
       CASE WHEN stddev_samp(a.z) > 1e-6 AND stddev_samp(b.z) > 1e-6 THEN corr(a.z, b.z) END
           AS correlation
FROM ({PROTEIN_NETWORK_EDGES}) JOIN levels a ON a.string_id = protein_a
JOIN levels b ON b.string_id = protein_b AND a.condition = b.condition
GROUP BY ALL HAVING conditions >= 10
"""

# Shared CTEs: undirected edges, directed arcs (each edge in both directions) and nodes.
_GRAPH = f"""
edges AS MATERIALIZED ({PROTEIN_NETWORK_EDGES}),
arcs AS MATERIALIZED (
    SELECT protein_a AS src, protein_b AS dst, score FROM edges
    UNION ALL SELECT protein_b, protein_a, score FROM edges),
nodes AS (
    SELECT src AS string_id, count(*) AS degree, sum(least(score, 1)) AS strength
    FROM arcs GROUP BY src)
"""

PANEL_PROTEINS = f"""
SELECT DISTINCT dataset_id, string_id
FROM ({SILVER_GENE_PANEL}) p JOIN ({RESOLVED_GENES}) g ON g.geneid = p.geneid::VARCHAR
"""

PROTEIN_DEGREE_CLUSTERING = f"""
WITH {_GRAPH},
closed AS (
    SELECT x.dst AS string_id, count(*) AS n
    FROM edges JOIN arcs x ON x.src = protein_a JOIN arcs y ON y.src = protein_b AND y.dst = x.dst
    GROUP BY ALL)
SELECT nodes.*, coalesce(n, 0) AS triangles,
       if(degree > 1, 2 * triangles / (degree * (degree - 1)), 0) AS clustering
FROM nodes LEFT JOIN closed USING (string_id)
"""

PANEL_CONNECTIVITY = f"""
WITH {_GRAPH}, members AS (SELECT * FROM ({PANEL_PROTEINS}) JOIN nodes USING (string_id))
SELECT x.dataset_id, count(DISTINCT x.string_id) + 1 AS proteins, count(score) AS observed_edges,
       sum(x.degree * y.degree) / (SELECT count(*) FROM arcs) AS expected_edges,
       count(score) * (SELECT count(*) FROM arcs) / sum(x.degree * y.degree) AS enrichment
FROM members x JOIN members y ON x.dataset_id = y.dataset_id AND x.string_id < y.string_id
LEFT JOIN edges ON protein_a = x.string_id AND protein_b = y.string_id
GROUP BY x.dataset_id
"""

PANEL_NEIGHBOR_CANDIDATES = f"""
WITH {_GRAPH}, members AS ({PANEL_PROTEINS}),
touching AS (
    SELECT dataset_id, dst AS string_id, count(*) AS panel_neighbors
    FROM members JOIN arcs ON src = members.string_id GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT dataset_id,
       (row_number() OVER (PARTITION BY dataset_id
                           ORDER BY panel_neighbors DESC, degree, string_id))::INT
           AS candidate_rank,
       string_id, panel_neighbors, degree
FROM touching ANTI JOIN members USING (dataset_id, string_id) JOIN nodes USING (string_id)
QUALIFY candidate_rank <= 20
"""

NETWORK_COMPONENTS = f"""
WITH RECURSIVE {_GRAPH},
labels(string_id, component_id) USING KEY (string_id) AS (
    SELECT string_id, string_id FROM nodes
    UNION ALL
    SELECT dst, min(sender.component_id)
    FROM labels sender JOIN arcs ON src = sender.string_id
    JOIN recurring.labels receiver ON dst = receiver.string_id
    WHERE sender.component_id < receiver.component_id GROUP BY dst)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
"""

PANEL_HOP_DISTANCE = f"""
WITH RECURSIVE {_GRAPH},
reached(string_id, hops, nearest_panel_protein) USING KEY (string_id) AS (
    SELECT DISTINCT string_id, 0, string_id FROM ({PANEL_PROTEINS})
    UNION ALL
    SELECT dst, min(hops) + 1, min(nearest_panel_protein)
    FROM reached JOIN arcs ON src = string_id
    WHERE dst NOT IN (SELECT string_id FROM recurring.reached) GROUP BY dst)
SELECT string_id, hops, nearest_panel_protein FROM nodes LEFT JOIN reached USING (string_id)
"""

STUDY_ACTIVE_MODULES = f"""
WITH RECURSIVE {_GRAPH},
active AS (
    SELECT DISTINCT series_id, string_id
    FROM ({STUDY_GENE_EFFECTS}) e JOIN ({RESOLVED_GENES}) g ON g.geneid = e.geneid::VARCHAR
    WHERE regulation <> 'none'),
inside AS MATERIALIZED (
    SELECT x.series_id, src, dst
    FROM arcs JOIN active x ON x.string_id = src
    JOIN active y ON y.string_id = dst AND y.series_id = x.series_id),
reach(series_id, string_id, other) AS (
    SELECT series_id, src, src FROM inside
    UNION
    SELECT series_id, dst, other FROM reach JOIN inside USING (series_id)
    WHERE src = string_id AND other < dst),
members AS (SELECT series_id, string_id, min(other) AS module_id FROM reach GROUP BY ALL),
modules AS (
    SELECT series_id, module_id, count(DISTINCT src) AS module_size, count(*) // 2 AS module_edges
    FROM members JOIN inside USING (series_id) WHERE src = string_id GROUP BY ALL)
SELECT members.*, module_size, module_edges FROM members JOIN modules USING (series_id, module_id)
"""
