"""Reference DuckDB SQL for the full and incremental runs, written against the raw tables."""

from genestrata.expression.sql import BRONZE_EXPRESSION, SILVER_EXPRESSION
from genestrata.functions.sql import INGESTED_AT_LITERAL
from genestrata.network.sql import GOLD_INTERACTION_EDGES, PROTEIN_NETWORK_EDGES
from genestrata.studies.sql import (
    GEO_FILE_VALIDATION,
    GOLD_GENE_NODES,
    SILVER_GENE_PANEL,
    SILVER_STUDY_GENES,
)

_EARLIER_RUN = "'2025-05-01T00:00:00+00:00'"


def _filter_to_earlier_run(query: str, table: str, timestamp_col: str) -> str:
    return query.replace(
        table, f"(FROM {table} WHERE {timestamp_col} < TIMESTAMPTZ {_EARLIER_RUN})"
    )


MEDALLION_FULL_RUN = f"""
SELECT 'bronze_geo_tables' AS task, 'bronze' AS layer, sum(bronze_rows)::BIGINT AS row_count
FROM ({GEO_FILE_VALIDATION})
UNION ALL SELECT 'bronze_expression', 'bronze', count(*) FROM ({BRONZE_EXPRESSION})
UNION ALL SELECT 'silver_study_genes', 'silver', count(*) FROM ({SILVER_STUDY_GENES})
UNION ALL SELECT 'silver_gene_panel', 'silver', count(*) FROM ({SILVER_GENE_PANEL})
UNION ALL SELECT 'silver_expression', 'silver', count(*) FROM ({SILVER_EXPRESSION})
UNION ALL SELECT 'gold_gene_nodes', 'gold', count(*) FROM ({GOLD_GENE_NODES})
UNION ALL SELECT 'gold_interaction_edges', 'gold', count(*) FROM ({GOLD_INTERACTION_EDGES})
"""

STUDY_INCREMENTAL_REFRESH = f"""
WITH refreshed AS (
    SELECT 'bronze_' || file_name FROM geo_csv_lines WHERE landed_at >= TIMESTAMPTZ {_EARLIER_RUN})
SELECT * REPLACE (
    if(bronze_source_file IN (FROM refreshed), {INGESTED_AT_LITERAL}, {_EARLIER_RUN}) AS ingested_at)
FROM ({SILVER_STUDY_GENES})
"""

EXPRESSION_INCREMENTAL_MERGE = f"""
SELECT experiment_accession, gene_id, comparison_label,
       CASE WHEN earlier.gene_id IS NULL THEN 'insert' WHEN later.gene_id IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       earlier.expression_value AS old_value, later.expression_value AS new_value
FROM ({_filter_to_earlier_run(SILVER_EXPRESSION, "atlas_matrix_lines", "landed_at")}) earlier
FULL JOIN ({SILVER_EXPRESSION}) later USING (experiment_accession, gene_id, comparison_label)
WHERE action <> 'update' OR earlier.gene_name IS DISTINCT FROM later.gene_name
   OR old_value IS DISTINCT FROM new_value
"""

NETWORK_EDGE_UPSERT = f"""
SELECT later.*, CASE WHEN earlier.link_seq IS NULL THEN 'inserted'
                     WHEN earlier.link_seq <> later.link_seq THEN 'updated'
                     ELSE 'unchanged' END AS action
FROM ({PROTEIN_NETWORK_EDGES}) later
LEFT JOIN ({_filter_to_earlier_run(PROTEIN_NETWORK_EDGES, "protein_links", "fetched_at")}) earlier
USING (protein_a, protein_b)
"""
