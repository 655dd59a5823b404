"""Build a crosswalk of gene identifiers across studies, panels and expression experiments.

Studies identify a gene by numeric id, symbol or sequence accession, while experiments use their own
id and a symbol. Identifiers that appear in the same row are linked. Each connected component of
these links represents one gene, unless inconsistent rows have merged several genes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    split,
    upper,
    when,
)

from genestrata.graph.components import connected_components
from genestrata.graph.model import Graph
from genestrata.operators.cleaning import stack
from genestrata.operators.joins import join_lookup
from genestrata.operators.scratch import materialize
from genestrata.studies.nodes import gene_join_key

# The study columns that hold gene identifiers.
STUDY_COLUMNS = ("geneid", "symbol", "gb_acc")


def _extract_identifiers(rows: DataFrame, **identifiers: Column) -> DataFrame:
    """Collect each row's identifiers into a ``names`` array of ``<kind>:<value>`` strings."""
    prefixed_ids = (
        concat(lit(f"{kind}:"), value) for kind, value in identifiers.items()
    )
    return rows.select(array(*prefixed_ids).alias("names"))


def _group_linked_identifiers(identifiers_df: DataFrame) -> DataFrame:
    """Return each identifier (``name``) with the ``label`` of its connected component.

    A row's *anchor* is its maximum identifier, which is its symbol if it has one. Most identifiers
    occur with only one anchor, so the graph only needs the anchors that share an identifier.
    """
    exploded_df = identifiers_df.select(
        array_max("names").alias("anchor"), explode("names").alias("name")
    )
    links_df = materialize(exploded_df.dropna().distinct())
    primary_anchors_df = materialize(
        links_df.groupBy("name").agg(
            F.max("anchor").alias("home"), count("*").alias("anchors")
        )
    )
    anchor_pairs_df = links_df.join(
        primary_anchors_df.filter("anchors > 1"), "name"
    ).filter("anchor != home")
    edges_df = anchor_pairs_df.selectExpr(
        "anchor AS a", "home AS b", "1D AS weight"
    ).distinct()
    components_df = connected_components(Graph.from_edges(edges_df)).selectExpr(
        "name AS home", "group"
    )
    joined_df = primary_anchors_df.join(components_df, "home", "left")
    return joined_df.select("name", coalesce("group", "home").alias("label"))


def build_identifier_crosswalk(
    studies_df: DataFrame, panels_df: DataFrame, expression_df: DataFrame
) -> DataFrame:
    """Map each identifier in the three silver tables to its group of linked identifiers.

    Returns ``id_kind, id_value, group_id, group_size`` and ``gene_ids``, the number of numeric ids
    in the group. If there is exactly one, ``geneid`` holds it as a join key for all three tables.
    Symbols and sequence accessions are compared in upper case.
    """
    common_id_cols = {
        "geneid": gene_join_key().cast("string"),
        "symbol": upper("symbol"),
    }
    identifier_dfs = [
        _extract_identifiers(studies_df, **common_id_cols, gb_acc=upper("gb_acc")),
        _extract_identifiers(panels_df, **common_id_cols),
        _extract_identifiers(
            expression_df, atlas_id=col("gene_id"), symbol=upper("gene_name")
        ),
    ]
    kind, value = (split("name", ":", 2)[index] for index in (0, 1))
    members_df = materialize(
        _group_linked_identifiers(stack(identifier_dfs)).select(
            kind.alias("id_kind"), value.alias("id_value"), "label"
        )
    )
    geneid = when(col("id_kind") == "geneid", col("id_value").try_cast("bigint"))
    groups_df = members_df.groupBy("label").agg(
        F.min(concat_ws(":", "id_kind", "id_value")).alias("group_id"),
        count("*").alias("group_size"),
        count(geneid).alias("gene_ids"),
        when(count(geneid) == 1, F.max(geneid)).alias("geneid"),
    )
    return join_lookup(members_df, groups_df, "label").drop("label")
