"""Build the gold node table by joining each panel gene to its measurements in every study."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from genestrata.functions.numbers import whole_id
from genestrata.operators.cleaning import non_empty_columns, require_columns
from genestrata.operators.keyed import KEY, Keyed, skew_join

# Shared columns that fall back to the panel's values if they are empty in every study.
PANEL_FALLBACK_COLUMNS = ("symbol", "description", "log2foldchange")

# Panel lineage columns, placed last in the output.
_PANEL_LINEAGE_COLUMNS = ("dataset_id", "panel_line_no")


def gene_join_key() -> Column:
    """Return the study or panel gene id as an integer join key, or null if it is not one."""
    return whole_id(col("geneid").cast("string"))


def _key_by_gene(table: DataFrame | Keyed, description: str) -> Keyed:
    if isinstance(table, Keyed):
        return table
    return Keyed.of(require_columns(table, ["geneid"], description), gene_join_key())


def gene_nodes(
    studies: DataFrame | Keyed, panels: DataFrame | Keyed, match_null_ids: bool = True
) -> DataFrame:
    """Join study rows to panel rows on the integer gene id.

    Shared columns take the study's value, even where it is null; the panel contributes its
    remaining columns, and its ``line_no`` as ``panel_line_no``. Tables bucketed by
    ``gene_join_key`` are joined without a shuffle.

    With ``match_null_ids``, the join is null-safe. Some study layouts have no id at all,
    so null-key matches can make up most of the result.
    """
    studies, panels = _key_by_gene(studies, "the study table"), _key_by_gene(
        panels, "the panel table"
    )
    panels = Keyed(
        *(part.withColumnRenamed("line_no", "panel_line_no") for part in panels)
    )
    study_columns = studies.whole().columns
    panel_columns = panels.whole().columns

    shared = sorted(
        set(PANEL_FALLBACK_COLUMNS).intersection(study_columns, panel_columns)
    )
    from_panel = sorted(set(shared) - set(non_empty_columns(studies.whole(), shared)))
    from_study = [name for name in study_columns if name not in (*from_panel, "geneid")]
    panel_only = [name for name in panel_columns if name not in study_columns]
    panel_only.sort(key=lambda name: name in _PANEL_LINEAGE_COLUMNS)

    left = studies.select(*from_study)
    right = panels.select(*from_panel, *panel_only)
    nodes = skew_join(left, right, match_null_ids).withColumnRenamed(KEY, "geneid")
    return nodes.select(*study_columns, *panel_only)
