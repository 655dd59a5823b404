"""Principal component analysis (PCA) across the tissues of each baseline experiment."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    collect_set,
    explode,
    map_from_arrays,
    size,
    sort_array,
    when,
)

from genestrata.expression.baseline import build_gene_profiles
from genestrata.expression.matrices import ACCESSION
from genestrata.operators.blocks import (
    BLOCK_ROWS,
    apply_to_blocks,
    as_matrix,
    reduce_groups_to_block,
    runs_on_executors,
)
from genestrata.operators.scratch import materialize_measured

_VARIANCE_EPSILON = 1e-12


@runs_on_executors
def _qr_r_factor(points: np.ndarray) -> np.ndarray:
    return np.linalg.qr(points, mode="r")


def compute_principal_components(
    scores: DataFrame,
    num_components: int = 3,
    min_genes: int = 10,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return loadings per experiment, component and tissue, with explained variance and its ratio.

    The gene matrix, with a column of ones prepended, is reduced blockwise to the R factor of its
    QR decomposition (tall-skinny QR). The reduction is exact. Dropping the first row and column
    gives the R factor of the centred data, whose right singular vectors are the principal axes.
    The sign of each axis is chosen so that its largest absolute loading is positive.
    """
    labels, metrics = materialize_measured(
        scores.groupBy(ACCESSION).agg(
            sort_array(collect_set("comparison_label")).alias("labels")
        ),
        widest=F.max(size("labels")),
    )
    points = build_gene_profiles(scores, "log_value", min_genes).select(
        ACCESSION,
        col("gene_id").alias("point_id"),
        array_prepend("profile", 1.0).alias("point"),
    )
    block_rows = max(block_rows, 4 * (metrics["widest"] or 0))

    def decompose(block: pd.DataFrame) -> pd.DataFrame:
        r_factor = _qr_r_factor(as_matrix(block))
        num_genes = np.rint(r_factor[0, 0] ** 2)
        _, singular_values, axes = np.linalg.svd(r_factor[1:, 1:], full_matrices=False)
        variances = singular_values**2 / (num_genes - 1)
        loadings = [
            axis * np.sign(axis[np.abs(axis).argmax()])
            for axis in axes[:num_components]
        ]
        return pd.DataFrame(
            {
                ACCESSION: block[ACCESSION].iloc[0],
                "component": np.arange(1, len(loadings) + 1),
                "loadings": loadings,
                "variance": variances[: len(loadings)],
                "total": variances.sum(),
            }
        )

    components = apply_to_blocks(
        reduce_groups_to_block(points, ACCESSION, _qr_r_factor, block_rows),
        [ACCESSION],
        decompose,
        f"{ACCESSION} string, component int, loadings array<double>, variance double, total double",
    )
    variance_ratio = when(
        col("total") > _VARIANCE_EPSILON, col("variance") / col("total")
    )
    return components.join(labels, ACCESSION).select(
        ACCESSION,
        "component",
        explode(map_from_arrays("labels", "loadings")).alias(
            "comparison_label", "loading"
        ),
        "variance",
        variance_ratio.alias("variance_share"),
    )
