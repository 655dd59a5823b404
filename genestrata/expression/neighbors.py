"""Approximate nearest-neighbour search for co-expressed genes, avoiding an all-pairs comparison.

A subset of each experiment's genes is chosen as pivots, and every gene is assigned to the Voronoi
*cell* of its nearest pivot. Each gene probes cells in descending order of pivot similarity. The
number of probes is calibrated per experiment by running an exact search on a sample of genes.
Genes are compared in blocks of bounded size, however skewed the cell sizes are.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    get,
    pmod,
    posexplode,
    rint,
    size,
    when,
    xxhash64,
)

from genestrata.expression.baseline import GENE_KEY, build_gene_profiles
from genestrata.expression.matrices import ACCESSION
from genestrata.operators.blocks import BLOCK_ROWS, apply_to_tiles, runs_on_executors
from genestrata.operators.scratch import materialize
from genestrata.operators.selection import top_per_group

_MAX_PIVOTS = 1000
_ROWS_PER_SLAB = 32
_NEIGHBOR_SCHEMA = f"{ACCESSION} string, gene_id string, turn int, neighbor_gene_id string, correlation double"


@runs_on_executors
def _normalize_profiles(genes: pd.DataFrame) -> np.ndarray:
    vectors = np.stack(genes["profile"].to_numpy())
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _find_nearest_neighbors(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Return up to ``k`` nearest ``candidates`` for each query gene, excluding self-matches."""
    candidates = candidates.sort_values("gene_id")
    ids, vectors, query_vectors = candidates["gene_id"].to_numpy(), *map(
        _normalize_profiles, (candidates, queries)
    )
    self_indices = pd.Index(ids).get_indexer(queries["gene_id"])
    indices = np.empty((len(query_vectors), k), dtype=int)
    cosines = np.empty((len(query_vectors), k))
    for start in range(0, len(query_vectors), _ROWS_PER_SLAB):
        batch = slice(start, start + _ROWS_PER_SLAB)
        similarities = query_vectors[batch] @ vectors.T
        similarities[
            self_indices[batch] >= 0, self_indices[batch][self_indices[batch] >= 0]
        ] = -np.inf
        # For small k, repeated argmax is faster than a partial sort.
        for rank in range(k):
            best = np.arange(len(similarities)), similarities.argmax(axis=1)
            indices[batch, rank], cosines[batch, rank] = best[1], similarities[best]
            similarities[best] = -np.inf
    neighbors = queries[[*GENE_KEY, "turn"]].iloc[np.arange(len(queries)).repeat(k)]
    indices = indices.ravel()
    cosines = cosines.ravel()
    neighbors = neighbors.assign(
        neighbor_gene_id=ids[indices], correlation=cosines.clip(-1, 1)
    )
    return neighbors[np.isfinite(cosines)]


def _with_nearest_cells(genes: DataFrame, block_rows: int) -> DataFrame:
    """Add ``cells``, the experiment's cell indices sorted nearest first (the gene's own cell)."""

    def rank_cells(block: pd.DataFrame, pivots: pd.DataFrame) -> pd.DataFrame:
        similarities = (
            _normalize_profiles(block)
            @ _normalize_profiles(pivots.sort_values("cell")).T
        )
        return block.assign(
            cells=list(np.argsort(-similarities.round(9), axis=1, kind="stable"))
        )

    pivots = top_per_group(
        genes, [ACCESSION], [xxhash64("gene_id")], _MAX_PIVOTS, "cell"
    )
    pivots = materialize(
        pivots.where(col("cell") <= ceil(2 * col("genes") / block_rows))
    )
    schema = f"{genes.schema.toDDL()}, cells array<int>"
    tile_rows = max(block_rows, _MAX_PIVOTS)
    return apply_to_tiles(
        genes, pivots, [ACCESSION], "gene_id", rank_cells, schema, tile_rows
    )


def _probe_cells(
    genes: DataFrame, num_probes: Column, k: int, block_rows: int
) -> DataFrame:
    """Return each gene's top ``k`` neighbours within its ``num_probes`` nearest cells.

    ``turn`` is the zero-based index of the probe that found the neighbour.
    """
    probed_cells = posexplode(F.slice("cells", 1, num_probes)).alias("turn", "cell")
    neighbors = apply_to_tiles(
        genes.select(*GENE_KEY, "profile", probed_cells),
        genes.select(*GENE_KEY, "profile", "cell"),
        [ACCESSION, "cell"],
        "gene_id",
        lambda queries, candidates: _find_nearest_neighbors(queries, candidates, k),
        _NEIGHBOR_SCHEMA,
        block_rows,
    )
    order_by = [rint(col("correlation") * 1e10).desc(), "turn", "neighbor_gene_id"]
    return top_per_group(neighbors, GENE_KEY, order_by, k, "rank").drop("rank")


def find_coexpression_neighbors(
    scores: DataFrame,
    k: int = 5,
    min_tissues: int = 6,
    block_rows: int = BLOCK_ROWS,
    target_recall: float = 0.95,
    sample_size: int = 400,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each gene with a complete profile.

    Neighbours come from the same experiment, and their correlations are exact. The number of
    probes is calibrated to reach ``target_recall`` on about ``sample_size`` genes per experiment.
    """
    genes = build_gene_profiles(scores, "z_score", k + 1).where(
        size("profile") >= min_tissues
    )
    genes = materialize(
        _with_nearest_cells(genes, block_rows).withColumn("cell", get("cells", 0))
    )
    num_cells = size("cells")

    is_sampled = pmod(xxhash64(*GENE_KEY), "genes") < sample_size
    sample_probes = when(is_sampled, num_cells).otherwise(0)
    exact_neighbors = _probe_cells(
        genes.where(num_cells > 1), sample_probes, k, block_rows
    )
    required_probes = expr(
        f"percentile_disc({target_recall}) WITHIN GROUP (ORDER BY turn) + 1"
    ).cast("int")
    probe_counts = materialize(
        exact_neighbors.groupBy(ACCESSION).agg(required_probes.alias("turns"))
    )

    cell_sizes = materialize(genes.groupBy(ACCESSION, "cell").count())
    genes = genes.join(probe_counts, ACCESSION, "left").join(
        cell_sizes, [ACCESSION, "cell"]
    )
    num_probes = coalesce(when(col("count") > k, col("turns")), num_cells)
    return _probe_cells(genes, num_probes, k, block_rows).drop("turn")
