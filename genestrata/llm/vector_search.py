"""Approximate nearest neighbour search by inner product, calibrated to a target recall.

The top levels of a ``KMeansTree`` are fitted to a sample. Spark tasks then fit subtrees for the
leaves that are oversized on the full table, and every vector is assigned to a leaf. The leaves are
concatenated and split into equal-sized *shards*. A sample of the queries is first answered by brute
force, and the number of leaves probed per query is increased until the sample reaches the target
recall. All queries are then routed to the shards that contain their best leaves.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    desc,
    exists,
    forall,
    lit,
    pmod,
    xxhash64,
)

from genestrata.llm import rows, tasks
from genestrata.llm.kmeans_tree import KMeansTree
from genestrata.operators.partitioning import shuffle_partition_count
from genestrata.operators.scratch import materialize, materialize_measured
from genestrata.operators.selection import top_per_group

_PROBE_GROWTH_FACTOR = 1.1
_QUERIES_PER_STEP = 512
_PROBES_PER_BLOCK = 2**18
_INDEXED_SCHEMA = "vec_id long, embedding array<double>, leaf int"
_RESULT_SCHEMA = (
    "query_id long, rank int, vec_id long, score double, calibrated_recall double"
)


@dataclass(frozen=True)
class SearchConfig:
    """Index parameters and the target recall.

    Attributes:
        recall: Target fraction of true neighbours to find, measured on ``calibration_queries``.
        sample_size: Number of vectors used to fit the top levels of the tree.
        branching, leaf_size: Maximum children per node, and approximate maximum vectors per leaf.
        tree_bytes: Approximate size limit for the tree, which is broadcast to every task. The
            default fits 3 million 64-dimensional vectors at the default leaf size; beyond that,
            leaves get larger.
        shard_rows, tile_queries: Approximate number of vectors and queries in memory at a time.
    """

    recall: float = 0.95
    calibration_queries: int = 512
    sample_size: int = 2**16
    branching: int = 16
    leaf_size: int = 48
    tree_bytes: int = 2**27
    shard_rows: int = 4096
    tile_queries: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class _Layout:
    """The tree, with the vector count and start offset of each node."""

    tree: KMeansTree
    sizes: np.ndarray
    starts: np.ndarray
    shard_rows: int

    @classmethod
    def of(cls, tree: KMeansTree, assigned_df: DataFrame, shard_rows: int) -> "_Layout":
        counts = assigned_df.groupBy("leaf").count().toArrow()
        leaves = tree.leaves()
        sizes, starts = np.zeros((2, len(tree.centres)), np.int64)
        sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
        starts[leaves] = np.cumsum(sizes[leaves]) - sizes[leaves]
        return cls(tree, sizes, starts, shard_rows)

    def visited(
        self, bins: Iterator[int], visits: int | None, min_rows: int
    ) -> np.ndarray:
        """Return the non-empty leaves to probe for a query.

        Takes the first ``visits`` bins, plus more if they hold fewer than ``min_rows`` vectors.
        If ``visits`` is ``None``, all leaves are probed.
        """
        if visits is None:
            return np.flatnonzero(self.sizes)
        leaves = list(islice(bins, visits))
        while self.sizes[leaves].sum() < min_rows and (
            next_bin := list(islice(bins, 1))
        ):
            leaves += next_bin
        return np.compress(self.sizes[leaves] > 0, leaves)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    projected_df = rows.project_with_row(
        vectors, vec_id="long", embedding="array<double>"
    )
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_nonzero = exists("embedding", lambda x: x != 0)
    valid_df = projected_df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert embeddings to a matrix, truncating or zero-padding each to ``width`` components."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    if lengths.max(initial=0) > width:
        embeddings = pc.list_slice(embeddings, 0, width)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(embeddings).to_numpy()
    return matrix


def _overflow_components(
    embeddings: pa.ChunkedArray, width: int
) -> dict[int, np.ndarray]:
    """Return the components that ``_to_matrix`` truncates, keyed by row index."""
    overflow_rows = np.flatnonzero(pc.list_value_length(embeddings).to_numpy() > width)
    return {row: embeddings[row].values.to_numpy()[width:] for row in overflow_rows}


def _choose_matrix_width(vectors: DataFrame, stats: dict) -> int:
    """Return the largest dimension up to twice the mean, so padding never exceeds the data size."""
    if stats["width"] <= 2 * stats["mean_width"]:
        return stats["width"]
    length = F.size("embedding")
    return (
        vectors.filter(length <= 2 * stats["mean_width"]).agg(F.max(length)).first()[0]
    )


def _sample_vectors(vectors: DataFrame, size: int, total: int, seed: int) -> DataFrame:
    """Sample up to ``size`` of ``total`` vectors, prefiltering by hash to keep task output small."""
    sample_key = pmod(xxhash64(lit(seed), "vec_id"), lit(total))
    return (
        vectors.filter(sample_key < 2 * size).orderBy(sample_key, "vec_id").limit(size)
    )


def _file(batch: pa.RecordBatch, tree: Broadcast) -> pa.RecordBatch:
    vectors = _to_matrix(batch["embedding"], tree.value.centres.shape[1])
    return batch.append_column("leaf", pa.array(tree.value.leaf_of(vectors)))


def _assign_leaves(vectors: DataFrame, tree: KMeansTree) -> DataFrame:
    assign_batch = partial(
        _file, tree=vectors.sparkSession.sparkContext.broadcast(tree)
    )
    return materialize(tasks.map_batches(vectors, assign_batch, _INDEXED_SCHEMA))


def _grow(members: pa.Table, width: int, search: SearchConfig) -> pa.Table:
    points = _to_matrix(members.sort_by("vec_id")["embedding"], width)
    tree = KMeansTree.fit(points, search.branching, search.leaf_size, search.seed)
    return pa.table({"leaf": members["group"][:1], "tree": [pickle.dumps(tree)]})


def _fit_subtrees(
    assigned_df: DataFrame, count: int, width: int, search: SearchConfig
) -> dict[int, KMeansTree]:
    """Fit a subtree for each oversized leaf, using as many vectors as ``tree_bytes`` allows."""
    # Each node stores a centroid and three more numbers; a full leaf needs up to four nodes.
    max_samples = search.tree_bytes / (8 * width + 24) * search.leaf_size / 4
    sample_key = pmod(xxhash64(lit(search.seed), "vec_id"), lit(count))
    sampled_df = assigned_df.filter(sample_key < max_samples).withColumnRenamed(
        "leaf", "group"
    )
    oversized_df, metrics = materialize_measured(
        sampled_df.groupBy("group").count().filter(col("count") > 2 * search.leaf_size),
        leaves=F.count("*"),
    )
    if not metrics["leaves"]:
        return {}
    members = sampled_df.join(oversized_df, "group")
    fit_subtree = partial(_grow, width=width, search=search)
    subtrees_df = tasks.map_groups(
        members, metrics["leaves"], fit_subtree, "leaf int, tree binary"
    )
    return {leaf: pickle.loads(tree) for leaf, tree in subtrees_df.collect()}


def _assign_shards(batch: pa.RecordBatch, layout: Broadcast) -> pa.RecordBatch:
    leaf = batch["leaf"].to_numpy()
    layout = layout.value
    position = layout.starts[leaf] + batch["lot"].to_numpy() % layout.sizes[leaf]
    return batch.drop_columns("lot").append_column(
        "shard", pa.array(position // layout.shard_rows)
    )


def _build_shard_requests(
    queries: pa.RecordBatch, layout: _Layout, visits: int | None, k: int
) -> tasks.Batches:
    vectors = _to_matrix(queries["embedding"], layout.tree.centres.shape[1])
    probes = [
        layout.visited(bins, visits, k + 1) for bins in layout.tree.best_bins(vectors)
    ]
    leaves = np.concatenate(probes)
    query_idx = np.arange(len(probes)).repeat(list(map(len, probes)))
    first_shard = layout.starts[leaves] // layout.shard_rows
    shard_counts = (
        (layout.starts[leaves] + layout.sizes[leaves] - 1) // layout.shard_rows
        - first_shard
        + 1
    )
    request_keys = tasks.concat_ranges(first_shard, shard_counts) * len(
        probes
    ) + query_idx.repeat(shard_counts)
    requests = pa.table(
        tasks.collect_by_group(
            request_keys, leaves=leaves.repeat(shard_counts).astype(np.int32)
        )
    )
    for batch in requests.to_batches(layout.shard_rows):
        shard, query_idx = np.divmod(batch["group"].to_numpy(), len(probes))
        columns = [*queries.take(query_idx).columns, shard, batch["leaves"]]
        yield pa.record_batch(columns, [*queries.column_names, "shard", "leaves"])


def _route_queries(
    batches: tasks.Batches, layout: Broadcast, visits: int | None, k: int
) -> tasks.Batches:
    """Yield one row per query and target shard, with the ``leaves`` to probe in that shard."""
    block_size = max(1, _PROBES_PER_BLOCK // (visits or len(layout.value.sizes)))
    for batch in batches:
        for offset in range(0, batch.num_rows, block_size):
            yield from _build_shard_requests(
                batch.slice(offset, block_size), layout.value, visits, k
            )


def _probe_ranks(batch: pa.RecordBatch, layout: Broadcast) -> pa.RecordBatch:
    """Return the 1-based rank of each of a query's ``leaves`` in that query's probe order."""
    tree, ranks = layout.value.tree, []
    queries = _to_matrix(batch["embedding"], tree.centres.shape[1])
    for bins, leaves in zip(tree.best_bins(queries), batch["leaves"].to_pylist()):
        target_leaves = set(leaves)
        leaf_ranks = (
            (leaf, rank) for rank, leaf in enumerate(bins, 1) if leaf in target_leaves
        )
        ranks += map(dict(islice(leaf_ranks, len(target_leaves))).get, leaves)
    return pa.record_batch({"turn": pa.array(ranks, pa.int64())})


def _top_k_in_shard(calls: pa.Table, shard: pa.Table, width: int, k: int) -> pa.Table:
    """Return each query's top ``k`` matches among the leaves it probes in one shard."""
    shard = shard.sort_by("leaf")
    vectors = _to_matrix(shard["embedding"], width)
    vec_ids = shard["vec_id"].to_numpy()
    leaf_ids = shard["leaf"].to_numpy()
    queries = _to_matrix(calls["embedding"], width)
    query_ids = calls["vec_id"].to_numpy()
    scores = np.full((len(queries), max(len(vectors), k)), -np.inf)
    parent_indices = pc.list_parent_indices(calls["leaves"].combine_chunks()).to_numpy()
    by_leaf = tasks.collect_by_group(
        pc.list_flatten(calls["leaves"]).to_numpy(), visitors=parent_indices
    )
    for leaf, query_rows in zip(by_leaf["group"].to_pylist(), by_leaf["visitors"]):
        vector_slice = slice(*leaf_ids.searchsorted([leaf, leaf + 1]))
        query_rows = query_rows.values.to_numpy()
        is_self_match = query_ids[query_rows, None] == vec_ids[vector_slice]
        scores[query_rows, vector_slice] = np.where(
            is_self_match, -np.inf, queries[query_rows] @ vectors[vector_slice].T
        )
    overflow_scores = np.zeros(scores.shape)
    overflows = (
        _overflow_components(side["embedding"], width).items()
        for side in (calls, shard)
    )
    for (row, query_slice), (column, vector_slice) in product(*overflows):
        overflow_scores[row, column] = math.fsum(
            query_slice[: len(vector_slice)] * vector_slice[: len(query_slice)]
        )
        scores[row, column] += overflow_scores[row, column]

    # Rounding in a matrix product depends on position. Rescore candidates near or above the k-th
    # best score term by term, so that a score depends only on its two vectors and ties are exact.
    max_norm = np.linalg.norm(vectors, axis=1).max(initial=0)
    tolerance = (
        4 * width * np.finfo(float).eps * max_norm * np.linalg.norm(queries, axis=1)
    )
    threshold = np.partition(scores, -k, axis=1)[:, -k] - tolerance
    query_idx, vector_idx = np.nonzero(
        (scores >= threshold[:, None]) & (scores > -np.inf)
    )
    exact_scores = overflow_scores[query_idx, vector_idx]
    for dim in range(width):
        exact_scores += queries[query_idx, dim] * vectors[vector_idx, dim]
    order = np.lexsort((vec_ids[vector_idx], -exact_scores, query_idx))
    top_k = order[np.arange(len(order)) - query_idx.searchsorted(query_idx) < k]
    columns = [
        query_ids[query_idx[top_k]],
        vec_ids[vector_idx[top_k]],
        exact_scores[top_k],
        leaf_ids[vector_idx[top_k]],
    ]
    return pa.table(columns, ["query_id", "vec_id", "score", "leaf"])


@dataclass(frozen=True)
class _Index:
    """A search index that assigns every vector to a ``leaf`` and a ``shard``."""

    vectors: DataFrame
    layout: Broadcast
    search: SearchConfig

    @classmethod
    def build(
        cls, vectors: DataFrame, count: int, width: int, search: SearchConfig
    ) -> "_Index":
        sc = vectors.sparkSession.sparkContext
        sample = _sample_vectors(
            vectors, search.sample_size, count, search.seed
        ).toArrow()
        points = _to_matrix(sample["embedding"], width)
        tree = KMeansTree.fit(points, search.branching, search.leaf_size, search.seed)
        assigned_df = _assign_leaves(vectors, tree)
        if subtrees := _fit_subtrees(assigned_df, count, width, search):
            tree = tree.grafted(subtrees)
            assigned_df = _assign_leaves(vectors, tree)
        layout = sc.broadcast(_Layout.of(tree, assigned_df, search.shard_rows))
        hashed_df = assigned_df.withColumn("lot", xxhash64("vec_id"))
        sharded_df = tasks.map_batches(
            hashed_df,
            partial(_assign_shards, layout=layout),
            f"{_INDEXED_SCHEMA}, shard long",
        )
        return cls(sharded_df, layout, search)

    def answer(self, queries: DataFrame, visits: int | None, k: int) -> DataFrame:
        """Return each query's top ``k`` matches in ``visits`` leaves; ``None`` means brute force."""
        route = partial(_route_queries, layout=self.layout, visits=visits, k=k)
        schema = "vec_id long, embedding array<double>, shard long, leaves array<int>"
        requests = materialize(tasks.map_partitions(queries, route, schema))
        # Replicate hot shards once per tile of queries to limit skew.
        tile_counts = ceil(F.count("*") / self.search.tile_queries).alias("tiles")
        tile_counts = materialize(requests.groupBy("shard").agg(tile_counts))
        requests = requests.join(tile_counts, "shard").withColumn(
            "tile", pmod(xxhash64("vec_id"), "tiles")
        )
        replicas = rows.explode_range(
            self.vectors.join(tile_counts, "shard"), col("tiles"), "tile", False
        )
        group_keys = "shard", "tile"
        requests, replicas = (
            side.drop("tiles")
            .repartition(shuffle_partition_count(side.sparkSession), *group_keys)
            .groupBy(*group_keys)
            for side in (requests, replicas)
        )
        top_k = partial(
            _top_k_in_shard, width=self.layout.value.tree.centres.shape[1], k=k
        )

        def search_tile(tile: pa.Table, shard: pa.Table) -> pa.Table:
            offsets = range(0, max(1, tile.num_rows), _QUERIES_PER_STEP)
            return pa.concat_tables(
                top_k(tile.slice(offset, _QUERIES_PER_STEP), shard)
                for offset in offsets
            )

        schema = "query_id long, vec_id long, score double, leaf int"
        candidates_df = requests.cogroup(replicas).applyInArrow(search_tile, schema)
        return top_per_group(
            candidates_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )

    def calibrate(self, queries: DataFrame, k: int) -> tuple[int, float]:
        """Increase the probe count until the sample ``queries`` reach the target recall.

        Returns the probe count and the measured recall.
        """
        ground_truth = self.answer(queries, None, k).groupBy(
            col("query_id").alias("vec_id")
        )
        ground_truth = queries.join(
            ground_truth.agg(collect_list("leaf").alias("leaves")), "vec_id"
        )
        ground_truth = ground_truth.repartition(
            shuffle_partition_count(queries.sparkSession), "vec_id"
        )
        ranks_df = tasks.map_batches(
            ground_truth, partial(_probe_ranks, layout=self.layout), "turn long"
        )
        num_probes = 1
        required_probes = np.array(ranks_df.toArrow()["turn"].to_pylist() or [1])
        while (
            recall := float(np.mean(required_probes <= num_probes))
        ) < self.search.recall:
            num_probes = math.ceil(num_probes * _PROBE_GROWTH_FACTOR)
        return num_probes, recall


def nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find each query's top ``k`` vectors by inner product. Both inputs are ``vec_id, embedding``.

    Returns ``query_id, rank, vec_id, score`` and the measured ``calibrated_recall``. Scores are
    exact in double precision, and ties are broken by the smaller id. A query never matches its
    own id, and all candidates are returned if there are fewer than ``k``.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or has a null or
    non-finite component. Duplicate ids are deduplicated by keeping the lexicographically smallest
    vector. Shorter vectors are treated as zero-padded, and an unusually long vector does not
    increase the padding of the others. Other columns are ignored; an empty input returns no rows.
    """
    if k < 1 or not 0 < search.recall <= 1:
        raise ValueError("k must be positive, and the recall above 0 and at most 1")
    spark = vectors.sparkSession

    def materialize_with_stats(df: DataFrame) -> tuple[DataFrame, dict]:
        width_metrics = {
            "width": F.max(F.size("embedding")),
            "mean_width": avg(F.size("embedding")),
        }
        return materialize_measured(df, rows=F.count("*"), **width_metrics)

    def run_search() -> DataFrame:
        # Identical vectors tie, so only their k + 1 smallest ids can appear in any result.
        pruned_df = top_per_group(
            _clean_vectors(vectors), ["embedding"], ["vec_id"], k + 1, "copy"
        )
        (corpus_df, corpus_stats), (query_df, query_stats) = materialize_with_stats(
            pruned_df.drop("copy")
        ), materialize_with_stats(_clean_vectors(queries))
        if not corpus_stats["rows"] or not query_stats["rows"]:
            return spark.createDataFrame([], _RESULT_SCHEMA)
        index = _Index.build(
            corpus_df,
            corpus_stats["rows"],
            _choose_matrix_width(corpus_df, corpus_stats),
            search,
        )
        calibration_df = _sample_vectors(
            query_df, search.calibration_queries, query_stats["rows"], search.seed + 1
        )
        num_probes, recall = index.calibrate(materialize(calibration_df), k)
        neighbors_df = index.answer(
            query_df.repartition(shuffle_partition_count(spark), "vec_id"),
            num_probes,
            k,
        )
        return neighbors_df.select(
            "query_id",
            "rank",
            "vec_id",
            "score",
            lit(recall).alias("calibrated_recall"),
        )

    return tasks.run_job(spark, run_search)
