"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints.

Fingerprints that differ in at most ``radius`` bits must agree on one of any ``radius + 1`` disjoint
bands of bits, so only those that share a band value (a *bucket*) are compared. Oversized buckets
are split recursively on their remaining bits, without losing any matching pair. Comparisons within
a bucket are bit-sliced (see ``bit_slices``), and each task emits a spanning forest of its matches
instead of all pairs.
"""

import math
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from genestrata.graph.components import label_connected_components
from genestrata.graph.model import Graph
from genestrata.llm import rows, tasks
from genestrata.llm.bit_slices import BITS, unpack_bits, find_pairs_within_radius
from genestrata.operators.joins import join_lookup, lookup_skewed
from genestrata.operators.scratch import materialize, materialize_measured

HASH_SEED = 42
BUCKET_SIZE = 4096

_SHINGLES_PER_STEP = 2**15
_FINGERPRINTS_PER_GROUP = 2**16


def fingerprint(body: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes."""
    words = body.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), np.uint64)):
        bit_counts += unpack_bits(chunk).sum(axis=0, dtype=np.uint16)
        num_shingles += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little"),
        "little",
        signed=True,
    )


def _compute_fingerprints(batch: pa.RecordBatch, shingle_words: int) -> pa.RecordBatch:
    fingerprints = [
        fingerprint(body, shingle_words) for body in batch["body"].to_pylist()
    ]
    return pa.record_batch(
        {"key": batch["key"], "fingerprint": pa.array(fingerprints, pa.int64())}
    )


def _low_bits(value: Column, num_bits: int) -> Column:
    return (
        value
        if num_bits >= BITS
        else value.bitwiseAND(lit(2**num_bits - 1).cast("long"))
    )


def _split_buckets(
    members: DataFrame, remaining_bits: int, radius: int, bucket_size: int
) -> DataFrame:
    """Split each ``bucket`` on the ``remaining_bits`` in ``rest``, where its members may differ."""
    band_width = remaining_bits // (radius + 1)
    rest = col("rest")
    if band_width == 0:
        return members

    def bucket_by_band(band: int) -> Column:
        shifted = shiftrightunsigned(rest, band * band_width)
        high_bits = shiftleft(
            shiftrightunsigned(shifted, band_width), band * band_width
        )
        return struct(
            xxhash64("bucket", lit(band), _low_bits(shifted, band_width)).alias(
                "bucket"
            ),
            high_bits.bitwiseOR(_low_bits(rest, band * band_width)).alias("rest"),
        )

    bucketed = members.select(
        "id", "fingerprint", inline(array(*map(bucket_by_band, range(radius + 1))))
    )
    oversized_buckets, metrics = materialize_measured(
        bucketed.groupBy("bucket").count().filter(col("count") > bucket_size),
        buckets=count("*"),
    )
    if not metrics["buckets"]:
        return bucketed
    oversized_members = materialize(
        bucketed.join(oversized_buckets, "bucket", "left_semi")
    )
    rebucketed = _split_buckets(
        oversized_members, remaining_bits - band_width, radius, bucket_size
    )
    return bucketed.join(oversized_buckets, "bucket", "left_anti").unionByName(
        rebucketed
    )


def _union_pairs(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so every node points to its root."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _spanning_forest_edges(group: pa.Table, radius: int) -> pa.Table:
    group = group.sort_by("bucket")
    ids, nodes = np.unique(group["id"].to_numpy(), return_inverse=True)
    fingerprints = group["fingerprint"].to_numpy().view(np.uint64)
    roots = np.arange(len(ids))
    for a, b in find_pairs_within_radius(
        fingerprints, group["bucket"].to_numpy(), radius
    ):
        _union_pairs(roots, nodes[a], nodes[b])
    has_parent = ids[roots] != ids
    return pa.table({"a": ids[roots[has_parent]], "b": ids[has_parent]})


def _find_representatives(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Assign each distinct ``fingerprint`` the minimum ``leader`` in its connected component."""
    initial_bucket = fingerprints.select("id", "fingerprint").withColumns(
        {"bucket": lit(0).cast("long"), "rest": col("fingerprint")}
    )
    members = _split_buckets(initial_bucket, BITS, radius, bucket_size).drop("rest")
    group_count = max(1, math.ceil(members.count() / _FINGERPRINTS_PER_GROUP))
    edges = tasks.map_groups(
        members.withColumn("group", pmod("bucket", lit(group_count))),
        group_count,
        partial(_spanning_forest_edges, radius=radius),
        "a long, b long",
    )
    edges = materialize(edges.distinct().withColumn("weight", lit(1.0)))
    nodes = materialize(edges.select(explode(array("a", "b")).alias("id")).distinct())
    labels = label_connected_components(Graph.from_ids(nodes, edges))
    connected = fingerprints.join(labels, "id")
    representatives = connected.groupBy("label").agg(F.min("leader").alias("leader"))
    assigned = join_lookup(connected.drop("leader"), representatives, "label").drop(
        "label"
    )
    return assigned.unionByName(fingerprints.join(labels, "id", "left_anti")).drop("id")


def _fingerprint_components(
    docs: DataFrame, shingle_words: int, radius: int, bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Fingerprint the output of ``rows.documents`` and find its near-duplicate components.

    Returns ``key, fingerprint`` per document, and ``count, leader`` per distinct fingerprint,
    where ``leader`` is the key of the component's representative document.
    """
    if shingle_words < 1 or not 0 <= radius < BITS // 4:
        raise ValueError(
            f"shingles need a word, and the radius must be below {BITS // 4}"
        )
    doc_fingerprints = materialize(
        tasks.map_batches(
            docs.select("key", "body"),
            partial(_compute_fingerprints, shingle_words=shingle_words),
            f"key {rows.KEY_TYPE}, fingerprint long",
        )
    )
    min_key = F.min(struct(isnull("key.doc_id").alias("unnamed"), "key")).alias(
        "leader"
    )
    fingerprints = doc_fingerprints.groupBy("fingerprint").agg(
        min_key, count("*").alias("count")
    )
    fingerprints = materialize(
        fingerprints.withColumn("id", monotonically_increasing_id() + 1)
    )
    return doc_fingerprints, _find_representatives(
        fingerprints, radius, bucket_size
    ).withColumn("leader", col("leader.key"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``radius`` bits.

    ASCII letters are lowercased and words are split on ASCII whitespace. Returns one row per input
    row: ``doc_id``, the ``fingerprint`` as a signed long, and the smallest id in its group as
    ``component_id``.

    A text shorter than a shingle counts as one shingle, and long texts are never truncated. Null
    and blank texts have fingerprint zero and are matched like any other. Rows with a null or
    duplicate ``doc_id`` are matched on text alone; a group with only null ids has a null
    ``component_id``. Extra columns are ignored, and empty input produces empty output.
    """

    def assign_components() -> DataFrame:
        doc_fingerprints, components = _fingerprint_components(
            rows.documents(docs), shingle_words, radius, bucket_size
        )
        return lookup_skewed(
            doc_fingerprints,
            materialize(components),
            ["fingerprint"],
            "leader",
            salt=["key"],
        )

    return tasks.run_job(docs.sparkSession, assign_components).select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by text hash.
    """
    corpus = rows.documents(docs)

    def find_representative_keys() -> DataFrame:
        _, components = _fingerprint_components(
            corpus, shingle_words, radius, BUCKET_SIZE
        )
        return components.select(col("leader").alias("key")).distinct()

    representative_keys = tasks.run_job(docs.sparkSession, find_representative_keys)
    unique_docs = rows.deduplicate_by_key(corpus.select("key", "row"), "key")
    return rows.restore_columns(
        unique_docs.join(representative_keys, "key", "left_semi"), docs
    )
