"""Substring deduplication at the word level, using prefix-partitioned suffix trees.

1. Split candidate duplicate text (see ``anchors``) into passages and deduplicate the passages.
2. Extend prefixes one word at a time until each matches few enough suffixes. Hash-partition the
   prefixes into groups, and build each group's subtree in one task.
3. Find repeats as nodes of depth at least ``min_words``. A maximal repeat starts where the words
   preceding a node's leaves differ, and ends where the node branches. Every suffix is a leaf, so
   both boundaries of any repeat are visible at that depth and trees are truncated one word deeper.
4. Pair up the repeat boundaries within each document.

Leaves store the actual words, so word hash collisions cannot produce false positives.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from hashlib import sha256
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lead,
    lit,
    monotonically_increasing_id,
    nullif,
    struct,
)

from genestrata.llm import anchors, rows, tasks
from genestrata.llm.suffix_tree import PrefixPlan, Subtree, extend_prefix_hashes
from genestrata.operators.joins import join_lookup
from genestrata.operators.scratch import materialize, materialize_measured

GROUP_SUFFIXES = 2**17

# Maximum skewed prefixes collected per pass. Above this, every counted prefix is extended.
_MAX_LISTED_PREFIXES = 2**19
_MAX_PASSAGE_WINDOWS = 1024
_ANCHORS_PER_PASSAGE = 8
_MIN_WAVE_BYTES = 2**28
_LAST_ID = 2**63 - 1
# Sentinel for the start and end of a text. Real words are never empty, so it cannot collide.
_EDGE = b""
_TO_SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
# A suffix at ``offset`` in a passage that occurs ``copies`` times, first in ``first_doc``.
_LEAF = np.dtype(
    [
        ("passage", "<i8"),
        ("first_doc", "<i8"),
        ("copies", "<i8"),
        ("offset", "<i4"),
        ("scattered", "<i4"),
    ]
)


def _hash_words(bodies: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    text = b" ".join([b"", *bodies, b""]).translate(_TO_SPACES)
    is_space = np.frombuffer(text, np.uint8) == ord(" ")
    starts, stops = (
        (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    cum_words = starts.searchsorted(np.cumsum([len(body) + 1 for body in bodies]))
    return anchors.WordSpans(text, starts, stops).hashes(slice(None)), np.diff(
        cum_words, prepend=0
    )


def _passage_bounds(found: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Yield candidate window ranges, using content-defined chunking so duplicates split alike."""
    owner, start = found["owner"], found["start"]
    stop = start + found["count"] * (found["stop"] - start)
    is_run_start = (found["fingerprint"] >> 40) % _ANCHORS_PER_PASSAGE == 0
    is_run_start[1:] |= (start[1:] != stop[:-1]) | (owner[1:] != owner[:-1])
    is_run_start[0] = True
    runs = owner[is_run_start], start[is_run_start], stop[np.roll(is_run_start, -1)]
    for row, run_start, run_stop in zip(*(column.tolist() for column in runs)):
        for chunk_start in range(run_start, run_stop, _MAX_PASSAGE_WINDOWS):
            yield row, chunk_start, min(run_stop, chunk_start + _MAX_PASSAGE_WINDOWS)


def _extract_passages(batch: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Return each passage's words, with one word of context on either side, and their digest."""
    bodies = batch["body"].to_pylist()
    row_indices = []
    starts = []
    passages = []
    for row, bounds in groupby(
        _passage_bounds(anchors.unpack_duplicate_anchors(batch)), itemgetter(0)
    ):
        words = [_EDGE, *bodies[row].split(), _EDGE]
        for _, start, stop in bounds:
            if start + min_words + 1 < len(words):
                row_indices.append(row)
                starts.append(start)
                passages.append(b" ".join(words[start : stop + min_words + 1]))
    return pa.record_batch(
        {
            "key": batch["key"].take(pa.array(row_indices, pa.int32())),
            "start": pa.array(starts, pa.int64()),
            "words": pa.array(passages, pa.binary()),
            "suffixes": pa.array(
                [text.count(b" ") - min_words for text in passages], pa.int32()
            ),
            "digest": pa.array(
                [sha256(text).digest()[:16] for text in passages], pa.binary()
            ),
        }
    )


class _Suffixes(NamedTuple):
    """The suffixes of a batch of passages, each identified by passage index and word offset."""

    words: anchors.WordSpans
    passage: np.ndarray
    offset: np.ndarray
    first_word: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, min_words: int) -> "_Suffixes":
        text = b" ".join([*batch["words"].to_pylist(), b""])
        stops = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" "))
        cum_bytes = np.cumsum(pc.binary_length(batch["words"]).to_numpy() + 1)
        cum_words = stops.searchsorted(cum_bytes)
        lengths = np.diff(cum_words, prepend=0)
        counts = lengths - min_words - 1
        passage = np.repeat(np.arange(len(counts)), counts)
        offset = tasks.concat_ranges(np.zeros_like(counts), counts)
        words = anchors.WordSpans(text, np.append(0, stops[:-1] + 1), stops)
        return cls(words, passage, offset, (cum_words - lengths)[passage] + offset + 1)

    def spelled(
        self, indices: np.ndarray, min_words: int, run_starts: np.ndarray
    ) -> pa.Array:
        """Concatenate each suffix's preceding word and first ``min_words + 1`` words, per run."""
        starts = self.words.starts[self.first_word[indices] - 1]
        stops = self.words.stops[self.first_word[indices] + min_words] + 1
        chunks = map(
            self.words.text.__getitem__, map(slice, starts.tolist(), stops.tolist())
        )
        bounds = np.append(0, np.cumsum(stops - starts))
        return tasks.split_bytes(
            b"".join(chunks), bounds[np.append(run_starts, len(indices))]
        )


def _count_prefixes(
    batches: tasks.Batches, plan: Broadcast, min_words: int, lengths: range
) -> tasks.Batches:
    """Count prefixes of the next ``lengths`` among suffixes whose prefix is still skewed."""
    for batch in tasks.slice_batches(batches, "words", 2**23):
        suffixes = _Suffixes.of(batch, min_words)
        hashes, skewed = plan.value.prefixes(suffixes.words.hashes, suffixes.first_word)
        hashes = hashes[skewed]
        first_word = suffixes.first_word[skewed]
        for length in lengths:
            hashes = extend_prefix_hashes(
                hashes, suffixes.words.hashes(first_word + length)
            )
            prefix, count = np.unique(hashes.view(np.int64), return_counts=True)
            columns = [np.full(len(count), length), prefix, count]
            yield pa.record_batch(columns, ["length", "prefix", "suffixes"])


def _plan_prefixes(
    passages: DataFrame, min_words: int, total: int, limit: int
) -> PrefixPlan:
    """Extend prefixes that match more than ``limit`` of the ``total`` suffixes, by exact count.

    As fewer suffixes remain under skewed prefixes, each pass counts more prefix lengths at once.
    """
    sc = passages.sparkSession.sparkContext
    plan = PrefixPlan()
    skewed_count = total
    while skewed_count and (depth := len(plan.crowded)) < min_words:
        lengths = range(
            depth, min(min_words, depth + max(1, total // (4 * skewed_count)))
        )
        count_fn = partial(
            _count_prefixes,
            plan=sc.broadcast(plan),
            min_words=min_words,
            lengths=lengths,
        )
        skewed_prefixes = (
            tasks.map_partitions(
                passages, count_fn, "length long, prefix long, suffixes long"
            )
            .groupBy("length", "prefix")
            .agg(F.sum("suffixes").alias("suffixes"))
            .filter(col("suffixes") > limit)
            .limit(_MAX_LISTED_PREFIXES + 1)
            .toArrow()
        )
        for length in lengths:
            if skewed_prefixes.num_rows > _MAX_LISTED_PREFIXES:
                plan = plan.extended(None)
            else:
                level_prefixes = skewed_prefixes.filter(pc.field("length") == length)
                plan = plan.extended(
                    level_prefixes["prefix"].to_numpy().view(np.uint64)
                )
                skewed_count = int(level_prefixes["suffixes"].to_numpy().sum())
    return plan


def _partition_suffixes(
    batches: tasks.Batches,
    plan: Broadcast,
    min_words: int,
    group_count: int,
    wave: range,
) -> tasks.Batches:
    """Hash-partition suffixes by prefix, emitting only the groups in this ``wave``.

    A prefix that is still skewed at ``min_words`` is itself a node of that depth. Its leaves are
    salted across all groups, flagged as ``scattered``, and aggregated afterwards.
    """
    for batch in tasks.slice_batches(batches, "words", 2**22):
        suffixes = _Suffixes.of(batch, min_words)
        hashes, skewed = plan.value.prefixes(suffixes.words.hashes, suffixes.first_word)
        passage_ids = batch["passage"].to_numpy().astype(np.uint64)
        hashes[skewed] += anchors.mix_hashes(passage_ids)[suffixes.passage[skewed]]
        groups = (hashes % np.uint64(group_count)).astype(np.int64)
        indices = np.flatnonzero((groups >= wave.start) & (groups < wave.stop))
        indices = indices[np.argsort(groups[indices], kind="stable")]
        leaves = np.empty(len(indices), _LEAF)
        leaves["offset"], leaves["scattered"] = suffixes.offset[indices], np.isin(
            indices, skewed
        )
        for name in ("passage", "first_doc", "copies"):
            leaves[name] = batch[name].to_numpy()[suffixes.passage[indices]]
        words = suffixes.spelled(indices, min_words, tasks.run_starts(groups[indices]))
        yield tasks.pack_records_by_group(groups[indices], leaves).append_column(
            "words", words
        )


def _find_repeat_boundaries(group: pa.Table, min_words: int) -> pa.Table:
    """Build a group's subtree and return the windows where maximal repeats start and end.

    Each row means that windows from ``offset`` in ``passage`` onward occur ``copies`` times, first
    in ``first_doc``. Rows for salted leaves hold partial counts for one leaf of ``node``.
    """
    leaf_text = pc.binary_slice(group["words"].combine_chunks(), 0, -1)
    encoded = pc.split_pattern(leaf_text, b" ").flatten().dictionary_encode()
    symbols = encoded.indices.to_numpy().reshape(-1, min_words + 2)
    sentinel = pc.index(encoded.dictionary, _EDGE).as_py()

    tree = Subtree.grow(symbols[:, 1:])
    prev_word = symbols[tree.leaves, 0]
    next_word = symbols[tree.leaves, -1]
    leaves = tasks.records(group["records"], _LEAF).take(tree.leaves)
    passage, first_doc, copies, offset = (
        leaves[name].copy() for name in _LEAF.names[:4]
    )
    is_salted = leaves["scattered"] > 0
    window_nodes = tree.nodes_from(min_words)
    child_nodes = tree.nodes_from(min_words + 1)
    is_repeat = (window_nodes.fold(np.add, copies) > 1) & ~is_salted
    is_start = is_repeat & (window_nodes.disagree(prev_word) | (prev_word == sentinel))
    is_branching = is_repeat & window_nodes.disagree(next_word)
    has_next = next_word != sentinel

    def build_rows(
        mask, shift: int, first_docs, counts, with_node: bool = False
    ) -> pa.Table:
        node = pa.nulls(int(mask.sum()), pa.binary())
        if with_node:
            path = symbols[tree.leaves[mask], 1 : 1 + min_words + shift]
            node = pc.binary_join_element_wise(
                *map(encoded.dictionary.take, path.T.copy()), b" "
            )
        columns = [
            passage[mask],
            offset[mask] + shift,
            first_docs[mask],
            counts[mask],
            node,
        ]
        return pa.table(columns, ["passage", "offset", "first_doc", "copies", "node"])

    def aggregate_by_node(mask, shift: int, nodes) -> pa.Table:
        return build_rows(
            mask, shift, nodes.fold(np.minimum, first_doc), nodes.fold(np.add, copies)
        )

    return pa.concat_tables(
        [
            aggregate_by_node(is_start, 0, window_nodes),
            aggregate_by_node(is_branching & has_next, 1, child_nodes),
            build_rows(
                (is_repeat | is_salted) & ~has_next, 1, first_doc, np.zeros_like(copies)
            ),
            build_rows(is_salted, 0, first_doc, copies, with_node=True),
            build_rows(is_salted & has_next, 1, first_doc, copies, with_node=True),
        ]
    )


def _merge_partial_counts(ends: DataFrame) -> DataFrame:
    salted_leaves = ends.filter(col("node").isNotNull())
    node_totals = salted_leaves.groupBy("node").agg(
        F.min("first_doc").alias("first_doc"), F.sum("copies").alias("copies")
    )
    merged = join_lookup(salted_leaves.drop("first_doc", "copies"), node_totals, "node")
    return ends.filter(col("node").isNull()).unionByName(merged).drop("node")


def _deduplicate_passages(
    occurrences: DataFrame, min_words: int
) -> tuple[DataFrame, dict]:
    passages = occurrences.groupBy("digest", "words").agg(
        coalesce(F.min("key.doc_id"), lit(_LAST_ID)).alias("first_doc"),
        F.count("*").alias("copies"),
        F.max("suffixes").alias("suffixes"),
    )
    suffixes = col("suffixes")
    leaf_bytes = F.length("words") / (suffixes + min_words + 1) * (min_words + 2)
    return materialize_measured(
        passages.withColumn("passage", monotonically_increasing_id()),
        suffixes=F.sum(suffixes),
        bytes=F.sum(suffixes * leaf_bytes),
    )


def _pair_repeat_boundaries(ends: DataFrame, min_words: int) -> DataFrame:
    """Extend each repeat to the next boundary in its document. On ties, a parent node wins."""
    boundaries = ends.withColumn("start", col("start") + col("offset"))
    doc_window = Window.partitionBy("text_hash", "doc_id").orderBy("start", "copies")
    return (
        boundaries.withColumn("next", lead("start").over(doc_window))
        .filter("next > start AND copies > 1")
        .withColumn("key", struct("doc_id", "text_hash"))
        .withColumn("stop", col("next") + min_words - 1)
        .select("key", "start", "stop", "copies", "first_doc")
    )


def _find_repeats(docs: DataFrame, min_words: int, group_suffixes: int) -> DataFrame:
    """Return ``key, start, stop, copies, first_doc`` for maximal repeats in ``rows.documents``."""
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    rule = anchors.AnchorRule(
        _hash_words, min_words, max(1, min_words // 2), folds_periods=True
    )
    corpus_bytes = anchors.total_text_bytes(docs)
    occurrences = tasks.map_batches(
        anchors.with_duplicate_anchors(docs, rule, corpus_bytes),
        partial(_extract_passages, min_words=min_words),
        f"key {rows.KEY_TYPE}, start long, words binary, suffixes int, digest binary",
    )
    occurrences = materialize(occurrences)
    passages, metrics = _deduplicate_passages(occurrences, min_words)

    total = metrics["suffixes"] or 0
    plan = _plan_prefixes(
        passages.select("words"), min_words, total, max(1, group_suffixes // 2)
    )
    group_count = max(1, math.ceil(total / group_suffixes))
    partition_fn = partial(
        _partition_suffixes,
        plan=docs.sparkSession.sparkContext.broadcast(plan),
        min_words=min_words,
        group_count=group_count,
    )

    def build_subtrees(wave: range) -> DataFrame:
        leaf_schema = f"{tasks.RECORD_BUNDLES}, words binary"
        leaves = tasks.map_partitions(
            passages.drop("digest"), partial(partition_fn, wave=wave), leaf_schema
        )
        schema = "passage long, offset int, first_doc long, copies long, node binary"
        find_boundaries = partial(_find_repeat_boundaries, min_words=min_words)
        return materialize(tasks.map_groups(leaves, len(wave), find_boundaries, schema))

    # Overlapping leaves can exceed the corpus size. Run in waves to keep disk usage near that size.
    wave_count = max(
        1, round((metrics["bytes"] or 0) / max(corpus_bytes, _MIN_WAVE_BYTES))
    )
    bounds = [*range(0, group_count, math.ceil(group_count / wave_count)), group_count]
    boundaries = reduce(
        DataFrame.union, (build_subtrees(range(*wave)) for wave in pairwise(bounds))
    )

    positions = occurrences.select("key.*", "start", "digest").distinct()
    positions = join_lookup(positions, passages.select("digest", "passage"), "digest")
    return _pair_repeat_boundaries(
        positions.join(_merge_partial_counts(boundaries), "passage"), min_words
    )


def maximal_repeats(
    docs: DataFrame, min_words: int = 13, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """Find sequences of at least ``min_words`` words that occur more than once in the corpus.

    Returns ``doc_id, start, stop, copies, first_doc_id``. Each row is a maximal span of words
    (zero-based, ``stop`` exclusive) whose windows all occur at the same ``copies`` locations.
    A repeat that contains a more frequent one is therefore returned as overlapping rows, as is
    one with more distinct contexts than half of ``group_suffixes``, the number of leaves per task.
    """
    job = partial(_find_repeats, rows.documents(docs), min_words, group_suffixes)
    first_doc_id = nullif(col("first_doc"), lit(_LAST_ID)).alias("first_doc_id")
    repeats = tasks.run_job(docs.sparkSession, job)
    return repeats.select("key.doc_id", "start", "stop", "copies", first_doc_id)


def _remove_word_spans(body: bytes, spans: list[list[int]]) -> tuple[int, int, bytes]:
    """Remove ``spans`` and return the original word count, removed count and remaining text."""
    text = body.translate(_TO_SPACES).strip()
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    if not spans:
        return text.count(b" ") + bool(text), 0, text
    words, remaining, cursor = text.split(), [], 0
    for start, stop in sorted(spans):
        remaining += words[cursor:start]
        cursor = max(cursor, stop)
    remaining += words[cursor:]
    return len(words), len(words) - len(remaining), b" ".join(remaining)


def _remove_words_in_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    results = map(
        _remove_word_spans, batch["body"].to_pylist(), batch["spans"].to_pylist()
    )
    word_counts, removed_counts, texts = zip(*results)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": pa.array(word_counts, pa.int64()),
            "n_removed": pa.array(removed_counts, pa.int64()),
            "text": pa.array(texts, pa.binary()),
        }
    )


def remove_repeated_words(
    docs: DataFrame, min_words: int = 13, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a lower id.

    Words are split on ASCII whitespace and compared exactly. Returns one row per input row:
    ``doc_id, n_words, n_removed`` and the remaining ``text``, joined with single spaces.

    Null text is treated as empty, and long text is never truncated. Repeats within a document or
    between rows with the same ``doc_id`` are not removed. Rows with a null ``doc_id`` keep all their
    words and cause no removals. Other columns are ignored, and empty input gives empty output.
    """
    corpus = rows.documents(docs)

    def find_duplicate_spans() -> DataFrame:
        repeats = _find_repeats(corpus, min_words, group_suffixes)
        duplicates = repeats.filter(col("first_doc") < col("key.doc_id"))
        return duplicates.groupBy("key").agg(
            collect_list(array("start", "stop")).alias("spans")
        )

    docs_with_spans = corpus.join(
        tasks.run_job(docs.sparkSession, find_duplicate_spans), "key", "left"
    )
    deduplicated = tasks.map_batches(
        docs_with_spans.select(
            "doc_id", "body", rows.coalesce_to_empty_array("spans").alias("spans")
        ),
        _remove_words_in_batch,
        "doc_id long, n_words long, n_removed long, text binary",
    )
    return deduplicated.withColumn("text", col("text").cast("string"))
