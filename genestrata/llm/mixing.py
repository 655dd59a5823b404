"""Mix sources to target weights, interleaved so that any contiguous range preserves the weights.

The mix is a sequence of equal-sized *slots*. A golden-ratio low-discrepancy sequence assigns each
slot a point, and the cumulative targets map that point to a source. Each source's documents are
reshuffled every epoch, concatenated and split into blocks. A source with n slots fills them with
its first n blocks, matched by rank in a shuffled order. Unassigned blocks are dropped.

Only document sizes are shuffled, never the texts. No step requires a whole source, or the list of
sources, to fit in a single task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from genestrata.llm import rows, tasks
from genestrata.operators import ordered
from genestrata.operators.scratch import materialize, materialize_measured

# Java regular expressions treat only ASCII whitespace as whitespace by default.
WORD_PATTERN = r"\S+"

_STRIDE_REACH = 100
_SLOTS_PER_CELL = 256
_DOCUMENTS_PER_SPAN = 2048


@dataclass(frozen=True)
class MixConfig:
    """Settings for the size and ordering of the mix.

    Attributes:
        share: The size of the mix, as a multiple of the total corpus size.
        max_epochs: The maximum number of times a document may be sampled.
        block_words: Words per block. Only the final block of a source's last epoch is shorter.
        min_slots: The block size is reduced for small corpora to reach this many slots, because
            a source's allocation can be off by a few slots regardless of the total slot count.
        seed: The seed for all random ordering. The same rows and seed always give the same mix.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    min_slots: int = 2**17
    seed: int = 0


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning weights round-robin in code point order, nulls last."""
    sources_df = (
        rows.project_with_row(docs, source="string").select("source").distinct()
    )
    numbered_df = ordered.with_global_row_number(
        sources_df, [asc_nulls_last("source")], "place"
    )
    weight = get(
        lit(list(weight_cycle)), ((col("place") - 1) % len(weight_cycle)).cast("int")
    )
    return numbered_df.select("source", weight.alias("weight"))


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``member, origin, size``, where ``member`` is unique even for exact duplicate rows."""
    size = regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("size")
    counts_df = (
        rows.documents(docs, source="string").groupBy("key", "source", size).count()
    )
    numbered_df = rows.explode_range(counts_df, col("count"), "twin")
    return numbered_df.select(
        struct("key", "source", "twin").alias("member"), _source_join_key(), "size"
    )


def _allocate_targets(
    sources_df: DataFrame, total: float, max_epochs: int
) -> DataFrame:
    """Allocate ``total`` by weight, redistributing any excess over a source's ``max_epochs`` cap."""
    weight = col("weight")
    capacity = col("source_size") * max_epochs
    words_per_weight, previous_capped_count = 0.0, -1
    while True:
        is_capped = capacity < weight * words_per_weight
        capped_count, capped_words, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count <= previous_capped_count or not uncapped_weight:
            return sources_df.withColumn(
                "target", least(capacity.cast("double"), weight * words_per_weight)
            )
        words_per_weight = (total - (capped_words or 0)) / uncapped_weight
        previous_capped_count = capped_count


def _aggregate_source_sizes(doc_sizes_df: DataFrame) -> DataFrame:
    by_source = doc_sizes_df.groupBy("origin")
    return by_source.agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )


def _compute_targets(
    doc_sizes_df: DataFrame, weights: DataFrame, mix: MixConfig
) -> DataFrame:
    weight = col("weight")
    valid_weight = when((weight > 0) & (weight < math.inf), weight)
    weights_df = rows.project_with_row(weights, source="string", weight="double")
    sources_df, metrics = materialize_measured(
        _aggregate_source_sizes(doc_sizes_df)
        .join(
            weights_df.groupBy(_source_join_key()).agg(
                F.sum(valid_weight).alias("weight")
            ),
            "origin",
            "left",
        )
        .fillna(0.0, ["weight"]),
        size=F.sum("source_size"),
    )
    return _allocate_targets(
        sources_df, (metrics["size"] or 0) * mix.share, mix.max_epochs
    )


def _assign_point_ranges(
    sources_df: DataFrame, points: Column
) -> tuple[DataFrame, int]:
    """Assign the sorted sources consecutive ranges of length ``points``, and return the total too."""
    sources_df = sources_df.withColumn("points", points)
    sorted_df = ordered.assign_spans_by_sorting(sources_df, [], ["origin"])
    ranges_df = ordered.with_running_sums(
        sorted_df, [], ordered.PLACE, ["points"]
    ).select(
        *sources_df.columns,
        col(ordered.PLACE).alias("source_no"),
        (col("points_so_far") - col("points")).alias("first_point"),
    )
    sources_df, metrics = materialize_measured(ranges_df, points=F.sum("points"))
    return sources_df, metrics["points"] or 0


def _discrepancy_bound(stride: int, point_count: int) -> int:
    """Sum the continued fraction terms of ``stride / point_count`` to bound its discrepancy."""
    return stride and point_count // stride + _discrepancy_bound(
        point_count % stride, stride
    )


def golden_stride(point_count: int) -> int:
    """Return the coprime stride near ``point_count / phi`` with the lowest discrepancy bound.

    ``phi`` is the golden ratio. A stride coprime to ``point_count`` visits every point.
    """
    ideal_stride = round(point_count * (math.sqrt(5) - 1) / 2)
    candidates = range(
        max(1, ideal_stride - _STRIDE_REACH), ideal_stride + _STRIDE_REACH + 1
    )
    coprime_strides = (
        stride for stride in candidates if math.gcd(stride, point_count) == 1
    )
    return min(
        coprime_strides, key=partial(_discrepancy_bound, point_count=point_count)
    )


def _build_slot_schedule(
    sources_df: DataFrame, point_count: int, slot_count: int, mix: MixConfig
) -> DataFrame:
    """Assign each slot a source and one of its blocks, returning ``slot, source_no, block``."""
    point_sql = f"CAST(CAST(id AS DECIMAL(19)) * {golden_stride(point_count)} % {point_count} AS LONG)"
    slots_df = sources_df.sparkSession.range(slot_count).selectExpr(
        "id AS slot", f"{point_sql} AS point"
    )

    def to_bin(point_expr: str) -> Column:
        return expr(
            f"({point_expr}) DIV {_SLOTS_PER_CELL * point_count // max(slot_count, 1) + 1}"
        )

    ranges_df = sources_df.select(
        "source_no", "first_point", "points", "source_size"
    ).filter("points > 0")
    bins_df = rows.explode_range(
        ranges_df,
        to_bin("first_point + points - 1") - to_bin("first_point") + 1,
        "step",
    )
    slot_sources_df = materialize(
        slots_df.withColumn("cell", to_bin("point"))
        .join(bins_df.withColumn("cell", to_bin("first_point") + col("step")), "cell")
        .filter("point >= first_point AND point < first_point + points")
        .select("slot", "source_no", "source_size")
    )
    rank_within_source = partial(
        ordered.with_place_in_group, keys=["source_no"], name="rank"
    )
    ranked_df = materialize(rank_within_source(slot_sources_df, order=["slot"]))
    blocks_df = ranked_df.selectExpr(
        "source_no",
        "rank - 1 AS block",
        f"(rank - 1) * {mix.block_words} DIV source_size AS epoch",
    )
    shuffled_df = rank_within_source(
        blocks_df, order=["epoch", xxhash64(lit(mix.seed), "block"), "block"]
    )
    return ranked_df.join(shuffled_df, ["source_no", "rank"]).select(
        "slot", "source_no", "block"
    )


def _blocks(
    doc_sizes_df: DataFrame, sources_df: DataFrame, mix: MixConfig
) -> DataFrame:
    """Pack documents into each source's first ``blocks``, one row per document, epoch and block."""
    size, words = col("size"), col("words")
    word_budget = least(
        col("blocks") * mix.block_words, col("source_size") * mix.max_epochs
    )
    budgets_df = materialize(sources_df.withColumn("words", word_budget))
    epochs = sequence(lit(0), expr("(words - 1) DIV source_size").cast("int"))
    spans_per_epoch = ceil(col("documents") / _DOCUMENTS_PER_SPAN)
    sort_hash = xxhash64(lit(mix.seed), "epoch", "member")
    shuffled_df = (
        doc_sizes_df.filter(size > 0)
        .join(budgets_df, "origin")
        .withColumn("epoch", explode(epochs))
        .withColumn(
            ordered.SPAN,
            col("epoch") * spans_per_epoch + pmod(sort_hash, spans_per_epoch),
        )
        .withColumn("lot", struct(sort_hash, "member"))
        .select("source_no", "words", "epoch", "size", ordered.SPAN, "lot")
    )
    offsets_df = (
        ordered.with_running_sums(
            materialize(shuffled_df), ["source_no"], "lot", ["size"]
        )
        .withColumns(
            {"begin": col("size_so_far") - size, "end": least("size_so_far", words)}
        )
        .filter("begin < end")
    )
    block_ids = expr(
        f"sequence(begin DIV {mix.block_words}, (end - 1) DIV {mix.block_words})"
    )
    begin = greatest("begin", col("block") * mix.block_words)
    end = least("end", (col("block") + 1) * mix.block_words)
    return offsets_df.withColumn("block", explode(block_ids)).select(
        "source_no",
        "block",
        (begin % mix.block_words).alias("offset"),
        "lot.member",
        "epoch",
        (begin - col("begin")).alias("first_word"),
        (end - begin).alias("words"),
    )


def _assign_parts_to_slots(
    doc_sizes_df: DataFrame,
    sources_df: DataFrame,
    schedule_df: DataFrame,
    mix: MixConfig,
) -> DataFrame:
    schedule_df = materialize(schedule_df)
    block_counts_df = schedule_df.groupBy("source_no").agg(count("*").alias("blocks"))
    blocks_df = _blocks(
        doc_sizes_df, sources_df.join(block_counts_df, "source_no"), mix
    )
    return blocks_df.join(schedule_df, ["source_no", "block"])


def _fit_block_size(mix: MixConfig, words: int) -> MixConfig:
    return replace(
        mix, block_words=max(1, min(mix.block_words, words // mix.min_slots))
    )


def _plan_mix(
    docs: DataFrame, weights: DataFrame, mix: MixConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the document parts by slot, and all documents with their source's size and target."""
    doc_sizes_df = materialize(_compute_document_sizes(docs))
    targets_df = _compute_targets(doc_sizes_df, weights, mix)
    sources_df, total_words = _assign_point_ranges(
        targets_df, F.round("target").cast("long")
    )
    mix = _fit_block_size(mix, total_words)
    schedule_df = _build_slot_schedule(
        sources_df, total_words, -(-total_words // mix.block_words), mix
    )
    parts_df = _assign_parts_to_slots(doc_sizes_df, sources_df, schedule_df, mix)
    return parts_df, doc_sizes_df.join(
        sources_df.select("origin", "source_size", "target"), "origin"
    )


def build_mix_schedule(
    docs: DataFrame, weights: DataFrame, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Return the training schedule: ``slot, offset, source, doc_id, epoch, first_word, words``.

    Each row places ``words`` words of a document, starting at ``first_word``, at ``offset`` in
    the block for ``slot``. All indices are zero-based. See ``mix_sources`` for the arguments.
    """
    parts_df = tasks.run_job(
        docs.sparkSession, lambda: _plan_mix(docs, weights, mix)[0]
    )
    return parts_df.select(
        "slot",
        "offset",
        "member.source",
        "member.key.doc_id",
        "epoch",
        "first_word",
        "words",
    )


def compute_training_order(docs: DataFrame, mix: MixConfig = MixConfig()) -> DataFrame:
    """Order already mixed documents, returning ``key`` and the zero-based position ``turn``.

    Every row appears exactly once, at the position where its first word is scheduled. Each block
    gets its own point here, so any contiguous range preserves the overall source proportions.
    Documents with no words come last.
    """

    def build_order() -> DataFrame:
        doc_sizes_df, metrics = materialize_measured(
            _compute_document_sizes(docs), words=F.sum("size")
        )
        single_epoch_mix = replace(
            _fit_block_size(mix, metrics["words"] or 0), max_epochs=1
        )
        block_count = expr(
            f"(source_size + {single_epoch_mix.block_words - 1}) DIV {single_epoch_mix.block_words}"
        )
        sources_df, slot_count = _assign_point_ranges(
            materialize(_aggregate_source_sizes(doc_sizes_df)), block_count
        )
        parts_df = _assign_parts_to_slots(
            doc_sizes_df,
            sources_df,
            _build_slot_schedule(sources_df, slot_count, slot_count, single_epoch_mix),
            single_epoch_mix,
        )
        first_parts_df = parts_df.filter("first_word = 0").select(
            "member", "slot", "offset"
        )
        positions_df = materialize(
            doc_sizes_df.select("member").join(first_parts_df, "member", "left")
        )
        numbered_df = ordered.with_global_row_number(
            positions_df, [asc_nulls_last("slot"), "offset", "member"], "place"
        )
        return numbered_df.selectExpr("member.key", "place - 1 AS turn")

    return tasks.run_job(docs.sparkSession, build_order)


def _count_sampled_words(
    docs: DataFrame, weights: DataFrame, mix: MixConfig
) -> DataFrame:
    parts_df, doc_stats_df = _plan_mix(docs, weights, mix)
    sampled_words_df = parts_df.groupBy("member").agg(
        F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
    )
    return doc_stats_df.join(sampled_words_df, "member", "left").fillna(0, ["taken"])


def mix_sources(
    docs: DataFrame, weights: DataFrame, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Compute the number of words sampled from each document, given a ``source, weight`` table.

    Returns one row per input row: ``doc_id, size, source_size, target, taken, first_slot``. For
    each source, ``taken`` sums to the size of the blocks assigned to its slots, which is within a
    few blocks of its ``target``. At most one document copy per source is partial.

    Words are separated by ASCII whitespace. Null and blank texts have size 0 and are never
    sampled; a long text spans multiple blocks. A null source is treated as a regular source.
    Sources without a positive, finite weight are not sampled, and multiple weights for one source
    are summed. Rows with a null or duplicate ``doc_id`` are counted separately. Other columns are
    ignored, and empty input produces empty output.
    """
    return tasks.run_job(
        docs.sparkSession, partial(_count_sampled_words, docs, weights, mix)
    ).select(
        "member.key.doc_id", "size", "source_size", "target", "taken", "first_slot"
    )


def resample_documents(
    docs: DataFrame, weights: DataFrame, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each row of ``docs`` as many times as ``mix_sources`` samples it, keeping all columns.

    Documents are never split: a source's partial copy is kept if at least half of it is sampled.
    Rows with the same ``doc_id``, ``text`` and ``source`` are all represented by one of them.
    """

    def count_copies() -> DataFrame:
        sampled_df = _count_sampled_words(docs, weights, mix).filter("taken > 0")
        by_document = sampled_df.groupBy(
            struct("member.key", "member.source").alias("alike")
        )
        return by_document.agg(
            F.sum(F.round(col("taken") / col("size"))).alias("copies")
        )

    corpus_df = rows.documents(docs, source="string")
    deduplicated_df = rows.deduplicate_by_key(
        corpus_df.select(struct("key", "source").alias("alike"), "row"), "alike"
    )
    copy_counts_df = deduplicated_df.join(
        tasks.run_job(docs.sparkSession, count_copies), "alike"
    )
    return rows.restore_columns(
        rows.explode_range(copy_counts_df, col("copies"), "copy", spread=False), docs
    )
