"""Find and remove long repeated byte strings using enhanced suffix arrays.

Windows that select the same anchor (see ``anchors``) form a *piece*. Identical windows belong to
pieces with the same *core*, initially the anchor's n-gram, so the corpus suffix array can be
partitioned by core. Tasks build these partitions independently and scan their interval trees.
Bytes are compared exactly; hashes only determine which pieces go to the same task.

Identical pieces of periodic text are encoded as one *run*: a start offset, a period and a count.
For removal, texts are split into overlapping segments of bounded size to limit task memory.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count_distinct,
    count_if,
    decode,
    encode,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    reverse,
    sequence,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from genestrata.llm import anchors, interval_tree, rows, tasks
from genestrata.operators.joins import join_lookup
from genestrata.operators.scratch import materialize, materialize_measured

GROUP_PIECES = 2**14

_SEGMENT_WINDOWS = 2**15
_MARGIN_BYTES_PER_TASK = 2**24
_RUNS = pa.list_(pa.struct({"start": pa.int64(), "count": pa.int64()}))


def _byte_symbols(bodies: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(bodies), np.uint8), np.array(
        [len(body) for body in bodies]
    )


def _anchor_rule(min_bytes: int) -> anchors.AnchorRule:
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    return anchors.AnchorRule(
        _byte_symbols, min_bytes, max(1, min_bytes // 4), folds_periods=True
    )


def _split_into_segments(spans: DataFrame, min_bytes: int) -> DataFrame:
    """Split each ``body`` from ``start`` to ``stop`` so every window is in exactly one segment."""
    last_start = col("stop") - min_bytes
    origins = explode(sequence("start", last_start, lit(_SEGMENT_WINDOWS)))
    size = least(col("stop") - col("origin"), lit(_SEGMENT_WINDOWS + min_bytes - 1))
    return (
        spans.filter(col("start") <= last_start)
        .withColumn("origin", origins)
        .select(
            struct(col("key").alias("document"), "origin").alias("key"),
            substring("body", col("origin") + 1, size).alias("body"),
        )
    )


def _segment_documents(docs: DataFrame, min_bytes: int) -> DataFrame:
    return _split_into_segments(
        docs.withColumns({"start": lit(0), "stop": F.length("body")}), min_bytes
    )


def _extract_pieces(batches: tasks.Batches, rule: anchors.AnchorRule) -> tasks.Batches:
    """Yield each segment's distinct pieces with their runs and ``lead``, the core's byte offset."""
    for batch in tasks.slice_batches(batches, "body", 2**22):
        piece_runs = defaultdict(list)
        bodies = batch["body"].to_pylist()
        origins = batch["key"].field("origin").to_pylist()
        for _, row, core, start, stop, count, _ in anchors.unpack_duplicate_anchors(
            batch
        ).tolist():
            piece = bodies[row][start : stop + rule.window - 1]
            piece_runs[row, core - start, stop - start, piece].append(
                (origins[row] + start, count)
            )
        row_indices, leads, periods, pieces = (
            zip(*piece_runs) if piece_runs else [()] * 4
        )
        yield pa.record_batch(
            {
                "key": batch["key"]
                .field("document")
                .take(pa.array(row_indices, pa.int32())),
                "runs": pa.array(list(piece_runs.values()), _RUNS),
                "period": pa.array(periods, pa.int32()),
                "lead": pa.array(leads, pa.int32()),
                "bytes": pa.array(pieces, pa.binary()),
            }
        )


def _with_piece_ids(pieces: DataFrame) -> DataFrame:
    """Mix the core's bytes into the ``core`` hash and add a content-based ``piece`` id."""
    core = xxhash64("core", substring("bytes", col("lead") + 1, col("core_size")))
    header = concat_ws(" ", "core", "lead", lit("")).cast("binary")
    digest = unhex(sha2(concat(header, "bytes"), 256)).substr(1, 16)
    return pieces.withColumn("core", core).withColumn("piece", digest)


def _bisect_pieces(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Split each piece into its earlier and later windows, giving each half a longer core."""
    lead, size = col("lead"), F.length("bytes")
    half = shiftright(min_bytes - col("core_size") + 1, 1)

    def slice_piece(
        side: int, start: Column, stop: Column, core: Column, core_size: Column
    ) -> Column:
        runs = transform(
            "runs", lambda run: run.withField("start", run["start"] + start)
        )
        return struct(
            runs.alias("runs"),
            (core - start).alias("lead"),
            substring("bytes", start + 1, stop - start).alias("bytes"),
            xxhash64("core", lit(side)).alias("core"),
            core_size.alias("core_size"),
        )

    left = slice_piece(
        0, lit(0), lead - half + min_bytes, lead - half, col("core_size") + half
    )
    right = slice_piece(
        1, greatest(lit(0), lead - half + 1), size, lead, min_bytes - half + 1
    )
    halves = pieces.select("key", "period", inline(array(left, right)))
    return _with_piece_ids(halves.filter(size >= min_bytes))


def _split_skewed_cores(
    pieces: DataFrame, min_bytes: int, max_pieces: int
) -> DataFrame:
    """Recursively bisect the pieces of any core with more than ``max_pieces`` distinct pieces.

    The recursion terminates because a core as long as a window has only one distinct piece.
    """
    counts = pieces.groupBy("core").agg(count_distinct("piece").alias("pieces"))
    skewed_cores, metrics = materialize_measured(
        counts.filter(col("pieces") > max_pieces).select("core"), cores=F.count("*")
    )
    if not metrics["cores"]:
        return pieces
    halves = materialize(
        _bisect_pieces(pieces.join(skewed_cores, "core", "left_semi"), min_bytes)
    )
    unskewed = pieces.join(skewed_cores, "core", "left_anti")
    return unskewed.unionByName(_split_skewed_cores(halves, min_bytes, max_pieces))


def _find_group_repeats(
    group: pa.Table, rule: anchors.AnchorRule
) -> Iterator[interval_tree.Repeat]:
    """Yield the repeats in a group. Duplicated pieces are added twice so they match themselves."""
    pieces = list(zip(group["bytes"].to_pylist(), group["lead"].to_pylist()))
    pieces += [pieces[row] for row in np.flatnonzero(group["copies"].to_numpy() > 1)]
    left_contexts = [piece[:lead][::-1] for piece, lead in pieces]
    suffixes = [piece[lead:] for piece, lead in pieces]
    row_count = group.num_rows
    for members, *extents in interval_tree.find_maximal_repeats(
        left_contexts, suffixes, rule.gram, rule.window
    ):
        yield interval_tree.Repeat(
            [row for row in members if row < row_count], *extents
        )


def _find_covered_spans(group: pa.Table, rule: anchors.AnchorRule) -> pa.Table:
    """Return the span of each piece covered by repeats. All contain the core, so it has no gaps."""
    left = [0] * group.num_rows
    right = [0] * group.num_rows
    for repeat in _find_group_repeats(group, rule):
        for row in repeat.pieces:
            if left[row] < repeat.left:
                left[row] = repeat.left
            if right[row] < repeat.right:
                right[row] = repeat.right
    offset = group["lead"].to_numpy() - np.array(left)
    length = np.add(left, right)
    spans = pa.table({"piece": group["piece"], "offset": offset, "length": length})
    return spans.filter(length > 0)


def _repeat_members(group: pa.Table, rule: anchors.AnchorRule) -> pa.Table:
    """Return one row per repeat and containing piece, identifying repeats by content digest."""
    leads = group["lead"].to_pylist()
    members = []
    offsets = []
    lengths = []
    digests = []
    for pieces, left, right in _find_group_repeats(group, rule):
        lead = leads[pieces[0]]
        repeat_bytes = group["bytes"][pieces[0]].as_py()[lead - left : lead + right]
        members += pieces
        offsets += [leads[row] - left for row in pieces]
        lengths += [left + right] * len(pieces)
        digests += [xxhash.xxh3_128_hexdigest(repeat_bytes)] * len(pieces)
    return pa.table(
        {
            "piece": group["piece"].take(pa.array(members, pa.int32())),
            "offset": pa.array(offsets, pa.int64()),
            "length": pa.array(lengths, pa.int64()),
            "repeat": pa.array(digests, pa.string()),
        }
    )


def _scan_suffix_arrays(
    segments: DataFrame,
    min_bytes: int,
    group_pieces: int,
    scan_fn: Callable,
    extra_schema: str = "",
) -> DataFrame:
    """Apply ``scan_fn`` per group and return matches as ``key, start, period, count, length``."""
    rule = _anchor_rule(min_bytes)
    raw_pieces = tasks.map_partitions(
        anchors.with_duplicate_anchors(
            segments, rule, anchors.total_text_bytes(segments)
        ),
        partial(_extract_pieces, rule=rule),
        f"key {rows.KEY_TYPE}, runs array<struct<start: long, count: long>>, period int, "
        "lead int, bytes binary",
    )
    raw_pieces = raw_pieces.withColumns(
        {"core": lit(0).cast("long"), "core_size": lit(rule.gram)}
    )
    pieces, metrics = materialize_measured(
        _with_piece_ids(raw_pieces), pieces=F.count("*")
    )
    pieces = _split_skewed_cores(pieces, min_bytes, max(1, group_pieces // 2))

    group_count = max(1, math.ceil(metrics["pieces"] / group_pieces))
    group = pmod("core", lit(group_count)).alias("group")
    copies = F.sum(aggregate("runs.count", lit(0).cast("long"), lambda acc, x: acc + x))
    distinct_pieces = pieces.groupBy(group, "piece", "lead", "bytes").agg(
        copies.alias("copies")
    )
    schema = f"piece binary, offset long, length long{extra_schema}"
    matches = tasks.map_groups(
        distinct_pieces, group_count, partial(scan_fn, rule=rule), schema
    )
    return (
        pieces.select("piece", "key", "period", inline("runs"))
        .join(matches, "piece")
        .withColumn("start", col("start") + col("offset"))
        .drop("piece", "offset")
    )


def _merge_spans(spans: DataFrame, *keys: str, min_overlap: int = 0) -> DataFrame:
    """Merge ``start, length`` spans that share ``keys`` and overlap by at least ``min_overlap``."""
    window = Window.partitionBy(*keys).orderBy("start", "length")
    stop = col("start") + col("length")
    prev_max_stop = F.max(stop).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("begins", col("start") + min_overlap > prev_max_stop)
        .withColumn("run", count_if("begins").over(window))
        .groupBy(*keys, "run")
        .agg(
            F.min("start").alias("start"),
            (F.max(stop) - F.min("start")).alias("length"),
        )
    )


def _repeated_spans(
    segments: DataFrame, min_bytes: int, group_pieces: int
) -> DataFrame:
    """Return the maximal ``spans`` covered by repeated windows, for each ``key`` that has any."""
    runs = _scan_suffix_arrays(segments, min_bytes, group_pieces, _find_covered_spans)
    # A period is never longer than a window, so the spans of a run are contiguous.
    covered = runs.selectExpr(
        "key", "start", "length + (count - 1) * period AS length"
    ).distinct()
    span = struct("start", (col("start") + col("length")).alias("stop"))
    spans = sort_array(collect_list(span)).alias("spans")
    return _merge_spans(covered, "key").groupBy("key").agg(spans)


def _remove_bytes_in_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    spans = batch["spans"].flatten()
    starts = spans.field("start").to_pylist()
    stops = spans.field("stop").to_pylist()
    remaining, offset = [], 0
    for body, count in zip(
        batch["kept"].to_pylist(), batch["spans"].value_lengths().to_pylist()
    ):
        gaps = zip(
            [0, *stops[offset : offset + count]],
            [*starts[offset : offset + count], None],
        )
        remaining.append(b"".join(body[start:stop] for start, stop in gaps))
        offset += count
    return batch.set_column(
        batch.column_names.index("kept"), "kept", pa.array(remaining, pa.binary())
    )


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    group_pieces: int = GROUP_PIECES,
    report_bytes: int | None = None,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones in the same document. Returns one row
    per input row: ``doc_id, n_bytes``, the maximal removed ``spans`` and the remaining bytes in
    ``kept``, which is binary because a span may end inside a multi-byte character. Each task holds
    about ``group_pieces`` pieces, each shorter than twice ``min_bytes``.

    If a smaller ``report_bytes`` is given, a final ``n_repeated`` column counts the bytes that would
    be removed at that threshold. Use it to find documents that still contain shorter repeats.

    Null text is treated as empty, and long text is never truncated. Ids do not affect matching:
    rows with a null or duplicate ``doc_id`` are ordinary documents, so duplicate rows count as
    repeats of each other. Other columns are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    corpus = rows.documents(docs)
    scan_bytes = report_bytes or min_bytes
    if scan_bytes > min_bytes:
        raise ValueError("report_bytes must not exceed min_bytes")

    def find_spans() -> DataFrame:
        return _repeated_spans(
            _segment_documents(corpus, scan_bytes), scan_bytes, group_pieces
        )

    def find_spans_with_report() -> DataFrame:
        # Every long repeat consists of shorter repeats, so only their spans need to be searched.
        short_spans = tasks.run_job(spark, find_spans)
        candidates = corpus.join(short_spans, "key").select(
            "key", "body", inline("spans")
        )
        long_spans = _repeated_spans(
            materialize(_split_into_segments(candidates, min_bytes)),
            min_bytes,
            group_pieces,
        )
        n_repeated_expr = "aggregate(spans, 0L, (sum, span) -> sum + span.stop - span.start) AS n_repeated"
        return short_spans.selectExpr("key", n_repeated_expr).join(
            long_spans, "key", "left"
        )

    report_cols = ["n_repeated"] if report_bytes else []
    spans_to_remove = tasks.run_job(
        spark, find_spans_with_report if report_cols else find_spans
    )
    docs_with_spans = corpus.join(spans_to_remove, "key", "left").select(
        "doc_id",
        F.length("body").cast("long").alias("n_bytes"),
        rows.coalesce_to_empty_array("spans").alias("spans"),
        col("body").alias("kept"),
        *(zeroifnull(name).alias(name) for name in report_cols),
    )
    return tasks.map_batches(
        docs_with_spans, _remove_bytes_in_batch, docs_with_spans.schema
    )


def _chained(sections: DataFrame, min_bytes: int) -> DataFrame:
    """Chain sections of one repeat found by adjacent anchors, matching on relative positions.

    Returns occurrences as ``repeat, key, start, length``, with ``is_first`` set on one per repeat.
    """
    position = struct("key", "start")
    first_positions = materialize(
        sections.groupBy("repeat").agg(F.min(position).alias("first"))
    )
    shifted = sections.join(first_positions, "repeat").withColumns(
        {
            "shift": col("start") - col("first.start"),
            "is_first": position == col("first"),
        }
    )
    signature = F.sum(xxhash64("key", "shift").cast("decimal(38)")).alias("places")
    with_signature = shifted.join(
        materialize(shifted.groupBy("repeat").agg(signature)), "repeat"
    )
    chains = _merge_spans(
        with_signature, "places", "key", "shift", "is_first", min_overlap=min_bytes - 1
    )
    repeat_id = concat_ws(" ", "places", "run").alias("repeat")
    return chains.select(repeat_id, "key", "start", "length", "is_first")


def _find_extendable_repeats(occurrences: DataFrame, bodies: DataFrame) -> DataFrame:
    """Return each ``repeat`` whose occurrences are all preceded, or all followed, by one byte."""

    def is_uniform(position: Column) -> Column:
        byte = conv(F.hex(substring("body", position + 1, lit(1))), 16, 10).try_cast(
            "int"
        )
        byte_or_end = coalesce(when(position >= 0, byte), lit(-1))
        return (F.min(byte_or_end) == F.max(byte_or_end)) & (F.min(byte_or_end) >= 0)

    is_extendable = is_uniform(col("start") - 1) | is_uniform(
        col("start") + col("length")
    )
    flagged = (
        occurrences.join(bodies, "key")
        .groupBy("repeat")
        .agg(is_extendable.alias("extends"))
    )
    return flagged.filter("extends").select("repeat")


def _partial_common_context(batches: tasks.Batches, reach: int) -> tasks.Batches:
    """Reduce each repeat's ``left`` and ``right`` contexts to their common prefixes per task."""
    common_by_repeat: dict[str, list[bytes]] = {}

    def flush() -> pa.RecordBatch:
        columns = [list(common_by_repeat), *zip(*common_by_repeat.values())]
        common_by_repeat.clear()
        return pa.record_batch(columns, ["repeat", "left", "right"])

    for batch in batches:
        for repeat_id, *contexts in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            common = common_by_repeat.setdefault(repeat_id, contexts)
            for side, text in enumerate(contexts):
                if not text.startswith(common[side]):
                    common[side] = text[
                        : interval_tree.common_prefix_length(common[side], text)
                    ]
        if 2 * reach * len(common_by_repeat) > _MARGIN_BYTES_PER_TASK:
            yield flush()
    if common_by_repeat:
        yield flush()


def _merge_common_context(batch: pa.RecordBatch) -> pa.RecordBatch:
    extensions = {
        side: pa.array(
            [
                interval_tree.common_prefix_length(*pair)
                for pair in batch[side].to_pylist()
            ]
        )
        for side in ("left", "right")
    }
    return pa.record_batch({"repeat": batch["repeat"], **extensions})


def _extend_repeats(occurrences: DataFrame, bodies: DataFrame, reach: int) -> DataFrame:
    """Extend repeats while all their occurrences match, increasing ``reach`` on each pass.

    Chaining alone stops early where a repeat contains a more frequent one and continues past it.
    """
    start, length = col("start"), col("length")
    left_size = least(start, lit(reach))
    left_context = substring("body", start - left_size + 1, left_size)
    contexts = {
        "left": encode(reverse(decode(left_context, "ISO-8859-1")), "ISO-8859-1"),
        "right": substring("body", start + length + 1, lit(reach)),
    }
    partial_contexts = tasks.map_partitions(
        occurrences.join(bodies, "key")
        .withColumns(contexts)
        .select("repeat", *contexts),
        partial(_partial_common_context, reach=reach),
        "repeat string, left binary, right binary",
    )
    # The common prefix of a set of strings equals that of its lexicographic min and max.
    min_max_cols = (array(F.min(side), F.max(side)).alias(side) for side in contexts)
    extensions = tasks.map_batches(
        partial_contexts.groupBy("repeat").agg(*min_max_cols),
        _merge_common_context,
        "repeat string, left long, right long",
    )
    updates = {
        "start": start - col("left"),
        "length": length + col("left") + col("right"),
        "open": greatest("left", "right") == reach,
    }
    extended, metrics = materialize_measured(
        join_lookup(occurrences, extensions, "repeat").withColumns(updates),
        open=count_if("open"),
    )
    pending, done = (
        extended.filter(condition)[occurrences.columns]
        for condition in ("open", "NOT open")
    )
    return (
        done.union(_extend_repeats(pending, bodies, 8 * reach))
        if metrics["open"]
        else done
    )


def _extend_to_maximal(chains: DataFrame, bodies: DataFrame, reach: int) -> DataFrame:
    """Extend chains to maximal repeats, skipping those ruled out by a one-byte check per side."""
    extendable = materialize(_find_extendable_repeats(chains, bodies))
    extended = _extend_repeats(
        chains.join(extendable, "repeat", "left_semi"), bodies, reach
    )
    return chains.join(extendable, "repeat", "left_anti").unionByName(extended)


def _deduplicate_by_digest(occurrences: DataFrame, bodies: DataFrame) -> DataFrame:
    """Keep one ``repeat`` per ``repeat_sha256``, as several chains can extend to the same bytes."""
    digest = sha2(substring("body", col("start") + 1, col("length")), 256)
    first_occurrences = occurrences.filter("is_first").join(bodies, "key")
    return first_occurrences.groupBy(digest.alias("repeat_sha256")).agg(
        F.min("repeat").alias("repeat")
    )


def repeat_groups(
    docs: DataFrame, min_bytes: int = 400, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Find maximal repeats of at least ``min_bytes`` bytes, with all of their occurrences.

    Returns one row per occurrence: ``repeat_sha256``, the digest of the repeated bytes, and
    ``doc_id, start, length``. A maximal repeat cannot be extended on either side without losing an
    occurrence. Every repeated window lies in a returned repeat with exactly the same occurrences.
    Edge cases follow ``remove_repeated_bytes``, except that exact duplicate rows are listed once.
    """
    corpus = rows.documents(docs)
    spark = docs.sparkSession
    bodies = corpus.select("key", "body")

    def find_sections() -> DataFrame:
        # Scan whole documents: a piece split across segments would be missing from longer repeats.
        segment_key = struct(col("key").alias("document"), lit(0).alias("origin"))
        texts = bodies.filter(F.length("body") >= min_bytes).withColumn(
            "key", segment_key
        )
        runs = _scan_suffix_arrays(
            texts, min_bytes, group_pieces, _repeat_members, ", repeat string"
        )
        starts_expr = (
            "explode(sequence(start, start + (count - 1) * period, period)) AS start"
        )
        return runs.selectExpr("repeat", "key", "length", starts_expr)

    def build_chains() -> DataFrame:
        sections = tasks.run_job(spark, find_sections)
        # Repeats can nest, so there may be far more sections than the input size suggests.
        stack.enter_context(tasks.sized_for(spark, rows=sections.count()))
        return _chained(sections, min_bytes)

    def build_groups() -> DataFrame:
        chains = tasks.run_job(spark, build_chains)
        matched_docs = materialize(
            bodies.join(materialize(chains[["key"]].distinct()), "key")
        )
        repeats = _extend_to_maximal(chains, matched_docs, min_bytes)
        deduplicated = repeats.join(
            materialize(_deduplicate_by_digest(repeats, matched_docs)), "repeat"
        )
        return deduplicated.select("repeat_sha256", "key.doc_id", "start", "length")

    with ExitStack() as stack:
        stack.enter_context(
            tasks.sized_for(spark, text_bytes=anchors.total_text_bytes(bodies))
        )
        return tasks.run_job(spark, build_groups)
