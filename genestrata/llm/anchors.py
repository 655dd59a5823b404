"""A lossless prefilter that excludes non-repeating text from suffix trees and suffix arrays.

Each window of a text selects its minimum-hash n-gram (its minimizer) as its *anchor*. Identical
windows select the same n-gram, so a window whose anchor is selected nowhere else has no duplicate.
Adjacent windows usually share an anchor, so anchors are far cheaper to compare than windows.
Hash collisions only cause false positives.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, xxhash64

from genestrata.llm import tasks
from genestrata.operators.scratch import materialize

HASH_BASE = 0x9E3779B97F4A7C15
# The windows of text ``owner`` that begin in ``[start, stop)`` selected the n-gram at ``position``.
# In periodic text, that range of windows occurs ``count`` times in a row.
ANCHOR_DTYPE = np.dtype(
    [
        ("fingerprint", "<i8"),
        ("owner", "<i8"),
        ("position", "<i4"),
        ("start", "<i4"),
        ("stop", "<i4"),
        ("count", "<u2"),
        ("recurs", "<u2"),
    ]
)

_WINDOWS_PER_STEP = 2**14
_TEXT_BYTES_PER_GROUP = 8 * 2**20


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix hashes so that every output bit depends on all input bits."""
    mixed = (hashes ^ (hashes >> 32)) * np.uint64(HASH_BASE)
    return mixed ^ (mixed >> 29)


class WordSpans:
    """The words of ``text``, delimited by the byte offsets ``starts`` and ``stops``."""

    def __init__(self, text: bytes, starts: np.ndarray, stops: np.ndarray) -> None:
        self.text = text
        self.starts = starts
        self.stops = stops
        self._eight_bytes = np.ndarray(
            len(text) + 1, "<u8", text + bytes(8), strides=(1,)
        )

    def hashes(self, selection: np.ndarray | slice) -> np.ndarray:
        """Return a fast hash of each selected word's length and its first and last eight bytes."""
        starts = self.starts[selection]
        stops = self.stops[selection]
        lengths = (stops - starts).astype(np.uint64)
        unused_bits = 64 - 8 * np.minimum(lengths, 8)
        head = self._eight_bytes[starts] << unused_bits
        tail = self._eight_bytes[np.maximum(starts, stops - 8)] << unused_bits
        return mix_hashes(mix_hashes(head) + tail + lengths)


@cache
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _collapse_periodic_runs(
    anchors: np.ndarray, text_offsets: np.ndarray, symbols: np.ndarray, window: int
) -> np.ndarray:
    """Collapse each run of adjacent anchors with identical windows into a single record."""
    periods = anchors["stop"] - anchors["start"]
    gram_offsets = anchors["position"] - anchors["start"]
    keys = anchors["owner"], anchors["fingerprint"], periods, gram_offsets
    is_repeat = np.zeros(len(anchors), bool)
    is_repeat[1:] = np.logical_and.reduce([key[1:] == key[:-1] for key in keys])
    is_repeat[:: np.iinfo(ANCHOR_DTYPE["count"]).max] = False
    for first, last in np.flatnonzero(np.diff(is_repeat, append=False)).reshape(-1, 2):
        doc_symbols = symbols[text_offsets[anchors["owner"][first]] :]
        period = int(periods[first])
        text = doc_symbols[anchors["start"][first] : anchors["stop"][last] + window - 1]
        mismatches = np.r_[0, np.cumsum(text[period:] != text[:-period])]
        starts = np.arange(last - first) * period
        is_repeat[first + 1 : last + 1] = (
            mismatches[starts + period + window - 1] == mismatches[starts]
        )
    collapsed = anchors.compress(~is_repeat)
    collapsed["count"] = np.diff(np.flatnonzero(~is_repeat), append=len(anchors))
    collapsed["recurs"] = collapsed["count"] > 1
    return collapsed


@dataclass(frozen=True)
class AnchorRule:
    """Selects one n-gram of ``gram`` symbols from every window of ``window`` symbols.

    ``symbols`` maps texts to their concatenated symbols and the symbol count of each text.
    Text with a short period yields one anchor per period unless ``folds_periods`` is set.
    """

    symbols: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
    window: int
    gram: int
    folds_periods: bool = False

    def anchors(self, bodies: list[bytes]) -> np.ndarray:
        """Return ``ANCHOR_DTYPE`` records in text order, with ``owner`` indexing ``bodies``."""
        symbols, lengths = self.symbols(bodies)
        window_count = len(symbols) - self.window + 1
        chunks = [
            self._step(symbols, offset)
            for offset in range(0, window_count, _WINDOWS_PER_STEP)
        ]
        if not chunks:
            return np.empty(0, ANCHOR_DTYPE)
        fingerprint, position, start = map(np.concatenate, zip(*chunks))
        runs = tasks.run_starts(position)
        fingerprint = fingerprint[runs]
        position = position[runs]
        start = start[runs]

        # The scan also covered windows that cross a text boundary, so trim those here.
        ends = np.cumsum(lengths)
        owner = ends.searchsorted(position, "right")
        text_offset = (ends - lengths)[owner]
        anchors = np.zeros(len(runs), ANCHOR_DTYPE)
        anchors["fingerprint"], anchors["owner"] = fingerprint.view(np.int64), owner
        anchors["position"], anchors["start"] = position - text_offset, np.maximum(
            start - text_offset, 0
        )
        stop = np.minimum(
            np.append(start[1:], window_count), ends[owner] - self.window + 1
        )
        anchors["stop"], anchors["count"] = stop - text_offset, 1
        anchors = anchors.compress(anchors["start"] < anchors["stop"])
        if self.folds_periods:
            return _collapse_periodic_runs(
                anchors, ends - lengths, symbols, self.window
            )
        return anchors

    def _step(self, symbols: np.ndarray, offset: int) -> tuple[np.ndarray, ...]:
        chunk_size = _WINDOWS_PER_STEP + self.window - 1
        symbols = symbols[offset : offset + chunk_size]
        prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            symbols * _powers(HASH_BASE, chunk_size)[: len(symbols)],
            out=prefix_sums[1:],
        )
        hashes = prefix_sums[self.gram :] - prefix_sums[: -self.gram]
        hashes = mix_hashes(
            hashes * _powers(pow(HASH_BASE, -1, 2**64), chunk_size)[: len(hashes)]
        )
        # Pack each n-gram's position into the low bits so that ties resolve to the leftmost one.
        sort_keys = (hashes << 32) | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_minimum(sort_keys, self.window - self.gram + 1).astype(
            np.uint32
        )
        start = tasks.run_starts(minimizers)
        position = minimizers[start].astype(np.int64)
        return hashes[position], position + offset, start + offset


def _partition_anchors(
    batches: tasks.Batches, rule: AnchorRule, group_count: int
) -> tasks.Batches:
    """Compute anchors and partition them by fingerprint.

    Only one representative per fingerprint in each batch is partitioned this way. The rest are
    already known duplicates and are partitioned by document, which avoids skew even when a third
    of all texts share an anchor.
    """
    for batch in tasks.slice_batches(batches, "body", 2**21):
        anchors = rule.anchors(batch["body"].to_pylist())
        anchors["owner"] = batch["owner"].to_numpy()[anchors["owner"]]
        representatives = _flag_duplicate_fingerprints(anchors)
        partition_keys = anchors["owner"].copy()
        partition_keys[representatives] = anchors["fingerprint"][representatives]
        yield tasks.pack_records_by_group(partition_keys % group_count, anchors)


def _flag_duplicate_fingerprints(anchors: np.ndarray) -> np.ndarray:
    """Flag anchors that share a fingerprint in place, and return one index per fingerprint."""
    order = np.argsort(anchors["fingerprint"])
    starts = tasks.run_starts(anchors["fingerprint"][order])
    counts = np.diff(starts, append=len(anchors))
    anchors["recurs"][order[np.repeat(counts > 1, counts)]] = 1
    return order[starts]


def _match_fingerprints(group: pa.Table, group_count: int) -> pa.Table:
    anchors = tasks.records(group["records"], ANCHOR_DTYPE)
    _flag_duplicate_fingerprints(anchors)
    anchors = anchors.compress(anchors["recurs"])
    return pa.table(
        tasks.pack_records_by_group(anchors["owner"] % group_count, anchors)
    )


def _group_anchors_by_document(group: pa.Table) -> pa.Table:
    anchors = tasks.records(group["records"], ANCHOR_DTYPE)
    anchors = anchors.take(np.lexsort((anchors["start"], anchors["owner"])))
    anchors = anchors.take(tasks.run_starts(anchors))
    return pa.table(
        tasks.pack_records_by_group(anchors["owner"], anchors).columns,
        ["owner", "anchors"],
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes of a ``rows.documents`` DataFrame."""
    return docs.agg(F.sum(length("body"))).first()[0] or 0


def with_duplicate_anchors(
    docs: DataFrame, rule: AnchorRule, corpus_bytes: int
) -> DataFrame:
    """Return ``key, body, anchors`` for the ``rows.documents`` that have duplicate anchors."""
    group_count = max(1, math.ceil(corpus_bytes / _TEXT_BYTES_PER_GROUP))
    schema = tasks.RECORD_BUNDLES
    keyed_docs = docs.select("key", "body", xxhash64("key").alias("owner"))
    partition_fn = partial(_partition_anchors, rule=rule, group_count=group_count)
    partitioned = tasks.map_partitions(
        keyed_docs.select("owner", "body"), partition_fn, schema
    )
    duplicates = tasks.map_groups(
        partitioned,
        group_count,
        partial(_match_fingerprints, group_count=group_count),
        schema,
    )
    doc_anchors = tasks.map_groups(
        duplicates,
        group_count,
        _group_anchors_by_document,
        "owner long, anchors binary",
    )
    return keyed_docs.join(materialize(doc_anchors), "owner").drop("owner")


def unpack_duplicate_anchors(batch: pa.RecordBatch) -> np.ndarray:
    """Unpack a ``with_duplicate_anchors`` batch into records whose ``owner`` is the row index."""
    anchors = tasks.records(batch["anchors"], ANCHOR_DTYPE)
    counts = pc.binary_length(batch["anchors"]).to_numpy() // ANCHOR_DTYPE.itemsize
    anchors["owner"] = np.repeat(np.arange(batch.num_rows), counts)
    return anchors
