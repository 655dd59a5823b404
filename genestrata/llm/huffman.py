"""Canonical, length-limited Huffman codes, encoded as one bit stream and decoded in blocks."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from genestrata.llm.tasks import run_starts

MAX_CODE_BITS = 24

_LENGTH_BITS = 5
_BLOCKS_PER_STEP = 64


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using the package-merge algorithm.

    Ids with a zero count get length 0.
    """
    used = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used) > 2**max_bits:
        raise ValueError(
            f"{len(used)} ids cannot have codes of at most {max_bits} bits"
        )
    used = used[np.argsort(counts[used], kind="stable")]
    levels, weights = [], counts[:0]
    for _ in range(max_bits):
        packages = weights[:-1:2] + weights[1::2]
        weights = np.concatenate([counts[used], packages])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        levels.append(order < len(used))
    lengths = np.zeros(len(counts), np.uint8)
    selected_count = max(1, 2 * len(used) - 2)
    for is_leaf in reversed(levels):
        leaf_count = int(is_leaf[:selected_count].sum())
        lengths[used[:leaf_count]] += 1
        selected_count = 2 * (selected_count - leaf_count)
    return lengths


@dataclass(frozen=True)
class CanonicalCode:
    """A canonical Huffman code with the given ``lengths``, ordered by length and then by id."""

    lengths: np.ndarray

    @cached_property
    def _width(self) -> int:
        return int(self.lengths.max())

    @cached_property
    def _in_order(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids in code order, and the number of lookup table entries that each one spans."""
        used = np.flatnonzero(self.lengths)
        ids = used[np.argsort(self.lengths[used], kind="stable")]
        return ids, 1 << (self._width - self.lengths[ids].astype(np.int64))

    @cached_property
    def _codes(self) -> np.ndarray:
        """Each id's code, left-aligned in a 64-bit word."""
        ids, spans = self._in_order
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = (np.cumsum(spans) - spans).astype(np.uint64) << np.uint64(
            64 - self._width
        )
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """The lookup table from the stream's next ``_width`` bits to a packed id and code length."""
        ids, spans = self._in_order
        return np.repeat(
            ((ids << _LENGTH_BITS) | self.lengths[ids]).astype(np.uint32), spans
        )

    def encode(self, ids: np.ndarray, block_ids: int) -> tuple[bytes, np.ndarray]:
        """Encode ``ids``; return the bit stream and the bit offsets of each block and of the end."""
        lengths = self.lengths.take(ids)
        if not lengths.all():
            raise ValueError("an id has no code")
        words = np.zeros(int(lengths.sum(dtype=np.int64)) // 32 + 2, np.uint64)
        checkpoints = []
        total_bits = 0
        chunk_size = block_ids * _BLOCKS_PER_STEP
        for chunk_start in range(0, len(ids), chunk_size):
            chunk_lengths = lengths[chunk_start : chunk_start + chunk_size]
            offsets = np.cumsum(chunk_lengths, dtype=np.int64) + total_bits
            total_bits = int(offsets[-1])
            offsets -= chunk_lengths
            # Codes that start in the same 32-bit word end within the next one, and never overlap.
            shifted = self._codes.take(ids[chunk_start : chunk_start + chunk_size]) >> (
                offsets & 31
            ).view(np.uint64)
            starts = run_starts(offsets >> 5)
            word_pairs = np.bitwise_or.reduceat(shifted, starts)
            first_word = int(offsets[0]) >> 5
            words[first_word : first_word + len(word_pairs)] |= word_pairs >> 32
            words[first_word + 1 : first_word + 1 + len(word_pairs)] |= (
                word_pairs & 0xFFFFFFFF
            )
            checkpoints.append(offsets[::block_ids].copy())
        stream = words.astype(">u4").tobytes()[: (total_bits + 7) // 8]
        return stream, np.concatenate([*checkpoints, [total_bits]])

    def decode(
        self, stream: bytes, checkpoints: np.ndarray, block_ids: int
    ) -> np.ndarray:
        """Decode ``block_ids`` ids from each checkpoint. Ids past the stream's end are undefined.

        Blocks are independent, so they are decoded in lockstep with one table lookup per id.
        """
        words = np.frombuffer(stream + bytes(8 - len(stream) % 4), ">u4").astype(
            np.uint64
        )
        windows = (words[:-1] << 32) | words[1:]
        offsets = checkpoints.astype(np.int64)
        entries = np.empty((block_ids, len(offsets)), np.uint32)
        for row in entries:
            lookahead = windows.take(offsets >> 5, mode="clip") << (offsets & 31).view(
                np.uint64
            )
            lookahead >>= 64 - self._width
            self._table.take(lookahead.view(np.int64), mode="clip", out=row)
            offsets += row & (2**_LENGTH_BITS - 1)
        entries >>= _LENGTH_BITS
        return entries.T.ravel()
