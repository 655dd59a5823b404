"""Bit-sliced Hamming distance search that compares one fingerprint with 64 others at a time."""

from collections.abc import Iterator

import numpy as np

from genestrata.llm.tasks import concat_ranges, run_starts

BITS = LANES = 64

_ALL_LANES_MASK = np.uint64(2**LANES - 1)
_PLANES_PER_CHECK = 8
_PROBES_PER_STEP = 2048


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    octets = values.astype("<u8", copy=False).view(np.uint8)
    return np.unpackbits(octets, bitorder="little").reshape(-1, BITS)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints so that ``planes[bit, block]`` holds that bit of a block's 64 lanes."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    packed = np.packbits(unpack_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def _low_lanes_mask(count: np.ndarray) -> np.ndarray:
    partial_mask = ~(_ALL_LANES_MASK << np.clip(count, 0, LANES - 1).astype(np.uint64))
    return np.where(count >= LANES, _ALL_LANES_MASK, partial_mask)


def _find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block's selected lanes; return matching probe and lane indices.

    Each lane has a bit-sliced counter, stored as one word per binary digit. The counter is biased
    to overflow as soon as the distance exceeds ``radius``, which marks the lane as ``rejected``.
    """
    width = max(1, radius.bit_length())
    bias = 2**width - 1 - radius
    digits = [
        np.full(len(blocks), _ALL_LANES_MASK * (bias >> d & 1)) for d in range(width)
    ]
    rejected = ~lane_masks
    probe_indices = np.arange(len(blocks))
    for bit in range(0, BITS, 2):
        a, b = (
            planes[plane].take(blocks) ^ -(probes >> plane & 1)
            for plane in (bit, bit + 1)
        )
        # A carry-save adder consumes two planes at once, so only its carry has to propagate.
        half_sum = digits[0] ^ a
        digits[0], carry = half_sum ^ b, (digits[0] & a) | (half_sum & b)
        for d in range(1, width):
            digits[d], carry = digits[d] ^ carry, digits[d] & carry
        rejected |= carry
        if (bit + 2) % _PLANES_PER_CHECK == 0:
            active = np.flatnonzero(rejected != _ALL_LANES_MASK)
            state = (probe_indices, probes, blocks, rejected, *digits)
            probe_indices, probes, blocks, rejected, *digits = (
                array[active] for array in state
            )
    matches, lanes = np.nonzero(unpack_bits(~rejected))
    return probe_indices[matches], lanes


def find_pairs_within_radius(
    fingerprints: np.ndarray, buckets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs in the same run of ``buckets`` with Hamming distance at most ``radius``."""
    planes = to_bit_planes(fingerprints)
    starts = run_starts(buckets)
    sizes = np.diff(starts, append=len(buckets))
    bucket_ends = np.repeat(starts + sizes, sizes)
    probe_indices = np.flatnonzero(np.arange(len(buckets)) + 1 < bucket_ends)
    for offset in range(0, len(probe_indices), _PROBES_PER_STEP):
        indices = probe_indices[offset : offset + _PROBES_PER_STEP]
        first_blocks = (indices + 1) // LANES
        block_counts = (bucket_ends[indices] - 1) // LANES - first_blocks + 1
        blocks = concat_ranges(first_blocks, block_counts)
        indices = np.repeat(indices, block_counts)
        block_starts = blocks * LANES
        lane_masks = _low_lanes_mask(
            bucket_ends[indices] - block_starts
        ) & ~_low_lanes_mask(indices + 1 - block_starts)
        matches, lanes = _find_lanes_within_radius(
            planes, fingerprints[indices], blocks, lane_masks, radius
        )
        yield indices[matches], block_starts[matches] + lanes
