"""Find maximal repeats in text fragments using the LCP intervals of a sparse suffix array.

Each fragment contributes one suffix, starting at its anchor. A stack-based scan of the longest
common prefix (LCP) array traverses the interval tree bottom-up. All suffixes in an interval share
a prefix, and their left contexts determine how far the repeat extends before the anchor.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple


class Repeat(NamedTuple):
    """A substring shared by ``pieces``, from ``left`` bytes before each anchor to ``right`` after."""

    pieces: list[int]
    left: int
    right: int


def common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the length in bytes of the longest common prefix of ``a`` and ``b``."""
    size = min(len(a), len(b))
    diff_bits = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (diff_bits.bit_length() + 7) // 8


def build_enhanced_suffix_array(
    texts: Sequence[bytes], indices: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Return ``indices`` sorted by their texts, and the LCP length of each adjacent pair."""
    order = sorted(indices, key=texts.__getitem__)
    return order, [common_prefix_length(texts[a], texts[b]) for a, b in pairwise(order)]


def iter_lcp_intervals(
    lcp: Sequence[int], min_depth: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, stop, depth)`` for LCP intervals of at least ``min_depth``, in post-order."""
    stack = [(-1, 0)]
    for index, depth in enumerate([*lcp, -1]):
        start = index
        while stack[-1][0] > depth:
            interval_depth, start = stack.pop()
            if interval_depth >= min_depth:
                yield start, index + 1, interval_depth
        if stack[-1][0] < depth:
            stack.append((depth, start))


def find_maximal_repeats(
    left_contexts: Sequence[bytes],
    suffixes: Sequence[bytes],
    min_right: int,
    min_length: int,
) -> Iterator[Repeat]:
    """Yield every repeat of at least ``min_length`` bytes that cannot be extended on either side.

    ``suffixes`` holds each fragment from its anchor onward, and ``left_contexts`` holds the bytes
    before each anchor, reversed. A repeat has at least ``min_right`` bytes after the anchor.
    """
    order, right_lcp = build_enhanced_suffix_array(suffixes, range(len(suffixes)))
    for start, stop, right in iter_lcp_intervals(right_lcp, min_right):
        child_ids = accumulate(
            (depth == right for depth in right_lcp[start : stop - 1]), initial=0
        )
        child_by_piece = dict(zip(order[start:stop], child_ids))
        min_left = max(0, min_length - right)
        left_order, left_lcp = build_enhanced_suffix_array(
            left_contexts,
            [i for i in child_by_piece if len(left_contexts[i]) >= min_left],
        )
        # Extend each group left until its contexts differ. A group contained in a single child
        # interval is not right-maximal, and has already been reported for that child.
        for left_start, left_stop, left in iter_lcp_intervals(left_lcp, min_left):
            pieces = left_order[left_start:left_stop]
            if any(
                child_by_piece[piece] != child_by_piece[pieces[0]] for piece in pieces
            ):
                yield Repeat(pieces, left, right)
