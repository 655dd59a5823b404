"""Partitioning a suffix tree too large for one machine into subtrees, and building each subtree."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from genestrata.llm.anchors import HASH_BASE, mix_hashes


def extend_prefix_hashes(prefix_hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the hash of each prefix extended by one symbol. The empty prefix hashes to zero."""
    return mix_hashes(prefix_hashes * np.uint64(HASH_BASE) + symbols)


@dataclass(frozen=True)
class PrefixPlan:
    """Variable-length prefixes that split the suffixes into partitions that fit in memory.

    A prefix is *crowded* if its partition would be too large. Each suffix is assigned to its
    shortest prefix that is not crowded.

    Attributes:
        crowded: Sorted hashes of the crowded prefixes for each length, starting at 1. ``None``
            means there were too many to list, so every prefix of that length counts as crowded.
    """

    crowded: tuple[np.ndarray | None, ...] = ()

    def extended(self, crowded_hashes: np.ndarray | None) -> "PrefixPlan":
        """Return a new plan that also includes the crowded prefixes of the next length."""
        return PrefixPlan(
            (*self.crowded, None if crowded_hashes is None else np.sort(crowded_hashes))
        )

    def prefixes(
        self, get_symbols: Callable[[np.ndarray], np.ndarray], starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's prefix hash and the indices of suffixes crowded at every length."""
        hashes = np.zeros(len(starts), np.uint64)
        active = np.arange(len(starts))
        for length, crowded in enumerate(self.crowded):
            next_hashes = extend_prefix_hashes(
                hashes[active], get_symbols(starts[active] + length)
            )
            hashes[active] = next_hashes
            if crowded is not None:
                is_crowded = crowded.searchsorted(
                    next_hashes, "right"
                ) > crowded.searchsorted(next_hashes)
                active = active[is_crowded]
        return hashes, active


@dataclass(frozen=True)
class Nodes:
    """Nodes that partition the leaves, each stored as a contiguous leaf range in tree order."""

    firsts: np.ndarray
    sizes: np.ndarray

    def fold(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce ``values`` per node with ``ufunc`` and repeat the result for each of its leaves."""
        return np.repeat(ufunc.reduceat(values, self.firsts), self.sizes)

    def disagree(self, values: np.ndarray) -> np.ndarray:
        """Return a mask of the leaves whose node contains more than one distinct value."""
        return self.fold(np.minimum, values) != self.fold(np.maximum, values)


@dataclass(frozen=True)
class Subtree:
    """The part of a suffix tree below a group of prefixes.

    Attributes:
        leaves: Suffix indices in left-to-right leaf order.
        forks: For each leaf, the depth of its lowest common ancestor with the previous leaf
            (the LCP array). Together with ``leaves``, this fully determines the tree.
    """

    leaves: np.ndarray
    forks: np.ndarray

    @classmethod
    def grow(cls, suffixes: np.ndarray) -> "Subtree":
        """Build the tree top-down from a matrix of suffixes, splitting one level at a time."""
        suffix_count, depth = suffixes.shape
        leaves = np.arange(suffix_count)
        lcp = np.full(suffix_count, depth)
        lcp[0] = -1
        for level, symbols in enumerate(suffixes.T.copy()):
            sort_keys = (np.cumsum(lcp < level) << 32) | symbols.take(leaves)
            order = np.argsort(sort_keys, kind="stable")
            leaves = leaves.take(order)
            sort_keys = sort_keys.take(order)
            lcp[1:][(lcp[1:] == depth) & (sort_keys[1:] != sort_keys[:-1])] = level
        return cls(leaves, lcp)

    def nodes_from(self, min_depth: int) -> Nodes:
        """Return the shallowest nodes with a depth of at least ``min_depth``."""
        starts = np.flatnonzero(self.forks < min_depth)
        return Nodes(starts, np.diff(starts, append=len(self.leaves)))
