"""Greedily parse texts into the longest substrings of sample texts, using suffix automata.

A text is read byte by byte, and a byte with no transition starts a new phrase. To vectorize this
with NumPy, texts are split into *lanes* that are parsed in parallel. Each lane predicts the end
state of the previous lane by parsing that lane's last bytes from scratch, which works because
parses from different offsets converge quickly. The rare mispredicted lane is parsed again.
"""

from array import array
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from genestrata.llm.tasks import concat_ranges

_LANE_BYTES = 1024
_RUN_UP_BYTES = 128
_WORD_BITS = 32
# Dead state with no outgoing transitions.
_NOWHERE = 0


def arcs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the minimal automaton that accepts the suffixes of ``text``, with initial state 0.

    Returns each state's out-degree, and the labels and targets of all transitions ordered by state.
    A state's transitions are contiguous in two buffers, and are copied to the end to append one.
    """
    labels, targets, last = bytearray(), array("i"), 0
    starts, stops, links, lengths = (array("i", [value]) for value in (0, 0, -1, 0))

    def add_state(length: int, link: int) -> int:
        for column, value in (
            (starts, 0),
            (stops, 0),
            (links, link),
            (lengths, length),
        ):
            column.append(value)
        return len(links) - 1

    def copy_arcs(source: int, state: int) -> None:
        source_arcs, starts[state] = slice(starts[source], stops[source]), len(labels)
        labels.extend(labels[source_arcs])
        targets.extend(targets[source_arcs])
        stops[state] = len(labels)

    for byte in text:
        state, last = last, add_state(lengths[last] + 1, 0)
        while (
            state >= 0 and (arc := labels.find(byte, starts[state], stops[state])) < 0
        ):
            copy_arcs(state, state)
            labels.append(byte)
            targets.append(last)
            stops[state] += 1
            state = links[state]
        if state < 0:
            continue
        target = links[last] = targets[arc]
        if lengths[target] > lengths[state] + 1:
            clone = links[target] = links[last] = add_state(
                lengths[state] + 1, links[target]
            )
            copy_arcs(target, clone)
            while (
                state >= 0
                and targets[arc := labels.find(byte, starts[state])] == target
            ):
                targets[arc], state = clone, links[state]
    degrees = np.subtract(stops, starts)
    live_arcs = concat_ranges(np.asarray(starts), degrees)
    return degrees, np.asarray(labels)[live_arcs], np.asarray(targets)[live_arcs]


class CrossParser(NamedTuple):
    """Suffix automata of several samples in one sparse table, using a few machine words per state.

    Attributes:
        columns: Each byte's index in the samples' alphabet. All unseen bytes share one index.
        words: Transition bitmaps; a state's id is the index of its first word. The low 32 bits flag
            the columns that have a transition, and the high bits give their offset in ``targets``.
        targets: The target state of each transition, indexed from 1.
        restarts: For each sample and byte, the state after starting a new phrase with that byte.
    """

    columns: np.ndarray
    words: np.ndarray
    targets: np.ndarray
    restarts: np.ndarray

    @classmethod
    def of(cls, samples: Sequence[bytes]) -> "CrossParser":
        """Build a parser that matches phrases against the substrings of each sample."""
        alphabet = sorted(set().union(*samples))
        columns = np.full(256, len(alphabet))
        width = len(alphabet) // _WORD_BITS + 1
        columns[alphabet] = range(len(alphabet))
        restarts = np.full((len(samples), 256), _NOWHERE)
        masks = [np.zeros(width, np.uint32)]
        targets = [np.zeros(1, np.uint32)]
        for restart, (degrees, labels, next_states) in zip(
            restarts, map(arcs, samples)
        ):
            next_states = next_states.astype(np.uint32) * width + sum(map(len, masks))
            restart[labels[: degrees[0]]] = next_states[: degrees[0]]
            bits = (
                np.arange(len(degrees)).repeat(degrees) * width * _WORD_BITS
                + columns[labels]
            )
            masks.append(np.zeros(len(degrees) * width, np.uint32))
            np.add.at(
                masks[-1],
                bits // _WORD_BITS,
                (1 << bits % _WORD_BITS).astype(np.uint32),
            )
            targets.append(next_states[np.argsort(bits, kind="stable")])
        words = np.concatenate(masks)
        arc_offsets = np.cumsum(
            np.bitwise_count(words), dtype=np.int64
        ) - np.bitwise_count(words)
        return cls(
            columns,
            arc_offsets << _WORD_BITS | words,
            np.concatenate(targets),
            restarts,
        )

    def _parse_lanes(
        self,
        text: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end state and number of phrases started per sample (row) and lane (column)."""
        word_offsets = self.columns // _WORD_BITS
        bit_masks = 1 << self.columns % _WORD_BITS
        order = np.argsort(-sizes)
        starts, states, match_counts = (
            starts[order],
            states.take(order, 1),
            np.zeros_like(states),
        )
        for step, active_lanes in enumerate(np.cumsum(np.bincount(sizes)[:0:-1])[::-1]):
            byte = text.take(starts[:active_lanes] + step)
            state = states[:, :active_lanes]
            bit = bit_masks.take(byte)
            word = self.words.take(state + word_offsets.take(byte))
            has_arc = (word & bit).astype(bool)
            arc = (word >> _WORD_BITS) + np.bitwise_count(word & (2 * bit - 1))
            state[:] = np.where(
                has_arc, self.targets.take(arc), self.restarts.take(byte, 1)
            )
            match_counts[:, :active_lanes] += has_arc
        inverse_order = np.argsort(order)
        return states.take(inverse_order, 1), sizes - match_counts.take(
            inverse_order, 1
        )

    def _parse_one(self, text: bytes, sample: int, state: int) -> tuple[int, int]:
        columns, words, targets, restarts = map(
            memoryview, (*self[:3], self.restarts[sample])
        )
        phrases = 0
        for byte in text:
            word_offset, bit = divmod(columns[byte], _WORD_BITS)
            if (word := words[state + word_offset]) >> bit & 1:
                state = targets[
                    (word >> _WORD_BITS) + (word & (2 << bit) - 1).bit_count()
                ]
            else:
                state, phrases = restarts[byte], phrases + 1
        return state, phrases

    def phrase_counts(self, texts: Sequence[bytes]) -> np.ndarray:
        """Count the longest-match phrases for each sample (row) and full text (column)."""
        joined = b"".join(texts)
        lengths = np.array([len(text) for text in texts])
        lane_counts = lengths // _LANE_BYTES + 1
        data = np.frombuffer(joined, np.uint8)
        offsets = concat_ranges(np.zeros_like(lane_counts), lane_counts) * _LANE_BYTES
        starts = np.repeat(np.cumsum(lengths) - lengths, lane_counts) + offsets
        sizes = np.minimum(np.repeat(lengths, lane_counts) - offsets, _LANE_BYTES)

        predicted = np.full((len(self.restarts), len(starts)), _NOWHERE)
        tail_lanes = offsets.nonzero()[0]
        warmup_spans = starts[tail_lanes] - _RUN_UP_BYTES, np.full(
            len(tail_lanes), _RUN_UP_BYTES
        )
        predicted[:, tail_lanes], _ = self._parse_lanes(
            data, *warmup_spans, predicted.take(tail_lanes, 1)
        )
        end_states, phrases = self._parse_lanes(data, starts, sizes, predicted)
        for sample, mismatch in np.argwhere(
            predicted[:, tail_lanes] != end_states[:, tail_lanes - 1]
        ):
            initial = predicted[sample]
            final = end_states[sample]
            lane = tail_lanes[mismatch]
            while (
                lane < len(starts)
                and offsets[lane]
                and initial[lane] != final[lane - 1]
            ):
                initial[lane], text = (
                    final[lane - 1],
                    joined[starts[lane] : starts[lane] + sizes[lane]],
                )
                final[lane], phrases[sample, lane] = self._parse_one(
                    text, sample, int(initial[lane])
                )
                lane += 1
        return np.add.reduceat(phrases, np.cumsum(lane_counts) - lane_counts, axis=1)
