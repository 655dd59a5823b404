"""Block-partitioned graphs, for iterative algorithms that propagate one scalar per node.

Nodes are assigned to blocks round-robin by id. Each edge is stored in the block that *owns* its
lower-degree endpoint, and the other endpoint is a *ghost node* of that block (``guest`` in topic
names). This spreads a hub's edges across all blocks.

In each superstep, blocks exchange ghost node values as *messages*: rows that each hold an array.
Ghost nodes have a fixed order, so messages need no ids, and edge contributions are pre-aggregated
per ghost node before sending. This shuffles a fraction of the data that one row per arc would.
"""

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from genestrata.operators.blocks import runs_on_executors
from genestrata.operators.scratch import materialize

BLOCK_EDGES = 2**19

# Minimum number of edges that justifies using another core.
_LEAST_BLOCK_EDGES = 2**15
_LETTERS = "block long, sender long, topic string, dtype string, content binary"
_LETTER_COLUMNS = [column.split()[0] for column in _LETTERS.split(", ")]


@runs_on_executors
class Block:
    """The incoming and outgoing messages of one block.

    ``block[topic]`` concatenates the arrays received for a topic, ordered by sender. For each edge,
    ``node`` is the local index of its owned endpoint, ``guest`` is the index of its ghost endpoint,
    and ``weight`` is its weight. ``lent`` holds the local indices of the owned nodes that are
    replicated as ghost nodes, ordered by the replicating block.
    """

    def __init__(self, block_id: int, *tables: pa.Table) -> None:
        self._number = block_id
        self._received = defaultdict(dict)
        self._sent = []
        for table in tables:
            for message in table.sort_by("sender").to_pylist():
                values = np.frombuffer(message["content"], message["dtype"])
                self._received[message["topic"]][message["sender"]] = values

    def __contains__(self, topic: str) -> bool:
        return bool(self._received[topic])

    def __getitem__(self, topic: str) -> np.ndarray:
        return np.concatenate([np.empty(0, np.int64), *self._received[topic].values()])

    def keep(self, **arrays: np.ndarray) -> None:
        """Retain ``arrays`` as local state by sending them to this block."""
        for topic, values in arrays.items():
            self._send(self._number, topic, values)

    def lend(self, topic: str, values: np.ndarray) -> None:
        """Send each owned node's value to the blocks that replicate it as a ghost node."""
        for receiver, indices in self._received["lent"].items():
            self._send(receiver, topic, values[indices])

    def deal(self, receivers: np.ndarray, **arrays: np.ndarray) -> None:
        """Scatter values to the blocks in ``receivers`` (e.g. ``owner``), which must be sorted."""
        block_ids, offsets = np.unique(receivers, return_index=True)
        for topic, values in arrays.items():
            for block, chunk in zip(block_ids.tolist(), np.split(values, offsets[1:])):
                self._send(block, topic, chunk)

    def sent(self) -> pa.Table:
        """Return the messages sent so far as an Arrow table."""
        return pa.table(list(map(list, zip(*self._sent))), _LETTER_COLUMNS)

    def _send(self, block: int, topic: str, values: np.ndarray) -> None:
        if values.dtype.kind == "i" and values.min() >= 0 and values.max() < 2**32:
            values = values.astype(np.min_scalar_type(values.max()))
        self._sent.append(
            (block, self._number, topic, values.dtype.str, values.tobytes())
        )


BlockFunction = Callable[[Block], None]


def _block_id(node: str, count: int) -> Column:
    return ((col(node) - 1) % count).alias("block")


def _process_block(work: BlockFunction, key: tuple, *messages: pa.Table) -> pa.Table:
    block = Block(key[0].as_py(), *messages)
    work(block)
    return block.sent()


@dataclass(frozen=True)
class Blocks:
    """``edges`` partitioned into ``count`` blocks, with ``fixed`` messages for every superstep."""

    edges: DataFrame
    fixed: DataFrame
    count: int

    @classmethod
    def of(cls, edges: DataFrame, edge_count: int) -> "Blocks":
        """Partition ``orient_by_degree`` arcs ``(src, dst, weight)`` with 1-based node ids."""
        edges, cores = (
            materialize(edges),
            edges.sparkSession.sparkContext.defaultParallelism,
        )
        usable_cores = min(cores, edge_count // _LEAST_BLOCK_EDGES)
        count = max(1, usable_cores, math.ceil(edge_count / BLOCK_EDGES))

        def pack_edges(key: tuple, rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([("src", "ascending"), ("dst", "ascending")])
            local_idx, owner = np.divmod(rows["dst"].to_numpy() - 1, count)
            ghosts, ghost_idx = np.unique(owner << 32 | local_idx, return_inverse=True)
            block = Block(key[0].as_py())
            node = (rows["src"].to_numpy() - 1) // count
            block.keep(
                node=node,
                guest=ghost_idx,
                weight=rows["weight"].to_numpy(),
                owner=ghosts >> 32,
            )
            block.deal(ghosts >> 32, lent=ghosts % 2**32)
            return block.sent()

        keyed = edges.select(
            _block_id("src", count), "src", "dst", col("weight").cast("double")
        )
        return cls(
            edges,
            materialize(keyed.groupBy("block").applyInArrow(pack_edges, _LETTERS)),
            count,
        )

    def with_columns(self, nodes: DataFrame, *columns: str) -> "Blocks":
        """Expose node ``columns`` to every superstep. ``nodes`` needs one row per node ``id``."""

        def pack_columns(key: tuple, rows: pa.Table) -> pa.Table:
            block, rows = Block(key[0].as_py()), rows.sort_by("id")
            block.keep(**{name: rows[name].to_numpy() for name in columns})
            return block.sent()

        grouped = nodes.select(_block_id("id", self.count), "id", *columns).groupBy(
            "block"
        )
        packed = materialize(grouped.applyInArrow(pack_columns, _LETTERS))
        return replace(self, fixed=self.fixed.union(packed))

    def unweighted(self) -> "Blocks":
        """Return the same blocks without edge weights."""
        return replace(self, fixed=self.fixed.filter(col("topic") != "weight"))

    def start(self, work: BlockFunction) -> DataFrame:
        """Run ``work`` on each block's ``fixed`` data and return the initial messages."""
        blocks = self.fixed.groupBy("block")
        return blocks.applyInArrow(
            lambda key, fixed: _process_block(work, key, fixed), _LETTERS
        )

    def answer(self, messages: DataFrame, work: BlockFunction) -> DataFrame:
        """Run one superstep. Supersteps chained in one plan reuse a single shuffle of the edges."""
        fixed = self.fixed.toDF(*_LETTER_COLUMNS)
        received = messages.select(*_LETTER_COLUMNS)
        cogrouped = fixed.groupBy("block").cogroup(received.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda key, static, inbox: _process_block(work, key, static, inbox),
            _LETTERS,
        )

    def kept(self, messages: DataFrame, topic: str) -> DataFrame:
        """Return each node's ``id`` and the value its block stored under ``topic``, as a double."""
        count = self.count

        def unpack_values(key: tuple, rows: pa.Table) -> pa.Table:
            values = Block(key[0].as_py(), rows)[topic].astype(float)
            ids = np.arange(len(values)) * count + key[0].as_py() + 1
            return pa.table({"id": ids, topic: values})

        blocks = messages.filter(col("topic") == topic).groupBy("block")
        return blocks.applyInArrow(unpack_values, f"id long, {topic} double")
