"""A DataFrame-backed Bloom filter, built by aggregation and probed with a broadcast join.

This is a split-block Bloom filter (Putze, Sanders and Singler, 2007): each key hashes to one block
of eight words and sets one bit per word. Filters merge by bitwise OR, so each task builds a partial
filter and only blocks are shuffled. Empty blocks are not stored, which keeps sparse filters small.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, lit, pmod, xxhash64

from genestrata.operators.scratch import materialize

# Caps the filter at 2 ** 20 rows (about 100 MB) regardless of key count. The false positive rate
# is 0.1% at 30 million keys and 20% at 110 million.
BLOCK_BITS = 20

_WORD_COLUMNS = [f"_word_{index}" for index in range(8)]


def _bit_index_sql(word_index: int) -> str:
    return f"int(shiftright(_bits, {6 * word_index}) & 63)"


def _with_hash_columns(df: DataFrame, key: str, block_bits: int) -> DataFrame:
    block_id = pmod(xxhash64("_bits"), lit(2**block_bits))
    return df.withColumn("_bits", xxhash64(key)).withColumn("_block", block_id)


def _merge_blocks(blocks: DataFrame) -> DataFrame:
    return materialize(
        blocks.groupBy("_block").agg(*(bit_or(w).alias(w) for w in _WORD_COLUMNS))
    )


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of keys that allows false positives but no false negatives.

    Hashes depend on the data type, so keys must be probed with the type they were added with.
    """

    blocks: DataFrame
    block_bits: int

    @classmethod
    def of(cls, df: DataFrame, key: str, block_bits: int = BLOCK_BITS) -> "BloomFilter":
        """Build and materialize a filter from the ``key`` column."""
        word_exprs = (
            f"shiftleft(1L, {_bit_index_sql(index)}) AS {word}"
            for index, word in enumerate(_WORD_COLUMNS)
        )
        return cls(
            _merge_blocks(
                _with_hash_columns(df, key, block_bits).selectExpr(
                    "_block", *word_exprs
                )
            ),
            block_bits,
        )

    def union(self, other: "BloomFilter") -> "BloomFilter":
        """Merge two filters. The result is identical to a filter built from both sets of keys."""
        if other.block_bits != self.block_bits:
            raise ValueError("only filters with as many blocks can be merged")
        return BloomFilter(
            _merge_blocks(self.blocks.union(other.blocks)), self.block_bits
        )

    def flag(self, df: DataFrame, key: str, name: str) -> DataFrame:
        """Add a boolean column ``name``, true if ``key`` may be in the set, without a shuffle."""
        bit_tests = " & ".join(
            f"shiftright({word}, {_bit_index_sql(index)})"
            for index, word in enumerate(_WORD_COLUMNS)
        )
        return (
            _with_hash_columns(df, key, self.block_bits)
            .join(broadcast(self.blocks), "_block", "left")
            .withColumn(name, expr(f"({bit_tests} & 1) <=> 1"))
            .drop("_bits", "_block", *_WORD_COLUMNS)
        )
