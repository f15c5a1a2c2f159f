"""A blocked Bloom filter that is built and probed in Spark SQL."""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from trialmetry.llm.frames import stored

# A block is one cache line of eight words, and each key sets one bit per word.
BLOCK_WORDS = 8
# Caps the broadcast filter at 64 MB. Additional keys only raise the false positive rate.
MAX_BLOCKS = 2**20


def _block_index(key: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks)).alias("block")


def _bits(key: str) -> dict[str, Column]:
    """Return the key's single-bit mask for each word, derived from six bits of a second hash."""
    second_hash = xxhash64(lit(BLOCK_WORDS), key)
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(second_hash, 6 * i).bitwiseAND(63) for i in range(BLOCK_WORDS)
    )
    return {
        f"word_{i}": call_function("shiftleft", one, position.cast("int"))
        for i, position in enumerate(bit_positions)
    }


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over the column ``key``, stored as one row per non-empty block."""

    key: str
    n_blocks: int
    blocks: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: str, bits_per_entry: float = 16) -> "BloomFilter":
        """Build the filter. With 16 bits per entry, the false positive rate is about 0.1%."""
        required_blocks = math.ceil(df.count() * bits_per_entry / (64 * BLOCK_WORDS))
        n_blocks = min(max(required_blocks, 1), MAX_BLOCKS)
        word_aggs = (bit_or(mask).alias(word) for word, mask in _bits(key).items())
        return cls(
            key,
            n_blocks,
            stored(df.groupBy(_block_index(key, n_blocks)).agg(*word_aggs), "bloom"),
        )

    def possible_hits(self, probe_df: DataFrame) -> DataFrame:
        """Return rows whose key may be in the filter, with no false negatives and no shuffle."""
        bit_checks = (
            col(word).bitwiseAND(mask) != 0 for word, mask in _bits(self.key).items()
        )
        indexed_df = probe_df.select("*", _block_index(self.key, self.n_blocks))
        joined_df = indexed_df.join(broadcast(self.blocks), "block")
        return joined_df.filter(reduce(operator.and_, bit_checks)).select(
            *probe_df.columns
        )
