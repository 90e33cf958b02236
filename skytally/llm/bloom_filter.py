"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), built by a Spark aggregation.

Each key hashes to one 64-byte block (a cache line) and sets one bit in each of its eight words.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = 8
_BLOCK_BYTES = 8 * _WORDS
_BITS_PER_KEY = 16


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A probabilistic set with no false negatives, broadcast to all executors."""

    n_blocks: int
    blocks: Broadcast

    @classmethod
    def build(cls, df: DataFrame, key: str, max_bytes: int) -> BlockedBloomFilter:
        """Build a filter from the values of the `key` column.

        The size is capped at `max_bytes`; beyond that, only the false positive rate increases.
        """
        target_bytes = math.ceil(df.count() * _BITS_PER_KEY / 8)
        n_blocks = max(1, min(target_bytes, max_bytes) // _BLOCK_BYTES)
        block_id, bit_hash = _block_and_hash(key, n_blocks)
        word_aggs = [
            F.bit_or(
                F.expr(f"shiftleft(1L, int(shiftright(pattern, {6 * word}) & 63))")
            )
            for word in range(_WORDS)
        ]
        hashed_df = df.select(block_id.alias("block"), bit_hash.alias("pattern"))
        block_ids, *word_columns = (
            hashed_df.groupBy("block").agg(*word_aggs).toArrow().columns
        )
        blocks = np.zeros((n_blocks, _WORDS), np.int64)
        blocks[block_ids.to_numpy()] = np.column_stack(word_columns)
        return cls(n_blocks, df.sparkSession.sparkContext.broadcast(blocks))

    def might_contain(self, key: Column | str) -> Column:
        """Return whether the key may be in the set. Sends only two integers per row to Python."""
        blocks = self.blocks
        shifts = 6 * np.arange(_WORDS)

        @F.arrow_udf("boolean")
        def has_all_bits(block_id: pa.Array, bit_hash: pa.Array) -> pa.Array:
            bit_positions = bit_hash.to_numpy()[:, None] >> shifts & 63
            return pa.array(
                (blocks.value[block_id.to_numpy()] >> bit_positions & 1).all(axis=1)
            )

        return has_all_bits(*_block_and_hash(key, self.n_blocks))


def _block_and_hash(key: Column | str, n_blocks: int) -> tuple[Column, Column]:
    """Return the key's block index and an independent hash that supplies six bits per word."""
    return F.pmod(F.xxhash64(key), F.lit(n_blocks)), F.xxhash64(F.lit(1), key)
