"""A blocked Bloom filter, held in a small table, to prune non-matching rows before a shuffle join.

Each row holds one block of a few 64-bit words. A key hashes to one block and sets one bit in each
of its words, so the filter is built with an aggregation and probed with a broadcast join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of rows to broadcast (about 60 MB).
MAX_BLOCKS = 1_000_000

# The false positive rate is 1 in 80 at the target keys per block, and 1 in 3 at the maximum.
_KEYS_PER_BLOCK = 24
_MAX_KEYS_PER_BLOCK = 90

# The low 40 bits of the hash select the block; each following 6 bits select a bit in one word.
_BITS = {
    f"_word_{n}": f"shiftleft(1L, int(_hash >> {40 + 6 * n} & 63))" for n in range(4)
}
_BLOCK_MASK = (1 << 40) - 1


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches without shuffling them.

    ``keys`` must contain only the key columns, with the same types as in ``rows``. ``n_keys`` is
    its approximate row count. If that would saturate the largest filter, every row is returned as
    a possible match.
    """
    if n_keys > MAX_BLOCKS * _MAX_KEYS_PER_BLOCK:
        return rows, rows.limit(0)
    n_blocks = min(max(math.ceil(n_keys / _KEYS_PER_BLOCK), 1), MAX_BLOCKS)

    def assign_blocks(df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_hash", F.xxhash64(*keys.columns))
        return hashed.withColumn(
            "_block", F.col("_hash").bitwiseAND(_BLOCK_MASK) % n_blocks
        )

    word_aggs = (F.bit_or(F.expr(bit)).alias(word) for word, bit in _BITS.items())
    blocks = assign_blocks(keys).groupBy("_block").agg(*word_aggs)
    probed = assign_blocks(rows).join(F.broadcast(blocks), "_block", "left")
    all_bits_set = " AND ".join(f"({word} & {bit}) != 0" for word, bit in _BITS.items())
    may_match = F.expr(all_bits_set).eqNullSafe(True)
    return (
        probed.filter(may_match)[rows.columns],
        probed.filter(~may_match)[rows.columns],
    )
