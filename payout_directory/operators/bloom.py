"""A blocked Bloom filter stored as a table, so it never has to fit on a single machine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A block is an id plus four 64-bit words (40 bytes): 3.3 bytes per key, for a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 12
_WORDS_PER_BLOCK = 4


def build_bloom_filter(keys_df: DataFrame) -> DataFrame:
    """Build a Bloom filter from ``keys_df``. Each row sets two bits in every word of one block."""
    num_blocks = keys_df.count() // KEYS_PER_BLOCK + 1
    words = (
        F.bit_or(f"_bits_{word}").alias(f"word_{word}")
        for word in range(_WORDS_PER_BLOCK)
    )
    bloom_filter = (
        _with_bit_masks(keys_df, keys_df.columns, num_blocks)
        .groupBy("block")
        .agg(*words)
    )
    return bloom_filter.withColumn("blocks", F.lit(num_blocks).cast("long"))


def filter_definitely_absent(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame
) -> DataFrame:
    """Return the rows definitely absent from the filter. ``keys`` must be in the order used to build it."""
    first_block = bloom_filter.select("blocks").first()
    if first_block is None:
        return df
    probed = _with_bit_masks(df, keys, first_block.blocks).join(
        bloom_filter, "block", "left"
    )
    has_unset_bit = " OR ".join(
        f"(_bits_{word} & ~coalesce(word_{word}, 0)) != 0"
        for word in range(_WORDS_PER_BLOCK)
    )
    return probed.filter(has_unset_bit).select(*df.columns)


def _with_bit_masks(df: DataFrame, keys: Sequence[str], num_blocks: int) -> DataFrame:
    def bit_mask_expr(index: int) -> str:
        return f"shiftleft(1L, INT(shiftright(xxhash64(_hash), {6 * index}) & 63))"

    return df.withColumn("_hash", F.xxhash64(*keys)).selectExpr(
        "*",
        f"pmod(_hash, {num_blocks}L) AS block",
        *(
            f"{bit_mask_expr(2 * i)} | {bit_mask_expr(2 * i + 1)} AS _bits_{i}"
            for i in range(_WORDS_PER_BLOCK)
        ),
    )
