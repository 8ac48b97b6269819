"""Pre-filter rows with a Bloom filter when there are too many join keys to broadcast."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of (slot, bitmask) rows in the Bloom filter, regardless of the number of keys.
BLOOM_FILTER_SLOTS = 2**19


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in `keys_df` and rows whose key definitely is not.

    Each key sets three bits in one slot of a broadcast Bloom filter. With tens of millions of keys the filter
    saturates and false positives increase, but there are never false negatives.
    """
    typed_keys_df = keys_df.select(
        *(
            F.col(name).try_cast(df.schema[name].dataType).alias(name)
            for name in key_cols
        )
    )
    key_hash = F.xxhash64(*key_cols)
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    bitmask = reduce(
        lambda left, right: left.bitwiseOR(right),
        (F.call_function("shiftleft", one, n) for n in bit_positions),
    )
    slot = F.pmod(key_hash, F.lit(BLOOM_FILTER_SLOTS))
    bloom_df = F.broadcast(
        typed_keys_df.groupBy(slot.alias("_slot")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    might_contain = (slot == F.col("_slot")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )
