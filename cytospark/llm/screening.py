"""Bitmap prefilter that eliminates most non-matching rows before a join shuffles them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_ROWS = 1 << 21
"""Maximum number of 64-bit rows in the bitmap that is broadcast to the executors."""


def add_prefilter_flag(
    rows: DataFrame, build_side: DataFrame, key_hash: Column
) -> DataFrame:
    """Add a ``may_match`` column that flags rows whose key hash may occur in ``build_side``.

    False positives are possible, but false negatives are not. The bitmap size is bounded regardless
    of the number of hashes, so the false positive rate rises as it fills.
    """
    slot = F.shiftright(key_hash, 6).bitwiseAND(FILTER_ROWS - 1)
    bit_index = key_hash.bitwiseAND(63).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    bitmap = build_side.groupBy(slot.alias("slot")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    joined = rows.withColumn("slot", slot).join(F.broadcast(bitmap), "slot", "left")
    may_match = F.coalesce("bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.withColumn("may_match", may_match).drop("slot", "bits")
