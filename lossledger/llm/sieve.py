"""Bloom filter pre-filtering, to avoid shuffling most documents in a join that matches only a few."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark bitmaps are 4 kB each, so the broadcast never exceeds 128 MB.
MAX_BITMAPS = 1 << 15
_BITMAP_BITS = 1 << 15
_BITS_PER_KEY = 32


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose hashed ``key`` may be in the staged ``keys`` and those where it is not.

    The keys are broadcast as bitmaps, so neither output is shuffled. The false positive rate is about 3%,
    and rises once the filter reaches its maximum size. Each output scans ``rows`` separately.
    """
    num_bitmaps = min(MAX_BITMAPS, keys.count() * _BITS_PER_KEY // _BITMAP_BITS + 1)
    bitmap_index = F.shiftrightunsigned("key", 32) % num_bitmaps
    bit_index = F.pmod("key", F.lit(_BITMAP_BITS))
    bloom_filter = keys.groupBy(bitmap_index.alias("bitmap_number")).agg(
        F.bitmap_construct_agg(bit_index).alias("bitmap")
    )
    joined_df = rows.withColumn("bitmap_number", bitmap_index).join(
        F.broadcast(bloom_filter), "bitmap_number", "left"
    )
    byte = F.conv(
        F.hex(F.substring("bitmap", F.shiftright(bit_index, 3).cast("int") + 1, 1)),
        16,
        10,
    ).cast("int")
    might_contain = F.getbit(byte, (bit_index % 8).cast("int")).eqNullSafe(1)
    return tuple(
        joined_df.filter(condition).drop("bitmap_number", "bitmap")
        for condition in (might_contain, ~might_contain)
    )
