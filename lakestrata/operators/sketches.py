"""Bounded-memory summaries built from Spark's own aggregates.

* Key membership without a join to the full key set: parent keys are hashed to
  bit positions of a fixed-size bitmap (``bitmap_construct_agg`` per 32768-bit
  bucket). The bitmap is at most ``2**log2_bits / 8`` bytes whatever the parent
  size, so broadcasting it is safe. A present key always finds its bit (no false
  negatives); an absent key may collide with a set bit (a false positive).
* Heavy hitters: ``freqItems`` keeps a bounded set of frequent-item counters per
  partition; the candidates (at most about ``1 / support`` keys) are then counted
  exactly with a broadcast semi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 32768


def bit_position(key: Column, log2_bits: int, seed: int = 42) -> Column:
    """A key's bit in a bitmap of ``2**log2_bits`` bits (positions start at 1)."""
    mask = (1 << log2_bits) - 1
    return F.xxhash64(key.cast("long"), F.lit(seed)).bitwiseAND(F.lit(mask)) + F.lit(1)


def key_bitmap(parent: DataFrame, key: str, log2_bits: int = 24) -> DataFrame:
    """(bucket, bitmap) rows: at most ``2**log2_bits / 32768`` rows of 4 KiB each."""
    pos = bit_position(F.col(key), log2_bits)
    return (parent.where(F.col(key).isNotNull())
            .select(F.bitmap_bucket_number(pos).alias("_bucket"), F.bitmap_bit_position(pos).alias("_bit"))
            .groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bitmap")))


def _bit_is_set(bitmap: Column, bit: Column) -> Column:
    byte = F.substr(bitmap, (bit / 8).cast("int") + F.lit(1), F.lit(1))
    value = F.conv(F.hex(byte), 16, 10).cast("int")
    return F.getbit(value, (bit % 8).cast("int")) == 1


def maybe_present(child: DataFrame, child_key: str, bitmap: DataFrame, log2_bits: int = 24,
                  flag: str = "_maybe_present") -> DataFrame:
    """Add ``flag``: false means the key is certainly absent from the parent; true
    means present or a hash collision. A null key is never present."""
    pos = bit_position(F.col(child_key), log2_bits)
    probe = child.withColumns({"_bucket": F.bitmap_bucket_number(pos), "_bit": F.bitmap_bit_position(pos)})
    joined = probe.join(F.broadcast(bitmap), "_bucket", "left")
    hit = F.when(F.col(child_key).isNull(), F.lit(False)).otherwise(
        F.coalesce(_bit_is_set(F.col("_bitmap"), F.col("_bit")), F.lit(False)))
    return joined.withColumn(flag, hit).drop("_bucket", "_bit", "_bitmap")


def frequent_candidates(df: DataFrame, key: str, support: float) -> DataFrame:
    """Keys that may occur in more than ``support`` of the rows (a superset of them)."""
    items = df.select(key).stat.freqItems([key], support)
    return items.select(F.explode(F.col(f"{key}_freqItems")).alias(key)).where(F.col(key).isNotNull())


def top_keys(df: DataFrame, key: str, k: int = 20, support: float = 0.001) -> DataFrame:
    """Up to ``k`` keys by row count (ties: smaller key first). Every key above
    ``support`` of the rows is a candidate, so every key above 5% appears, and the
    candidates' counts are exact."""
    rows = df.where(F.col(key).isNotNull())
    cands = frequent_candidates(rows, key, support)
    counted = rows.join(F.broadcast(cands), key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("count_est"))
    from pyspark.sql.window import Window
    w = Window.orderBy(F.col("count_est").desc(), F.col(key).asc())
    return (counted.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("rank", key, "count_est"))
