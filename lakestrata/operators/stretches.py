"""Stretches of activity: series of events of one key with no gap above a limit.

Events are first summed up in slots as long as the gap. All events in one slot belong to the same stretch, so what is
left per key is bounded by the calendar and can be put in order in one task, however busy the key is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def slot(time: Column, gap_us: int) -> Column:
    """Number of the slot that a time falls into."""
    return F.floor(F.unix_micros(time) / F.lit(gap_us)).cast("long")


def slots(events: DataFrame, keys: Sequence[str], time: str, gap_us: int) -> DataFrame:
    """The ``first`` and ``last`` time of each key's events per slot."""
    return (events.groupBy(*keys, slot(F.col(time), gap_us).alias("_slot"))
            .agg(F.min(time).alias("first"), F.max(time).alias("last")).drop("_slot"))


def joined(stretches: DataFrame, keys: Sequence[str], gap_us: int) -> DataFrame:
    """Join stretches (``first``, ``last``) of a key that lie at most the gap apart or overlap."""
    in_order = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("first") - F.unix_micros("_reached") > gap_us
    return (stretches.select(*keys, "first", "last").withColumn("_reached", reached)
            .withColumn("_stretch", F.sum(F.when(F.col("_reached").isNull() | apart, 1).otherwise(0)).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "_stretch").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_stretch"))
