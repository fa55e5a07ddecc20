"""Surrogate keys of the star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_KEY = "unknown"


def surrogate_key(natural_key: Column) -> Column:
    """Lower-case hex MD5 of the decimal text of a natural key; stable across runs."""
    return F.md5(natural_key.cast("string"))


def date_key(ts: Column) -> Column:
    """The UTC date of a timestamp as the integer yyyymmdd."""
    return F.date_format(ts, "yyyyMMdd").cast("int")
