"""Keeping one row per key.

The latest row per key is a grouped ``max`` over a struct that starts with the
ordering columns, so each column is shuffled once, rather than a ``row_number`` window: the aggregate combines map-side, so
a key holding a large share of all rows is reduced in every task before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, the row that comes last under ``order`` (nulls lowest, NaN highest).
    Rows equal in every ordering column are interchangeable; the remaining columns,
    in table order, break such ties so that every run picks the same row."""
    others = [c for c in df.columns if c not in keys]
    tiebreak = [c for c in others if c not in order]
    picked = (df.groupBy(*keys)
              .agg(F.max(F.struct(*order, *tiebreak)).alias("_row")))
    return picked.select(*keys, "_row.*").select(*df.columns)
