"""The rule that picks a file format from a landed path.

Case-sensitive, first match wins: ``.json`` suffix or a ``/json/`` segment,
then ``.parquet`` or ``/parquet/``, then ``.csv`` or ``/csv/``; anything else
is refused.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FORMAT_ORDER = ("json", "parquet", "csv")


def format_for_path(path: str) -> str:
    for fmt in FORMAT_ORDER:
        if path.endswith(f".{fmt}") or f"/{fmt}/" in path:
            return fmt
    raise ValueError(f"Unsupported source format: {path}")


def path_format(c: Column) -> Column:
    """Column form of :func:`format_for_path`; null where the rule refuses the path."""
    out = None
    for fmt in FORMAT_ORDER:
        cond = c.endswith(f".{fmt}") | c.contains(f"/{fmt}/")
        out = F.when(cond, F.lit(fmt)) if out is None else out.when(cond, F.lit(fmt))
    return out
