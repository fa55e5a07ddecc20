"""Text normalization used when conforming Silver rows."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_WS = r"^\s+|\s+$"


def strip(c: Column) -> Column:
    """Remove leading and trailing whitespace (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, _EDGE_WS, "")


def blank_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def strip_lower(c: Column) -> Column:
    return blank_to_null(F.lower(strip(c)))


def strip_upper(c: Column) -> Column:
    return blank_to_null(F.upper(strip(c)))


def collapse_spaces(c: Column) -> Column:
    """Trim and turn each inner run of whitespace into one space."""
    return F.regexp_replace(strip(c), r"\s+", " ")


def _nfc_batch(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


_nfc_udf = None


def nfc(c: Column) -> Column:
    """Unicode NFC composition; Spark SQL has no built-in for it, so it runs as an
    Arrow-batched pandas UDF."""
    global _nfc_udf
    if _nfc_udf is None:
        _nfc_udf = F.pandas_udf(_nfc_batch, "string")
    return _nfc_udf(c)
