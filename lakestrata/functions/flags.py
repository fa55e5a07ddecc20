"""Row quality flags and the row hash that Bronze attaches to every row.

Flags never drop a row and are never null. Their semantics:

* has_event_id: the id is not null and not empty (a single space passes).
* has_timestamp: the epoch value is not null and above zero.
* amount_not_negative: false only for a negative amount; null, zero and NaN pass.
* row hash: lower-case hex MD5 of id and timestamp text joined by ``|``;
  ``concat_ws`` skips a null part together with its separator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLAG_COLUMNS = ("_dq_has_event_id", "_dq_has_timestamp", "_dq_amount_positive")
HASH_COLUMN = "_dq_row_hash"
# Names of the flags as reported to people, in report order.
FLAG_NAMES = ("has_event_id", "has_timestamp", "amount_positive")


def _numeric(c: Column, dtype: T.DataType) -> Column:
    """Read a column as a number; text that is not a number becomes null instead of failing."""
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return c.try_cast("double")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_millis(c.cast("timestamp"))
    return c


def has_event_id(c: Column) -> Column:
    return F.coalesce(F.length(c) > 0, F.lit(False))


def has_timestamp(c: Column, dtype: T.DataType = T.LongType()) -> Column:
    return F.coalesce(_numeric(c, dtype) > 0, F.lit(False))


def amount_not_negative(c: Column, dtype: T.DataType = T.DoubleType()) -> Column:
    return F.coalesce(~(_numeric(c, dtype) < 0), F.lit(True))


def row_hash(*cols: Column) -> Column:
    return F.md5(F.concat_ws("|", *[c.cast("string") for c in cols]))


def with_row_flags(df: DataFrame, id_col: str = "event_id", time_col: str = "timestamp",
                   amount_col: str = "amount") -> DataFrame:
    """Append the three flags and the row hash; the row count never changes."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({
        "_dq_has_event_id": has_event_id(F.col(id_col)),
        "_dq_has_timestamp": has_timestamp(F.col(time_col), types.get(time_col, T.LongType())),
        "_dq_amount_positive": amount_not_negative(F.col(amount_col), types.get(amount_col, T.DoubleType())),
        HASH_COLUMN: row_hash(F.col(id_col), F.col(time_col)),
    })


def all_flags_pass() -> Column:
    return F.col("_dq_has_event_id") & F.col("_dq_has_timestamp") & F.col("_dq_amount_positive")


def failed_flag_names() -> Column:
    """Array of the names of the failed flags, in report order; empty when all pass."""
    return F.array_compact(F.array(*[
        F.when(~F.col(c), F.lit(n)) for c, n in zip(FLAG_COLUMNS, FLAG_NAMES)
    ]))
