"""Erasing shoppers who were deleted at the source, while their transactions and revenue stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.session import stored
from lakestrata.sinks.partitions import replace_partitions


def deleted_shoppers(changes: DataFrame) -> DataFrame:
    """Ids whose change with the highest sequence is a delete. A shopper created again later isn't among them."""
    return changes.groupBy("shopper_id").agg(F.max_by("op", "change_seq").alias("op")).where("op = 'd'").select("shopper_id")


def id_in_text(text: Column) -> Column:
    """The shopper id that a text or binary value spells out in plain decimal digits, else null."""
    number = text.cast("string").try_cast("long")
    return F.when(number.cast("string") == text.cast("string"), number)


def erase(table: DataFrame, erased: DataFrame, path: str, partition_col: str, *, owner: Column | None = None,
          copy: bool = False) -> DataFrame:
    """Erase shoppers from a partitioned table and return ``shopper_id`` and ``rows``, the rows each had in it.

    By default rows stay and only lose their ``customer_id``. With ``owner``, an expression that
    yields the shopper a row is about, such rows are removed. ``table`` is the one at ``path``, of which only partitions
    that hold erased shoppers are rewritten. With ``copy`` it is another one, written whole to ``path``:
    a stream's own log lists its files, so they can't be replaced under it.
    """
    spark = table.sparkSession
    ids = erased.select(F.col("shopper_id").alias("_erased"))
    owned = table.withColumn("_owner", F.col("customer_id") if owner is None else owner)
    # Counted per shopper and partition before the join, so that a busy shopper is one row in it.
    held = stored(owned.groupBy("_owner", partition_col).agg(F.count("*").alias("rows"))
                  .join(ids, F.col("_owner") == F.col("_erased")).select("_erased", partition_col, "rows"), "erased-rows")
    # One value per partition.
    touched = [row[0] for row in held.select(partition_col).distinct().collect()]
    if touched or copy:
        inside = F.col(partition_col).isin([value for value in touched if value is not None])
        rows = owned if copy else owned.where(inside | F.col(partition_col).isNull() if None in touched else inside)
        if owner is None:
            rows = rows.join(ids, F.col("_owner") == F.col("_erased"), "left").withColumn("customer_id", F.when(F.col("_erased").isNull(), F.col("customer_id")))
        else:
            rows = rows.join(ids, F.col("_owner") == F.col("_erased"), "left_anti")
        replace_partitions(rows.select(*table.columns), path, partition_col, expect=None if owner is None else touched)
    return held.groupBy(F.col("_erased").alias("shopper_id")).agg(F.sum("rows").alias("rows"))


def erasure_log(erased: DataFrame, counts: dict[str, DataFrame]) -> DataFrame:
    """One row per erased shopper with the rows that each table lost or cleared, 0 where it had none."""
    for name, rows in counts.items():
        erased = erased.join(rows.withColumnRenamed("rows", name), "shopper_id", "left")
    return erased.fillna(0, list(counts))
