"""Clustering a table on several columns (Z-order) while keeping every row.

Each clustering column is cut into ranges of about equally many rows, and the bits of the
range numbers are interleaved into a Z-value. Its leading bits name the file, so a file holds
whole ranges of each column and min/max statistics let lookups on any of them skip most files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 6


def z_value(ranks: Sequence[Column]) -> Column:
    """Interleave the low ``BITS`` bits of each rank, the first column's bits leading."""
    out = F.lit(0)
    for bit in reversed(range(BITS)):
        for rank in ranks:
            out = F.shiftleft(out, 1).bitwiseOR(F.shiftright(rank, bit).bitwiseAND(F.lit(1)))
    return out


def _rank(value: Column, bounds: Sequence) -> Column:
    """How many of the bounds lie below the value."""
    if not bounds:
        return F.lit(0)
    return F.when(value.isNull(), 0).otherwise(F.size(F.filter(F.lit(list(bounds)), lambda bound: bound < value)))


def with_z_value(df: DataFrame, columns: Sequence[str], name: str = "_z") -> DataFrame:
    """Add the Z-value column. Nulls take part as the lowest value."""
    shares = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    # One row: the bounds between the ranges of each column.
    bounds = df.agg(*[F.percentile_approx(c, shares, 1000).alias(c) for c in columns]).first()
    return df.withColumn(name, z_value([_rank(F.col(c), bounds[c] or []) for c in columns]))


def clustered_layout(df: DataFrame, columns: Sequence[str], partition_col: str, files_per_partition: int) -> DataFrame:
    """Rows arranged so that writing them partitioned by ``partition_col`` yields at most
    ``files_per_partition`` files per partition (rounded down to a power of two), each a narrow
    range of every column. A task writes one file for each of its partitions, so no two files of a
    partition share a task."""
    file_bits = min(files_per_partition.bit_length() - 1, BITS * len(columns))
    files = 1 << file_bits
    groups = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // files)
    task = F.pmod(F.xxhash64(partition_col), F.lit(groups)) * files + F.shiftright("_z", BITS * len(columns) - file_bits)
    return (with_z_value(df, columns).repartitionById(groups * files, task.cast("int"))
            .sortWithinPartitions(partition_col, "_z").select(*df.columns))


def rewrite_clustered(df: DataFrame, target_path: str, columns: Sequence[str], partition_col: str,
                      files_per_partition: int = 8) -> None:
    """Write ``df`` to ``target_path`` clustered on ``columns``; the rows are unchanged."""
    (clustered_layout(df, columns, partition_col, files_per_partition)
     .write.mode("overwrite").partitionBy(partition_col).parquet(target_path))
