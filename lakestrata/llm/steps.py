"""Building blocks shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.session import stored


def numbered_rows(docs: DataFrame) -> DataFrame:
    """The rows of a table as ``doc``, each with a ``row`` number of its own, written so that the numbers hold."""
    return stored(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-documents")


def numbered(df: DataFrame, group: str, order: list[str], to: str, parts: int = 256) -> DataFrame:
    """Number the rows of each ``group`` without gaps from 0, in column ``to``.

    A group may hold most of the table, so it is never sorted as a whole. Rows fall into
    ``parts`` hashed parts, each part is numbered on its own, and a running total over the
    small table of part sizes shifts every part behind those before it.
    """
    rows = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = (rows.groupBy(group, "_part").agg(F.count("*").alias("_n"))
             .select(group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift")))
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    return (rows.withColumn("_place", place).join(shift, [group, "_part"])
            .withColumn(to, F.col("_place") - 1 + F.col("_shift")).drop("_part", "_place", "_shift"))


def split_blocks(members: DataFrame, group: list[str], weight: str, key: str, most: int) -> DataFrame:
    """Give members of a group to blocks in which every two of them meet, none much over twice ``most``.

    A group within the limit is one block. A larger one is cut into parts of about ``most``
    by a hash of ``key``, and each pair of parts is a block. Adds ``block``, ``part`` (the
    member's own part) and ``across`` (whether the block is a pair of different parts). A
    member of a group of p parts comes out p times.
    """
    sizes = members.groupBy(*group).agg(F.ceil(F.sum(weight) / F.lit(most)).cast("int").alias("_parts"))
    return (members.join(sizes, group).withColumn("part", F.pmod(F.xxhash64(key), F.col("_parts")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
            .withColumn("block", F.xxhash64(*group, F.least("part", "_other"), F.greatest("part", "_other")))
            .withColumn("across", F.col("part") != F.col("_other")).drop("_parts", "_other"))


def block_tables(batches: Iterable[pa.RecordBatch], key: str = "block") -> Iterator[pa.Table]:
    """The rows of each key, from batches that come sorted by it."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if held and keys[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = keys[start]
    if held:
        yield pa.Table.from_batches(held)


def words_in(text: Column) -> Column:
    """Number of words: runs of anything but space, tab and line breaks. Null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
