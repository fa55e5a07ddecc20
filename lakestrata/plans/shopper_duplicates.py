"""Shoppers recorded more than once under the same email, or under a similar name and email."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.operators.components import connected_components
from lakestrata.session import stored


def _one_character_less(text: Column) -> Column:
    """The text itself and the text without any one of its characters. Texts at most one edit apart share one of these."""
    return F.transform(F.sequence(F.lit(0), F.length(text)),
                       lambda i: F.concat(F.substring(text, F.lit(1), F.greatest(i - 1, F.lit(0))), F.substring(text, i + 1, F.length(text))))


def _halves(text: Column) -> Column:
    """Beginnings and ends of about half the text. Texts at most one edit apart share one of these."""
    def cut(size: Column) -> list[Column]:
        half = F.floor(size / 2).cast("int")
        return [F.concat(F.lit("<"), F.substring(text, F.lit(1), half)), F.concat(F.lit(">"), F.right(text, size - half))]
    return F.array_distinct(F.array(*cut(F.length(text)), *cut(F.length(text) - 1)))


def similar_records(records: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between records whose names and emails both differ by at most one inserted, deleted or replaced character.

    Only records that share a part of both are compared, so neither a common name nor a shared mailbox is
    costly. Records equal in both are compared as one.
    """
    people = records.where("name <> '' and email <> ''").groupBy("name", "email").agg(F.min("shopper_id").alias("id"))
    shared = F.explode(F.flatten(F.transform(_one_character_less(F.col("email")), lambda e: F.transform(_halves(F.col("name")), lambda n: F.xxhash64(e, n)))))
    # A record has some hundred keys. The planner's size estimate leaves that out and would broadcast them all, so they are merged, by id alone.
    keyed = people.select(shared.alias("_key"), "id")
    pairs = (keyed.withColumnRenamed("id", "id_a").hint("merge").join(keyed.withColumnRenamed("id", "id_b"), "_key")
             .where("id_a < id_b").select("id_a", "id_b").distinct())
    for side in "ab":
        pairs = pairs.hint("merge").join(people.withColumnsRenamed({c: f"{c}_{side}" for c in people.columns}), f"id_{side}")
    return (pairs.where((F.levenshtein("email_a", "email_b", 1) >= 0) & (F.levenshtein("name_a", "name_b", 1) >= 0))
            .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")))


def duplicate_groups(shoppers: DataFrame) -> DataFrame:
    """Records of shoppers that are linked, directly or through others, in groups of two or more.

    Records are linked by an equal email, or by a name (whatever its case) and an email that each differ by at most one
    character. Null and empty values match nothing. Returns ``shopper_id``, ``group_id`` (the smallest id of the
    group) and ``group_size``.
    """
    records = stored(shoppers.select("shopper_id", F.lower("full_name").alias("name"), "email"), "shopper-records")
    mailboxes = records.where("email <> ''").groupBy("email").agg(F.min("shopper_id").alias("a"), F.count("*").alias("records")).where("records > 1")
    same = records.join(mailboxes, "email").select("a", F.col("shopper_id").alias("b"))
    groups = connected_components(same.unionByName(similar_records(records)))
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "component").select(F.col("node").alias("shopper_id"), F.col("component").alias("group_id"), "group_size")
