"""Facts of shoppers that appear or vanish after their purchases, and the erasure of deleted shoppers."""

import datetime as dt
import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from lakestrata.functions.keys import UNKNOWN_KEY
from lakestrata.plans import erasure, gold, late_shoppers, silver
from lakestrata.sinks.partitions import read_table, replace_partitions


def _tables(spark, data_dir, *names):
    return [spark.read.parquet(f"{data_dir}/odd/{name}.parquet") for name in names]


def _files(path):
    return {os.path.relpath(f, path) for f in glob.glob(f"{path}/*=*/*.parquet")}


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _walked(facts, snapshot, changes):
    """The repair report by a plain walk over the commit dates."""
    known, last, report = set(snapshot), {}, Counter()
    for day in sorted({c.day for c in changes}):
        before = set(known)
        for c in (c for c in changes if c.day == day):
            if c.change_seq >= last.get(c.shopper_id, -1):
                last[c.shopper_id] = c.change_seq
                (known.discard if c.op == "d" else known.add)(c.shopper_id)
        for shopper, date in facts:
            if (shopper in known) != (shopper in before):
                report[day, date, shopper in known] += 1
    return {(day, date, report[day, date, True], report[day, date, False]) for day, date, _ in report}


def test_daily_batches_rewrite_only_the_dates_of_changed_shoppers(spark, scratch):
    # Made-up sales of shoppers 1 to 3, of whom only the first is known at the start.
    sales = [("a", 1, 1), ("b", 2, 2), ("c", 2, 2), ("d", 3, 3), ("e", None, 4)]
    rows = spark.createDataFrame([(e, dt.datetime(2024, 1, day, 12), c, 1, 1, 5.0, 1) for e, c, day in sales],
                                 "event_id string, event_time timestamp, customer_id long, store_id long, product_id long, amount double, quantity int")
    late_shoppers.build_facts(rows, spark.createDataFrame([(1,)], "shopper_id long"), spark.createDataFrame([(1,)], "store_id long"),
                              spark.createDataFrame([(1,)], "product_id long"), scratch)

    def batch(day, *changes):
        rows = spark.createDataFrame([(*c, dt.datetime(2024, 2, day)) for c in changes], "change_seq long, shopper_id long, op string, committed_at timestamp")
        return [tuple(r)[1:] for r in late_shoppers.repair_facts(rows, scratch).orderBy("date_key").collect()]

    before = _files(f"{scratch}/fact")
    assert batch(1, (5, 2, "c"), (6, 3, "c"), (7, 3, "d")) == [(20240102, 2, 0)]
    assert {f.split("/")[0] for f in before ^ _files(f"{scratch}/fact")} == {"date_key=20240102"}
    assert batch(2, (8, 1, "d"), (4, 2, "d")) == [(20240101, 0, 1)]
    assert {r.event_id for r in late_shoppers.read_facts(spark, scratch).where(F.col("shopper_key") != UNKNOWN_KEY).collect()} == {"b", "c"}
    assert {r[0] for r in late_shoppers.unknown_shoppers(spark, scratch).collect()} == {1, 3}


def test_erasure_clears_ids_once_and_keeps_other_partitions(spark, scratch):
    # Made-up rows; shopper 2 was deleted, shopper 3 deleted and created again.
    changes = spark.createDataFrame([(1, 2, "d"), (2, 3, "d"), (3, 3, "c"), (1, 2, "d")], "change_seq long, shopper_id long, op string")
    erased = erasure.deleted_shoppers(changes)
    assert [r[0] for r in erased.collect()] == [2]
    sales = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), ("b", 2, "y"), ("c", 3, "y"), ("d", 2, None), ("e", None, "z")],
                                  "event_id string, customer_id long, part string")
    for target, copy in ((f"{scratch}/sales", False), (f"{scratch}/copied", True)):
        if not copy:
            replace_partitions(sales, target, "part")
        before = _files(target)
        table = sales if copy else read_table(spark, target)
        assert [tuple(r) for r in erasure.erase(table, erased, target, "part", copy=copy).collect()] == [(2, 3)]
        wanted = sales.withColumn("customer_id", F.when(F.col("customer_id") != 2, F.col("customer_id")))
        assert _same(read_table(spark, target).select(*sales.columns), wanted)
        after = _files(target)
        assert copy or {f for f in before if f[:6] in ("part=x", "part=z")} <= after
        assert erasure.erase(read_table(spark, target), erased, target, "part").count() == 0 and _files(target) == after


def test_erasure_removes_rows_about_a_shopper(spark, scratch):
    # Made-up message keys, among them one that is no text.
    rows = spark.createDataFrame([(bytearray(b"2"), 1), (bytearray(b"02"), 1), (bytearray(b"\xff"), 1), (None, 1), (bytearray(b"2"), 2)], "key binary, part int")
    replace_partitions(rows, scratch, "part")
    erased = spark.createDataFrame([(2,), (9,)], "shopper_id long")
    gone = erasure.erase(read_table(spark, scratch), erased, scratch, "part", owner=erasure.id_in_text(F.col("key")))
    assert [tuple(r) for r in erasure.erasure_log(erased, {"messages": gone}).orderBy("shopper_id").collect()] == [(2, 2), (9, 0)]
    assert sorted((bytes(r.key) if r.key else None, r.part) for r in read_table(spark, scratch).where("key is not null").collect()) == [(b"02", 1), (b"\xff", 1)]
    assert read_table(spark, scratch).count() == 3
