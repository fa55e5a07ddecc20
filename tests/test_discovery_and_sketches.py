"""Found rules, duplicate shoppers and sketch answers against exact answers in plain Python."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from lakestrata.plans import approx, discovery, landing, silver
from lakestrata.plans.discovery import discovered_rules
from lakestrata.plans.shopper_duplicates import duplicate_groups, similar_records


def plain_rules(rows, columns):
    rows = list(set(rows))
    n, rules = len(rows), set()
    keys = {c for k, c in enumerate(columns) if n - len({r[k] for r in rows}) <= 0.05 * n}
    rules |= {("key", c, None, n - len({r[columns.index(c)] for r in rows})) for c in keys}
    for (i, a), (j, b) in combinations(enumerate(columns), 2):
        pairs = Counter((r[i], r[j]) for r in rows)
        if not {a, b} & keys and n - len(pairs) <= 0.05 * n:
            rules.add(("key", f"{a},{b}", None, n - len(pairs)))
        for side, c, other in ((0, a, b), (1, b, a)):
            most = defaultdict(int)
            for pair, count in pairs.items():
                most[pair[side]] = max(most[pair[side]], count)
            if c not in keys and n - sum(most.values()) <= 0.05 * n:
                rules.add(("determines", c, other, n - sum(most.values())))
    return rules


def test_planted_rules_are_found_with_their_exceptions(spark):
    rng = random.Random(4)
    columns = ["id", "city", "region", "day", "place", "note"]
    rows = []
    for k in range(600):
        city = rng.choice([None, *range(12)])
        region = "none" if city is None else f"r{city % 4}" if rng.random() > 0.02 else "r9"
        rows.append((k if rng.random() > 0.03 else 0, city, region, k // 20, k % 20, rng.choice(["x", "y", None])))
    rows += rows[:50]
    found = discovered_rules(spark.createDataFrame(rows, "id long, city long, region string, day long, place long, note string")).collect()
    wanted = plain_rules(rows, columns)
    assert {tuple(r)[:4] for r in found} == wanted and len(found) == len(wanted)
    assert {("key", "day,place", None, 0), ("key", "id", None)} <= wanted | {r[:3] for r in wanted} and any(r[1:3] == ("city", "region") for r in wanted)
    assert discovered_rules(spark.createDataFrame([], "a long, b string")).count() == 0


def test_only_pairs_that_may_hold_a_rule_are_counted_over_all_rows(spark, monkeypatch):
    rng = random.Random(5)
    columns = ["id", "city", "region", "size", "colour"]
    rows = [(k, city, city % 5, rng.randrange(6), rng.randrange(4)) for k in range(2000) for city in [rng.randrange(20)]]
    counted, count = [], discovery._pair_facts
    monkeypatch.setattr(discovery, "_pair_facts", lambda some, pairs: counted.append((some.count(), list(pairs))) or count(some, pairs))
    found = discovered_rules(spark.createDataFrame(rows, ", ".join(f"{c} long" for c in columns))).collect()
    assert {tuple(r)[:4] for r in found} == plain_rules(rows, columns)
    assert [pairs for size, pairs in counted if size == len(rows)] == [[("city", "region")]]


def test_two_columns_that_are_null_in_turn_form_a_key(spark):
    rows = [row for k in range(300) for row in ((k, None), (None, k))]
    found = discovered_rules(spark.createDataFrame(rows, "a long, b long")).collect()
    assert {tuple(r)[:4] for r in found} == plain_rules(rows, ["a", "b"]) == {("key", "a,b", None, 0)}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return len(b) - len(a) <= 1 and (a[k:] == b[k + 1:] or a[k + 1:] == b[k + 1:])


def test_duplicate_shoppers_equal_a_search_of_all_pairs(spark):
    rng = random.Random(6)
    rows = []
    for k in range(260):  # made-up people whose names and emails differ in few characters
        name = rng.choice(["Ana", "Anna", "ann", "José", "Jose", "A", "b", None, "", "Jo"])
        email = rng.choice([None, "", "x", "".join(rng.choices("ab🙂", k=rng.randint(1, 9))) + "@m", "shared@m", "shred@m"])
        rows.append((k, name, email))
    label = {k: k for k, *_ in rows}
    for (a, name_a, email_a), (b, name_b, email_b) in combinations(rows, 2):
        if email_a and email_b and (email_a == email_b or name_a and name_b and one_edit(name_a.lower(), name_b.lower()) and one_edit(email_a, email_b)):
            low, high = sorted((label[a], label[b]))
            label = {k: low if v == high else v for k, v in label.items()}
    sizes = Counter(label.values())
    wanted = {(k, group, sizes[group]) for k, group in label.items() if sizes[group] > 1}
    found = duplicate_groups(spark.createDataFrame(rows, "shopper_id long, full_name string, email string")).collect()
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted) and len(set(label.values())) > 20


def test_returning_shoppers_are_within_the_error(spark, data_dir):
    rows = silver.transactions(spark.read.parquet(f"{data_dir}/sf0.01/txn_landing.parquet"))
    by_day = defaultdict(set)
    for day, shopper in rows.selectExpr("to_date(event_time)", "customer_id").distinct().collect():
        by_day[day].add(shopper)
    weeks = {day - dt.timedelta(days=day.weekday()) for day in by_day}
    found = {r.week_start: r for r in approx.returning_shoppers(approx.shopper_sketches(rows)).collect()}
    assert set(found) == weeks
    for start, got in found.items():
        week = set().union(*(by_day.get(start + dt.timedelta(days=k), set()) for k in range(7))) - {None}
        before = set().union(*(by_day.get(start - dt.timedelta(days=k), set()) for k in range(1, 29))) - {None}
        assert abs(got.shoppers_est - len(week)) <= 0.05 * len(week) + 1
        assert abs(got.returning_est - len(week & before)) <= 0.05 * len(week | before) + 1


def test_distribution_drift_is_within_the_error(spark):
    rng = np.random.default_rng(8)
    amounts = [rng.normal(10, 2, 6000), np.r_[rng.normal(8, 0.1, 3000), rng.normal(12, 0.1, 3000)], np.full(50, 10.0), np.array([]), np.array([3.0, np.nan])]
    days = [amounts[k] for k in (0, 0, 3, 0, 1, 2, 0, 4, 3, 0)]  # the second kind has nearly the first's mean and deviation
    rows = [(dt.date(2024, 1, 1 + 2 * k), float(a)) for k, day in enumerate(days) for a in day] + [(dt.date(2024, 1, 1 + 2 * k), None) for k in range(len(days))]
    found = landing.distribution_drift(spark.createDataFrame(rows, "partition_date date, amount double")).orderBy("partition_date").collect()
    for k, got in enumerate(found):
        day, base = (np.sort(a[~np.isnan(a)]) for a in (days[k], np.concatenate([np.array([]), *days[max(0, k - 7):k]])))
        assert (got.amounts, got.baseline_amounts) == (len(day), len(base))
        if k < 3 or not len(day):
            assert got.distance is None and not got.drifted
            continue
        at = np.concatenate([day, base])
        exact = np.abs(np.searchsorted(day, at, "right") / len(day) - np.searchsorted(base, at, "right") / len(base)).max()
        assert abs(got.distance - exact) < 0.01 and got.drifted == (got.distance > 0.1)
    assert found[4].drifted and len(found) == len(days)


def test_the_keys_of_similar_records_are_not_broadcast(spark):
    records = spark.createDataFrame([(1, "ana", "ana@mail.test")], "shopper_id long, name string, email string")  # made up
    plan = similar_records(records)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
