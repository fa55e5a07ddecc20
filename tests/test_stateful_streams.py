"""Streams with state against plain Python, for any order and size of micro-batches and with repeated ones.

Micro-batches are handed to each job as the stream would, on small made-up messages.
"""

import datetime as dt
import random
from collections import defaultdict

import pytest

from lakestrata.streaming import orphans, sessions, silence, windows

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
MINUTE = dt.timedelta(minutes=1)
MESSAGE = ("topic string, partition int, offset long, kafka_ts timestamp, event_id string, timestamp long, event_time timestamp, "
           "amount double, customer_id long, product_id long")


def naive(time):
    return time and time.astimezone(dt.timezone.utc).replace(tzinfo=None)


def made_up_messages(rng, count=260):
    rows = []
    for offset in range(count):
        broker = START + rng.choice([0, 10, 29, 30, 31, 600, 3000, 12_000]) * MINUTE + rng.choice([0, 0, 1, 7]) * MINUTE
        event = rng.choice([None, broker, broker, broker - rng.choice([1, 100, 121, 3000]) * MINUTE])
        rows.append((rng.choice("ab"), rng.randrange(2), offset, broker, rng.choice([None, "e1", "e2", "e3"]),
                     int(event.timestamp() * 1000) if event else None, event, rng.choice([None, 1.0, 2.5, float("nan")]),
                     rng.choice([None, 1, 1, 1, 2, 3, 4]), rng.choice([None, 7, 8])))
    return rows


def feed(spark, process, rows, schema, path, rng):
    """Hand the rows over in batches of any size; one of them comes twice, as after a restart."""
    batch_id = 0
    while rows:
        size = rng.randint(1, len(rows))
        batch, rows = rows[:size], rows[size:]
        for _ in range(rng.choice([1, 2])):
            process(spark.createDataFrame(batch, schema), batch_id, path)
        batch_id += 1


@pytest.mark.parametrize("seed", [1, 2])
def test_ordered_windows_equal_the_rule_for_each_message(spark, scratch, seed):
    rng = random.Random(seed)
    rows = sorted(made_up_messages(rng), key=lambda r: (r[3], r[0], r[1], r[2]))
    feed(spark, windows.add_ordered_batch, rows, MESSAGE, scratch, rng)
    wanted, newest = defaultdict(lambda: [0, 0.0]), None
    for topic, _, _, _, _, _, event, amount, *_ in rows:
        if event and (newest is None or event >= newest - 120 * MINUTE):
            window = wanted[naive(event.replace(minute=0)), topic]
            window[0] += 1
            window[1] += amount if amount == amount and amount else 0
        newest = max(filter(None, (newest, event)), default=None)
    found = windows.read_ordered_metrics(spark, scratch).collect()
    assert {(naive(r.window_start.astimezone()), r.topic): [r.transactions, r.revenue] for r in found} == wanted and len(found) == len(wanted)


@pytest.mark.parametrize("seed", [1, 2])
def test_silences_are_found_in_any_order(spark, scratch, seed):
    rng = random.Random(seed)
    rows = made_up_messages(rng, 60)
    rng.shuffle(rows)
    feed(spark, lambda batch, k, path: silence.watch_batch(batch.withColumn("timestamp", batch.kafka_ts), k, path), rows, MESSAGE, scratch, rng)
    times, wanted, clock = defaultdict(list), set(), max(r[3] for r in rows)
    for topic, partition, _, broker, *_ in rows:
        times[topic, partition].append(broker)
    for (topic, partition), seen in times.items():
        seen.sort()
        for time, after in zip(seen, [*seen[1:], None]):
            if (after or clock) - time > 30 * MINUTE:
                wanted.add((topic, partition, naive(time), naive(time + 30 * MINUTE), naive(after)))
    found = silence.read_silences(spark, scratch).collect()
    assert {(r.topic, r.partition, *(naive(t and t.astimezone()) for t in tuple(r)[2:])) for r in found} == wanted and len(found) == len(wanted)


@pytest.mark.parametrize("seed", [1, 2])
def test_sessions_join_in_any_order(spark, scratch, seed):
    rng = random.Random(seed)
    rows = made_up_messages(rng, 120)
    rng.shuffle(rows)
    feed(spark, sessions.merge_session_batch, rows, MESSAGE, scratch, rng)
    events, wanted = defaultdict(list), set()
    for *_, event_id, _, event, _, customer, product in rows:
        if event and customer is not None:
            events[customer].append((event, event_id or "", product or 0))
    for customer, seen in events.items():
        session = []
        for event in [*sorted(seen), None]:
            if session and (event is None or event[0] - session[-1][0] > 30 * MINUTE):
                wanted.add((customer, naive(session[0][0]), naive(session[-1][0]), len(session), len({e[1] for e in session if e[1]}),
                            len({e[2] for e in session if e[2]})))
                session = []
            session.append(event)
    found = sessions.read_sessions(spark, scratch).collect()
    assert {(r.customer_id, naive(r.session_start.astimezone()), naive(r.session_end.astimezone()), *tuple(r)[3:]) for r in found} == wanted
    assert len(found) == len(wanted)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_orphans_come_out_once_in_any_order(spark, scratch, seed):
    rng = random.Random(seed)
    held = [(r[0], r[1], r[2], r[3], r[4], r[8], None) for r in made_up_messages(rng, 60) if r[8] is not None]
    changes = [(None, None, None, None, None, rng.choice([1, 2, 3]), START + rng.choice([0, 30, 5000, 13_080, 20_000]) * MINUTE) for _ in range(4)]
    rows = held + changes * 2
    rng.shuffle(rows)
    snapshot = spark.createDataFrame([(1,)], "shopper_id long")
    feed(spark, lambda batch, k, path: orphans.resolve_batch(batch, k, snapshot, path), rows, f"{orphans.HELD}, known_at timestamp", scratch, rng)
    known = {}
    for *_, customer, time in changes:
        known[customer] = min(time, known.get(customer, time))
    wanted = {}
    for _, _, offset, broker, _, customer, _ in held:
        time = known.get(customer)
        if customer != 1 and (time is None or time > broker):
            resolved = time is not None and time - broker <= dt.timedelta(days=7)
            wanted[offset] = ("resolved", naive(time)) if resolved else ("expired", None)
    found = orphans.read_orphans(spark, scratch).collect()
    assert {r.offset: (r.outcome, naive(r.known_at and r.known_at.astimezone())) for r in found} == wanted and len(found) == len(wanted)
