"""Day-bucketed ordered operators against plain Python on made-up timelines with one hot
key spread over many days, ties within a day and NULL values."""

import datetime as dt
import random

from pyspark.sql import functions as F

from motorlens.operators.joins import as_of_value
from motorlens.operators.sequences import adjacent_changes, bucketed_as_of, running_count, sequence_number
from motorlens.plans.sales import cancellation_fee_chains


def _rows(seed=11, n=400):
    rng = random.Random(seed)
    base = dt.datetime(2025, 1, 1)
    out = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else f"k{rng.randint(0, 20)}"
        ts = base + dt.timedelta(days=rng.randint(0, 30), hours=rng.choice([0, 5, 5, 23]))
        out.append((key, ts, f"id{i:04d}", rng.choice([None, 1, 2, 2, 3]), rng.random() < 0.3))
    return out


def _sorted_by_key(rows):
    by = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2])):
        by.setdefault(r[0], []).append(r)
    return by


def test_running_count_and_sequence(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, id string, v int, f boolean")
    got_before = {r["id"]: r["n"] for r in running_count(df, "k", "ts", ["id"], F.col("f"), "n").collect()}
    got_seq = {r["id"]: r["s"] for r in sequence_number(df, "k", "ts", ["id"], "s").collect()}
    for key, seq in _sorted_by_key(rows).items():
        seen = 0
        for i, r in enumerate(seq):
            assert got_before[r[2]] == seen
            assert got_seq[r[2]] == i + 1
            seen += 1 if r[4] else 0


def test_adjacent_changes(spark):
    rows = _rows(seed=5)
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, id string, v int, f boolean").where("v is not null")
    got = {r["k"]: r["changes"] for r in adjacent_changes(df, "k", "ts", ["id"], "v").collect()}
    for key, seq in _sorted_by_key([r for r in rows if r[3] is not None]).items():
        want = sum(1 for a, b in zip(seq, seq[1:]) if a[3] != b[3])
        assert got[key] == want, key


def test_bucketed_as_of_equals_single_window_version(spark):
    rng = random.Random(2)
    base = dt.datetime(2025, 3, 1)
    facts = [("hot" if i % 2 else f"s{rng.randint(0, 5)}", base + dt.timedelta(hours=rng.randint(0, 600)), rng.randint(0, 2), rng.randint(1, 99))
             for i in range(150)]
    events = [(f"e{i}", "hot" if i % 2 else f"s{rng.randint(0, 6)}", base + dt.timedelta(hours=rng.randint(0, 700))) for i in range(120)]
    fdf = spark.createDataFrame(facts, "key string, ts timestamp_ntz, upd int, price int")
    edf = spark.createDataFrame(events, "eid string, key string, ts timestamp_ntz")
    a = {r["eid"]: r["price"] for r in bucketed_as_of(edf, fdf, "key", "ts", "ts", ["upd", "price"], ["price"]).collect()}
    b = {r["eid"]: r["price"] for r in as_of_value(edf, fdf, "key", "ts", "ts", ["upd", "price"], ["price"]).collect()}
    assert a == b
    for eid, key, ts in events:
        cands = [f for f in facts if f[0] == key and f[1] <= ts]
        assert a[eid] == (max(cands, key=lambda f: (f[1], f[2], f[3]))[3] if cands else None)


def test_fee_chains_follow_deliveries(spark):
    d = dt.datetime
    # Made-up customer histories: a delivery closes a chain; NULL emails stand alone.
    rows = [
        ("b1", "a@example.com", d(2025, 1, 1), None, dt.date(2025, 1, 5), "third_party"),
        ("b2", "a@example.com", d(2025, 1, 10), dt.date(2025, 1, 20), None, "third_party"),
        ("b3", "a@example.com", d(2025, 2, 1), None, dt.date(2025, 2, 3), "fbk"),
        ("b4", "b@example.com", d(2025, 1, 1), None, dt.date(2025, 1, 2), "fbk"),
        ("b5", "b@example.com", d(2025, 1, 3), dt.date(2025, 1, 9), None, "fbk"),
        ("b6", None, d(2025, 1, 1), None, dt.date(2025, 1, 2), "fbk"),
    ]
    df = spark.createDataFrame(rows, "booking_id string, email string, created_at timestamp_ntz, delivered_final date, cancelled_final date, car_type string")
    got = {(r["customer"], r["chain_no"]): (r["first_booking_id"], r["last_booking_id"], r["ended"], r["fee_is_channel_income"])
           for r in cancellation_fee_chains(df).collect()}
    assert got == {
        ("a@example.com", 0): ("b1", "b2", "delivery", True),
        ("a@example.com", 1): ("b3", "b3", "cancelled", True),
        ("b@example.com", 0): ("b4", "b5", "delivery", False),
        ("b6", 0): ("b6", "b6", "cancelled", True),
    }
