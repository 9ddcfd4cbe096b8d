"""Curves, forecasts, spells, overlaps and visits against reference SQL and plain loops."""

import datetime as dt
import importlib
import os
import random
import statistics

import pytest
from oracle import assert_same, duck

from motorlens.operators.aggregates import exact_median
from motorlens.operators.intervals import overlapping_pairs
from motorlens.plans import duration_sql as q
from motorlens.plans import durations

CASES = [
    ("inventory", "time_to_sale_curve", q.TIME_TO_SALE_CURVE_SQL),
    ("bookings", "sell_through_forecast", q.SELL_THROUGH_FORECAST_SQL),
    ("inventory", "publication_spells", q.PUBLICATION_SPELLS_SQL),
    ("bookings", "overlapping_bookings", q.OVERLAPPING_BOOKINGS_SQL),
    ("demand", "site_visits", q.SITE_VISITS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, sf001, tables, module, name, sql):
    folder = os.path.join(os.path.dirname(sf001), tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    job = getattr(importlib.import_module(f"motorlens.jobs.{module}"), name)
    assert_same(job(spark, folder), duck(folder), sql)


def test_overlaps_equal_all_pairs(spark):
    rng, first = random.Random(1), dt.date(2026, 1, 1)
    rows = []
    for i in range(300):
        start = first + dt.timedelta(rng.randrange(200))
        rows.append((f"p{i:03}", rng.choice(["x", "y", "z", None]), start, rng.choice([None, *(start + dt.timedelta(rng.randrange(-1, 40)) for _ in range(9))])))
    got = overlapping_pairs(spark.createDataFrame(rows, "id string, k string, s date, e date"), "k", "id", "s", "e").collect()
    never = dt.date(9999, 1, 1)
    want = {
        (a[0], b[0]) for a in rows for b in rows
        if a[0] < b[0] and a[1] and a[1] == b[1] and a[2] < (a[3] or never) and b[2] < (b[3] or never) and max(a[2], b[2]) < min(a[3] or never, b[3] or never)
    }
    assert len(got) == len(want) > 100 and {tuple(sorted(r)) for r in got} == want


def test_views_a_gap_apart_are_two_visits(spark):
    start = dt.datetime(2026, 1, 31, 23, 0)
    minutes = [0, 29.99, 59.99, 85, 200]  # the fourth view lies after midnight
    views = spark.createDataFrame([("v", start + dt.timedelta(minutes=m), "1") for m in minutes], "visitor_id string, viewed_at timestamp_ntz, stock_id string")
    got = [(str(r.month), r.visits, r.avg_pages, r.one_page_pct) for r in durations.site_visits(views).collect()]
    assert sorted(got) == [("2026-01-01", 2, 2.0, 0.0), ("2026-02-01", 1, 1.0, 100.0)]


def test_median_of_repeated_values(spark):
    rng = random.Random(2)
    rows = [(g, rng.choice([0.0, 0.0, rng.random() * 9])) for g in ["a"] * 101 + ["b"] * 60 + ["c"]] + [("d", None)]
    got = dict(exact_median(spark.createDataFrame(rows, "g string, v double"), "g", "v", "m").collect())
    assert got == {g: pytest.approx(statistics.median(v for k, v in rows if k == g)) for g in "abc"}
