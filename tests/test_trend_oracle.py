"""Breakdowns, trends, regions and table comparison against reference SQL, and their own rules on
small rows."""

import datetime as dt
import importlib
import os

import pytest
from oracle import assert_same, duck

from motorlens.operators.compare import compare_tables
from motorlens.plans import booking_metrics as bm
from motorlens.plans import regions
from motorlens.plans import trend_sql as q

CASES = [
    ("bookings", "booking_day_region", q.BOOKING_DAY_REGION_SQL),
    ("inventory", "dealer_region_map", q.DEALER_REGION_MAP_SQL),
    ("bookings", "sell_through_breakdown", q.SELL_THROUGH_BREAKDOWN_SQL),
    ("bookings", "month_to_date_change", q.MONTH_TO_DATE_CHANGE_SQL),
    ("bookings", "compare_tables", q.COMPARE_TABLES_SQL),
    ("demand", "channel_traffic_share", q.CHANNEL_TRAFFIC_SHARE_SQL),
    ("demand", "listing_lifecycle", q.LISTING_LIFECYCLE_SQL),
    ("inventory", "price_trend", q.PRICE_TREND_SQL),
    ("lending", "loan_cycle_times", q.LOAN_CYCLE_TIMES_SQL),
    ("bookings", "channel_definitions", q.CHANNEL_DEFINITIONS_SQL),
    ("bookings", "periods_to_date", q.PERIODS_TO_DATE_SQL),
    ("demand", "views_of_gone_cars", q.VIEWS_OF_GONE_CARS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, sf001, tables, module, name, sql):
    folder = os.path.join(os.path.dirname(sf001), tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    job = getattr(importlib.import_module(f"motorlens.jobs.{module}"), name)
    assert_same(job(spark, folder), duck(folder), sql)


def test_compared_tables_report_gaps_and_repeated_keys(spark):
    left = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (None, "x")], "k int, v string")
    right = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d")], "k int, v string")
    row = compare_tables(left, right, ["k"], ["v"]).first().asDict()
    assert row == {
        "column_name": "v", "matched": 2, "left_only": 1, "right_only": 1, "equal": 1, "differing": 0,
        "left_null": 1, "right_null": 0, "coverage_pct": pytest.approx(200 / 3),
    }
    with pytest.raises(Exception, match="key repeats within a side: 1"):
        compare_tables(left.union(left.where("k = 1")), right, ["k"], ["v"]).collect()


def test_end_of_month_compares_with_all_of_a_shorter_month(spark):
    day = dt.date
    rows = [("core", day(2026, 2, 28)), ("core", day(2026, 2, 1)), ("none", day(2026, 3, 31)), ("core", day(2026, 4, 1))]
    outcomes = spark.createDataFrame(
        [(b, d, None, None, None, 1) for b, d in rows],
        "bucket string, booked_on date, cancelled_on date, delivered_final date, returned_on date, is_unique int",
    )
    change = {(r["bucket"], r["metric"]): r for r in bm.month_to_date_change(outcomes, day(2026, 3, 31)).collect()}
    assert len(change) == 20
    everyone = change["all", "gross_bookings"]
    assert (everyone["to_date"], everyone["last_month"], everyone["last_month_to_date"]) == (1, 2, 2)
    assert everyone["vs_last_month_pct"] == -50.0
    assert change["partner", "returns"]["vs_last_month_pct"] is None


def test_districts_of_the_capital_are_one_region(spark):
    days = [("7", dt.date(2026, 1, d), r) for d, r in [(1, "cdmx norte"), (2, "CDMX"), (3, "Puebla"), (3, "Puebla"), (4, None)]]
    history = spark.createDataFrame([(*x, "AVAILABLE", 1) for x in days], "stock_id string, day date, region string, status string, published int")
    listings = spark.createDataFrame([(1, 7, 10), (2, 8, 11), (3, 7, 5001)], "listing_id long, stock_id long, dealer_id long")
    found = sorted(tuple(r) for r in regions.dealer_region_map(listings, history, 5001).collect())
    assert found == [(10, "CDMX", 2, 2), (11, None, 0, 0)]
