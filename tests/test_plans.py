"""Plan checks: no Python UDFs, no Cartesian products, filters reach the scans."""

import datetime as dt
import importlib

import pytest

JOBS = [
    ("bookings", ["sell_through_event", "booking_sla", "category_report", "classify_bookings", "sell_through_breakdown", "month_to_date_change", "compare_tables"]),
    ("inventory", ["current_inventory", "service_fees", "price_bands", "reconcile_inventory", "price_trend", "dealer_region_map"]),
    ("demand", ["dealer_daily_views", "traffic_kpis", "hub_appointments", "approx_unique_viewers", "listing_lifecycle", "channel_traffic_share"]),
    ("lending", ["lead_funnel", "agency_activity", "leaderboard", "loan_cycle_times"]),
    ("sales", ["sales_type", "cancellation_fee_chains", "revenue_recognition"]),
]
CASES = [(m, n) for m, names in JOBS for n in names]


@pytest.mark.parametrize("module,name", CASES, ids=[f"{m}.{n}" for m, n in CASES])
def test_plan_is_jvm_only_and_join_free_of_cross_products(spark, sf0001, module, name):
    df = getattr(importlib.import_module(f"motorlens.jobs.{module}"), name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_period_filters_reach_the_page_view_scan(spark, sf0001):
    from motorlens.jobs import demand

    df = demand.daily_views(spark, sf0001, as_of=dt.date(2026, 7, 1))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(viewed_at" in text and "LessThan(viewed_at" in text


def test_top_per_key_combines_before_the_shuffle(spark):
    from motorlens.operators.ranking import top_by_struct

    # Made-up rows where one key holds a third of everything.
    rows = [("hot" if i % 3 == 0 else f"k{i}", i, f"id{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "k string, v int, id string")
    plan = top_by_struct(df, ["k"], ["v", "id"], ["v", "id"])._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    assert "Window" not in plan


def test_booking_dedup_has_no_window_over_customers(spark, sf0001):
    from motorlens.jobs import bookings

    plan = bookings.dedup_bookings(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_window_top_one_is_limited_before_the_shuffle(spark):
    from pyspark.sql import functions as F

    from motorlens.operators.ranking import latest_per_key

    # Made-up rows where one key holds a third of everything.
    df = spark.createDataFrame([("hot" if i % 3 == 0 else f"k{i}", i) for i in range(300)], "k string, v int")
    plan = latest_per_key(df, ["k"], [F.col("v").desc()])._jdf.queryExecution().executedPlan().toString()
    head, _, below = plan.partition("Exchange")
    assert "WindowGroupLimit" in below and "Partial" in below


def test_stock_days_are_never_broadcast_to_bookings(spark, sf0001):
    from motorlens.jobs import bookings

    plan = bookings.booking_day_region(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_bookings_and_their_days_are_never_broadcast(spark, sf0001):
    from motorlens.jobs import bookings

    plan = bookings.overlapping_bookings(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    broadcast = [line for line in plan.splitlines() if "BroadcastHashJoin" in line]
    assert "SortMergeJoin" in plan and not broadcast


def test_visits_are_counted_in_unmerged_partitions(spark, sf0001):
    from motorlens.jobs import demand

    plan = demand.site_visits(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
