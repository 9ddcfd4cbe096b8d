"""Sale types and stored results on hand-written rows, weekly figures against monthly ones."""

import datetime as dt

from pyspark.sql import functions as F

from motorlens.jobs import bookings as jb
from motorlens.jobs import operations as jo
from motorlens.operators.graph import linked_components
from motorlens.plans.sales import sales_type


def test_sale_type_takes_the_receipt_before_the_delivery(spark):
    def day(d):
        return dt.date(2026, 1, d)

    delivered = spark.createDataFrame(
        [("early", "1", day(10), 0), ("late", "1", day(30), 0), ("never", "2", day(10), 0)],
        "booking_id string, stock_id string, delivered_final date, b2b int",
    )
    receipts = spark.createDataFrame(
        [("1", day(20), 1, "Instant Offer", "Retail", None), ("1", day(28), 2, "Instant Offer", "Retail", None)],
        "stock_id string, received_on date, line_id long, offer_type string, supply_type string, deal_name string",
    )
    got = {r.booking_id: (r.purchased_on, r.aging_days, r.sale_type) for r in sales_type(delivered, receipts).collect()}
    assert got == {"early": (None, None, "retail"), "late": (day(28), 2, "seven_day_offer"), "never": (None, None, "retail")}


def test_weeks_add_up_to_months(spark, sf0001):
    counts = ["deliveries", "returns", "net_deliveries", "booking_cancels", "total_cancels"]
    totals = [
        sorted(map(tuple, job(spark, sf0001).groupBy("bucket").agg(*(F.sum(c) for c in counts)).collect()))
        for job in (jb.sell_through_weekly, jb.sell_through_event)
    ]
    assert totals[0] == totals[1]
    assert jb.sell_through_weekly(spark, sf0001).where(F.dayofweek("week") != 2).count() == 0


def test_daily_snapshot_honours_its_date(spark, sf0001, tmp_path):
    as_of = dt.date(2026, 1, 1)
    stored = jo.daily_snapshot(spark, sf0001, as_of=as_of, path=str(tmp_path / "s")).drop("as_of")
    assert sorted(map(str, stored.collect())) == sorted(map(str, jb.sell_through_event(spark, sf0001, as_of=as_of).collect()))
    empty = jo.daily_snapshot(spark, sf0001, as_of=dt.date(2000, 1, 1), path=str(tmp_path / "s"))
    assert empty.collect() == []


def test_long_shuffled_chain_is_one_component(spark):
    ids = spark.range(2000).select(F.col("id").alias("i"), F.xxhash64("id").alias("a"), F.xxhash64(F.col("id") + 1).alias("b"))
    labels = linked_components(ids).agg(F.count("*"), F.count_distinct("label"), F.min("label"), F.min("node")).first()
    assert labels[0] == 2001 and labels[1] == 1 and labels[2] == labels[3]
