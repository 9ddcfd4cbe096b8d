"""Incremental jobs: equal to the batch result, duplicates across batches once, late rows
in their own day, and a rerun from the checkpoint changes nothing."""

import datetime as dt
import decimal
import os
import tempfile

from pyspark.sql import functions as F

from motorlens.plans.demand import views_by_stock_day
from motorlens.sources.schemas import SCHEMAS
from motorlens.streaming import booking_upsert, snapshot_upsert


def _page_view_rows():
    t = dt.datetime
    # Made-up page views: a double-fired tag, a late row for an old day, a NULL stock.
    first = [
        ("1", t(2025, 3, 1, 10), "/a", "m1", "v1", None, "d1"),
        ("1", t(2025, 3, 1, 11), "/a", "m2", "v2", 7, "d2"),
        ("2", t(2025, 3, 2, 9), "/b", "m1", "v1", None, "d1"),
        (None, t(2025, 3, 2, 9), "/c", "m3", "v3", None, "d3"),
    ]
    second = [
        ("1", t(2025, 3, 1, 10), "/a", "m1", "v1", None, "d1"),
        ("1", t(2025, 2, 20, 8), "/a", "m4", "v4", None, "d4"),
        ("2.0", t(2025, 3, 2, 12), "/b", "m2", "v2", 7, "d2"),
        ("3", t(2025, 3, 3, 12), "/b", "m2", "v2", 7, "d2"),
    ]
    return first, second


def test_booking_upsert_is_idempotent(spark, sf0001):
    work = tempfile.mkdtemp(prefix="bk-work-")
    src = os.path.join(sf0001, "booking_history.parquet")
    one = booking_upsert.run(spark, src, work)
    two = booking_upsert.run(spark, src, work)
    assert one.count() == two.count() == one.select("booking_id").distinct().count()
    quarantine = booking_upsert.quarantined(spark, work)
    assert quarantine.where(F.col("stock_id").isNotNull()).count() == 0
    raw = spark.read.parquet(src).select("booking_id").distinct().count()
    assert one.count() + quarantine.count() == raw


def test_snapshot_merge_rerun_replaces(spark, sf0001):
    table = os.path.join(tempfile.mkdtemp(prefix="inv-"), "t")
    ih = spark.read.schema(SCHEMAS["inventory_history"]).parquet(os.path.join(sf0001, "inventory_history.parquet"))
    snapshot_upsert.merge_load(spark, ih, table, "history")
    first = sorted(tuple(r) for r in snapshot_upsert.read(spark, table).collect())
    day = ih.agg(F.max("day")).first()[0]
    snapshot_upsert.merge_load(spark, ih.where(F.col("day") == day), table, "history")
    second = sorted(tuple(r) for r in snapshot_upsert.read(spark, table).collect())
    assert first == second
    keys = ih.select("stock_id", "day").distinct().count()
    assert len(second) == keys


def test_revised_load_replaces_and_other_loads_merge(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="inv-"), "t")

    def load(published, price):
        row = ("5", dt.date(2026, 1, 2), "AVAILABLE", published, "H", "R", "S", None, None, decimal.Decimal(price), "MX")
        return spark.createDataFrame([row], SCHEMAS["inventory_history"])

    def stored():
        return [(r["published"], int(r["list_price"])) for r in snapshot_upsert.read(spark, table).collect()]

    snapshot_upsert.merge_load(spark, load(1, 9000), table, "morning")
    snapshot_upsert.merge_load(spark, load(0, 8000), table, "morning")
    assert stored() == [(0, 8000)]
    snapshot_upsert.merge_load(spark, load(1, 7000), table, "evening")
    assert stored() == [(1, 8000)]


def test_later_batches_replace_rows_of_the_same_booking(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/booking_history.parquet").where("stock_id IS NOT NULL").dropDuplicates(["booking_id"]).limit(50).cache()
    one = rows.orderBy("booking_id").limit(1)
    table, rejected = str(tmp_path / "t"), str(tmp_path / "r")
    for number, batch in enumerate([rows, one.withColumn("customer_name", F.lit("x")).withColumn("stock_id", F.lit(77.0)), one.limit(0)]):
        booking_upsert.process_batch(batch, number, table, rejected)
    booking_upsert.process_batch(rows, 0, table, rejected)  # a replay
    stored = {r.booking_id: r.stock_id for r in spark.read.parquet(table).collect()}
    assert spark.read.parquet(table).count() == len(stored) == rows.count()
    assert stored[one.first().booking_id] == "77" and list(stored.values()).count("77") == 1
