"""Jobs that write tables: cleaning with quarantine, snapshots, exports and incremental
maintenance. Each returns the written table as read back."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.jobs.context import Bookings, data_end
from motorlens.jobs import bookings as jb
from motorlens.jobs import demand as jd
from motorlens.jobs import inventory as ji
from motorlens.jobs import sales as js
from motorlens.plans import audits
from motorlens.plans import booking_metrics as bm
from motorlens.plans.bookings import BOOKING_FACT_COLUMNS
from motorlens.plans.clean import CLEAN_BOOKING_COLUMNS, clean_rows
from motorlens.session import workspace
from motorlens.sources import sinks, snapshots
from motorlens.sources.tables import Tables
from motorlens.streaming import booking_upsert, snapshot_upsert
from motorlens.streaming.common import STATE_VERSION
from motorlens.streaming import daily_views as stream_views


def clean_bookings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed, normalized booking history; rows without a stock id go to quarantine."""
    out = out_dir or workspace(spark, "tables")
    rows = clean_rows(Tables(spark, data_dir).booking_history)
    sinks.replace_table(spark, rows.where(F.col("stock_id").isNull()), f"{out}/booking_quarantine")
    return sinks.replace_table(
        spark, rows.where(F.col("stock_id").isNotNull()).select(*CLEAN_BOOKING_COLUMNS), f"{out}/clean_bookings"
    )


def daily_snapshot(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date | None = None,
    force: bool = False,
    buckets: Sequence[str] | None = None,
    path: str | None = None,
) -> DataFrame:
    """Event-view sell-through stored per day and parameter set, reused while fresh. A given
    ``as_of`` also limits the outcomes that count to the days before it."""
    b, limit = Bookings(spark, data_dir), as_of
    as_of = as_of or data_end(b.t, "opportunities", "created_at")
    params = {"data_dir": data_dir, "buckets": tuple(buckets) if buckets else None, "limit": limit}
    return snapshots.snapshot(
        spark,
        path or workspace(spark, "snapshots/sell_through_event"),
        as_of,
        params,
        lambda: bm.sell_through_event(b.classified, buckets=buckets, as_of=limit),
        force=force,
    )


EXPORT_COLUMNS = (
    "booking_id", "stock_id", "email", "booked_on", "delivered_final", "cancelled_final",
    "returned_on", "category", "bucket",
)


def export_booking_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Booking facts with category and bucket, plus monthly sell-through, exported as
    Parquet, CSV and JSON; returns the Parquet copy read back."""
    b = Bookings(spark, data_dir)
    cats = b.classified.select("booking_id", "category", "bucket")
    facts = b.facts.join(cats, "booking_id", "left").select(*EXPORT_COLUMNS)
    ste = bm.sell_through_event(b.classified)
    root = sinks.export_tables(
        spark, {"booking_facts": facts, "sell_through": ste}, out_dir or workspace(spark, "exports/bookings")
    )
    return sinks.read_export(spark, root, "booking_facts", facts.schema, "parquet")


def stream_daily_views(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Daily views per listing kept current from the page-view stream."""
    return stream_views.run(spark, f"{data_dir.rstrip('/')}/page_views.parquet", work)


def stream_booking_upsert(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Clean bookings table maintained by upserting the booking stream."""
    return booking_upsert.run(spark, f"{data_dir.rstrip('/')}/booking_history.parquet", work)


def inventory_snapshot_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Stock-day inventory table after merging the snapshot loads.

    The whole snapshot is merged as one load, then its most recent day is merged again
    as a re-run, which must replace and not duplicate.
    """
    t = Tables(spark, data_dir)
    key = snapshots.parameter_key({"d": data_dir})
    path = table or sinks.job_table(spark, f"inventory_snapshot/{STATE_VERSION}/{key}")
    ih = t.inventory_history
    snapshot_upsert.merge_load(spark, ih, path, "snapshot")
    last = ih.agg(F.max("day")).first()[0]
    if last is not None:
        snapshot_upsert.merge_load(spark, ih.where(F.col("day") == F.lit(last)), path, "snapshot")
    return snapshot_upsert.read(spark, path)


def audit_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that joins between the tables would drop, per link."""
    return audits.audit_links(Tables(spark, data_dir), audits.LINKS)


FEEDS = {
    "marketplace_funnel": jd.marketplace_funnel,
    "dealer_scorecard": jd.dealer_scorecard,
    "booking_facts": lambda spark, data_dir: Bookings(spark, data_dir).facts.select(*BOOKING_FACT_COLUMNS),
    "booking_sla": jb.booking_sla,
    "current_inventory": ji.current_inventory,
    "average_inventory": ji.average_inventory,
    "dealer_daily_views": jd.dealer_daily_views,
    "appointment_kpis": jd.appointment_kpis,
    "price_bands": ji.price_bands,
    "purchase_volume": js.purchase_volume,
}
NULL_LIMITS = {("booking_facts", "stock_id"): 10, ("booking_facts", "vin"): 10, ("booking_facts", "email"): 10, ("current_inventory", "list_price"): 10}


def dashboard_export(spark: SparkSession, data_dir: str, out_dir: str | None = None, limits=None) -> DataFrame:
    """Refreshes the tables behind the dashboard and reports how complete each one is.

    The bookings and daily facts that several feeds read are computed once and written for them.
    """
    b = Bookings(spark, data_dir)
    facts = (*jd.report_inputs(b, write=True), b.materialized())
    shared = {"marketplace_funnel": {"facts": facts}, "dealer_scorecard": {"facts": facts}, "dealer_daily_views": {"daily": facts[1]}}
    feeds = {name: job(spark, data_dir, **shared.get(name, {})) for name, job in FEEDS.items()}
    return audits.refresh_feeds(spark, feeds, out_dir or workspace(spark, "dashboard"), NULL_LIMITS if limits is None else limits)
