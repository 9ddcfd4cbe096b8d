"""Booking jobs: facts, deduplication, outcomes, classification and booking metrics."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from motorlens.config import FINANCED_LABELS, MARKETPLACE, MarketplaceConfig
from motorlens.jobs.context import Bookings, data_end
from motorlens.operators import compare
from motorlens.plans import booking_metrics as bm
from motorlens.plans import bookings as bk
from motorlens.plans import durations
from motorlens.plans import regions
from motorlens.plans.clean import clean_rows
from motorlens.sources import sinks
from motorlens.sources.tables import Tables


def booking_facts(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """One clean row per live booking; written as a table and read back."""
    b = Bookings(spark, data_dir)
    facts = b.facts.select(*bk.BOOKING_FACT_COLUMNS)
    path = table_path or sinks.job_table(spark, "booking_facts")
    return sinks.replace_table(spark, facts, path)


def dedup_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One booking per (email, stock), a won booking first."""
    return Bookings(spark, data_dir).deduped.select(
        "booking_id", "email", "stock_id", "vin", "booked_on", "is_won", "n_bookings"
    )


def unique_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest booking per (email, vin) flagged unique, with the pair's first booking date."""
    return Bookings(spark, data_dir).unique.select(
        "booking_id", "email", "vin", "booked_on", "is_unique", "first_booked_on"
    )


def booking_outcomes(
    spark: SparkSession, data_dir: str, overrides_path: str | None = None
) -> DataFrame:
    """Outcome flags and dates per deduplicated booking after return overrides."""
    return Bookings(spark, data_dir, overrides_path=overrides_path).outcomes.select(
        *bk.OUTCOME_COLUMNS
    )


def purchased_stocks(
    spark: SparkSession,
    data_dir: str,
    cfg: MarketplaceConfig = MARKETPLACE,
    received_from=None,
    received_to=None,
) -> DataFrame:
    """Stocks the platform bought, from ledger item receipts."""
    t = Tables(spark, data_dir)
    return bk.purchased_stocks(t.ledger_lines, cfg, received_from, received_to)


def consignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (vin, email) pairs that ever booked a consigned car."""
    t = Tables(spark, data_dir)
    return bk.consignment_history(t.booking_history, t.listings)


def classify_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel category and business bucket per deduplicated booking."""
    return Bookings(spark, data_dir).classified.select(
        "booking_id", "bought", "same_customer", "listed", "category", "bucket"
    )


def resolve_dealer(spark: SparkSession, data_dir: str, cfg: MarketplaceConfig = MARKETPLACE) -> DataFrame:
    """Selling dealer per deduplicated booking."""
    b = Bookings(spark, data_dir, cfg)
    return bk.resolve_dealer(b.deduped, b.t.listings, b.purchased, b.cfg).select(
        "booking_id", "dealer_id", "dealer_source"
    )


def resolve_region(
    spark: SparkSession,
    data_dir: str,
    dealer_regions: dict[int, str] | DataFrame | None = None,
    hub_patterns: Sequence[tuple[str, str]] | None = None,
    cfg: MarketplaceConfig = MARKETPLACE,
) -> DataFrame:
    """Region per deduplicated booking (dealer, stock snapshot or delivery hub)."""
    b = Bookings(spark, data_dir, cfg)
    d = bk.resolve_dealer(b.deduped, b.t.listings, b.purchased, b.cfg)
    return bk.resolve_region(
        d, b.t.inventory_history, dealer_regions, hub_patterns, b.cfg
    ).select("booking_id", "dealer_id", "region", "region_source")


def sell_through_event(
    spark: SparkSession,
    data_dir: str,
    as_of=None,
    buckets: Sequence[str] | None = None,
    overrides_path: str | None = None,
) -> DataFrame:
    """Monthly event-view sell-through per business bucket."""
    b = Bookings(spark, data_dir, overrides_path=overrides_path)
    return bm.sell_through_event(b.classified, buckets=buckets, as_of=as_of)


def sell_through_weekly(
    spark: SparkSession, data_dir: str, as_of=None, buckets: Sequence[str] | None = None
) -> DataFrame:
    """Event-view sell-through per business bucket and ISO week, which starts on its Monday."""
    b = Bookings(spark, data_dir)
    return bm.sell_through_event(b.classified, buckets=buckets, as_of=as_of, grain="week")


def sell_through_cohort(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Cohort-view sell-through per bucket and booking month, with maturity."""
    b = Bookings(spark, data_dir)
    as_of = as_of or data_end(b.t, "opportunities", "created_at")
    return bm.sell_through_cohort(b.classified, as_of, b.cfg.maturity_days)


def booking_volume(
    spark: SparkSession, data_dir: str, financed_labels: Sequence[str] = FINANCED_LABELS
) -> DataFrame:
    """Monthly gross, unique, financed and active bookings."""
    return bm.booking_volume(Bookings(spark, data_dir).outcomes, financed_labels)


def deliveries_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross deliveries, returns and net per month in both views."""
    return bm.deliveries_by_month(Bookings(spark, data_dir).outcomes)


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation and return rates per booking month."""
    return bm.cancellation_rates(Bookings(spark, data_dir).outcomes)


def booking_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from booking to delivery and cancellation, overall and per dealer."""
    return bm.booking_sla(Bookings(spark, data_dir).dealer_only())


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of days to delivery per dealer."""
    return bm.approx_delivery_quantiles(Bookings(spark, data_dir).dealer_only())


def category_report(
    spark: SparkSession, data_dir: str, start=None, end=None, cfg: MarketplaceConfig = MARKETPLACE
) -> DataFrame:
    """Deliveries by bucket, category and source group with subtotals and total."""
    b = Bookings(spark, data_dir, cfg)
    return bm.category_report(b.with_dealer, start, end, b.cfg)


def sell_through_mom(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Month-on-month change of net sell-through and net deliveries per bucket."""
    return bm.sell_through_mom(sell_through_event(spark, data_dir, as_of=as_of))


def check_against_expected(
    spark: SparkSession, data_dir: str, expected: DataFrame, tolerance: float = 0.0
) -> DataFrame:
    """Compare event-view sell-through with stored validated values."""
    return bm.check_against_expected(sell_through_event(spark, data_dir), expected, tolerance)


def sell_through_by_region(
    spark: SparkSession,
    data_dir: str,
    dealer_regions: dict[int, str] | None = None,
    hub_patterns: Sequence[tuple[str, str]] | None = None,
) -> DataFrame:
    """Monthly event-view sell-through per bucket and booking region (NULL: unknown)."""
    b = Bookings(spark, data_dir)
    regions = bk.resolve_region(b.with_dealer, b.t.inventory_history, dealer_regions, hub_patterns, b.cfg)
    return bm.sell_through_event(regions, by=("bucket", "region"))


def sell_through_breakdown(
    spark: SparkSession, data_dir: str, brand: str | None = None, cfg: MarketplaceConfig = MARKETPLACE
) -> DataFrame:
    """Monthly event-view sell-through by dealer, category, payment method and hub type."""
    return bm.sell_through_breakdown(Bookings(spark, data_dir, cfg).with_dealer, cfg, brand)


def month_to_date_change(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 6, 15)) -> DataFrame:
    """The month so far against last month, whole and up to the same day."""
    return bm.month_to_date_change(Bookings(spark, data_dir).classified, as_of)


def booking_day_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region where each booked car stood on the day it was booked."""
    b = Bookings(spark, data_dir)
    return regions.booking_day_region(b.facts, b.t.inventory_history)


COMPARED_COLUMNS = ("stock_id", "vin", "email", "b2b", "car_type", "created_at", "cancelled_on", "returned_on")


def compare_tables(
    spark: SparkSession,
    data_dir: str,
    left: DataFrame | None = None,
    right: DataFrame | None = None,
    key: Sequence[str] = ("booking_id",),
    columns: Sequence[str] = COMPARED_COLUMNS,
) -> DataFrame:
    """Column-by-column comparison of two tables; by default the booking facts with the clean bookings."""
    b = Bookings(spark, data_dir)
    if right is None:
        right = clean_rows(b.t.booking_history).where("stock_id is not null")
    return compare.compare_tables(b.facts if left is None else left, right, key, columns)


def sell_through_forecast(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Expected final sell-through of each booking month and bucket."""
    b = Bookings(spark, data_dir)
    return durations.sell_through_forecast(b.classified, as_of or data_end(b.t))


def overlapping_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings of one car that different customers held at the same time."""
    return durations.overlapping_bookings(Bookings(spark, data_dir).facts)


def channel_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bookings of the channel by each of its three definitions, and how many they dispute."""
    b = Bookings(spark, data_dir)
    return bk.channel_definitions(b.deduped, b.t.listings, b.purchased)


def periods_to_date(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Quarter, year and last twelve months so far, against the same days a year earlier."""
    b = Bookings(spark, data_dir)
    return bm.periods_to_date(b.outcomes, as_of or data_end(b.t))
