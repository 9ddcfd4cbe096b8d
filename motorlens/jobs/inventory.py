"""Inventory and pricing jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.config import MARKETPLACE, MarketplaceConfig
from motorlens.jobs.context import Bookings, data_end
from motorlens.plans import baselines
from motorlens.plans import booking_prices as bp
from motorlens.plans import durations
from motorlens.plans import inventory as inv
from motorlens.plans import regions
from motorlens.sources.tables import Tables


def current_inventory(spark: SparkSession, data_dir: str, cfg: MarketplaceConfig = MARKETPLACE) -> DataFrame:
    """One row per published consigned listing with prices, dealer and key dates."""
    t = Tables(spark, data_dir)
    return inv.current_inventory(t.listings, t.offers, t.guide_prices, t.inventory_history, cfg)


def daily_inventory(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Published AVAILABLE/BOOKED stock-days labelled consigned or retail."""
    t = Tables(spark, data_dir)
    return inv.daily_inventory(t.inventory_history, t.listings, start, end)


def average_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean published stock per day by month and channel."""
    return inv.average_inventory(daily_inventory(spark, data_dir))


def inventory_flow(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Cars loaded, first published and unpublished per month."""
    t = Tables(spark, data_dir)
    return inv.inventory_flow(t.listings, t.inventory_history, as_of or data_end(t))


def inventory_aging(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Days in inventory per listing, with an alert for old live cars."""
    t = Tables(spark, data_dir)
    return inv.inventory_aging(t.listings, t.inventory_history, as_of or data_end(t))


def price_index(
    spark: SparkSession,
    data_dir: str,
    as_of_year: int | None = None,
    sku_years: Mapping[str, int] | DataFrame | None = None,
    km_per_year: int = 20_000,
) -> DataFrame:
    """Price indices of current listings."""
    t = Tables(spark, data_dir)
    year = as_of_year or data_end(t).year
    cur = inv.current_inventory(t.listings, t.offers, t.guide_prices, t.inventory_history)
    return inv.price_index(cur, year, sku_years, km_per_year).drop("stock_id")


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listings over price bands, market-index bands and a traffic light."""
    return inv.price_bands(price_index(spark, data_dir))


def inventory_by_hub_type(spark: SparkSession, data_dir: str, brand: str = "rodar") -> DataFrame:
    """Monthly stock-days in own and partner hubs."""
    t = Tables(spark, data_dir)
    daily = inv.daily_inventory(t.inventory_history, t.listings)
    return inv.inventory_by_hub_type(daily, t.inventory_history, brand)


def price_history(spark: SparkSession, data_dir: str, stock_ids: DataFrame | None = None) -> DataFrame:
    """Every priced offer per stock in time order."""
    t = Tables(spark, data_dir)
    return inv.price_history(t.offers, t.listings, stock_ids)


def first_last_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and latest priced offer of each listing with change counts."""
    return inv.first_last_price(Tables(spark, data_dir).offers)


def historical_car_meta(spark: SparkSession, data_dir: str, stock_ids: DataFrame | None = None) -> DataFrame:
    """Latest mileage, region, hub, market price and first publication per stock."""
    t = Tables(spark, data_dir)
    return inv.historical_car_meta(t.inventory_history, t.listings, stock_ids)


def reconcile_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings reconciled against the latest daily snapshot."""
    t = Tables(spark, data_dir)
    return inv.reconcile_inventory(t.listings, t.inventory_history)


def price_at_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing price in force when each booking was made."""
    b = Bookings(spark, data_dir)
    return bp.price_at_booking(b.facts, b.t.listings, b.t.offers)


def rekeyed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries of consigned cars relisted under a new stock id after purchase."""
    b = Bookings(spark, data_dir)
    return bp.rekeyed_deliveries(b.t.listings, b.t.ledger_lines, b.facts, b.t.opportunities)


def service_fees(
    spark: SparkSession,
    data_dir: str,
    flat_fees: Mapping[int, float] | None = None,
    tiers: Sequence[tuple[float, float]] = (),
    sku_years: Mapping[str, int] | DataFrame | None = None,
    cfg: MarketplaceConfig = MARKETPLACE,
) -> DataFrame:
    """Channel fee per delivered booking."""
    b = Bookings(spark, data_dir, cfg)
    t = b.t
    cur = inv.current_inventory(t.listings, t.offers, t.guide_prices, t.inventory_history, b.cfg)
    indexed = inv.price_index(cur, data_end(t).year, sku_years, b.cfg.km_per_year)
    delivered = b.dealer_only().where(F.col("delivered") == 1)
    return bp.service_fees(
        delivered, indexed, t.listings, t.formalization, flat_fees, tiers, b.cfg.financed_labels, b.cfg
    )


def price_trend(
    spark: SparkSession, data_dir: str, sku_years: Mapping[str, int] | DataFrame | None = None, cfg: MarketplaceConfig = MARKETPLACE
) -> DataFrame:
    """Monthly price level of published cars against market and guide prices, per channel."""
    t = Tables(spark, data_dir)
    return inv.price_trend(t.inventory_history, t.listings, t.guide_prices, sku_years, cfg)


def dealer_region_map(spark: SparkSession, data_dir: str, fleet_dealer_id: int = MARKETPLACE.fleet_dealer_id) -> DataFrame:
    """Home region of each dealer, as ``resolve_region`` takes it."""
    t = Tables(spark, data_dir)
    return regions.dealer_region_map(t.listings, t.inventory_history, fleet_dealer_id)


def time_to_sale_curve(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Share of cars still unsold at each age, overall and per dealer."""
    t = Tables(spark, data_dir)
    return durations.time_to_sale_curve(inv.inventory_aging(t.listings, t.inventory_history, as_of or data_end(t), keep=("status", "dealer_id")))


def publication_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken periods of publication per car, with the breaks between them."""
    return durations.publication_spells(Tables(spark, data_dir).inventory_history)


def adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price level of published cars for an unchanged mix of models, ages and mileages."""
    t = Tables(spark, data_dir)
    return baselines.adjusted_price_index(t.inventory_history, t.skus)


def unusual_days(spark: SparkSession, data_dir: str, weeks: int = 8, threshold: float = 3.0) -> DataFrame:
    """Days on which page views, bookings or published stock left their usual range."""
    b = Bookings(spark, data_dir)
    t = b.t

    def per_day(metric: str, rows: DataFrame, day) -> DataFrame:
        return rows.groupBy(day.alias("day")).agg(F.count("*").alias("value")).where("day IS NOT NULL").select(F.lit(metric).alias("metric"), "day", "value")

    views = per_day("views", t.page_views.where("stock_id IS NOT NULL").distinct(), F.to_date("viewed_at"))
    booked = per_day("bookings", b.facts, F.col("booked_on"))
    stock = per_day("stock", inv.daily_inventory(t.inventory_history, t.listings), F.col("day"))
    return baselines.unusual_days(views.unionByName(booked).unionByName(stock), weeks, threshold)
