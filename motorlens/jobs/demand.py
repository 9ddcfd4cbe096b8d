"""Traffic, opportunity, appointment and funnel jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.config import MARKETPLACE, MarketplaceConfig
from motorlens.jobs.context import Bookings, data_end
from motorlens.operators.filters import in_period
from motorlens.plans import audience
from motorlens.plans import booking_metrics as bm
from motorlens.plans import bookings as bk
from motorlens.plans import demand as dm
from motorlens.plans import durations
from motorlens.plans import funnel as fn
from motorlens.plans import identity
from motorlens.plans import inventory as inv
from motorlens.plans import lifecycle
from motorlens.session import ensure_checkpoint_dir
from motorlens.sources import sinks
from motorlens.sources.tables import Tables


def _months_back(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 - months, 12)
    m += 1
    last = [31, 29 if y % 4 == 0 and (y % 100 != 0 or y % 400 == 0) else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][m - 1]
    return dt.date(y, m, min(d.day, last))


def daily_views(
    spark: SparkSession, data_dir: str, as_of=None, stock_ids: DataFrame | None = None
) -> DataFrame:
    """Views and published flag per stock-day over the six months before ``as_of``."""
    t = Tables(spark, data_dir)
    as_of = as_of or data_end(t)
    out = dm.daily_views(t.page_views, t.inventory_history, _months_back(as_of, 6), as_of, stock_ids)
    return out.drop("viewers")


def _all_daily_views(t: Tables) -> DataFrame:
    return dm.daily_views(t.page_views, t.inventory_history)


def dealer_daily_views(
    spark: SparkSession, data_dir: str, start=None, viewer: str = "visitor_id", daily: DataFrame | None = None
) -> DataFrame:
    """Per day and dealer: published cars, views and per-car unique viewers.

    ``daily`` are the daily views, if they have been computed already.
    """
    t = Tables(spark, data_dir)
    if daily is None:
        daily = dm.daily_views(t.page_views, t.inventory_history, start=start, viewer=viewer)
    dealers = dm.dealer_stocks_of_listings_and_purchases(t.listings, bk.purchased_stocks(t.ledger_lines))
    return dm.dealer_daily_views(daily, dealers, start)


def views_per_car(
    spark: SparkSession, data_dir: str, start=None, end=None, stock_ids: DataFrame | None = None,
    viewer: str = "visitor_id",
) -> DataFrame:
    """Published days and unique viewers per stock, region and hub."""
    t = Tables(spark, data_dir)
    return dm.views_per_car(t.page_views, t.inventory_history, start, end, stock_ids, viewer)


def _avg_inventory(t: Tables) -> DataFrame:
    return inv.average_inventory(inv.daily_inventory(t.inventory_history, t.listings))


def traffic_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly traffic figures."""
    t = Tables(spark, data_dir)
    return dm.traffic_kpis(_all_daily_views(t), t.page_views, _avg_inventory(t))


def _interests(t: Tables, cfg: MarketplaceConfig, start=None, end=None) -> DataFrame:
    return dm.opportunity_interests(
        t.opportunities, t.interests, t.listings, t.inventory_history,
        bk.purchased_stocks(t.ledger_lines, cfg), start, end, cfg,
    )


def opportunity_interests(
    spark: SparkSession, data_dir: str, start=None, end=None, cfg: MarketplaceConfig = MARKETPLACE
) -> DataFrame:
    """Eligible cars of interest of retail opportunities created in a period."""
    return _interests(Tables(spark, data_dir), cfg, start, end)


def daily_opportunities(
    spark: SparkSession, data_dir: str, as_of=None, cfg: MarketplaceConfig = MARKETPLACE
) -> DataFrame:
    """Distinct retail opportunities per consigned stock and day, twelve months back."""
    t = Tables(spark, data_dir)
    as_of = as_of or data_end(t, "opportunities", "created_at")
    return dm.daily_opportunities(
        t.opportunities, t.interests, t.listings, _months_back(as_of, 12), as_of, cfg
    )


def _appointments(t: Tables, cfg: MarketplaceConfig, start=None, end=None) -> DataFrame:
    return dm.hub_appointments(
        t.appointments, t.opportunities, t.listings, t.inventory_history,
        bk.purchased_stocks(t.ledger_lines, cfg), start, end, cfg,
    )


def hub_appointments(
    spark: SparkSession, data_dir: str, start=None, end=None, cfg: MarketplaceConfig = MARKETPLACE
) -> DataFrame:
    """Live in-hub car appointments, one per opportunity and stock."""
    return _appointments(Tables(spark, data_dir), cfg, start, end)


def opportunity_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly interest rows and distinct opportunities."""
    return dm.opportunity_kpis(_interests(Tables(spark, data_dir), MARKETPLACE))


def appointment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly appointment figures against average inventory."""
    t = Tables(spark, data_dir)
    return dm.appointment_kpis(_appointments(t, MARKETPLACE), _avg_inventory(t))


def report_inputs(b: Bookings, write: bool = False):
    """Daily facts of the monthly reports.

    With ``write`` each is computed once and written to the shared folder, for reports
    whose several sections read the same facts; a single report leaves them lazy, since a
    fact read by one branch gains nothing from a copy.
    """
    t, s = b.t, b.spark
    facts = (
        ("daily_inventory", inv.daily_inventory(t.inventory_history, t.listings)),
        ("daily_views", _all_daily_views(t)),
        ("opportunity_interests", _interests(t, b.cfg)),
        ("hub_appointments", _appointments(t, b.cfg)),
    )
    return tuple(sinks.materialize(s, df, name) if write else df for name, df in facts)


def marketplace_funnel(spark: SparkSession, data_dir: str, facts: tuple[DataFrame, ...] | None = None) -> DataFrame:
    """One row per month from inventory to net deliveries with step conversions.

    ``facts`` are the ``report_inputs`` and the materialized bookings, if they exist already.
    """
    b = Bookings(spark, data_dir)
    t = b.t
    daily_inv, daily, interests, appts, bookings = facts or (*report_inputs(b), b.materialized())
    avg = inv.average_inventory(daily_inv)
    return fn.marketplace_funnel(
        avg,
        dm.traffic_kpis(daily, t.page_views, avg),
        dm.opportunity_kpis(interests),
        dm.appointment_kpis(appts, avg),
        bm.booking_volume(bookings, b.cfg.financed_labels),
        bm.sell_through_event(bookings),
    )


def dealer_scorecard(spark: SparkSession, data_dir: str, facts: tuple[DataFrame, ...] | None = None) -> DataFrame:
    """Monthly scorecard per dealer; ``facts`` as for ``marketplace_funnel``."""
    b = Bookings(spark, data_dir)
    daily_inv, daily, interests, appts, bookings = facts or (*report_inputs(b), b.materialized())
    return fn.dealer_scorecard(
        daily_inv, daily, interests, appts, bookings, bookings, dm.listing_dealers(b.t.listings)
    )


def approx_unique_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct viewers per listing and month."""
    return dm.approx_unique_viewers(Tables(spark, data_dir).page_views)


def visitor_identity_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor ids grouped into persons through shared devices and user ids."""
    ensure_checkpoint_dir(spark)
    return identity.visitor_identity_graph(Tables(spark, data_dir).page_views)


def person_unique_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct persons and visitors per listing and month."""
    ensure_checkpoint_dir(spark)
    pv = Tables(spark, data_dir).page_views
    persons = sinks.materialize(spark, identity.visitor_identity_graph(pv), "persons")
    return identity.person_unique_viewers(pv, persons)


def channel_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of car-page traffic that goes to consigned cars."""
    t = Tables(spark, data_dir)
    return dm.channel_traffic_share(_all_daily_views(t), t.listings)


def listing_lifecycle(spark: SparkSession, data_dir: str, cfg: MarketplaceConfig = MARKETPLACE) -> DataFrame:
    """First day of every step of each consigned listing, from loading to delivery."""
    b = Bookings(spark, data_dir, cfg)
    t, facts = b.t, b.facts

    def seen(rows: DataFrame, step: str, day: Column) -> DataFrame:
        return rows.select("stock_id", F.lit(step).alias("step"), day.alias("day"))

    steps = (("booked", "booked_on"), ("delivered", "delivered_final"))
    outcomes = F.explode(F.array(*[F.struct(F.lit(step).alias("step"), F.col(c).alias("day")) for step, c in steps]))
    return lifecycle.listing_lifecycle(t.listings, [
        seen(inv.publication_span(t.inventory_history), "published", F.col("first_published_on")),
        seen(dm.keyed_by_stock(t.page_views), "viewed", F.to_date("viewed_at")),
        seen(_interests(t, cfg), "wanted", F.to_date("opportunity_created_at")),
        seen(_appointments(t, cfg), "appointment", F.to_date("created_at")),
        facts.select("stock_id", outcomes.alias("_e")).select("stock_id", "_e.*"),
    ])


def site_visits(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Monthly visits to the car pages: length, pages and cars."""
    return durations.site_visits(Tables(spark, data_dir).page_views, gap_minutes)


def dealer_shared_viewers(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Estimated number of viewers that each two dealers share, between two dates (inclusive)."""
    t = Tables(spark, data_dir)
    views = in_period(t.page_views, "viewed_at", start, end)
    return audience.shared_viewers(audience.dealer_viewers(views, t.listings))


def views_of_gone_cars(spark: SparkSession, data_dir: str, as_of=None, months: int = 3) -> DataFrame:
    """Cars that buyers still open although they are no longer published."""
    t = Tables(spark, data_dir)
    return dm.views_of_gone_cars(t.page_views, t.inventory_history, as_of or data_end(t), months)
