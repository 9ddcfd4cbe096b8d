"""Sales jobs: purchases, sale types, revenue recognition, fee chains and the KPI report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.config import MARKETPLACE, MarketplaceConfig
from motorlens.jobs.context import Bookings, data_end
from motorlens.jobs.demand import report_inputs
from motorlens.plans import booking_metrics as bm
from motorlens.plans import bookings as bk
from motorlens.plans import demand as dm
from motorlens.plans import funnel as fn
from motorlens.plans import inventory as inv
from motorlens.plans import invoices
from motorlens.plans import reports, sales
from motorlens.sources.tables import Tables


def purchase_volume(spark: SparkSession, data_dir: str, cfg: MarketplaceConfig = MARKETPLACE) -> DataFrame:
    """Cars the platform bought per month and supply type."""
    return sales.purchase_volume(Tables(spark, data_dir).ledger_lines, cfg)


def sales_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale type of each delivered booking."""
    b = Bookings(spark, data_dir)
    delivered = b.deduped.where(F.col("delivered_final").isNotNull()).drop("purchased_on")
    return sales.sales_type(delivered, sales.item_receipts(b.t.ledger_lines, b.cfg))


def revenue_recognition(
    spark: SparkSession, data_dir: str, invoice_types: Sequence[str] = ("Journal",)
) -> DataFrame:
    """Monthly recognised deliveries at the later of delivery and invoice, with credits.

    Invoices are the stock's ledger lines of ``invoice_types``, dated by their
    received_on.
    """
    b = Bookings(spark, data_dir)
    l = b.t.ledger_lines
    invoices = l.where(F.col("transaction_type").isin(list(invoice_types))).select(
        bk.ledger_stock_id(l).alias("stock_id"), F.col("received_on").alias("invoiced_on")
    ).where(F.col("stock_id").isNotNull() & F.col("invoiced_on").isNotNull())
    return sales.revenue_recognition(b.outcomes, invoices)


def cancellation_fee_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking chains per customer and whether the cancellation fee is channel income."""
    return sales.cancellation_fee_chains(Bookings(spark, data_dir).facts)


def kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and weekly scorecards, pricing snapshot and partner summary, long form.

    The booking chain and the daily facts are built once and checkpointed; every section
    then aggregates those copies.
    """
    b = Bookings(spark, data_dir)
    t = b.t
    as_of = data_end(t)
    daily_inv, daily, interests, appts = report_inputs(b, write=True)
    bookings = b.materialized()
    avg = inv.average_inventory(daily_inv)
    funnel = fn.marketplace_funnel(
        avg,
        dm.traffic_kpis(daily, t.page_views, avg),
        dm.opportunity_kpis(interests),
        dm.appointment_kpis(appts, avg),
        bm.booking_volume(bookings, b.cfg.financed_labels),
        bm.sell_through_event(bookings),
    )
    cur = inv.current_inventory(t.listings, t.offers, t.guide_prices, t.inventory_history, b.cfg)
    pricing = reports.pricing_snapshot(inv.price_index(cur, as_of.year), as_of)
    partners = fn.dealer_scorecard(
        daily_inv, daily, interests, appts, bookings, bookings, dm.listing_dealers(t.listings)
    )
    return reports.kpi_report(funnel, reports.weekly_bookings(bookings), pricing, partners)


def mistyped_vins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice VINs that no listing has, with their likely correction."""
    t = Tables(spark, data_dir)
    return invoices.mistyped_vins(t.sale_invoices, t.listings)


def invoice_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices and credits against deliveries and returns, car by car."""
    b = Bookings(spark, data_dir)
    return invoices.invoice_balance(b.outcomes, b.t.sale_invoices)
