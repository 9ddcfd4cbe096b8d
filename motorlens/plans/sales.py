"""Sales of bought cars: purchase volume, sale types, revenue recognition and the
cancellation-fee decision on customer booking chains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlens.config import MARKETPLACE, MarketplaceConfig
from motorlens.functions.time import month_start
from motorlens.operators.sequences import running_count
from motorlens.plans.bookings import ledger_stock_id


def purchase_volume(ledger_lines: DataFrame, cfg: MarketplaceConfig = MARKETPLACE) -> DataFrame:
    """Distinct bought stocks per receipt month and supply type."""
    l = ledger_lines.where(
        (F.col("transaction_type") == "ItemRcpt")
        & (F.col("subsidiary") == cfg.subsidiary)
        & (F.col("account") == cfg.inventory_account)
        & F.col("received_on").isNotNull()
    ).select(ledger_stock_id(ledger_lines).alias("stock_id"), "received_on", "supply_type")
    return (
        l.where(F.col("stock_id").isNotNull())
        .groupBy(month_start(F.col("received_on")).alias("month"), "supply_type")
        .agg(F.count_distinct("stock_id").alias("purchases"))
    )


def item_receipts(ledger_lines: DataFrame, cfg: MarketplaceConfig = MARKETPLACE) -> DataFrame:
    """Dated item receipts of bought stocks with their offer type, supply type and deal."""
    return ledger_lines.where(
        (F.col("transaction_type") == "ItemRcpt")
        & (F.col("subsidiary") == cfg.subsidiary)
        & (F.col("account") == cfg.inventory_account)
        & F.col("received_on").isNotNull()
    ).select(
        ledger_stock_id(ledger_lines).alias("stock_id"), "received_on", "line_id", "offer_type",
        "supply_type", "deal_name",
    ).where(F.col("stock_id").isNotNull())


def purchase_behind_sale(delivered: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per delivered booking the latest receipt of its stock on or before the delivery. A car
    received only later wasn't the platform's own when it was sold, and has no row."""
    before = delivered.select("booking_id", "stock_id", "delivered_final").join(receipts, "stock_id").where(
        F.col("received_on") <= F.col("delivered_final")
    )
    latest = F.max(F.struct("received_on", "line_id", "offer_type", "supply_type", "deal_name"))
    return before.groupBy("booking_id").agg(latest.alias("_r")).select(
        "booking_id", F.col("_r.received_on").alias("purchased_on"), "_r.offer_type", "_r.supply_type", "_r.deal_name"
    )


SALE_TYPES = (
    "seven_day_offer", "fleet_deal", "fleet_bulk", "bulk", "b2b_supply",
    "aging_le_30", "aging_le_170", "aging_gt_170", "retail",
)


def sales_type(
    delivered: DataFrame,
    receipts: DataFrame,
    offer_pattern: str = "instant offer",
    bulk_pattern: str = "bulk",
    fleet_supply: str = "Fleet",
    b2b_supply: str = "B2B Bulk",
    quick_days: int = 7,
) -> DataFrame:
    """One of nine sale types per delivered booking, first matching rule top-down.

    aging_days runs from the latest item receipt before the delivery to the delivery. Rules: an instant offer
    resold within ``quick_days``; a fleet purchase with a deal name; any other fleet
    purchase; a bulk offer; B2B bulk supply; then by aging (30 days only for non-B2B
    bookings, 170 days), and retail when the platform hadn't bought the car by then.
    """
    j = delivered.join(purchase_behind_sale(delivered, receipts), "booking_id", "left")
    aging = F.datediff(F.col("delivered_final"), F.col("purchased_on"))
    offer = F.lower(F.col("offer_type"))
    b2b = F.coalesce(F.col("b2b") == 1, F.lit(False))
    label = (
        F.when(F.coalesce(offer.contains(offer_pattern) & (aging <= quick_days), F.lit(False)), "seven_day_offer")
        .when(F.coalesce((F.col("supply_type") == fleet_supply) & F.col("deal_name").isNotNull(), F.lit(False)), "fleet_deal")
        .when(F.coalesce(F.col("supply_type") == fleet_supply, F.lit(False)), "fleet_bulk")
        .when(F.coalesce(offer.contains(bulk_pattern), F.lit(False)), "bulk")
        .when(F.coalesce(F.col("supply_type") == b2b_supply, F.lit(False)), "b2b_supply")
        .when(F.coalesce(~b2b & (aging <= 30), F.lit(False)), "aging_le_30")
        .when(F.coalesce(aging <= 170, F.lit(False)), "aging_le_170")
        .when(F.coalesce(aging > 170, F.lit(False)), "aging_gt_170")
        .otherwise("retail")
    )
    return j.select(
        "booking_id", "stock_id", F.col("delivered_final").alias("sale_on"), "purchased_on",
        aging.alias("aging_days"), label.alias("sale_type"),
    )


def revenue_recognition(delivered: DataFrame, invoices: DataFrame) -> DataFrame:
    """Monthly recognised deliveries, signed: +1 at the later of delivery and invoice,
    -1 in the month of a later return (a credit on an earlier sale).

    A car can be sold again after a return. A delivery's own invoice is the latest one of its
    stock before the stock's next delivery. A delivery without an invoice is recognised on its
    delivery date; bookings that were never delivered are excluded. ``invoices`` has
    (stock_id, invoiced_on).
    """
    dates = invoices.groupBy("stock_id").agg(F.collect_set("invoiced_on").alias("_invoiced"))
    later = Window.partitionBy("stock_id").orderBy(F.unix_date("delivered_final")).rangeBetween(1, Window.unboundedFollowing)
    d = delivered.where(F.col("delivered_final").isNotNull()).select("stock_id", "delivered_final", "returned_on")
    d = d.withColumn("_next", F.when(F.col("stock_id").isNotNull(), F.min("delivered_final").over(later))).join(dates, "stock_id", "left")
    own = F.filter("_invoiced", lambda on: F.col("_next").isNull() | (on < F.col("_next")))
    d = d.withColumn("invoiced_on", F.array_max(own))
    recognised_on = F.when(
        F.col("invoiced_on").isNull(), F.col("delivered_final")
    ).otherwise(F.greatest("delivered_final", "invoiced_on"))
    events = d.select(
        F.explode(
            F.array(
                F.struct(recognised_on.alias("on"), F.lit(1).alias("sign")),
                F.when(
                    F.col("returned_on").isNotNull(),
                    F.struct(F.greatest(F.col("returned_on"), recognised_on).alias("on"), F.lit(-1).alias("sign")),
                ),
            )
        ).alias("e")
    ).where(F.col("e").isNotNull())
    return events.groupBy(month_start(F.col("e.on")).alias("month")).agg(
        F.count_if(F.col("e.sign") == 1).alias("recognised"),
        F.count_if(F.col("e.sign") == -1).alias("credits"),
        F.sum("e.sign").cast("bigint").alias("net"),
    )


def cancellation_fee_chains(facts: DataFrame, channel_car_types: Sequence[str] = ("third_party",)) -> DataFrame:
    """Customer booking chains and whether their cancellation fee is channel income.

    A customer's bookings in time order form chains; a delivery closes a chain and the
    next booking opens a new one. A chain's fee counts as channel income when the chain
    ends in a channel delivery, or ends in a cancellation with no replacement booking.
    Bookings without an email are chains of their own. The chain number is a running
    count of earlier deliveries, computed per customer and day so one customer with a
    huge history is still spread over many tasks.
    """
    f = facts.select(
        "booking_id", "email", "created_at", "delivered_final", "cancelled_final",
        F.coalesce(F.lower(F.trim(F.col("car_type"))).isin([c.lower() for c in channel_car_types]), F.lit(False)).alias("_channel"),
    )
    known = f.where(F.col("email").isNotNull())
    keyed = running_count(
        known, "email", "created_at", ["booking_id"], F.col("delivered_final").isNotNull(), "chain_no"
    ).select("*", F.col("email").alias("customer"))
    solo = f.where(F.col("email").isNull()).select("*", F.lit(0).cast("bigint").alias("chain_no"), F.col("booking_id").alias("customer"))
    rows = keyed.unionByName(solo)
    last = F.max(F.struct("created_at", "booking_id", "delivered_final", "cancelled_final", "_channel"))
    chains = rows.groupBy("customer", "chain_no").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("cancelled_final").isNotNull()).alias("cancellations"),
        F.min(F.struct("created_at", "booking_id")).alias("_first"),
        last.alias("_last"),
    )
    ended = (
        F.when(F.col("_last.delivered_final").isNotNull(), "delivery")
        .when(F.col("_last.cancelled_final").isNotNull(), "cancelled")
        .otherwise("open")
    )
    channel_delivery = (ended == "delivery") & F.col("_last._channel")
    return chains.select(
        F.col("customer"),
        F.col("chain_no").cast("bigint").alias("chain_no"),
        F.col("_first.booking_id").alias("first_booking_id"),
        F.col("_last.booking_id").alias("last_booking_id"),
        "bookings",
        "cancellations",
        ended.alias("ended"),
        channel_delivery.alias("channel_delivery"),
        ((F.col("cancellations") > 0) & (channel_delivery | (ended == "cancelled"))).alias("fee_is_channel_income"),
    )
