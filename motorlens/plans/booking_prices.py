"""Bookings joined to prices, fees and re-keyed stock."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.config import FINANCED_LABELS, MARKETPLACE, MarketplaceConfig
from motorlens.functions.attributes import listing_details
from motorlens.functions.keys import vin_key
from motorlens.operators.joins import membership_flag
from motorlens.operators.ranking import top_by_struct
from motorlens.operators.sequences import bucketed_as_of
from motorlens.plans.booking_metrics import is_financed
from motorlens.plans.bookings import WON_PREFIXES, ledger_stock_id, stage_is
from motorlens.plans.inventory import listing_offers


def price_at_booking(facts: DataFrame, listings: DataFrame, offers: DataFrame) -> DataFrame:
    """Listing price in force when each booking was made (as-of join by stock, split by
    day so a heavily booked stock is not one task).

    The offer in force is the latest one created at or before the booking, by created
    then updated time, then the larger amount.
    """
    stock_of_listing = listings.select("listing_id", F.col("stock_id").cast("string").alias("stock_id"))
    priced = listing_offers(offers).join(stock_of_listing, "listing_id").select(
        "stock_id", "created_at", "updated_at", "amount", F.col("created_at").alias("priced_at")
    )
    events = facts.select("booking_id", "stock_id", "created_at")
    return bucketed_as_of(
        events, priced, "stock_id", "created_at", "created_at", ["updated_at", "amount"],
        ["amount", "priced_at"],
    ).select("booking_id", "stock_id", F.col("amount").alias("price"), "priced_at")


def rekeyed_deliveries(
    listings: DataFrame, ledger_lines: DataFrame, facts: DataFrame, opportunities: DataFrame
) -> DataFrame:
    """Deliveries of consigned cars that the platform bought and relisted under a new stock.

    Old stock: a consigned listing with a VIN. New stock: an item receipt with the same VIN
    and a different stock id. The delivery is the earliest delivery on the new stock, else
    the earliest close date of its won opportunities.
    """
    old = listings.where(F.lower(F.trim(F.col("business_module"))) == "third_party").select(
        vin_key(listing_details(F.col("details"))["vin"]).alias("vin"),
        F.col("stock_id").cast("string").alias("old_stock"),
    ).dropna()
    new = ledger_lines.where(F.col("transaction_type") == "ItemRcpt").select(
        vin_key(F.col("vin")).alias("vin"), ledger_stock_id(ledger_lines).alias("new_stock")
    ).dropna()
    pairs = old.join(new, "vin").where(F.col("old_stock") != F.col("new_stock")).distinct()
    delivered = facts.groupBy(F.col("stock_id").alias("new_stock")).agg(
        F.min("delivered_final").alias("_delivered")
    )
    won_opp = opportunities.where(stage_is(F.col("stage"), F.col("status"), WON_PREFIXES)).select(
        "opportunity_id", "closed_on"
    )
    won = (
        facts.select("opportunity_id", F.col("stock_id").alias("new_stock"))
        .join(won_opp, "opportunity_id")
        .groupBy("new_stock")
        .agg(F.min("closed_on").alias("_won"))
    )
    j = pairs.join(delivered, "new_stock", "left").join(won, "new_stock", "left")
    return j.select(
        "vin",
        "old_stock",
        "new_stock",
        F.coalesce("_delivered", "_won").alias("delivered_on"),
        F.when(F.col("_delivered").isNotNull(), "delivery")
        .when(F.col("_won").isNotNull(), "won")
        .otherwise("none")
        .alias("source"),
    )


def service_fees(
    delivered: DataFrame,
    indexed: DataFrame,
    listings: DataFrame,
    formalization: DataFrame,
    flat_fees: Mapping[int, float] | None = None,
    tiers: Sequence[tuple[float, float]] = (),
    financed_labels: Sequence[str] = FINANCED_LABELS,
    cfg: MarketplaceConfig = MARKETPLACE,
) -> DataFrame:
    """Channel fee per delivered booking.

    Agencies earn a flat fee; the fleet dealer earns ``list_price * percent / 100`` of the
    highest tier whose lower bound is at most the km-adjusted index. Zero, with the first
    matching reason, when returned, financed, the VIN carries a loan, the dealer sold the
    car directly, or the dealer has no fee contract.
    """
    flat_fees = dict(flat_fees or {})
    by_stock = indexed.select(
        F.col("stock_id").cast("string").alias("stock_id"), "to_adjusted", "list_price", "listing_id"
    )
    by_stock = top_by_struct(by_stock, ["stock_id"], ["listing_id"], ["to_adjusted", "list_price"])
    status = top_by_struct(
        listings.select(F.col("stock_id").cast("string").alias("stock_id"), "updated_at", "listing_id", "status"),
        ["stock_id"], ["updated_at", "listing_id"], ["status"],
    ).withColumnRenamed("status", "_listing_status")
    loans = formalization.select(vin_key(F.col("vin")).alias("vin"))
    df = delivered.join(by_stock, "stock_id", "left").join(status, "stock_id", "left")
    df = membership_flag(df, loans, ["vin"], "_loan")
    if flat_fees:
        fee_map = F.create_map(*[x for k, v in flat_fees.items() for x in (F.lit(int(k)).cast("bigint"), F.lit(v).cast("decimal(20,2)"))])
        flat = fee_map[F.col("dealer_id")]
    else:
        flat = F.lit(None).cast("decimal(20,2)")
    is_fleet = F.coalesce(F.col("dealer_id") == F.lit(cfg.fleet_dealer_id), F.lit(False))
    pct_expr = F.lit(None).cast("double")
    for bound, pct in sorted(tiers):
        pct_expr = F.when(F.col("to_adjusted") >= F.lit(float(bound)), F.lit(float(pct))).otherwise(pct_expr)
    fleet_fee = F.coalesce(F.col("list_price") * pct_expr.cast("decimal(10,4)") / F.lit(100), F.lit(0))
    reason = (
        F.when(F.col("returned") == 1, "returned")
        .when(is_financed(F.col("payment_method"), financed_labels), "financed")
        .when(F.col("_loan"), "loan")
        .when(F.upper(F.col("_listing_status")) == "SOLD_BY_DEALER", "direct")
        .when(flat.isNull() & ~is_fleet, "no_contract")
    )
    fee = F.when(reason.isNotNull(), F.lit(0)).when(is_fleet, fleet_fee).otherwise(flat)
    return df.select(
        "booking_id",
        "dealer_id",
        F.round(fee.cast("decimal(30,6)"), 2).cast("decimal(20,2)").alias("fee"),
        reason.alias("excluded_reason"),
    )
