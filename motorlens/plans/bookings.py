"""Marketplace bookings: from the raw booking history to classified, deduplicated outcomes.

The chain is one lazy plan::

    booking_facts -> dedupe_bookings -> mark_unique -> booking_outcomes
        -> classify_bookings / resolve_dealer / resolve_region

Each step adds columns and keeps one row per booking, so metrics can pick the pieces they
need and Catalyst prunes the rest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.config import LOST_PREFIXES, MARKETPLACE, WON_PREFIXES, MarketplaceConfig
from motorlens.functions.attributes import listing_details
from motorlens.functions.keys import (
    email_key,
    parse_flag,
    stock_key,
    stock_key_from_item_name,
    vin_key,
)
from motorlens.functions.time import business_date
from motorlens.operators.joins import membership_flag
from motorlens.operators.ranking import group_extremes, top_by_struct


def _starts_with_any(c: Column, prefixes: Sequence[str]) -> Column:
    low = F.lower(F.trim(c))
    return F.coalesce(reduce(lambda a, b: a | b, [low.startswith(p) for p in prefixes]), F.lit(False))


def stage_is(stage: Column, status: Column, prefixes: Sequence[str]) -> Column:
    """True when the opportunity's stage or status starts with one of ``prefixes``."""
    return _starts_with_any(stage, prefixes) | _starts_with_any(status, prefixes)


def live_rows(df: DataFrame, country: str) -> DataFrame:
    """Rows of one country whose delete flag is not set (NULL counts as live)."""
    deleted = F.lower(F.trim(F.col("is_deleted"))).isin("true", "1")
    return df.where(~F.coalesce(deleted, F.lit(False))).where(
        F.upper(F.trim(F.col("country"))) == F.lit(country.upper())
    )


def normalized_bookings(booking_history: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Typed, key-normalized booking rows, one per booking id (copies collapse).

    Rows sharing a booking id are copies, so the projection runs before the
    deduplication and only the needed columns are read; ``columns`` narrows it further.
    """
    bh = booking_history
    exprs = {
        "booking_id": F.col("booking_id"),
        "opportunity_id": F.col("opportunity_id"),
        "stock_id": stock_key(F.col("stock_id"), bh.schema["stock_id"].dataType),
        "vin": vin_key(F.col("vin")),
        "email": email_key(F.col("email")),
        "customer_name": F.col("customer_name"),
        "b2b": F.col("b2b"),
        "car_type": F.col("car_type"),
        "payment_method": F.col("payment_method"),
        "hub": F.col("hub"),
        "created_at": F.col("created_at"),
        "cancelled_on": F.col("cancelled_on"),
        "declared_sale_on": F.col("declared_sale_on"),
        "delivered_on": F.col("delivered_on"),
        "completed_on": F.col("completed_on"),
        "sale_cancelled_on": F.col("sale_cancelled_on"),
        "returned_on": F.col("returned_on"),
        "is_deleted": parse_flag(F.col("is_deleted")),
        "country": F.upper(F.trim(F.col("country"))),
    }
    names = list(columns) if columns is not None else list(exprs)
    if "booking_id" not in names:
        names = ["booking_id", *names]
    return bh.select(*[exprs[n].alias(n) for n in names]).dropDuplicates(["booking_id"])


def ledger_stock_id(ledger_lines: DataFrame) -> Column:
    """Stock id of a ledger line: its stock_id as integer text, else from the item name."""
    return F.coalesce(
        stock_key(F.col("stock_id"), ledger_lines.schema["stock_id"].dataType),
        stock_key_from_item_name(F.col("item_name")),
    )


def first_receipts(ledger_lines: DataFrame) -> DataFrame:
    """Earliest item-receipt date per stock id over all subsidiaries and accounts."""
    return (
        ledger_lines.where(F.col("transaction_type") == "ItemRcpt")
        .select(ledger_stock_id(ledger_lines).alias("stock_id"), "received_on")
        .where(F.col("stock_id").isNotNull())
        .groupBy("stock_id")
        .agg(F.min("received_on").alias("purchased_on"))
    )


def booking_facts(
    booking_history: DataFrame,
    opportunities: DataFrame,
    ledger_lines: DataFrame,
    cfg: MarketplaceConfig = MARKETPLACE,
) -> DataFrame:
    """One row per live booking with consolidated outcome dates.

    delivered_final: completed, else delivered, else (if won) declared sale, else close
    date. cancelled_final: cancelled, else (if lost) sale cancellation, return, close date.
    purchased_on: first item receipt of the stock in the ledger. Opportunities outnumber the
    bookings, so they are shuffled to them, not broadcast.
    """
    live = live_rows(booking_history, cfg.country)
    b = normalized_bookings(
        live,
        [
            "opportunity_id", "stock_id", "vin", "email", "b2b", "car_type", "payment_method", "hub",
            "created_at", "cancelled_on", "declared_sale_on", "delivered_on", "completed_on",
            "sale_cancelled_on", "returned_on",
        ],
    )
    opp = opportunities.select(
        F.col("opportunity_id"),
        stage_is(F.col("stage"), F.col("status"), WON_PREFIXES).alias("_won"),
        stage_is(F.col("stage"), F.col("status"), LOST_PREFIXES).alias("_lost"),
        F.col("closed_on").alias("_closed_on"),
    ).dropDuplicates(["opportunity_id"])
    j = b.join(opp.hint("merge"), "opportunity_id", "left").join(first_receipts(ledger_lines), "stock_id", "left")
    won = F.coalesce(F.col("_won"), F.lit(False))
    lost = F.coalesce(F.col("_lost"), F.lit(False))
    return j.select(
        "booking_id",
        "opportunity_id",
        "stock_id",
        "vin",
        "email",
        "b2b",
        "car_type",
        "payment_method",
        "hub",
        "created_at",
        business_date(F.col("created_at")).alias("booked_on"),
        won.alias("is_won"),
        F.coalesce(
            "completed_on",
            "delivered_on",
            F.when(won, F.coalesce("declared_sale_on", "_closed_on")),
        ).alias("delivered_final"),
        F.coalesce(
            "cancelled_on",
            F.when(lost, F.coalesce("sale_cancelled_on", "returned_on", "_closed_on")),
        ).alias("cancelled_final"),
        "cancelled_on",
        "returned_on",
        "purchased_on",
    )


BOOKING_FACT_COLUMNS = (
    "booking_id", "opportunity_id", "stock_id", "vin", "email", "b2b", "car_type",
    "payment_method", "created_at", "booked_on", "is_won", "delivered_final",
    "cancelled_final", "cancelled_on", "returned_on", "purchased_on",
)


def dedupe_bookings(facts: DataFrame) -> DataFrame:
    """One booking per (email, stock): a won booking beats any other, then the newest
    ``created_at``, then the greatest booking id. NULL keys group together.

    Adds ``n_bookings``, the size of the group. A hash aggregate with map-side combine, so
    a customer with thousands of bookings does not become one hot task.
    """
    return top_by_struct(
        facts,
        keys=["email", "stock_id"],
        order=["is_won", "created_at", "booking_id"],
        count_as="n_bookings",
    ).select(*facts.columns, "n_bookings")


def mark_unique(deduped: DataFrame) -> DataFrame:
    """``is_unique`` = 1 on the latest booking(s) of each (email, vin), else 0, and the
    pair's ``first_booked_on``; both NULL when email or vin is NULL."""
    ext = group_extremes(deduped, ["email", "vin"], "booked_on", "first_booked_on", "_last_on")
    known = F.col("email").isNotNull() & F.col("vin").isNotNull()
    is_unique = F.when(known, F.when(F.col("booked_on") == F.col("_last_on"), 1).otherwise(0))
    return ext.select(*[c for c in ext.columns if c != "_last_on"], is_unique.alias("is_unique"))


def _flag(c: Column) -> Column:
    return F.when(c, 1).otherwise(0)


def booking_outcomes(unique: DataFrame, overrides: DataFrame) -> DataFrame:
    """Apply manual return overrides, then add 0/1 outcome flags.

    An override sets ``returned_on`` where both stock id and email match (the latest
    override date if several match); it never adds rows.
    """
    ov = (
        overrides.select(
            stock_key(F.col("stock_id"), overrides.schema["stock_id"].dataType).alias("_ov_stock"),
            email_key(F.col("email")).alias("_ov_email"),
            F.col("returned_on").alias("_ov_returned_on"),
        )
        .dropna(subset=["_ov_stock", "_ov_email"])
        .groupBy("_ov_stock", "_ov_email")
        .agg(F.max("_ov_returned_on").alias("_ov_returned_on"))
    )
    j = unique.join(
        ov,
        (unique["stock_id"] == ov["_ov_stock"]) & (unique["email"] == ov["_ov_email"]),
        "left",
    )
    returned_on = F.coalesce("_ov_returned_on", "returned_on")
    any_cancel_on = F.coalesce(F.col("cancelled_on"), returned_on)
    keep = [c for c in unique.columns if c != "returned_on"]
    return j.select(
        *keep,
        returned_on.alias("returned_on"),
        any_cancel_on.alias("any_cancel_on"),
        _flag(F.col("delivered_final").isNotNull()).alias("delivered"),
        _flag(F.col("cancelled_on").isNotNull()).alias("cancelled"),
        _flag(returned_on.isNotNull()).alias("returned"),
        _flag(any_cancel_on.isNotNull()).alias("any_cancel"),
        _flag(
            F.col("delivered_final").isNull() & F.col("cancelled_on").isNull() & returned_on.isNull()
        ).alias("active"),
    )


OUTCOME_COLUMNS = (
    "booking_id", "booked_on", "is_unique", "first_booked_on", "delivered_final",
    "cancelled_on", "returned_on", "any_cancel_on", "delivered", "cancelled", "returned",
    "any_cancel", "active",
)


def purchased_stocks(
    ledger_lines: DataFrame,
    cfg: MarketplaceConfig = MARKETPLACE,
    received_from=None,
    received_to=None,
    listings: DataFrame | None = None,
    masked_vendor: str = "*****",
    dealer_prefix: str | None = None,
) -> DataFrame:
    """Stocks the platform bought: item receipts of one subsidiary and inventory account.

    One row per stock id with the first receipt date, whether any line's vendor looks like
    a consignment buyback, and the number of distinct ledger lines. When ``dealer_prefix``
    and ``listings`` are given, a line whose vendor is masked counts as a buyback if the
    stock's listing dealer name starts with that prefix (case and blanks ignored).
    """
    l = ledger_lines.where(
        (F.col("transaction_type") == "ItemRcpt")
        & (F.col("subsidiary") == cfg.subsidiary)
        & (F.col("account") == cfg.inventory_account)
    )
    if received_from is not None:
        l = l.where(F.col("received_on") >= F.lit(received_from))
    if received_to is not None:
        l = l.where(F.col("received_on") <= F.lit(received_to))
    pattern = cfg.buyback_vendor_pattern.lower()
    lines = l.select(
        ledger_stock_id(ledger_lines).alias("stock_id"),
        "received_on",
        "line_id",
        F.coalesce(F.lower(F.col("vendor")).contains(pattern), F.lit(False)).alias("_buyback"),
        (F.col("vendor") == F.lit(masked_vendor)).alias("_masked"),
    ).where(F.col("stock_id").isNotNull())
    if dealer_prefix is not None and listings is not None:
        names = top_by_struct(
            listings.select(
                F.col("stock_id").cast("string").alias("stock_id"), "updated_at", "listing_id",
                F.lower(F.trim(F.col("dealer_name"))).alias("_dealer"),
            ),
            ["stock_id"], ["updated_at", "listing_id"], ["_dealer"],
        )
        lines = lines.join(names, "stock_id", "left").withColumn(
            "_buyback",
            F.col("_buyback")
            | (F.coalesce(F.col("_masked"), F.lit(False))
               & F.coalesce(F.col("_dealer").startswith(dealer_prefix.strip().lower()), F.lit(False))),
        )
    return (
        lines
        .groupBy("stock_id")
        .agg(
            F.min("received_on").alias("first_received_on"),
            F.max("_buyback").alias("from_consignment"),
            F.count_distinct("line_id").alias("lines"),
        )
    )


def consigned_listing_stocks(listings: DataFrame) -> DataFrame:
    """Stock ids (integer text) of consigned listings."""
    return (
        listings.where(F.lower(F.trim(F.col("business_module"))) == "third_party")
        .select(F.col("stock_id").cast("string").alias("stock_id"))
        .dropna()
        .distinct()
    )


def listing_vins(listings: DataFrame) -> DataFrame:
    """Every VIN named in a listing's details, normalized."""
    return (
        listings.select(vin_key(listing_details(F.col("details"))["vin"]).alias("vin"))
        .dropna()
        .distinct()
    )


def consignment_history(booking_history: DataFrame, listings: DataFrame) -> DataFrame:
    """Distinct normalized (vin, email) pairs that ever booked a consigned car.

    Deleted bookings count and no date order applies; blank keys are dropped.
    """
    bh = booking_history.select(
        stock_key(F.col("stock_id"), booking_history.schema["stock_id"].dataType).alias("stock_id"),
        vin_key(F.col("vin")).alias("vin"),
        email_key(F.col("email")).alias("email"),
    ).dropna(subset=["vin", "email", "stock_id"])
    return (
        bh.join(consigned_listing_stocks(listings), "stock_id", "left_semi")
        .select("vin", "email")
        .distinct()
    )


CATEGORY_BUCKETS = {
    "converted_retail": "core",
    "converted_b2b": "core",
    "consigned_retail": "core",
    "owned_b2b": "partner",
    "owned_retail": "partner",
    "consigned_b2b": "partner",
    "unclassified": "none",
}


def classify_bookings(
    bookings: DataFrame,
    purchased: DataFrame,
    history: DataFrame,
    listings: DataFrame,
) -> DataFrame:
    """Channel category (first match) and business bucket per booking.

    bought: stock in ``purchased``; same_customer: (vin, email) in ``history``; listed:
    consigned listing stock, or the VIN appears in some listing.
    """
    df = membership_flag(bookings, purchased.select("stock_id"), ["stock_id"], "bought")
    df = membership_flag(df, history.select("vin", "email"), ["vin", "email"], "same_customer")
    df = membership_flag(df, consigned_listing_stocks(listings), ["stock_id"], "_listed_stock")
    df = membership_flag(df, listing_vins(listings), ["vin"], "_listed_vin")
    b2b = F.coalesce(F.col("b2b") == 1, F.lit(False))
    bought, same = F.col("bought"), F.col("same_customer")
    listed = F.col("_listed_stock") | F.col("_listed_vin")
    category = (
        F.when(bought & same & ~b2b, "converted_retail")
        .when(bought & same, "converted_b2b")
        .when(bought & b2b, "owned_b2b")
        .when(bought, "owned_retail")
        .when(listed & b2b, "consigned_b2b")
        .when(listed, "consigned_retail")
        .otherwise("unclassified")
    )
    bucket = F.create_map(*[F.lit(x) for kv in CATEGORY_BUCKETS.items() for x in kv])
    keep = [c for c in df.columns if c not in ("_listed_stock", "_listed_vin")]
    return df.select(*keep, listed.alias("listed"), category.alias("category"), bucket[category].alias("bucket"))


def _latest_dealer_by(listings: DataFrame, key_col: Column, key_name: str) -> DataFrame:
    cand = listings.where(F.col("dealer_id").isNotNull()).select(
        key_col.alias(key_name), "updated_at", "listing_id", "dealer_id"
    ).where(F.col(key_name).isNotNull())
    return top_by_struct(cand, [key_name], ["updated_at", "listing_id"], ["dealer_id"])


def resolve_dealer(
    bookings: DataFrame,
    listings: DataFrame,
    purchased: DataFrame,
    cfg: MarketplaceConfig = MARKETPLACE,
) -> DataFrame:
    """Selling dealer by VIN, then stock, then fleet purchase; ``dealer_source`` names the
    rule that hit ('vin', 'stock', 'fleet' or 'none')."""
    by_vin = _latest_dealer_by(
        listings, vin_key(listing_details(F.col("details"))["vin"]), "vin"
    ).withColumnRenamed("dealer_id", "_d_vin")
    by_stock = _latest_dealer_by(
        listings, F.col("stock_id").cast("string"), "stock_id"
    ).withColumnRenamed("dealer_id", "_d_stock")
    df = bookings.join(by_vin, "vin", "left").join(by_stock, "stock_id", "left")
    df = membership_flag(df, purchased.select("stock_id"), ["stock_id"], "_fleet")
    fleet = F.when(F.col("_fleet"), F.lit(cfg.fleet_dealer_id).cast("bigint"))
    return df.withColumn("dealer_id", F.coalesce("_d_vin", "_d_stock", fleet)).withColumn(
        "dealer_source",
        F.when(F.col("_d_vin").isNotNull(), "vin")
        .when(F.col("_d_stock").isNotNull(), "stock")
        .when(F.col("_fleet"), "fleet")
        .otherwise("none"),
    ).drop("_d_vin", "_d_stock", "_fleet")


def latest_stock_region(inventory_history: DataFrame) -> DataFrame:
    """Region of each stock's latest snapshot day that has one (ties: alphabetically first)."""
    ih = inventory_history
    per_day = (
        ih.select(
            stock_key(F.col("stock_id"), ih.schema["stock_id"].dataType).alias("stock_id"),
            "day",
            "region",
        )
        .where(F.col("region").isNotNull() & F.col("stock_id").isNotNull())
        .groupBy("stock_id", "day")
        .agg(F.min("region").alias("region"))
    )
    return top_by_struct(per_day, ["stock_id"], ["day"], ["region"]).withColumnRenamed(
        "region", "_stock_region"
    )


def resolve_region(
    bookings: DataFrame,
    inventory_history: DataFrame,
    dealer_regions: Mapping[int, str] | DataFrame | None = None,
    hub_patterns: Sequence[tuple[str, str]] | None = None,
    cfg: MarketplaceConfig = MARKETPLACE,
) -> DataFrame:
    """Region per booking: the dealer's region for agencies; for the fleet dealer (or no
    dealer) the stock's latest snapshot region, then the first hub pattern in the booking
    hub. ``region_source`` is 'dealer', 'stock', 'hub' or 'none'."""
    dealer_regions = cfg.dealer_regions if dealer_regions is None else dealer_regions
    hub_patterns = cfg.hub_patterns if hub_patterns is None else hub_patterns
    df = bookings.join(latest_stock_region(inventory_history), "stock_id", "left")
    is_agency = F.col("dealer_id").isNotNull() & (F.col("dealer_id") != F.lit(cfg.fleet_dealer_id))
    if isinstance(dealer_regions, DataFrame):
        of_dealers = dealer_regions.groupBy("dealer_id").agg(F.min("region").alias("_dealer_region"))
        df = df.join(of_dealers, "dealer_id", "left")
        dealer_region = F.col("_dealer_region")
    elif dealer_regions:
        m = F.create_map(*[x for k, v in dealer_regions.items() for x in (F.lit(k).cast("bigint"), F.lit(v))])
        dealer_region = m[F.col("dealer_id")]
    else:
        dealer_region = F.lit(None).cast("string")
    hub = F.lower(F.col("hub"))
    hub_region = F.lit(None).cast("string")
    for pattern, region in reversed(list(hub_patterns)):
        hub_region = F.when(hub.contains(pattern.lower()), F.lit(region)).otherwise(hub_region)
    region = F.when(is_agency, dealer_region).otherwise(F.coalesce(F.col("_stock_region"), hub_region))
    source = (
        F.when(is_agency, F.when(dealer_region.isNotNull(), "dealer").otherwise("none"))
        .when(F.col("_stock_region").isNotNull(), "stock")
        .when(hub_region.isNotNull(), "hub")
        .otherwise("none")
    )
    return df.withColumn("region", region).withColumn("region_source", source).drop("_stock_region", "_dealer_region")


CHANNEL_VARIANTS = ("current", "ledger", "legacy")


def channel_flags(
    bookings: DataFrame,
    listings: DataFrame,
    purchased: DataFrame,
    fleet_stocks: DataFrame | None = None,
    id_prefix: str | None = None,
) -> DataFrame:
    """Adds a boolean for each of the three historical definitions of a channel booking.

    ``current``: booking id with the channel prefix, or consigned stock, or a VIN ever
    listed. ``ledger``: consigned or fleet-bought, B2B only if its VIN was listed.
    ``legacy``: not B2B, and consigned or fleet-bought. ``fleet_stocks`` defaults to the
    bought stocks.
    """
    fleet = purchased if fleet_stocks is None else fleet_stocks
    df = membership_flag(bookings, consigned_listing_stocks(listings), ["stock_id"], "_consigned")
    df = membership_flag(df, listing_vins(listings), ["vin"], "_vin_listed")
    df = membership_flag(df, fleet.select("stock_id"), ["stock_id"], "_fleet")
    b2b = F.coalesce(F.col("b2b") == 1, F.lit(False))
    prefixed = F.coalesce(F.col("booking_id").startswith(id_prefix), F.lit(False)) if id_prefix else F.lit(False)
    held = F.col("_consigned") | F.col("_fleet")
    flags = {"current": F.col("_consigned") | F.col("_vin_listed") | prefixed, "ledger": held & (~b2b | F.col("_vin_listed")), "legacy": held & ~b2b}
    return df.withColumns(flags).drop("_consigned", "_vin_listed", "_fleet")


def channel_universe(
    bookings: DataFrame,
    variant: str,
    listings: DataFrame,
    purchased: DataFrame,
    fleet_stocks: DataFrame | None = None,
    id_prefix: str | None = None,
) -> DataFrame:
    """Channel bookings under one definition of ``channel_flags``."""
    if variant not in CHANNEL_VARIANTS:
        raise ValueError(f"unknown channel variant {variant!r}")
    return channel_flags(bookings, listings, purchased, fleet_stocks, id_prefix).where(F.col(variant)).drop(*CHANNEL_VARIANTS)


def channel_definitions(bookings: DataFrame, listings: DataFrame, purchased: DataFrame) -> DataFrame:
    """Monthly bookings that belong to the channel by each definition, by all of them, and by some
    but not all (``disputed``)."""
    flagged = channel_flags(bookings, listings, purchased).where(F.col("booked_on").isNotNull())
    every = F.col("current") & F.col("ledger") & F.col("legacy")
    some = F.col("current") | F.col("ledger") | F.col("legacy")
    return flagged.groupBy(F.trunc("booked_on", "month").alias("month")).agg(
        F.count("*").alias("bookings"), *(F.count_if(v).alias(v) for v in CHANNEL_VARIANTS),
        F.count_if(every).alias("by_all"), F.count_if(some & ~every).alias("disputed"),
    )


def dealer_map(
    stocks: DataFrame,
    listings: DataFrame,
    zones: DataFrame,
    companies: DataFrame,
    dealers: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Distinct (vin, stock_id, dealer_id, zone_id) through stock -> listing -> zone ->
    company -> dealer, for sources that keep the chain normalized.

    ``stocks`` (stock_id, listing_id), ``listings`` (listing_id, zone_id, details),
    ``zones`` (zone_id, company_id), ``companies`` (company_id, dealer_id), ``dealers``
    (dealer_id, ...). The dimension tables are one row per key, so no step multiplies
    rows; ``how`` is 'inner' or 'left'.
    """
    l = listings.select("listing_id", "zone_id", vin_key(listing_details(F.col("details"))["vin"]).alias("vin"))
    j = (
        stocks.select(F.col("stock_id").cast("string").alias("stock_id"), "listing_id")
        .join(l, "listing_id", how)
        .join(zones.select("zone_id", "company_id").dropDuplicates(["zone_id"]), "zone_id", how)
        .join(companies.select("company_id", "dealer_id").dropDuplicates(["company_id"]), "company_id", how)
        .join(dealers.select("dealer_id").distinct(), "dealer_id", how)
    )
    return j.select("vin", "stock_id", "dealer_id", "zone_id").distinct()
