"""Inventory and pricing: current listings, daily stock, flows, aging, price indices.

The daily snapshot table has repeated and re-run rows for some stock-days, so every job
first reduces it to one row per stock-day with ``stock_days``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlens.config import MARKETPLACE, MarketplaceConfig
from motorlens.functions.attributes import listing_details, money, offer_details, whole_km
from motorlens.functions.keys import stock_key
from motorlens.functions.numeric import ratio
from motorlens.functions.time import month_start
from motorlens.operators.aggregates import banded_shares, bucket_shares
from motorlens.operators.ranking import top_by_struct
from motorlens.operators.sequences import adjacent_changes, sequence_number
from motorlens.plans.bookings import consigned_listing_stocks

LIVE_STATUSES = ("AVAILABLE", "BOOKED")


def snapshot_rows(inventory_history: DataFrame) -> DataFrame:
    """Snapshot rows with the stock id as integer text and upper-cased status."""
    ih = inventory_history
    return ih.withColumn(
        "stock_id", stock_key(F.col("stock_id"), ih.schema["stock_id"].dataType)
    ).withColumn("status", F.upper(F.col("status")))


def stock_days(inventory_history: DataFrame) -> DataFrame:
    """One row per (stock_id, day) with the flags and values the jobs need.

    published: any row published; live: any row both published and AVAILABLE/BOOKED;
    live_booked: such a row is BOOKED; any_booked: any row BOOKED; hub, region and sku:
    alphabetically first non-NULL; list_price: the largest.
    """
    r = snapshot_rows(inventory_history)
    pub = F.col("published") == 1
    live = pub & F.col("status").isin(*LIVE_STATUSES)
    return r.groupBy("stock_id", "day").agg(
        F.max(pub).alias("published"),
        F.max(live).alias("live"),
        F.max(live & (F.col("status") == "BOOKED")).alias("live_booked"),
        F.max(F.col("status") == "BOOKED").alias("any_booked"),
        F.min("hub").alias("hub"),
        F.min("region").alias("region"),
        F.min("sku").alias("sku"),
        F.max("list_price").alias("list_price"),
        F.min("status").alias("status"),
    )


def publication_span(inventory_history: DataFrame) -> DataFrame:
    """First and last published day of each stock."""
    r = snapshot_rows(inventory_history).where(F.col("published") == 1)
    return r.groupBy("stock_id").agg(
        F.min("day").alias("first_published_on"), F.max("day").alias("last_published_on")
    )


def listing_offers(offers: DataFrame) -> DataFrame:
    """Offer rows with a parsed, non-NULL amount; exact duplicate rows count once."""
    o = offers.dropDuplicates()
    d = offer_details(F.col("details"))
    return o.select(
        "listing_id",
        "created_at",
        "updated_at",
        "details",
        money(d["amount"]).alias("amount"),
        money(d["suggestedPrice"]).alias("suggested_price"),
    ).where(F.col("amount").isNotNull())


def latest_offer(offers: DataFrame) -> DataFrame:
    """Price in force now per listing: latest created, then updated, then larger amount."""
    return top_by_struct(
        listing_offers(offers),
        ["listing_id"],
        ["created_at", "updated_at", "amount"],
        ["amount", "suggested_price"],
    ).select("listing_id", F.col("amount").alias("list_price"), "suggested_price")


def latest_guide(guide_prices: DataFrame, floor: int) -> DataFrame:
    """Latest guide edition per sku among rows whose sale price clears the floor."""
    g = guide_prices.where(F.col("sale_price") >= F.lit(floor))
    return top_by_struct(
        g, ["sku"], ["created_at", "sale_price", "buy_price"], ["sale_price", "buy_price"]
    ).select("sku", F.col("sale_price").alias("guide_sale"), F.col("buy_price").alias("guide_buy"))


def stock_summary(rows: DataFrame) -> DataFrame:
    """What the snapshots tell about each stock, in one pass over ``snapshot_rows``.

    km, market_price: the value on the latest day that has one (the larger of a day);
    last_region, last_hub: that of the latest published day that has one (alphabetically first of
    a day); first_published_on, last_published_on: first and last published day.
    """
    published = F.col("published") == 1
    days = rows.groupBy("stock_id", "day").agg(
        F.max("km").alias("km"),
        F.max("market_price").alias("market_price"),
        F.min(F.when(published, F.col("region"))).alias("last_region"),
        F.min(F.when(published, F.col("hub"))).alias("last_hub"),
        F.max(published).alias("_published"),
    )
    latest = [
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col("day"))).alias(c)
        for c in ("km", "market_price", "last_region", "last_hub")
    ]
    published_day = F.when(F.col("_published"), F.col("day"))
    return days.groupBy("stock_id").agg(
        *latest, F.min(published_day).alias("first_published_on"), F.max(published_day).alias("last_published_on")
    )


def current_listings(listings: DataFrame, cfg: MarketplaceConfig = MARKETPLACE) -> DataFrame:
    """Published consigned listings in AVAILABLE or BOOKED state, without test dealers."""
    cond = (
        F.coalesce(F.col("published"), F.lit(False))
        & F.upper(F.col("status")).isin(*LIVE_STATUSES)
        & (F.lower(F.trim(F.col("business_module"))) == "third_party")
    )
    if cfg.test_dealer_ids:
        cond = cond & ~F.coalesce(F.col("dealer_id").isin(list(cfg.test_dealer_ids)), F.lit(False))
    return listings.where(cond)


def current_inventory(
    listings: DataFrame,
    offers: DataFrame,
    guide_prices: DataFrame,
    inventory_history: DataFrame,
    cfg: MarketplaceConfig = MARKETPLACE,
) -> DataFrame:
    """One row per current listing with prices, dealer, last hub and key dates."""
    cur = current_listings(listings, cfg)
    d = listing_details(F.col("details"))
    cur = cur.select(
        "listing_id",
        "stock_id",
        F.col("stock_id").cast("string").alias("_stock"),
        F.upper(d["vin"]).alias("vin"),
        whole_km(d["km"]).alias("km"),
        "dealer_id",
        F.trim(F.col("dealer_name")).alias("dealer_name"),
        "status",
        "sku",
        "created_at",
        "updated_at",
    )
    history = stock_summary(snapshot_rows(inventory_history)).select(
        F.col("stock_id").alias("_stock"), "market_price", "last_hub", "first_published_on"
    )
    j = (
        cur.join(latest_offer(offers), "listing_id", "left")
        .join(latest_guide(guide_prices, cfg.guide_price_floor), "sku", "left")
        .join(history, "_stock", "left")
    )
    status = F.upper(F.col("status"))
    return j.select(
        "listing_id",
        "stock_id",
        "vin",
        "km",
        "dealer_id",
        "dealer_name",
        "status",
        "sku",
        "list_price",
        "suggested_price",
        "guide_sale",
        "guide_buy",
        "market_price",
        "last_hub",
        F.coalesce(
            F.col("first_published_on"),
            F.when(status == "AVAILABLE", F.to_date("created_at")),
        ).alias("published_on"),
        F.when(status == "BOOKED", F.to_date("updated_at")).alias("booked_on"),
    )


def daily_inventory(
    inventory_history: DataFrame, listings: DataFrame, start=None, end=None
) -> DataFrame:
    """Published AVAILABLE/BOOKED stock-days in [start, end], labelled consigned or retail."""
    ih = inventory_history
    if start is not None:
        ih = ih.where(F.col("day") >= F.lit(start))
    if end is not None:
        ih = ih.where(F.col("day") <= F.lit(end))
    sd = stock_days(ih).where("live")
    consigned = consigned_listing_stocks(listings).withColumn("_consigned", F.lit(True))
    return sd.join(consigned, "stock_id", "left").select(
        "day",
        "stock_id",
        F.col("live_booked").alias("is_booked"),
        F.when(F.col("_consigned"), "consigned").otherwise("retail").alias("channel"),
    )


def average_inventory(daily: DataFrame) -> DataFrame:
    """Mean published stock per day by month and channel ('consigned', 'retail', 'all').

    The denominator is the number of days of the month present in the daily table.
    """
    per_month = daily.groupBy(month_start(F.col("day")).alias("month")).agg(
        F.count_distinct("day").alias("days"),
        F.count_if(F.col("channel") == "consigned").alias("consigned"),
        F.count_if(F.col("channel") == "retail").alias("retail"),
        F.count(F.lit(1)).alias("all"),
    )
    long = per_month.selectExpr(
        "month", "days",
        "stack(3, 'consigned', consigned, 'retail', retail, 'all', `all`) as (channel, stock_days)",
    ).where((F.col("stock_days") > 0) | (F.col("channel") == "all"))
    return long.select(
        "month", "channel", "days", "stock_days",
        ratio(F.col("stock_days"), F.col("days")).alias("avg_stock"),
    )


def inventory_flow(listings: DataFrame, inventory_history: DataFrame, as_of) -> DataFrame:
    """Cars loaded, first published and unpublished per month before ``as_of``."""
    cutoff = F.date_sub(F.lit(as_of).cast("date"), 1)
    span = publication_span(inventory_history)
    loaded = listings.select(F.to_date("created_at").alias("d"), F.lit("loaded").alias("e"))
    first = span.select(F.col("first_published_on").alias("d"), F.lit("first_published").alias("e"))
    unpub = span.where(F.col("last_published_on") < cutoff).select(
        F.col("last_published_on").alias("d"), F.lit("unpublished").alias("e")
    )
    ev = loaded.unionByName(first).unionByName(unpub).where(F.col("d").isNotNull())
    out = (
        ev.groupBy(month_start(F.col("d")).alias("month"))
        .agg(*[F.count_if(F.col("e") == n).alias(n) for n in ("loaded", "first_published", "unpublished")])
        .where(F.col("month") < F.lit(as_of).cast("date"))
    )
    return out


def is_live_listing(listings: DataFrame) -> Column:
    return F.coalesce(F.col("published"), F.lit(False)) & F.coalesce(
        F.upper(F.col("status")).isin(*LIVE_STATUSES), F.lit(False)
    )


def inventory_aging(
    listings: DataFrame, inventory_history: DataFrame, as_of, alert_days: int = 120, keep: Sequence[str] = ()
) -> DataFrame:
    """Days each listing spent in inventory, with an alert for live cars over the limit.

    ``keep`` names further listing columns for the result.
    """
    rows = snapshot_rows(inventory_history)
    first_seen = rows.groupBy("stock_id").agg(F.min("day").alias("_first_day"))
    span = publication_span(inventory_history)
    l = listings.select(
        "listing_id", "stock_id", "status", "published", "created_at", "updated_at",
        *(c for c in keep if c != "status"), F.col("stock_id").cast("string").alias("_stock"),
    )
    j = l.join(first_seen.withColumnRenamed("stock_id", "_stock"), "_stock", "left").join(
        span.withColumnRenamed("stock_id", "_stock"), "_stock", "left"
    )
    live = is_live_listing(j)
    status = F.upper(F.col("status"))
    start_on = F.coalesce(F.col("_first_day"), F.to_date("created_at"))
    end_on = (
        F.when(status.isin("SOLD", "SOLD_BY_DEALER"), F.to_date("updated_at"))
        .when(~live, F.col("last_published_on"))
        .otherwise(F.date_sub(F.lit(as_of).cast("date"), 1))
    )
    out = j.select(
        "listing_id", "stock_id", start_on.alias("start_on"), end_on.alias("end_on"), live.alias("is_live"), *keep
    ).withColumn("age_days", F.datediff("end_on", "start_on"))
    return out.select(
        "listing_id", "stock_id", "start_on", "end_on", "age_days", "is_live",
        (F.col("is_live") & F.coalesce(F.col("age_days") > alert_days, F.lit(False))).alias("alert"), *keep,
    )


def with_price_indices(
    inventory: DataFrame,
    as_of_year: int | Column,
    sku_years: Mapping[str, int] | DataFrame | None = None,
    km_per_year: int = 20_000,
) -> DataFrame:
    """Adds the list price against market, guide sale, guide purchase and km-adjusted guide purchase.

    excess_km = max(0, km - km_per_year * age); km_factor = min(0.12, excess_km / 20000 *
    0.05). A NULL km or unknown model year leaves the adjusted index NULL.
    """
    inv = inventory
    if isinstance(sku_years, DataFrame):
        inv = inv.join(sku_years.select("sku", F.col("year").alias("_year")), "sku", "left")
    elif sku_years:
        m = F.create_map(*[x for k, v in sku_years.items() for x in (F.lit(k), F.lit(int(v)))])
        inv = inv.withColumn("_year", m[F.col("sku")])
    else:
        inv = inv.withColumn("_year", F.lit(None).cast("int"))
    age = F.lit(as_of_year) - F.col("_year")
    excess = F.greatest(F.lit(0.0), F.col("km").cast("double") - F.lit(float(km_per_year)) * age)
    km_factor = F.when(
        F.col("km").isNotNull() & F.col("_year").isNotNull(),
        F.least(F.lit(0.12), excess / F.lit(20000.0) * F.lit(0.05)),
    )

    def idx(ref: Column) -> Column:
        return F.lit(100.0) * ratio(F.col("list_price"), ref)

    inv = inv.withColumn("km_factor", km_factor)
    return inv.select(
        *inventory.columns,
        "km_factor",
        idx(F.col("market_price")).alias("to_market"),
        idx(F.col("guide_sale")).alias("to_guide_sale"),
        idx(F.col("guide_buy")).alias("to_guide_buy"),
        idx(F.col("guide_buy").cast("double") * (F.lit(1.0) - F.col("km_factor"))).alias("to_adjusted"),
    )


PRICE_INDICES = ("to_market", "to_guide_sale", "to_guide_buy", "to_adjusted")


def price_index(
    inventory: DataFrame,
    as_of_year: int,
    sku_years: Mapping[str, int] | DataFrame | None = None,
    km_per_year: int = 20_000,
) -> DataFrame:
    """Price indices of the current listings; ``stock_id`` comes last, for joins by stock."""
    indexed = with_price_indices(inventory, as_of_year, sku_years, km_per_year)
    return indexed.select("listing_id", "list_price", "km_factor", *PRICE_INDICES, "stock_id")


def guide_periods(guide_prices: DataFrame, floor: int) -> DataFrame:
    """Guide prices of each sku with the days on which they are the latest, from ``valid_from`` up to
    before ``valid_until`` (NULL: still). Ties on a day: latest, then greatest prices."""
    dated = guide_prices.where(F.col("sale_price") >= F.lit(floor)).withColumn("valid_from", F.to_date("created_at"))
    per_day = top_by_struct(dated, ["sku", "valid_from"], ["created_at", "sale_price", "buy_price"], ["sale_price", "buy_price"])
    until = F.lead("valid_from").over(Window.partitionBy("sku").orderBy("valid_from"))
    return per_day.select("sku", "valid_from", until.alias("valid_until"), F.col("sale_price").alias("guide_sale"), F.col("buy_price").alias("guide_buy"))


def price_trend(
    inventory_history: DataFrame,
    listings: DataFrame,
    guide_prices: DataFrame,
    sku_years: Mapping[str, int] | DataFrame | None = None,
    cfg: MarketplaceConfig = MARKETPLACE,
) -> DataFrame:
    """Monthly price level of published cars per channel, over their stock-days.

    Each stock-day is held against the guide prices in force on that day; periods of a sku don't
    overlap, so the join keeps one row per stock-day. Averages skip missing values.
    """
    rows = snapshot_rows(inventory_history).where(F.col("stock_id").isNotNull())
    live = (F.col("published") == 1) & F.col("status").isin(*LIVE_STATUSES)
    values = [F.min(c).alias(c) for c in ("list_price", "market_price", "km", "sku")]
    days = rows.groupBy("stock_id", "day").agg(F.max(live).alias("live"), *values).where("live").alias("d")
    guides = guide_periods(guide_prices, cfg.guide_price_floor).alias("g")
    in_force = (F.col("d.sku") == F.col("g.sku")) & (F.col("day") >= F.col("valid_from")) & (F.col("valid_until").isNull() | (F.col("day") < F.col("valid_until")))
    priced = days.join(guides, in_force, "left").select("d.*", "guide_sale", "guide_buy")
    indexed = with_price_indices(priced, F.year("day"), sku_years, cfg.km_per_year)
    consigned = consigned_listing_stocks(listings).withColumn("_channel", F.lit("consigned"))
    channels = F.explode(F.array(F.coalesce("_channel", F.lit("retail")), F.lit("all")))
    return indexed.join(consigned, "stock_id", "left").withColumn("channel", channels).groupBy(month_start(F.col("day")).alias("month"), "channel").agg(
        F.count_distinct("stock_id").alias("cars"),
        F.avg(F.col("list_price").cast("double")).alias("avg_price"),
        F.avg(F.col("market_price").cast("double")).alias("avg_market"),
        *[F.avg(c).alias(c) for c in PRICE_INDICES],
    )


PRICE_EDGES = (200_000, 350_000, 500_000, 700_000, 1_000_000)
PRICE_LABELS = ("<200k", "200k-350k", "350k-500k", "500k-700k", "700k-1M", ">=1M")
INDEX_EDGES = (90, 95, 100, 105, 110)
INDEX_LABELS = ("<90", "90-95", "95-100", "100-105", "105-110", ">=110")


def price_bands(indexed: DataFrame) -> DataFrame:
    """Listings per price band, market-index band and traffic light, with shares."""
    price = bucket_shares(indexed, F.col("list_price"), PRICE_EDGES, PRICE_LABELS, "price")
    index = bucket_shares(indexed, F.col("to_market"), INDEX_EDGES, INDEX_LABELS, "index")
    tm = F.col("to_market")
    light = F.when(tm.isNull(), F.lit(None)).when(tm <= 103, "green").when(tm <= 108, "yellow").otherwise("red")
    lights = banded_shares(indexed.select(light.alias("band")), "light")
    return price.unionByName(index).unionByName(lights)


def hub_type(hub: Column, brand: str) -> Column:
    """'own' for hubs that carry the brand's name or start with HQ, else 'partner'."""
    h = F.lower(hub)
    return F.when(h.contains(brand.lower()) | h.startswith("hq"), "own").otherwise("partner")


def inventory_by_hub_type(
    daily: DataFrame, inventory_history: DataFrame, brand: str = "rodar"
) -> DataFrame:
    """Published stock-days and cars per month in own and partner hubs."""
    hubs = stock_days(inventory_history).select("stock_id", "day", "hub")
    j = daily.join(hubs, ["stock_id", "day"], "left")
    return j.groupBy(
        month_start(F.col("day")).alias("month"),
        hub_type(F.col("hub"), brand).alias("hub_type"),
    ).agg(F.count(F.lit(1)).alias("stock_days"), F.count_distinct("stock_id").alias("cars"))


def price_history(offers: DataFrame, listings: DataFrame, stock_ids: DataFrame | None = None) -> DataFrame:
    """Every priced offer per stock in time order; repeated prices stay.

    ``seq`` is numbered per stock by day buckets, so a stock with a huge offer log is
    still numbered in parallel.
    """
    l = listings.select("listing_id", "stock_id")
    if stock_ids is not None:
        l = l.join(stock_ids.select("stock_id").distinct(), "stock_id", "left_semi")
    o = listing_offers(offers).join(l, "listing_id")
    numbered = sequence_number(
        o, "stock_id", "created_at", ["updated_at", "amount", "suggested_price", "listing_id", "details"], "seq"
    )
    return numbered.select(
        "stock_id", "listing_id", "seq", "created_at", "updated_at", "amount", "suggested_price"
    )


def first_last_price(offers: DataFrame) -> DataFrame:
    """First and latest priced offer per listing, with offer and price-change counts."""
    o = listing_offers(offers)
    order = ["updated_at", "amount", "suggested_price", "details"]
    position = F.struct("created_at", *order)
    agg = o.groupBy("listing_id").agg(
        F.min_by(F.struct("amount", "created_at"), position).alias("_f"),
        F.max_by(F.struct("amount", "created_at"), position).alias("_l"),
        F.count(F.lit(1)).alias("offers"),
    )
    changes = adjacent_changes(o, "listing_id", "created_at", order, "amount")
    return agg.join(changes, "listing_id").select(
        "listing_id",
        F.col("_f.amount").alias("first_amount"),
        F.col("_f.created_at").alias("first_at"),
        F.col("_l.amount").alias("last_amount"),
        F.col("_l.created_at").alias("last_at"),
        "offers",
        "changes",
    )


def historical_car_meta(
    inventory_history: DataFrame, listings: DataFrame, stock_ids: DataFrame | None = None
) -> DataFrame:
    """Latest mileage and market price, last published region and hub, first publication."""
    rows = snapshot_rows(inventory_history)
    if stock_ids is not None:
        rows = rows.join(stock_ids.select("stock_id").distinct(), "stock_id", "left_semi")
    dealer = top_by_struct(
        listings.select(F.col("stock_id").cast("string").alias("stock_id"), "updated_at", "listing_id", "dealer_id"),
        ["stock_id"],
        ["updated_at", "listing_id"],
        ["dealer_id"],
    )
    return stock_summary(rows).join(dealer, "stock_id", "left").select(
        "stock_id", "km", "market_price", "last_region", "last_hub", F.col("first_published_on").alias("published_on"), "dealer_id"
    )


def reconcile_inventory(listings: DataFrame, inventory_history: DataFrame) -> DataFrame:
    """Listings against each stock's latest snapshot day: one-sided stocks and mismatches."""
    left = top_by_struct(
        listings.select(
            F.col("stock_id").cast("string").alias("stock_id"), "updated_at", "listing_id",
            F.col("published").alias("published_listing"), F.col("sku").alias("sku_listing"),
        ),
        ["stock_id"],
        ["updated_at", "listing_id"],
        ["published_listing", "sku_listing"],
    ).withColumn("_l", F.lit(True))
    sd = stock_days(inventory_history)
    right = top_by_struct(sd, ["stock_id"], ["day"], ["day", "published", "sku"]).select(
        F.col("stock_id"),
        F.col("day").alias("last_day"),
        F.col("published").alias("published_snapshot"),
        F.col("sku").alias("sku_snapshot"),
        F.lit(True).alias("_r"),
    )
    j = left.join(right, "stock_id", "full")
    both = F.coalesce(F.col("_l"), F.lit(False)) & F.coalesce(F.col("_r"), F.lit(False))
    side = F.when(both, "both").when(F.col("_l"), "listing_only").otherwise("snapshot_only")
    return j.select(
        "stock_id",
        side.alias("side"),
        "published_listing",
        "published_snapshot",
        "sku_listing",
        "sku_snapshot",
        "last_day",
        F.when(both, F.col("published_listing").eqNullSafe(F.col("published_snapshot"))).alias("published_match"),
        F.when(both, F.col("sku_listing").eqNullSafe(F.col("sku_snapshot"))).alias("sku_match"),
    )


def status_mix(listings: DataFrame) -> DataFrame:
    """Listings per upper-cased status with their share of all listings."""
    return banded_shares(listings.select(F.upper(F.trim(F.col("status"))).alias("band")), "status")


def aging_summary(aging: DataFrame, alert_days: int = 120) -> DataFrame:
    """Mean age of live and of finished listings, and how many live cars are past the alert."""
    return aging.groupBy("is_live").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(F.col("age_days").cast("double")).alias("mean_age_days"),
        F.count_if(F.col("alert")).alias("alerts"),
    )


def price_index_monthly(indexed: DataFrame, published_on: DataFrame) -> DataFrame:
    """Monthly means of list price and of each price index, by publication month.

    ``published_on`` maps listing_id to its publication date (from ``current_inventory``).
    """
    j = indexed.join(published_on.select("listing_id", "published_on"), "listing_id", "left")
    return j.groupBy(month_start(F.col("published_on")).alias("month")).agg(
        F.count(F.lit(1)).alias("cars"),
        F.avg(F.col("list_price").cast("double")).alias("mean_list_price"),
        *[F.avg(c).alias(f"mean_{c}") for c in ("to_market", "to_guide_sale", "to_guide_buy", "to_adjusted")],
    )
