"""Demand: page views, opportunities and appointments per stock, day and month.

Page views are the largest table and one listing draws about a tenth of them, so every
aggregate over them combines partially on the map side (plain ``groupBy``) and distinct
counts are planned by Spark as a two-step aggregate keyed by (group, value).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.config import MARKETPLACE, MarketplaceConfig
from motorlens.functions.keys import is_internal_email, stock_key
from motorlens.functions.numeric import ratio
from motorlens.functions.time import days_in_month, month_start
from motorlens.operators.filters import trailing
from motorlens.operators.joins import join_latest, missing_from
from motorlens.operators.ranking import latest_per_key, top_by_struct
from motorlens.plans.bookings import consigned_listing_stocks
from motorlens.plans.inventory import publication_span, snapshot_rows


def keyed_by_stock(df: DataFrame) -> DataFrame:
    return df.withColumn("stock_id", stock_key(F.col("stock_id"), df.schema["stock_id"].dataType))


def distinct_views(page_views: DataFrame) -> DataFrame:
    """Page views with exact duplicate rows (double-fired tags) removed, keyed by stock."""
    return keyed_by_stock(page_views.dropDuplicates()).withColumn("day", F.to_date("viewed_at"))


def views_by_stock_day(page_views: DataFrame, viewer: str = "visitor_id") -> DataFrame:
    """Views and distinct viewers per (stock, day); NULL stocks are ignored."""
    v = distinct_views(page_views).where(F.col("stock_id").isNotNull())
    return v.groupBy("stock_id", "day").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct(F.col(viewer)).alias("viewers")
    )


def published_stock_days(inventory_history: DataFrame) -> DataFrame:
    """Per (stock, day) present in the snapshot: 1 if any row is published, else 0."""
    r = snapshot_rows(inventory_history)
    return r.groupBy("stock_id", "day").agg(
        F.max(F.when(F.col("published") == 1, 1).otherwise(0)).alias("published")
    )


def daily_views(
    page_views: DataFrame,
    inventory_history: DataFrame,
    start=None,
    end=None,
    stock_ids: DataFrame | None = None,
    viewer: str = "visitor_id",
) -> DataFrame:
    """Views and published flag per (stock, day) in [start, end); the missing side is 0.

    Both sides are aggregated to one row per stock-day before the full outer join, so the
    join never multiplies rows.
    """
    pv = page_views
    ih = inventory_history
    if start is not None:
        pv = pv.where(F.col("viewed_at") >= F.lit(start).cast("timestamp_ntz"))
        ih = ih.where(F.col("day") >= F.lit(start))
    if end is not None:
        pv = pv.where(F.col("viewed_at") < F.lit(end).cast("timestamp_ntz"))
        ih = ih.where(F.col("day") < F.lit(end))
    views = views_by_stock_day(pv, viewer)
    pub = published_stock_days(ih)
    if stock_ids is not None:
        keys = stock_ids.select("stock_id").distinct()
        views = views.join(keys, "stock_id", "left_semi")
        pub = pub.join(keys, "stock_id", "left_semi")
    j = views.join(pub, ["stock_id", "day"], "full")
    return j.select(
        "stock_id",
        "day",
        F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
        F.coalesce("published", F.lit(0)).cast("int").alias("published"),
        F.coalesce("viewers", F.lit(0)).cast("bigint").alias("viewers"),
    )


def listing_dealers(listings: DataFrame) -> DataFrame:
    """Dealer of each listing stock (non-NULL dealers only; latest listing wins)."""
    l = listings.where(F.col("dealer_id").isNotNull()).select(
        F.col("stock_id").cast("string").alias("stock_id"), "updated_at", "listing_id", "dealer_id"
    )
    return top_by_struct(l, ["stock_id"], ["updated_at", "listing_id"], ["dealer_id"])


def dealer_daily_views(daily: DataFrame, dealer_stocks: DataFrame, start=None) -> DataFrame:
    """Per day and dealer: published cars, views, summed per-car viewers, views per car."""
    d = daily if start is None else daily.where(F.col("day") >= F.lit(start))
    j = d.join(dealer_stocks, "stock_id")
    agg = j.groupBy("day", "dealer_id").agg(
        F.count_if(F.col("published") == 1).alias("published_cars"),
        F.sum("views").alias("views"),
        F.sum("viewers").alias("unique_viewers"),
    )
    return agg.where((F.col("views") > 0) | (F.col("published_cars") > 0)).select(
        "day",
        "dealer_id",
        "published_cars",
        "views",
        "unique_viewers",
        F.round(ratio(F.col("views"), F.col("published_cars")), 2).alias("views_per_car"),
    )


def views_per_car(
    page_views: DataFrame,
    inventory_history: DataFrame,
    start,
    end,
    stock_ids: DataFrame | None = None,
    viewer: str = "visitor_id",
) -> DataFrame:
    """Per (stock, region, hub) in [start, end]: published days and the stock's viewers.

    A stock's viewer count is computed once per stock and repeated on each of its
    region/hub rows.
    """
    r = snapshot_rows(inventory_history).where(F.col("published") == 1)
    pv = keyed_by_stock(page_views).where(F.col("stock_id").isNotNull())
    if start is not None:
        r = r.where(F.col("day") >= F.lit(start))
        pv = pv.where(F.to_date("viewed_at") >= F.lit(start))
    if end is not None:
        r = r.where(F.col("day") <= F.lit(end))
        pv = pv.where(F.to_date("viewed_at") <= F.lit(end))
    if stock_ids is not None:
        keys = stock_ids.select("stock_id").distinct()
        r = r.join(keys, "stock_id", "left_semi")
    groups = r.groupBy("stock_id", "region", "hub").agg(F.count_distinct("day").alias("published_days"))
    viewers = pv.groupBy("stock_id").agg(F.count_distinct(F.col(viewer)).alias("_viewers"))
    j = groups.join(viewers, "stock_id", "left")
    uv = F.coalesce(F.col("_viewers"), F.lit(0)).cast("bigint")
    return j.select(
        "stock_id", "region", "hub", "published_days", uv.alias("unique_viewers"), (uv > 0).alias("viewed")
    )


def traffic_kpis(daily: DataFrame, page_views: DataFrame, avg_inventory: DataFrame) -> DataFrame:
    """Monthly traffic: cars viewed, views, views per published car-day, share of cars
    viewed and unique users over the whole month."""
    month = month_start(F.col("day"))
    per_month = daily.groupBy(month.alias("month")).agg(
        F.count_distinct(F.when(F.col("views") > 0, F.col("stock_id"))).alias("cars_with_views"),
        F.sum("views").alias("total_views"),
        F.sum(F.when(F.col("published") == 1, F.col("views"))).alias("_pub_views"),
        F.count_if(F.col("published") == 1).alias("_pub_days"),
    )
    users = (
        keyed_by_stock(page_views)
        .where(F.col("stock_id").isNotNull())
        .groupBy(month_start(F.to_date("viewed_at")).alias("month"))
        .agg(F.count_distinct(F.coalesce(F.col("user_id").cast("string"), F.col("device_id"))).alias("unique_users"))
    )
    stock = avg_inventory.where(F.col("channel") == "all").select("month", "avg_stock")
    j = per_month.where(F.col("total_views") > 0).join(users, "month", "left").join(stock, "month", "left")
    return j.select(
        "month",
        "cars_with_views",
        F.col("total_views").cast("bigint").alias("total_views"),
        ratio(F.col("_pub_views"), F.col("_pub_days")).alias("views_per_published_day"),
        (F.lit(100.0) * ratio(F.col("cars_with_views"), F.col("avg_stock"))).alias("pct_cars_viewed"),
        F.coalesce("unique_users", F.lit(0)).cast("bigint").alias("unique_users"),
    )


def channel_traffic_share(daily: DataFrame, listings: DataFrame) -> DataFrame:
    """Monthly views per channel, their share of all car-page views, and views per published day.

    ``daily`` has one row per stock-day. Every month with a view has a row for 'consigned',
    'retail' (unknown stocks included) and 'all'.
    """
    consigned = consigned_listing_stocks(listings).withColumn("_consigned", F.lit(True))
    rows = daily.join(consigned, "stock_id", "left")
    channels = {"consigned": F.col("_consigned").isNotNull(), "retail": F.col("_consigned").isNull(), "all": F.lit(True)}
    published = F.col("published") == 1
    sums = []
    for name, here in channels.items():
        sums += [
            F.sum(F.when(here, F.col("views")).otherwise(0)).alias(f"{name}_views"),
            F.count_if(here & published).alias(f"{name}_days"),
            F.sum(F.when(here & published, F.col("views"))).alias(f"{name}_published_views"),
        ]
    months = rows.groupBy(month_start(F.col("day")).alias("month")).agg(*sums).where("all_views > 0")
    each = [
        F.struct(
            F.lit(n).alias("channel"), F.col(f"{n}_views").alias("views"), ratio(100 * F.col(f"{n}_views"), F.col("all_views")).alias("share_pct"),
            F.col(f"{n}_days").alias("published_days"), ratio(F.col(f"{n}_published_views"), F.col(f"{n}_days")).alias("views_per_published_day"),
        )
        for n in channels
    ]
    return months.select("month", F.explode(F.array(*each)).alias("_c")).select("month", "_c.*")


def retail_opportunities(opportunities: DataFrame, cfg: MarketplaceConfig = MARKETPLACE) -> DataFrame:
    """Live retail-sales opportunities of external customers (NULL emails kept)."""
    deleted = F.coalesce(F.lower(F.trim(F.col("is_deleted"))) == "true", F.lit(False))
    internal = is_internal_email(F.col("email"), cfg.staff_domains, cfg.email_denylist)
    return opportunities.where((F.col("record_type") == "Retail Sales") & ~deleted & ~internal)


def eligible_stocks(listings: DataFrame, purchased: DataFrame | None) -> DataFrame:
    """Consigned listing stocks, plus the stocks the platform bought when given."""
    s = consigned_listing_stocks(listings)
    if purchased is not None:
        s = s.unionByName(purchased.select("stock_id")).distinct()
    return s


def _after_first_publication(df: DataFrame, inventory_history: DataFrame, date_col: Column) -> DataFrame:
    first = publication_span(inventory_history).select("stock_id", "first_published_on")
    j = df.join(first, "stock_id", "left")
    return j.where(F.col("first_published_on").isNull() | (date_col >= F.col("first_published_on"))).drop(
        "first_published_on"
    )


def opportunity_interests(
    opportunities: DataFrame,
    interests: DataFrame,
    listings: DataFrame,
    inventory_history: DataFrame,
    purchased: DataFrame,
    start=None,
    end=None,
    cfg: MarketplaceConfig = MARKETPLACE,
) -> DataFrame:
    """Cars of interest of retail opportunities created in [start, end].

    The car must be consigned or bought by the platform, and the interest must not
    precede the car's first publication (never-published cars are kept).
    """
    opp = retail_opportunities(opportunities, cfg)
    created = F.to_date("created_at")
    if start is not None:
        opp = opp.where(created >= F.lit(start))
    if end is not None:
        opp = opp.where(created <= F.lit(end))
    opp = opp.select("opportunity_id", F.col("created_at").alias("opportunity_created_at"), "email")
    it = keyed_by_stock(interests).where(F.col("stock_id").isNotNull()).select(
        "interest_id", "opportunity_id", "stock_id", F.to_date("created_at").alias("interest_on")
    )
    it = it.join(eligible_stocks(listings, purchased), "stock_id", "left_semi")
    j = it.join(opp, "opportunity_id")
    j = _after_first_publication(j, inventory_history, F.col("interest_on"))
    return j.select("interest_id", "opportunity_id", "stock_id", "interest_on", "opportunity_created_at", "email")


def daily_opportunities(
    opportunities: DataFrame,
    interests: DataFrame,
    listings: DataFrame,
    start,
    end,
    cfg: MarketplaceConfig = MARKETPLACE,
) -> DataFrame:
    """Distinct retail opportunities per consigned stock and creation day in [start, end)."""
    opp = retail_opportunities(opportunities, cfg).withColumn("day", F.to_date("created_at"))
    opp = opp.where((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(end))).select("opportunity_id", "day")
    it = keyed_by_stock(interests).where(F.col("stock_id").isNotNull()).select("opportunity_id", "stock_id")
    it = it.join(consigned_listing_stocks(listings), "stock_id", "left_semi")
    return it.join(opp, "opportunity_id").groupBy("stock_id", "day").agg(
        F.count_distinct("opportunity_id").alias("opportunities")
    )


APPOINTMENT_RANK = {"ConfirmedAppointment": 0, "Scheduled": 1}


def hub_appointments(
    appointments: DataFrame,
    opportunities: DataFrame,
    listings: DataFrame,
    inventory_history: DataFrame,
    purchased: DataFrame,
    start=None,
    end=None,
    cfg: MarketplaceConfig = MARKETPLACE,
) -> DataFrame:
    """Live in-hub car appointments, one per (opportunity, stock), confirmed ones first."""
    a = appointments.where(
        ~F.coalesce(F.col("is_deleted"), F.lit(False))
        & (F.col("record_type") == "Car Appointment")
        & (F.col("type") == "In Hub")
        & F.col("status").isin(*APPOINTMENT_RANK)
    )
    created = F.to_date("created_at")
    if start is not None:
        a = a.where(created >= F.lit(start))
    if end is not None:
        a = a.where(created <= F.lit(end))
    a = keyed_by_stock(a).where(F.col("stock_id").isNotNull())
    a = a.join(eligible_stocks(listings, purchased), "stock_id", "left_semi")
    a = _after_first_publication(a, inventory_history, F.to_date("created_at"))
    internal = opportunities.where(
        is_internal_email(F.col("email"), cfg.staff_domains, cfg.email_denylist)
    ).select("opportunity_id")
    a = a.join(internal, "opportunity_id", "left_anti")
    rank = F.when(F.col("status") == "ConfirmedAppointment", 0).otherwise(1)
    best = latest_per_key(
        a,
        ["opportunity_id", "stock_id"],
        [rank.asc(), F.col("activity_at").desc_nulls_first(), F.col("created_at").desc(), F.col("event_id").desc()],
    )
    return best.select("event_id", "opportunity_id", "stock_id", "status", "hub", "created_at", "activity_at")


def opportunity_kpis(interest_rows: DataFrame) -> DataFrame:
    """Monthly interest rows, distinct opportunities and opportunities per calendar day."""
    month = month_start(F.to_date("opportunity_created_at"))
    agg = interest_rows.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("interest_rows"), F.count_distinct("opportunity_id").alias("opportunities")
    )
    return agg.withColumn("per_day", ratio(F.col("opportunities"), days_in_month(F.col("month"))))


def appointment_kpis(appts: DataFrame, avg_inventory: DataFrame) -> DataFrame:
    """Monthly appointments created and scheduled, cars, inventory share, per car-day and
    opportunities with several appointments."""
    created_m = month_start(F.to_date("created_at"))
    created = appts.groupBy(created_m.alias("month")).agg(
        F.count(F.lit(1)).alias("created"), F.count_distinct("stock_id").alias("cars")
    )
    multi = (
        appts.groupBy(created_m.alias("month"), "opportunity_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("month")
        .agg(F.count_if(F.col("_n") > 1).alias("multi_opportunities"))
    )
    scheduled = (
        appts.where(F.col("activity_at").isNotNull())
        .groupBy(month_start(F.to_date("activity_at")).alias("month"))
        .agg(F.count(F.lit(1)).alias("scheduled"))
    )
    stock = avg_inventory.where(F.col("channel") == "all").select("month", "avg_stock")
    j = created.join(multi, "month", "full").join(scheduled, "month", "full").join(stock, "month", "left")
    sched = F.coalesce("scheduled", F.lit(0))
    cars = F.coalesce("cars", F.lit(0))
    return j.select(
        "month",
        F.coalesce("created", F.lit(0)).cast("bigint").alias("created"),
        sched.cast("bigint").alias("scheduled"),
        cars.cast("bigint").alias("cars"),
        (F.lit(100.0) * ratio(cars, F.col("avg_stock"))).alias("pct_cars"),
        ratio(sched, F.col("avg_stock") * days_in_month(F.col("month"))).alias("per_car_day"),
        F.coalesce("multi_opportunities", F.lit(0)).cast("bigint").alias("multi_opportunities"),
    )


def dealer_stocks_of_listings_and_purchases(listings: DataFrame, purchased: DataFrame) -> DataFrame:
    """Listing stocks united with bought stocks, each with its listing's dealer."""
    stocks = listings.select(F.col("stock_id").cast("string").alias("stock_id")).unionByName(
        purchased.select("stock_id")
    ).dropna().distinct()
    return stocks.join(listing_dealers(listings), "stock_id")


def approx_unique_viewers(page_views: DataFrame) -> DataFrame:
    """Approximate distinct viewers per listing and month; rows and view counts exact.

    One HyperLogLog sketch per group, in one scan: it stays small for a listing with any number
    of views, counts small groups nearly exactly and is off by about 1% in large ones.
    """
    pv = keyed_by_stock(page_views).where(F.col("stock_id").isNotNull())
    return pv.groupBy("stock_id", month_start(F.to_date("viewed_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("views"),
        F.hll_sketch_estimate(F.hll_sketch_agg("visitor_id", F.lit(14))).cast("double").alias("viewers"),
    )


def views_of_gone_cars(page_views: DataFrame, inventory_history: DataFrame, as_of, months: int = 3) -> DataFrame:
    """Cars whose pages were opened in the ``months`` before ``as_of`` but that aren't published on the
    day before it, with where and at what price they last stood.

    A car without any snapshot has NULL there.
    """
    views = distinct_views(trailing(page_views, "viewed_at", as_of, months)).where(F.col("stock_id").isNotNull())
    per_car = views.groupBy("stock_id").agg(
        F.count("*").alias("views"), F.count_distinct("visitor_id").alias("viewers"), F.max("day").alias("last_viewed_on")
    )
    published = snapshot_rows(inventory_history).where((F.col("day") == F.date_sub(F.lit(as_of).cast("date"), 1)) & (F.col("published") == 1))
    days = snapshot_rows(inventory_history).groupBy("stock_id", F.col("day").alias("last_seen_on")).agg(
        F.min("region").alias("region"), F.min("hub").alias("hub"), F.max("list_price").alias("list_price")
    )
    gone = missing_from(per_car, published, ["stock_id"])
    return join_latest(gone, days, "stock_id", ["last_seen_on"], ["last_seen_on", "region", "hub", "list_price"])
