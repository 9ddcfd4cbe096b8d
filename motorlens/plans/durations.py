"""How long things take when part of them isn't over yet: unsold cars, young bookings, publication
spells, visits and bookings that overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlens.functions.numeric import pct, ratio
from motorlens.functions.time import month_start
from motorlens.operators.aggregates import exact_median, spread
from motorlens.operators.intervals import overlapping_pairs
from motorlens.plans.inventory import LIVE_STATUSES, snapshot_rows
from motorlens.sources.sinks import materialize

SOLD = ("SOLD", "SOLD_BY_DEALER")


def time_to_sale_curve(aged: DataFrame) -> DataFrame:
    """Share of cars still unsold at each age, of all cars and per dealer, with the median age at sale.

    ``aged`` has ``status``, ``dealer_id`` and ``age_days``. A car that isn't sold was unsold at its
    age and tells nothing about later ones, so it counts among those at risk up to then
    (Kaplan-Meier). The windows run over ages, not cars.
    """
    sold = F.coalesce(F.upper("status").isin(*SOLD), F.lit(False)).cast("long")
    scopes = F.array(
        F.struct(F.lit("all").alias("scope"), F.lit(None).cast("long").alias("dealer_id")),
        F.when(F.col("dealer_id").isNotNull(), F.struct(F.lit("dealer").alias("scope"), F.col("dealer_id").cast("long").alias("dealer_id"))),
    )
    counted = F.array(
        F.struct(F.lit(0).alias("age_days"), F.lit(0).cast("long").alias("cars"), F.lit(0).cast("long").alias("sold")),
        F.struct(F.col("age_days"), F.lit(1).cast("long").alias("cars"), sold.alias("sold")),
    )
    ages = (
        aged.where("age_days >= 0")
        .select(F.explode(F.array_compact(scopes)).alias("s"), counted.alias("c"))
        .select("s.*", F.inline("c"))
        .groupBy("scope", "dealer_id", "age_days")
        .agg(F.sum("cars").alias("cars"), F.sum("sold").alias("sold"))
    )
    group = Window.partitionBy("scope", "dealer_id")
    at_risk = F.sum("cars").over(group.orderBy(F.desc("age_days")))
    steps = ages.withColumn("at_risk", at_risk).where("age_days = 0 OR sold > 0")
    unsold = F.product(1 - F.col("sold") / F.col("at_risk")).over(group.orderBy("age_days"))
    curve = steps.withColumn("unsold_share", unsold)
    median = F.min(F.when(F.round("unsold_share", 9) <= 0.5, F.col("age_days"))).over(group)
    return curve.select("scope", "dealer_id", "age_days", "at_risk", "sold", "unsold_share", median.alias("median_days"))


def sell_through_forecast(bookings: DataFrame, as_of, mature_days: int = 60) -> DataFrame:
    """Expected final outcomes of every bucket's booking months, as known before ``as_of``.

    Bookings younger than ``mature_days`` are expected to go on as the bucket's older ones did from
    the same age on. ``bookings`` are classified outcomes.
    """
    today = F.lit(as_of).cast("date")

    def days_until(on: Column) -> Column:
        return F.when(on < today, F.datediff(on, "booked_on"))

    known = bookings.where(F.col("booked_on") < today).select(
        "bucket", month_start(F.col("booked_on")).alias("month"), F.datediff(today, "booked_on").alias("age"),
        days_until(F.col("delivered_final")).alias("deliveries"),
        F.when(F.col("is_unique") == 1, days_until(F.col("cancelled_on"))).alias("cancels"),
        days_until(F.col("returned_on")).alias("returns"),
    )
    outcomes = ("deliveries", "cancels", "returns")
    young = F.col("age") < mature_days
    # later: of the mature bookings of a bucket, how many had an outcome at an age or after it.
    mature = known.where(~young)
    sizes = mature.groupBy("bucket").agg(F.count("*").alias("mature"))
    ages_passed = F.array(*(F.struct(F.lit(o).alias("outcome"), F.when(F.col(o).isNotNull(), F.least(F.col(o), F.lit(mature_days - 1))).alias("last")) for o in outcomes))
    later = (
        mature.select("bucket", F.inline(ages_passed)).where("last >= 0").groupBy("bucket", "outcome", "last").agg(F.count("*").alias("n"))
        .select("bucket", "outcome", "n", F.explode(F.sequence(F.lit(0), "last")).alias("age"))
        .groupBy("bucket", "age").agg(*(F.sum(F.when(F.col("outcome") == o, F.col("n")).otherwise(0)).alias(f"later_{o}") for o in outcomes))
    )
    waiting = known.where(young).groupBy("bucket", "month", "age").agg(F.count("*").alias("n"))
    expected = (
        waiting.join(later, ["bucket", "age"], "left").groupBy("bucket", "month")
        .agg(*(F.sum(F.col("n") * F.coalesce(f"later_{o}", F.lit(0))).alias(f"later_{o}") for o in outcomes))
    )
    months = known.groupBy("bucket", "month").agg(
        F.count("*").alias("bookings"), F.count_if(young).alias("young"), *(F.count(o).alias(o) for o in outcomes)
    )
    joined = months.join(expected, ["bucket", "month"], "left").join(sizes, "bucket", "left")

    def final(outcome: str) -> Column:
        still = ratio(F.col(f"later_{outcome}"), F.col("mature"))
        return F.when(F.col("young") == 0, F.col(outcome).cast("double")).otherwise(F.col(outcome) + still)

    out = joined.select("bucket", "month", "bookings", "young", *outcomes, *(final(o).alias(f"expected_{o}") for o in outcomes))
    ended = F.col("expected_deliveries") + F.col("expected_cancels")
    return out.select(
        "*",
        pct(F.col("expected_deliveries"), ended, None).alias("expected_str_gross"),
        pct(F.col("expected_deliveries") - F.col("expected_returns"), ended, None).alias("expected_str_net"),
    )


def publication_spells(inventory_history: DataFrame) -> DataFrame:
    """Runs of consecutive days on which a stock was published, with the break and the price change
    before each. Rows are reduced to one per stock and day first, so repeated ones cost little."""
    rows = snapshot_rows(inventory_history)
    last_day = rows.agg(F.max("day")).first()[0]
    days = rows.where((F.col("published") == 1) & F.col("status").isin(*LIVE_STATUSES) & F.col("stock_id").isNotNull()).groupBy("stock_id", "day").agg(
        F.min("list_price").alias("price")
    )
    in_order = Window.partitionBy("stock_id").orderBy("day")
    run = F.date_sub("day", F.row_number().over(in_order))  # the same for all days of a run
    runs = days.withColumn("run", run).groupBy("stock_id", "run").agg(
        F.min("day").alias("started_on"), F.max("day").alias("ended_on"), F.count("*").cast("int").alias("days"),
        F.min(F.struct("day", "price"))["price"].alias("first_price"), F.max(F.struct("day", "price"))["price"].alias("last_price"),
    )
    in_order = Window.partitionBy("stock_id").orderBy("started_on")
    return runs.select(
        "stock_id", F.row_number().over(in_order).alias("spell"), "started_on", "ended_on", "days",
        (F.datediff("started_on", F.lag("ended_on").over(in_order)) - 1).alias("days_off"),
        (F.col("first_price") - F.lag("last_price").over(in_order)).cast("decimal(20,2)").alias("price_change"),
        (F.col("ended_on") == F.lit(last_day)).alias("is_live"),
    )


def overlapping_bookings(facts: DataFrame) -> DataFrame:
    """Pairs of bookings of one car by different customers that held it on at least one common day.

    A car is known by its VIN or its stock id; a pair that agrees in both appears once.
    """
    ended = F.least("delivered_final", "cancelled_final")
    held = facts.where("email IS NOT NULL").select("booking_id", "email", "vin", "stock_id", "booked_on", ended.alias("ended_on"))
    cars = F.array_compact(F.array(F.concat(F.lit("vin "), "vin"), F.concat(F.lit("stock "), "stock_id")))
    pairs = overlapping_pairs(held.withColumn("car", F.explode(cars)), "car", "booking_id", "booked_on", "ended_on")
    pairs = pairs.select(F.least("id_a", "id_b").alias("booking_id"), F.greatest("id_a", "id_b").alias("other_booking_id")).distinct()
    a = held.select("booking_id", F.struct("email", "booked_on", "ended_on").alias("a"))
    b = held.select(F.col("booking_id").alias("other_booking_id"), F.struct("email", "booked_on", "ended_on").alias("b"))
    until = F.least("a.ended_on", "b.ended_on")
    begin = F.greatest("a.booked_on", "b.booked_on")
    return pairs.join(a.hint("merge"), "booking_id").join(b.hint("merge"), "other_booking_id").where("a.email != b.email").select(
        "booking_id", "other_booking_id", begin.alias("overlap_from"), until.alias("overlap_until"), F.datediff(until, begin).alias("overlap_days")
    )


def site_visits(page_views: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits per month: runs of one visitor's views with less than ``gap_minutes`` between them.

    Views become sessions within a visitor's day first, so the views of a visitor with very many are
    spread over days. Only sessions within the gap of midnight can go on in another day's; they alone
    are put in order per visitor. The sessions are written once, for the counts and the median.
    """
    views = spread(page_views.withColumn("day", F.to_date("viewed_at")), "visitor_id", "day").distinct()
    # A session ends the gap after its last view; views exactly a gap apart are two visits.
    gap = F.lit(f"{gap_minutes * 60 - 1}.999999 seconds")
    daily = views.groupBy("visitor_id", "day", F.session_window("viewed_at", gap).alias("session")).agg(
        F.min("viewed_at").alias("first"), F.max("viewed_at").alias("last"), F.count("*").alias("pages"), F.collect_set("stock_id").alias("cars")
    )
    pause = F.make_dt_interval(mins=F.lit(gap_minutes))
    at_midnight = (F.to_date(F.col("first") - pause) < F.col("day")) | (F.to_date(F.col("last") + pause) > F.col("day"))
    daily = daily.select("visitor_id", "first", "last", "pages", F.size("cars").alias("n_cars"), F.when(at_midnight, F.col("cars")).alias("cars"))
    daily = materialize(page_views.sparkSession, daily, "site_sessions")
    in_order = Window.partitionBy("visitor_id").orderBy("first")
    apart = F.col("first") >= F.lag("last").over(in_order) + pause
    numbered = daily.where("cars IS NOT NULL").withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("visit", F.sum("new").over(in_order))
    joined = numbered.groupBy("visitor_id", "visit").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("pages").alias("pages"), F.flatten(F.collect_list("cars")).alias("cars")
    )
    columns = ("visitor_id", "first", "last", "pages", "n_cars")
    visits = daily.where("cars IS NULL").select(*columns).unionByName(joined.withColumn("n_cars", F.size(F.array_distinct("cars"))).select(*columns))
    micros = F.unix_micros(F.col("last").cast("timestamp")) - F.unix_micros(F.col("first").cast("timestamp"))
    visits = visits.select(month_start(F.to_date("first")).alias("month"), "visitor_id", "pages", F.col("n_cars").alias("cars"), (micros / 60_000_000).alias("minutes"))
    totals = spread(visits, "month", "visitor_id").groupBy("month").agg(
        F.count("*").alias("visits"), F.count_distinct("visitor_id").alias("visitors"), F.avg("pages").alias("avg_pages"), F.avg("cars").alias("avg_cars"),
        F.avg("minutes").alias("avg_minutes"), pct(F.count_if(F.col("pages") == 1), F.count("*"), None).alias("one_page_pct"),
    )
    return totals.join(exact_median(visits, "month", "minutes", "median_minutes"), "month").select(
        "month", "visits", "visitors", "avg_pages", "avg_cars", "avg_minutes", "median_minutes", "one_page_pct"
    )
