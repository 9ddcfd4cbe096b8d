"""Monthly funnel and dealer scorecards: every fact aggregated to its month first, then
joined on the month (a handful of rows per side, so the joins never fan out)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.functions.numeric import pct, ratio
from motorlens.functions.time import days_in_month, month_start
from motorlens.operators.aggregates import event_counts


def marketplace_funnel(
    avg_inventory: DataFrame,
    traffic: DataFrame,
    opp_kpis: DataFrame,
    appt_kpis: DataFrame,
    volume: DataFrame,
    ste: DataFrame,
) -> DataFrame:
    """Inventory → views → opportunities → appointments → bookings → net deliveries."""
    inv = avg_inventory.where(F.col("channel") == "all").select("month", "avg_stock")
    st = ste.groupBy("month").agg(
        F.sum("deliveries").alias("_d"), F.sum("returns").alias("_r"), F.sum("booking_cancels").alias("_c")
    )
    j = (
        inv.join(traffic.select("month", "views_per_published_day"), "month", "left")
        .join(opp_kpis.select("month", "opportunities"), "month", "left")
        .join(appt_kpis.select("month", "scheduled"), "month", "left")
        .join(volume.select("month", "gross_bookings", "unique_bookings"), "month", "left")
        .join(st, "month", "left")
    )
    car_days = F.col("avg_stock") * days_in_month(F.col("month"))
    vpd = F.col("views_per_published_day")
    opd = ratio(F.col("opportunities"), car_days)
    return j.select(
        "month",
        "avg_stock",
        vpd.alias("vpd"),
        opd.alias("opd"),
        ratio(F.col("scheduled"), car_days).alias("cpd"),
        (F.lit(100.0) * ratio(F.col("gross_bookings"), car_days)).alias("i2b_gross"),
        (F.lit(100.0) * ratio(F.col("unique_bookings"), car_days)).alias("i2b_unique"),
        (F.lit(100.0) * ratio(opd, vpd)).alias("cr_view_opp"),
        (F.lit(100.0) * ratio(F.col("scheduled"), F.col("opportunities"))).alias("cr_opp_appt"),
        (F.lit(100.0) * ratio(F.col("gross_bookings"), F.col("opportunities"))).alias("cr_opp_booking"),
        pct(F.col("_d") - F.col("_r"), F.col("_d") + F.col("_c")).alias("str_net"),
        (F.col("_d") - F.col("_r")).cast("bigint").alias("net_deliveries"),
    )


def dealer_scorecard(
    daily_inv: DataFrame,
    daily_views: DataFrame,
    interest_rows: DataFrame,
    appts: DataFrame,
    deduped_with_dealer: DataFrame,
    outcomes_with_dealer: DataFrame,
    dealer_stocks: DataFrame,
) -> DataFrame:
    """Monthly scorecard per dealer; missing measures are 0, str_net NULL without base."""
    month_days = daily_inv.groupBy(month_start(F.col("day")).alias("month")).agg(
        F.count_distinct("day").alias("_days")
    )
    inv = (
        daily_inv.join(dealer_stocks, "stock_id")
        .groupBy(month_start(F.col("day")).alias("month"), "dealer_id")
        .agg(F.count(F.lit(1)).alias("_stock_days"))
    )
    views = (
        daily_views.join(dealer_stocks, "stock_id")
        .groupBy(month_start(F.col("day")).alias("month"), "dealer_id")
        .agg(F.sum("views").alias("views"))
    )
    opps = (
        interest_rows.join(dealer_stocks, "stock_id")
        .groupBy(month_start(F.to_date("opportunity_created_at")).alias("month"), "dealer_id")
        .agg(F.count_distinct("opportunity_id").alias("opportunities"))
    )
    ap = (
        appts.join(dealer_stocks, "stock_id")
        .groupBy(month_start(F.to_date("created_at")).alias("month"), "dealer_id")
        .agg(F.count(F.lit(1)).alias("appointments"))
    )
    bk = (
        deduped_with_dealer.where(F.col("dealer_id").isNotNull() & F.col("booked_on").isNotNull())
        .groupBy(month_start(F.col("booked_on")).alias("month"), "dealer_id")
        .agg(F.count(F.lit(1)).alias("bookings"))
    )
    st = event_counts(
        outcomes_with_dealer.where(F.col("dealer_id").isNotNull()),
        ["dealer_id"],
        {
            "deliveries": (F.col("delivered_final"), None),
            "returns": (F.col("returned_on"), None),
            "booking_cancels": (F.col("cancelled_on"), F.col("is_unique") == 1),
        },
    )
    keys = ["month", "dealer_id"]
    j = inv
    for part in (views, opps, ap, bk, st):
        j = j.join(part, keys, "full")
    j = j.join(month_days, "month", "left")
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in
         ("views", "opportunities", "appointments", "bookings", "deliveries", "returns", "booking_cancels")}
    out = j.select(
        "month",
        "dealer_id",
        F.coalesce(ratio(F.col("_stock_days"), F.col("_days")), F.lit(0.0)).alias("avg_cars"),
        *[v.alias(k) for k, v in z.items()],
        pct(z["deliveries"] - z["returns"], z["deliveries"] + z["booking_cancels"]).alias("str_net"),
    )
    measures = ["avg_cars", *z.keys()]
    nonzero = F.greatest(*[F.col(m) != 0 for m in measures])
    return out.where(nonzero)
