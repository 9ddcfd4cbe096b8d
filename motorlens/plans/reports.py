"""The KPI report: monthly and weekly scorecards with month-on-month change, a pricing
snapshot and a partner summary, as one long table (section, period, key, metric, value).

Each section is aggregated from the facts first; a report row is then a handful of
values, so the final union and change computation touch only aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.functions.numeric import pct
from motorlens.operators.aggregates import event_counts


def _long(df: DataFrame, section: str, period: str, key: str | None, metrics: Sequence[str]) -> DataFrame:
    stack = ", ".join(f"'{m}', cast({m} as double)" for m in metrics)
    key_expr = f"cast({key} as string)" if key else "cast(null as string)"
    return df.selectExpr(
        f"'{section}' as section", f"{period} as period", f"{key_expr} as key",
        f"stack({len(metrics)}, {stack}) as (metric, value)",
    )


def with_change(long: DataFrame) -> DataFrame:
    """Previous-period value and percent change per (section, key, metric).

    Monthly sections compare with the calendar month before, weekly ones with the week
    before; a missing period gives NULL, never an older one.
    """
    step = F.when(F.col("section").startswith("weekly"), F.date_add(F.col("period"), 7)).otherwise(
        F.add_months(F.col("period"), 1)
    )
    prev = long.select(
        "section", "key", "metric", step.alias("period"), F.col("value").alias("prev_value")
    )
    j = long.join(
        prev,
        (long["section"] == prev["section"]) & long["key"].eqNullSafe(prev["key"])
        & (long["metric"] == prev["metric"]) & (long["period"] == prev["period"]),
        "left",
    ).select(long["*"], prev["prev_value"])
    return j.withColumn("change_pct", pct(F.col("value") - F.col("prev_value"), F.col("prev_value")))


def kpi_report(
    funnel: DataFrame,
    weekly: DataFrame,
    pricing: DataFrame,
    partners: DataFrame,
) -> DataFrame:
    """Union of the four sections in long form with period-on-period change."""
    monthly = _long(
        funnel, "monthly", "month", None,
        ["avg_stock", "vpd", "opd", "i2b_gross", "i2b_unique", "cr_opp_booking", "str_net", "net_deliveries"],
    )
    week = _long(weekly, "weekly", "week", None, ["bookings", "deliveries", "returns", "net_deliveries"])
    price = _long(pricing, "pricing", "as_of", "dimension", ["cars", "mean_list_price", "mean_to_market", "mean_to_guide_sale"])
    part = _long(partners, "partners", "month", "dealer_id", ["avg_cars", "views", "bookings", "deliveries", "str_net"])
    return with_change(monthly.unionByName(week).unionByName(part)).unionByName(
        price.withColumn("prev_value", F.lit(None).cast("double")).withColumn("change_pct", F.lit(None).cast("double"))
    )


def weekly_bookings(outcomes: DataFrame) -> DataFrame:
    """Bookings, deliveries and returns per ISO week (Monday start), event view."""
    ev = event_counts(
        outcomes, [],
        {
            "bookings": (F.col("booked_on"), None),
            "deliveries": (F.col("delivered_final"), None),
            "returns": (F.col("returned_on"), None),
        },
        period="week", period_col="week",
    )
    return ev.withColumn("net_deliveries", F.col("deliveries") - F.col("returns"))


def pricing_snapshot(indexed: DataFrame, as_of) -> DataFrame:
    """Current-listing price levels overall: cars, mean list price and mean indices."""
    return indexed.groupBy(F.lit("all").alias("dimension")).agg(
        F.count(F.lit(1)).alias("cars"),
        F.avg(F.col("list_price").cast("double")).alias("mean_list_price"),
        F.avg("to_market").alias("mean_to_market"),
        F.avg("to_guide_sale").alias("mean_to_guide_sale"),
    ).withColumn("as_of", F.lit(as_of).cast("date"))
