"""The life of a consigned listing: the first day it reached each step up to its delivery."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = ("loaded", "published", "viewed", "wanted", "appointment", "booked", "delivered")


def first_days(events: Sequence[DataFrame]) -> DataFrame:
    """Per stock the first day of each step, as ``<step>_on``, from rows of stock_id, step and day.

    One aggregate over all events combines on the map side, so a listing with a tenth of all
    page views is no hot key.
    """
    known = reduce(DataFrame.unionByName, [e.select("stock_id", "step", "day") for e in events]).where(F.col("stock_id").isNotNull() & F.col("day").isNotNull())
    return known.groupBy("stock_id").agg(*[F.min(F.when(F.col("step") == s, F.col("day"))).alias(f"{s}_on") for s in STEPS])


def listing_lifecycle(listings: DataFrame, events: Sequence[DataFrame]) -> DataFrame:
    """One row per consigned listing with its stock's first day in each step.

    ``last_step`` is the furthest step with a day, even if earlier ones lack one. Days between
    steps stay negative where the days are out of order.
    """
    consigned = listings.where(F.lower(F.trim("business_module")) == "third_party").select(
        "listing_id", F.col("stock_id").alias("_stock"), F.col("stock_id").cast("string").alias("stock_id"), F.lit("loaded").alias("step"), F.to_date("created_at").alias("day")
    )
    days = first_days([consigned, *events])
    last = F.coalesce(*[F.when(F.col(f"{s}_on").isNotNull(), s) for s in reversed(STEPS)])
    return consigned.join(days, "stock_id", "left").select(
        "listing_id",
        F.col("_stock").alias("stock_id"),
        *[f"{s}_on" for s in STEPS],
        last.alias("last_step"),
        F.datediff("booked_on", "published_on").alias("days_to_booking"),
        F.datediff("delivered_on", "booked_on").alias("days_to_delivery"),
    )
