"""Where cars stood: the region of a booked car on its booking day, and each dealer's home region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.plans.inventory import snapshot_rows

CAPITAL = "CDMX"


def market_region(region: Column) -> Column:
    """The region, with every district of the capital under one name."""
    return F.when(F.upper(region).contains(CAPITAL), CAPITAL).otherwise(region)


def stock_day_regions(inventory_history: DataFrame) -> DataFrame:
    """``stock_id``, ``day`` and ``region`` of the snapshot rows that know a region."""
    rows = snapshot_rows(inventory_history).select("stock_id", "day", market_region(F.col("region")).alias("region"))
    return rows.where(F.col("stock_id").isNotNull() & F.col("region").isNotNull())


def booking_day_region(facts: DataFrame, inventory_history: DataFrame) -> DataFrame:
    """Region of each booking's stock on the day it was booked; no other day stands in.

    A stock-day seen in several regions counts as the alphabetically first. Snapshot rows are
    reduced to one per stock-day before the join, so repeated ones never add bookings. There are far
    more stock-days than their well compressed files suggest, so both sides are always shuffled:
    broadcast, the stock-days would have to fit into the driver.
    """
    per_day = stock_day_regions(inventory_history).groupBy("stock_id", F.col("day").alias("booked_on")).agg(F.min("region").alias("region"))
    bookings = facts.select("booking_id", "stock_id", "booked_on")
    return bookings.join(per_day.hint("merge"), ["stock_id", "booked_on"], "left").select("booking_id", "stock_id", "booked_on", "region")


def dealer_region_map(listings: DataFrame, inventory_history: DataFrame, fleet_dealer_id: int) -> DataFrame:
    """The region in which each dealer's cars stood on most days (ties: alphabetically first).

    The fleet dealer has cars everywhere and is left out. Days are counted per stock and region
    first, so the join with the dealers' stocks handles one row for each of those.
    """
    dealers = listings.where(F.col("dealer_id").isNotNull() & (F.col("dealer_id") != fleet_dealer_id))
    stocks = dealers.select("dealer_id", F.col("stock_id").cast("string").alias("stock_id")).distinct()
    days = stock_day_regions(inventory_history).groupBy("stock_id", "region").agg(F.count_distinct("day").alias("days"))
    per_region = stocks.join(days, "stock_id", "left").groupBy("dealer_id", "region").agg(F.sum("days").alias("days"))
    most = F.min(F.when(F.col("region").isNotNull(), F.struct((-F.col("days")).alias("order"), "region")))
    return per_region.groupBy("dealer_id").agg(most.alias("_most"), F.count("region").alias("regions")).select(
        "dealer_id", "_most.region", F.coalesce(-F.col("_most.order"), F.lit(0)).alias("stock_days"), "regions"
    )
