"""Buyers that dealers have in common, estimated from sketches of their viewers.

Each dealer's viewers are kept as a theta sketch, which has a bounded size, counts repeated views
once and can be intersected with another, so no two dealers' viewers are ever joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.functions.keys import stock_key

LG_ENTRIES = 14
GROUPS = 8


def dealer_viewers(page_views: DataFrame, listings: DataFrame) -> DataFrame:
    """Sketch of the viewers of each dealer that has any.

    Views are sketched per stock before they meet the dealers, so a much-viewed car costs the join
    one row for each dealer that lists it.
    """
    stocks = page_views.where(F.col("visitor_id").isNotNull()).select(
        stock_key(F.col("stock_id"), page_views.schema["stock_id"].dataType).alias("stock_id"),
        F.xxhash64("visitor_id").alias("viewer"),
    ).where(F.col("stock_id").isNotNull())
    sketches = stocks.groupBy("stock_id").agg(F.theta_sketch_agg("viewer", LG_ENTRIES).alias("sketch"))
    dealers = listings.select(
        stock_key(F.col("stock_id"), listings.schema["stock_id"].dataType).alias("stock_id"), "dealer_id"
    ).dropna().distinct()
    united = dealers.join(sketches, "stock_id").groupBy("dealer_id").agg(F.theta_union_agg("sketch", LG_ENTRIES).alias("sketch"))
    return united.withColumn("viewers", F.theta_sketch_estimate("sketch").cast("double"))


def interval(shared: Column, larger: Column, z: float = 2.0) -> tuple[Column, Column]:
    """Score interval of an intersection of sketches whose larger side has ``larger`` members.

    A sketch keeps each member with a probability of at least entries / members, so the number of
    shared members that both keep is binomial. Sketches that hold every member leave no doubt.
    """
    spread = F.greatest(F.lit(0.0), larger / F.lit(float(2**LG_ENTRIES)) - 1) * (z * z / 2)
    half = F.sqrt(spread * (2 * shared + spread))
    return F.greatest(F.lit(0.0), shared + spread - half), shared + spread + half


def shared_viewers(viewers: DataFrame) -> DataFrame:
    """One row per two dealers of ``viewers`` with the estimated number of viewers of both.

    The result names every two dealers, so it grows with the square of their number. Dealers are
    dealt into groups and each two groups meet under a key of their own, which spreads the
    intersections over GROUPS * GROUPS tasks.
    """
    group = F.pmod(F.xxhash64("dealer_id"), F.lit(GROUPS)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(GROUPS - 1)))
    a, b = (
        viewers.select(
            *[F.col(c).alias(f"{c}_{side}") for c in ("viewers", "sketch")],
            F.col("dealer_id").alias(f"dealer_{side}"), group.alias(own), every.alias(other),
        )
        for side, own, other in (("a", "_i", "_j"), ("b", "_j", "_i"))
    )
    pairs = a.join(b, ["_i", "_j"]).where("dealer_a < dealer_b")
    both = pairs.select(
        "dealer_a", "dealer_b", "viewers_a", "viewers_b",
        F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b")).cast("double").alias("shared"),
    )
    low, high = interval(F.col("shared"), F.greatest("viewers_a", "viewers_b"))
    return both.select("*", low.alias("shared_low"), high.alias("shared_high"))
