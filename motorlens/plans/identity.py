"""Visitor identity graph: visitor ids of one person, linked through shared devices or
logged-in user ids, for person-level unique viewer counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.functions.keys import stock_key
from motorlens.functions.time import month_start
from motorlens.operators.aggregates import spread
from motorlens.operators.graph import connected_components


def visitor_identity_graph(page_views: DataFrame) -> DataFrame:
    """One row per visitor: its person (smallest visitor id of the component), the
    component's size and its distinct logged-in users."""
    pv = page_views.select("visitor_id", "device_id", "user_id").where(F.col("visitor_id").isNotNull())
    links = pv.select(
        F.col("visitor_id").alias("node"), F.concat(F.lit("d:"), F.col("device_id")).alias("key")
    ).unionByName(
        pv.where(F.col("user_id").isNotNull()).select(
            F.col("visitor_id").alias("node"), F.concat(F.lit("u:"), F.col("user_id").cast("string")).alias("key")
        )
    )
    # A visitor with no device and no user still forms its own component.
    links = links.unionByName(pv.select(F.col("visitor_id").alias("node"), F.concat(F.lit("v:"), F.col("visitor_id")).alias("key")))
    comp = connected_components(links).withColumnRenamed("node", "visitor_id").withColumnRenamed("label", "person_id")
    users = (
        pv.where(F.col("user_id").isNotNull())
        .select("visitor_id", "user_id")
        .distinct()
        .join(comp, "visitor_id")
        .groupBy("person_id")
        .agg(F.count_distinct("user_id").alias("users"))
    )
    size = comp.groupBy("person_id").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(size, "person_id").join(users, "person_id", "left").select(
        "visitor_id", "person_id", "size", F.coalesce("users", F.lit(0)).cast("bigint").alias("users")
    )


def person_unique_viewers(page_views: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct persons (not visitor ids) per listing and month, next to distinct visitors.

    ``persons`` maps visitor_id to person_id (from ``visitor_identity_graph``). Page views
    are first reduced to distinct (listing, month, visitor) triples, so the join with the
    one-row-per-visitor map sees no repeated views of a heavy visitor. Visitors are then counted
    per person, which spreads a hot listing over its persons.
    """
    views = page_views.select(
        stock_key(F.col("stock_id"), page_views.schema["stock_id"].dataType).alias("stock_id"),
        month_start(F.to_date("viewed_at")).alias("month"),
        "visitor_id",
    ).where(F.col("stock_id").isNotNull())
    viewers = spread(spread(views, "stock_id", "month", "visitor_id").distinct(), "visitor_id")
    known = viewers.join(persons.select("visitor_id", "person_id"), "visitor_id", "left").select(
        "stock_id", "month", "visitor_id", F.coalesce("person_id", "visitor_id").alias("person_id")
    )
    per_person = spread(known, "stock_id", "month", "person_id").groupBy("stock_id", "month", "person_id").agg(F.count("visitor_id").alias("visitors"))
    return per_person.groupBy("stock_id", "month").agg(F.sum("visitors").alias("visitors"), F.count("person_id").alias("persons"))
