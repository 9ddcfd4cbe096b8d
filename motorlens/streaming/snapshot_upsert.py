"""Stock-day inventory table maintained by daily snapshot loads.

Each load is stored on its own, one row per stock-day, in partitions of day and load. A repeated
run of a load replaces its partitions, so a revised price or a withdrawn publication takes
effect; different loads of one stock-day are merged when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.functions.keys import stock_key
from motorlens.streaming.common import overwrite_partitions

COLUMNS = ("stock_id", "day", "published", "is_booked", "list_price", "status", "hub", "region")


def _shape(load: DataFrame) -> DataFrame:
    """Raw snapshot rows in the table's shape (one row each, not yet merged)."""
    return load.select(
        stock_key(F.col("stock_id"), load.schema["stock_id"].dataType).alias("stock_id"),
        "day",
        F.when(F.col("published") == 1, 1).otherwise(0).alias("published"),
        F.coalesce(F.upper(F.col("status")) == "BOOKED", F.lit(False)).alias("is_booked"),
        "list_price",
        "status",
        "hub",
        "region",
    )


def _merge(rows: DataFrame) -> DataFrame:
    """Merge rows of one stock-day; status, hub and region are taken together from one
    row (the smallest), so they never mix two different rows."""
    return rows.groupBy("stock_id", "day").agg(
        F.max("published").alias("published"),
        F.max("is_booked").alias("is_booked"),
        F.max("list_price").alias("list_price"),
        F.min(F.struct("status", "hub", "region")).alias("_row"),
    ).select("stock_id", "day", "published", "is_booked", "list_price", "_row.status", "_row.hub", "_row.region")


def merge_load(spark: SparkSession, load: DataFrame, table: str, load_id: str) -> None:
    """Put one load (any number of days) into the table at ``table``. On the days that it holds, it
    replaces what an earlier run of the same ``load_id`` had left."""
    rows = _shape(load).where(F.col("stock_id").isNotNull() & F.col("day").isNotNull())
    overwrite_partitions(_merge(rows).withColumn("load", F.lit(load_id)), table, ["day", "load"])


def read(spark: SparkSession, table: str) -> DataFrame:
    """One row per stock-day over all loads."""
    return _merge(spark.read.parquet(table).withColumn("day", F.col("day").cast("date"))).select(*COLUMNS)
