"""Upsert of incoming booking rows into the clean bookings table, keyed by booking id.

The table holds one row per booking id, in partitions by a hash of the id. Each micro-batch is
merged with the stored rows of the partitions that it touches, and only these are replaced. A row
keeps the number of its batch, so a replay changes nothing. Rows without a stock id go to a
quarantine table with the same layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.operators.ranking import top_by_struct
from motorlens.plans.clean import CLEAN_BOOKING_COLUMNS, clean_rows
from motorlens.session import ensure_checkpoint_dir
from motorlens.sources.schemas import SCHEMAS
from motorlens.sources.sinks import materialize
from motorlens.streaming.common import exists, overwrite_partitions, state_dir, stream_source


PARTITIONS = 64


def merge_rows(rows: DataFrame, table: str) -> None:
    """Puts ``rows`` into the table, in place of rows with the same booking id from earlier batches."""
    spark = rows.sparkSession
    merged = rows.withColumn("part", F.pmod(F.xxhash64("booking_id"), F.lit(PARTITIONS)).cast("int"))
    if exists(spark, table):
        touched = [r.part for r in merged.select("part").distinct().collect()]  # PARTITIONS at most
        merged = merged.unionByName(spark.read.schema(merged.schema).parquet(table).where(F.col("part").isin(touched)))
    newest = top_by_struct(merged, ["part", "booking_id"], ["batch"], [c for c in rows.columns if c not in ("booking_id", "batch")] + ["batch"])
    overwrite_partitions(materialize(spark, newest, "merged_bookings"), table, ["part"])


def process_batch(batch: DataFrame, batch_id: int, table: str, quarantine: str) -> None:
    rows = clean_rows(batch).withColumn("batch", F.lit(batch_id))
    merge_rows(rows.where(F.col("stock_id").isNotNull()).drop("reason"), table)
    merge_rows(rows.where(F.col("stock_id").isNull()), quarantine)


def run(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    """Merge everything in ``source`` into the bookings table and return the table."""
    ensure_checkpoint_dir(spark)
    work = work or state_dir(spark, "booking_upsert", source)
    table, quarantine = f"{work}/table", f"{work}/quarantine"
    stream = stream_source(spark, source, SCHEMAS["booking_history"])
    (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, table, quarantine))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.parquet(table).select(*CLEAN_BOOKING_COLUMNS)


def quarantined(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.parquet(f"{work}/quarantine").select(*CLEAN_BOOKING_COLUMNS, "reason")
