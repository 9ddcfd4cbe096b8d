"""Aggregations: event counts by period, duration statistics, rollups and bucket shares."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlens.functions.numeric import pct


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deals rows by ``keys`` into as many tasks as the session has shuffle partitions.

    Adaptive execution merges partitions by their compressed size, and rows of repeated ids take many
    times that in memory. These partitions are never merged.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def event_counts(
    df: DataFrame,
    by: Sequence[str],
    events: Mapping[str, tuple[Column, Column | None]],
    period: str = "month",
    period_col: str = "month",
) -> DataFrame:
    """Count each named event in the period of its own date (the event view).

    ``events`` maps an output column to ``(date, condition)``. Every row is exploded into
    at most one record per event whose date is set and condition holds, then a single
    aggregate counts them per ``by`` and period: one shuffle for all measures. Only
    periods with at least one event appear; missing measures are 0.
    """
    items = []
    for name, (date, cond) in events.items():
        ok = date.isNotNull() if cond is None else (date.isNotNull() & F.coalesce(cond, F.lit(False)))
        items.append(F.when(ok, F.struct(F.lit(name).alias("e"), date.alias("d"))))
    exploded = df.select(*by, F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("_ev"))
    day = F.col("_ev.d")
    if period in ("month", "year"):
        bucket = F.trunc(day, period)
    else:
        bucket = F.date_trunc(period, day).cast("date")
    counts = [F.count_if(F.col("_ev.e") == F.lit(n)).alias(n) for n in events]
    return exploded.groupBy(*by, bucket.alias(period_col)).agg(*counts)


def subtotals(
    df: DataFrame,
    levels: Sequence[str],
    measures: Sequence[Column],
    level_names: Sequence[str],
    level_col: str = "level",
) -> DataFrame:
    """Detail rows, every prefix subtotal and a grand total in one ``rollup``.

    ``level_names`` names the levels from the grand total (nothing grouped) to the full
    detail, so it has ``len(levels) + 1`` entries.
    """
    gid = F.col("_gid")
    n = len(levels)
    # grouping_id has bit i set when levels[n - 1 - i] is rolled up; prefixes give 2^k - 1.
    name = F.lit(None).cast("string")
    for k in range(n + 1):
        name = F.when(gid == F.lit((1 << (n - k)) - 1), F.lit(level_names[k])).otherwise(name)
    agg = df.rollup(*levels).agg(*measures, F.grouping_id(*levels).alias("_gid"))
    return agg.withColumn(level_col, name).drop("_gid")


def bucket_shares(
    df: DataFrame,
    value: Column,
    edges: Sequence[float],
    labels: Sequence[str],
    dimension: str,
) -> DataFrame:
    """Count rows per half-open ``[lo, hi)`` bucket and each bucket's share of the total.

    ``labels`` has one more entry than ``edges``. NULL values are left out.
    """
    band = F.when(value.isNull(), F.lit(None))
    for edge, label in zip(edges, labels):
        band = band.when(value < F.lit(edge), F.lit(label))
    band = band.otherwise(F.lit(labels[-1]))
    return banded_shares(df.select(band.alias("band")), dimension)


def banded_shares(banded: DataFrame, dimension: str) -> DataFrame:
    """Shares of pre-labelled bands in column ``band``; the total is a window over the
    handful of aggregated rows, not over the data."""
    counts = banded.where(F.col("band").isNotNull()).groupBy("band").agg(F.count(F.lit(1)).alias("cars"))
    total = F.sum("cars").over(Window.partitionBy(F.lit(dimension)))
    return counts.select(
        F.lit(dimension).alias("dimension"),
        "band",
        "cars",
        pct(F.col("cars"), total).alias("share"),
    )


def exact_median(df: DataFrame, group: str, value: str, name: str, bucket_width: float = 1.0) -> DataFrame:
    """Exact median of the non-NULL values of each group; the mean of the middle two if even.

    Values are counted, laid into buckets and passed by bucket totals, so no task orders all values
    of a group.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(group, F.col(value).cast("double").alias("_v")).agg(F.count("*").alias("_n"))
    counts = counts.withColumn("_bucket", F.floor(F.col("_v") / bucket_width))
    every = Window.partitionBy(group)
    buckets = counts.groupBy(group, "_bucket").agg(F.sum("_n").alias("_in")).select(
        group, "_bucket", F.sum("_in").over(every).alias("_all"), (F.sum("_in").over(every.orderBy("_bucket")) - F.col("_in")).alias("_before")
    )
    middle = (F.col("_all") + 1) / 2  # a half-way place stands for the two around it
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(group, "_bucket").orderBy("_v"))
    placed = counts.join(buckets, [group, "_bucket"]).select(group, "_v", "_n", upto.alias("_upto"), F.floor(middle).alias("_low"), F.ceil(middle).alias("_high"))

    def at(place: str) -> Column:
        return F.max(F.when((F.col(place) <= F.col("_upto")) & (F.col(place) > F.col("_upto") - F.col("_n")), F.col("_v")))

    return placed.groupBy(group).agg(((at("_low") + at("_high")) / 2).alias(name))
