"""What a figure should have been: usual values per weekday, and prices of an unchanged mix of cars."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlens.functions.time import month_start
from motorlens.plans.inventory import LIVE_STATUSES, snapshot_rows

KM_SCALE = 100_000.0
NORMAL_SPREAD = 1.4826  # times the median deviation gives the standard deviation of normal values


def middle(values: Column) -> Column:
    """Median of a short array without NULLs."""
    ordered, size = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def unusual_days(daily: DataFrame, weeks: int = 8, threshold: float = 3.0, fewest: int = 4) -> DataFrame:
    """Judges each metric's days by the same weekdays of the weeks before.

    ``daily`` has ``metric``, ``day`` and ``value``; days without a row count as 0. From here on
    there is one row per metric and day.
    """
    spans = daily.groupBy("metric").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = spans.select("metric", F.explode(F.sequence("first", "last")).alias("day"))
    filled = days.join(daily, ["metric", "day"], "left").select("metric", "day", F.coalesce("value", F.lit(0)).cast("long").alias("value"))
    in_order = Window.partitionBy("metric").orderBy("day")
    before = F.array_compact(F.array(*(F.lag("value", 7 * week).over(in_order) for week in range(1, weeks + 1))))
    known = filled.withColumn("before", before).withColumn("expected", F.when(F.size("before") >= fewest, middle(F.col("before"))))
    away = middle(F.transform("before", lambda v: F.abs(v - F.col("expected"))))
    spread = F.when(F.col("expected").isNotNull(), F.greatest(F.lit(1.0), NORMAL_SPREAD * away))
    off = F.col("value") - F.col("expected")
    limit = threshold * F.col("spread")
    verdict = F.when(off > limit, "high").when(-off > limit, "low").when(F.col("expected").isNotNull(), "usual")
    return known.withColumn("spread", spread).select("metric", "day", "value", "expected", "spread", verdict.alias("verdict"))


def adjusted_price_index(inventory_history: DataFrame, skus: DataFrame) -> DataFrame:
    """Monthly price level of published cars, raw and for an unchanged mix of models, ages and mileages.

    The logarithm of the price is fitted by least squares to a level per month, a level per model
    line, age and mileage. The fit needs only sums over stock-days: per month and model line, of
    which there are as many as the catalogue has, whatever the number of cars. These go to the
    driver, which solves the normal equations.
    """
    spark = inventory_history.sparkSession
    rows = snapshot_rows(inventory_history)
    live = (F.col("published") == 1) & F.col("status").isin(*LIVE_STATUSES)
    days = rows.groupBy("stock_id", "day").agg(
        F.max(live).alias("live"), F.min("list_price").alias("price"), F.min("km").alias("km"), F.min("sku").alias("sku")
    )
    models = skus.dropna(subset=["sku", "make", "model_line", "year"]).groupBy("sku").agg(F.min(F.struct("make", "model_line", "year")).alias("car"))
    cars = days.where("live AND price > 0 AND km IS NOT NULL").join(models, "sku").select(
        month_start(F.col("day")).alias("month"), "car.make", "car.model_line", F.log(F.col("price").cast("double")).alias("y"),
        (F.year("day") - F.col("car.year")).cast("double").alias("a"), (F.col("km").cast("double") / KM_SCALE).alias("k"),
    )
    products = ("a * a", "a * k", "k * k", "a * y", "k * y")
    sums = cars.groupBy("month", "make", "model_line").agg(
        F.count("*").alias("n"), *(F.sum(c).alias(c) for c in ("a", "k", "y")), *(F.sum(F.expr(p)).alias(p) for p in products)
    ).orderBy("month", "make", "model_line").collect()

    months = sorted({r.month for r in sums})
    lines = sorted({(r.make, r.model_line) for r in sums})
    levels = month_levels([(months.index(r.month), lines.index((r.make, r.model_line)), *r[3:]) for r in sums], len(months), len(lines)) if sums else []
    out = []
    for i, month in enumerate(months):
        own, first = ([r for r in sums if r.month == m] for m in (month, months[0]))
        raw = sum(r.y for r in own) / sum(r.n for r in own) - sum(r.y for r in first) / sum(r.n for r in first)
        out.append((month, sum(r.n for r in own), float(100 * np.exp(raw)), None if levels is None else float(100 * np.exp(levels[i]))))
    return spark.createDataFrame(out, "month date, stock_days long, raw_index double, adjusted_index double")


def month_levels(sums: list[tuple], months: int, lines: int) -> np.ndarray | None:
    """Levels of all months against the first, or None if the data leave one of them open.

    ``sums`` has month, model line, count, sums of age, mileage and log price, and the sums of
    age², age * mileage, mileage², age * log price and mileage * log price.
    """
    size = months + lines + 2
    square, right = np.zeros((size, size)), np.zeros(size)
    age, km = size - 2, size - 1
    for month, line, n, a, k, y, aa, ak, kk, ay, ky in sums:
        for level in (month, months + line):
            square[level, level] += n
            square[level, age] += a
            square[level, km] += k
            right[level] += y
        square[month, months + line] += n
        square[age, age] += aa
        square[age, km] += ak
        square[km, km] += kk
        right[age] += ay
        right[km] += ky
    square = np.triu(square) + np.triu(square, 1).T
    scale = 1 / np.sqrt(np.maximum(np.diag(square), 1e-300))
    scale[np.diag(square) == 0] = 1
    inverse = np.linalg.pinv(square * np.outer(scale, scale), rcond=1e-11, hermitian=True)
    against_first = np.zeros((months, size))
    against_first[:, 0] -= 1
    against_first[np.arange(months), np.arange(months)] += 1
    # A difference is determined if it is a combination of the equations.
    scaled = against_first * scale
    if np.abs(scaled @ inverse @ (square * np.outer(scale, scale)) - scaled).max() > 1e-6 * np.abs(scaled).max(initial=1e-300):
        return None
    return scaled @ inverse @ (right * scale)
