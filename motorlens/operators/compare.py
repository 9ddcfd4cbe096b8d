"""Comparison of two versions of a table, to accept a migrated source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.functions.numeric import pct


def compare_tables(left: DataFrame, right: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per compared column: keys on one or both sides, gaps on either, equal and different values.

    Rows with a NULL in the key are left out. A key that repeats within a side stops the query
    with an error. Both sides are stacked and grouped by key, so there is one shuffle, and
    repeated keys meet without multiplying.
    """

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.dropna(subset=list(key)).select(*key, F.lit(name).alias("_side"), F.struct(*columns).alias("_row"))

    def of(name: str) -> tuple[Column, Column]:
        here = F.col("_side") == name
        return F.count_if(here).alias(f"_{name}s"), F.first(F.when(here, F.col("_row")), ignorenulls=True).alias(f"_{name}")

    keyed = side(left, "left").unionByName(side(right, "right")).groupBy(*key).agg(*of("left"), *of("right"))
    shown = F.concat_ws(", ", *[F.col(k).cast("string") for k in key])
    repeated = F.raise_error(F.concat(F.lit("key repeats within a side: "), shown)).cast("int")
    sides = F.when((F.col("_lefts") > 1) | (F.col("_rights") > 1), repeated).otherwise(F.col("_lefts") + 2 * F.col("_rights"))
    keyed = keyed.select(sides.alias("_sides"), "_left", "_right")

    both = F.col("_sides") == 3
    counts = [F.count_if(both).alias("matched"), F.count_if(F.col("_sides") == 1).alias("left_only"), F.count_if(F.col("_sides") == 2).alias("right_only")]
    for i, c in enumerate(columns):
        a, b = F.col("_left")[c], F.col("_right")[c]
        counts += [
            F.count_if(both & a.eqNullSafe(b)).alias(f"equal_{i}"),
            F.count_if(both & (a != b)).alias(f"differing_{i}"),
            F.count_if(both & a.isNull() & b.isNotNull()).alias(f"left_null_{i}"),
            F.count_if(both & a.isNotNull() & b.isNull()).alias(f"right_null_{i}"),
        ]
    measures = ("equal", "differing", "left_null", "right_null")
    rows = [F.struct(F.lit(c).alias("column_name"), *[F.col(f"{m}_{i}").alias(m) for m in measures]) for i, c in enumerate(columns)]
    return keyed.agg(*counts).select("matched", "left_only", "right_only", F.explode(F.array(*rows)).alias("_c")).select(
        "_c.column_name", "matched", "left_only", "right_only", *[f"_c.{m}" for m in measures],
        pct(F.col("matched"), F.col("matched") + F.col("left_only"), None).alias("coverage_pct"),
    )
