"""Joins of periods that overlap, without comparing every pair of one key.

A period is covered by day ranges whose length is a power of two and that start at a multiple of
it: about two for each doubling of its length. A day lies in one such range of each length. Two
periods overlap exactly if one of them holds the first day of the other, so equal ranges are all
that has to be joined, and pairs that don't overlap never meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = 17  # ranges of up to 2**17 days: every day from 1970 to 2328 lies in one
OPEN_END = 1 << LEVELS


def _cell(level: Column, at: Column) -> Column:
    return F.struct(level.alias("level"), at.cast("long").alias("at"))


def covering_ranges(start: Column, end: Column) -> Column:
    """The fewest ranges that together are the days from ``start`` up to, not including, ``end``,
    both given as numbers of days."""

    def at_level(level: Column) -> Column:
        size = F.pow(F.lit(2), level)
        first, after = F.ceil(start / size), F.floor(end / size)
        some = first < after
        return F.array(
            F.when(some & (first % 2 != 0), _cell(level, first)),
            F.when(some & (after % 2 != 0), _cell(level, after - 1)),
        )

    levels = F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), at_level)
    return F.array_compact(F.flatten(levels))


def ranges_with(day: Column) -> Column:
    """The range of each length that a day lies in."""
    return F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), lambda level: _cell(level, F.floor(day / F.pow(F.lit(2), level))))


def overlapping_pairs(periods: DataFrame, key: str, row_id: str, start: str, end: str) -> DataFrame:
    """Pairs ``(id_a, id_b)`` of rows with equal ``key`` whose periods share a day, each pair once.

    A period goes from its start up to, not including, its end; a null end means that it never ends.
    Rows with a null key, id or start, or without a day, pair with nothing. Each period becomes many
    ranges, more than its table's size suggests, so both sides are always shuffled, never broadcast.
    """
    days = periods.select(
        F.col(key).alias("key"), F.col(row_id).alias("id"), F.unix_date(start).alias("start"), F.coalesce(F.unix_date(end), F.lit(OPEN_END)).alias("end")
    ).where("key IS NOT NULL AND id IS NOT NULL AND start < end")
    holds = days.select("key", F.col("id").alias("id_a"), F.col("start").alias("from_a"), F.explode(covering_ranges(F.col("start"), F.col("end"))).alias("range"))
    starts = days.select("key", F.col("id").alias("id_b"), F.col("start").alias("from_b"), F.explode(ranges_with(F.col("start"))).alias("range"))
    # The period that starts first holds the other's first day; of two that start together both do.
    first = (F.col("from_a") < F.col("from_b")) | (F.col("id_a") < F.col("id_b"))
    return holds.join(starts.hint("merge"), ["key", "range"]).where(first & (F.col("id_a") != F.col("id_b"))).select("id_a", "id_b").distinct()
