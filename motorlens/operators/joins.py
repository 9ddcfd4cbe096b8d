"""Joins that keep the left row count: flags, semi/anti joins, corrections, as-of values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlens.operators.intervals import covering_ranges, ranges_with
from motorlens.operators.ranking import top_by_struct


def membership_flag(
    df: DataFrame,
    keys: DataFrame,
    on: Sequence[str] | dict[str, str],
    flag: str,
) -> DataFrame:
    """Add boolean ``flag``: the row's key is in ``keys``. Never changes the row count.

    ``on`` lists shared column names, or maps left columns to key-table columns. The key
    table is reduced to distinct keys first; NULL keys never match.
    """
    mapping = dict(on) if isinstance(on, dict) else {c: c for c in on}
    marker = f"_m_{flag}"
    right = (
        keys.select(*[F.col(r).alias(f"_k_{flag}_{i}") for i, r in enumerate(mapping.values())])
        .dropna()
        .distinct()
        .withColumn(marker, F.lit(True))
    )
    cond = [
        df[left] == right[f"_k_{flag}_{i}"] for i, left in enumerate(mapping.keys())
    ]
    out = df.join(right, cond, "left")
    return out.select(*[df[c] for c in df.columns], F.coalesce(F.col(marker), F.lit(False)).alias(flag))


def restrict_to(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows whose key occurs in ``keys`` (semi-join; duplicates in ``keys`` never multiply)."""
    return df.join(keys.select(*on), list(on), "left_semi")


def missing_from(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows whose key is absent from ``other`` (anti-join)."""
    return df.join(other.select(*on), list(on), "left_anti")


def correct_ids(df: DataFrame, crosswalk: DataFrame, col: str, out: str) -> DataFrame:
    """``out`` = the crosswalk's right id for ``col``, else ``col`` itself. One hop only.

    The crosswalk is reduced to one right id per wrong id so no row is multiplied.
    """
    cw = crosswalk.groupBy("wrong_id").agg(F.min("right_id").alias("_right"))
    joined = df.join(cw, df[col] == cw["wrong_id"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_right"), df[col])).drop("wrong_id", "_right")


def as_of_value(
    events: DataFrame,
    facts: DataFrame,
    key: str,
    event_ts: str,
    fact_ts: str,
    fact_order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """For each event row, the latest fact of the same key at or before the event time.

    A sort-based as-of join: both sides are unioned, sorted by key and time (facts before
    events on equal time), and each event takes the last non-NULL fact values seen so
    far. No pair of rows is ever formed, so a key with many facts costs a linear scan.
    ``values`` become NULL when no fact precedes the event.
    """
    ev_cols = list(events.columns)
    event_struct = F.struct(*[F.col(c) for c in ev_cols])
    fact_struct = F.struct(*[F.col(v) for v in values])
    event_type = events.select(event_struct.alias("e")).schema["e"].dataType
    fact_type = facts.select(fact_struct.alias("f")).schema["f"].dataType
    tagged_events = events.select(
        F.col(key).alias("_key"),
        F.col(event_ts).alias("_ts"),
        F.lit(1).alias("_side"),
        *[F.lit(None).cast(facts.schema[c].dataType).alias(f"_o_{c}") for c in fact_order],
        event_struct.alias("_event"),
        F.lit(None).cast(fact_type).alias("_fact"),
    )
    tagged_facts = facts.select(
        F.col(key).alias("_key"),
        F.col(fact_ts).alias("_ts"),
        F.lit(0).alias("_side"),
        *[F.col(c).alias(f"_o_{c}") for c in fact_order],
        F.lit(None).cast(event_type).alias("_event"),
        fact_struct.alias("_fact"),
    )
    both = tagged_facts.unionByName(tagged_events)
    w = (
        Window.partitionBy("_key")
        .orderBy("_ts", "_side", *[F.col(f"_o_{c}").asc_nulls_first() for c in fact_order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = both.withColumn("_last", F.last("_fact", ignorenulls=True).over(w))
    return filled.where(F.col("_side") == 1).select(
        *[F.col(f"_event.{c}").alias(c) for c in ev_cols],
        *[F.col(f"_last.{v}").alias(v) for v in values],
    )


def cascade_lookup(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, str, str]],
    out: str,
    source_col: str | None = None,
) -> DataFrame:
    """First hit from an ordered list of lookups on different keys.

    Each lookup is ``(table, left_key, value_col)`` where the table has ``left_key`` and
    ``value_col`` and at most one row per key (it is reduced to the smallest value per
    key otherwise). ``source_col`` names which lookup hit (its position, 1-based).
    """
    cur = df
    hits = []
    for i, (table, key, value) in enumerate(lookups):
        name = f"_cl{i}"
        t = table.groupBy(key).agg(F.min(value).alias(name))
        cur = cur.join(t, key, "left")
        hits.append(F.col(name))
    result = cur.withColumn(out, F.coalesce(*hits))
    if source_col:
        src = F.lit(None).cast("int")
        for i in reversed(range(len(hits))):
            src = F.when(hits[i].isNotNull(), F.lit(i + 1)).otherwise(src)
        result = result.withColumn(source_col, src)
    return result.drop(*[f"_cl{i}" for i in range(len(hits))])


def join_latest(
    df: DataFrame, log: DataFrame, key: str, order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Attach the newest log row per key (largest ``order`` tuple); unmatched rows stay."""
    latest = top_by_struct(log, [key], list(order), list(values))
    return df.join(latest, key, "left")


def join_periods(
    df: DataFrame, periods: DataFrame, date_col: str, start: str = "start", end: str = "end"
) -> DataFrame:
    """Join each row to the periods whose inclusive [start, end] holds its date.

    Periods are covered by a few day ranges each, whatever their length, so this is an ordinary
    join on ranges for any number of periods.
    """
    days = covering_ranges(F.unix_date(F.col(start).cast("date")), F.unix_date(F.col(end).cast("date")) + 1)
    covered = periods.withColumn("_range", F.explode(days))
    placed = df.withColumn("_range", F.explode(ranges_with(F.unix_date(F.to_date(df[date_col])))))
    return placed.join(covered, "_range").drop("_range")


def snapshot_on_date(
    df: DataFrame, snapshots: DataFrame, key: str, date_col: str, snap_date: str = "day"
) -> DataFrame:
    """Attach the snapshot row of exactly the same key and day (no carry-forward).

    The snapshot is first reduced to one row per (key, day) by the caller's columns.
    """
    s = snapshots.withColumnRenamed(snap_date, "_snap_day")
    j = df.join(s, (df[key] == s[key]) & (df[date_col] == s["_snap_day"]), "left")
    return j.drop(s[key]).drop("_snap_day")


def federated_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join of tables read from two different sources (any two Spark readers)."""
    return left.join(right, list(on), "left")
