"""Order-dependent operators that stay parallel when one key holds a third of all rows.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to one task. Here
each key's timeline is cut into buckets of an hour: rows are ordered within (key, hour), and
what earlier hours contribute (a count, a last value) comes from a window over the
aggregated (key, hour) rows, which are few even for the hottest key. So a key with very many
rows on one day is spread as well. Dates without a time have one bucket a day. The results
equal the single-window versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ts: str) -> Column:
    """Number of the hour, which never falls as ``ts`` rises."""
    return F.unix_date(F.to_date(ts)) * 24 + F.hour(F.col(ts).cast("timestamp_ntz"))


def running_count(
    df: DataFrame,
    key: str,
    ts: str,
    order: Sequence[str],
    flag: Column,
    out: str,
    inclusive: bool = False,
) -> DataFrame:
    """Add ``out``: how many rows of the same key with ``flag`` true come before this row
    (or up to and including it) in (ts, *order) order."""
    f = df.withColumn("_b", _bucket(ts)).withColumn("_f", F.when(F.coalesce(flag, F.lit(False)), 1).otherwise(0))
    per_bucket = f.groupBy(key, "_b").agg(F.sum("_f").alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(key, "_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    local_frame = Window.partitionBy(key, "_b").orderBy(F.col(ts), *order)
    local_frame = local_frame.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    local = f.withColumn("_loc", F.coalesce(F.sum("_f").over(local_frame), F.lit(0)))
    j = local.join(offsets, [key, "_b"])
    return j.withColumn(out, (F.col("_off") + F.col("_loc")).cast("bigint")).drop("_b", "_f", "_off", "_loc")


def sequence_number(df: DataFrame, key: str, ts: str, order: Sequence[str], out: str) -> DataFrame:
    """Row number per key in (ts, *order) order, starting at 1."""
    return running_count(df, key, ts, order, F.lit(True), out, inclusive=True).withColumn(out, F.col(out).cast("int"))


def adjacent_changes(df: DataFrame, key: str, ts: str, order: Sequence[str], value: str) -> DataFrame:
    """Per key: how many adjacent pairs in (ts, *order) order have different ``value``.

    Order columns sort ascending with NULLs first, in the window and in the struct that
    finds each hour's first and last row alike.
    """
    f = df.withColumn("_b", _bucket(ts))
    w = Window.partitionBy(key, "_b").orderBy(F.col(ts), *order)
    position = F.struct(F.col(ts), *[F.col(o) for o in order])
    inner = f.withColumn("_prev", F.lag(value).over(w)).groupBy(key, "_b").agg(
        F.count_if(F.col("_prev").isNotNull() & (F.col("_prev") != F.col(value))).alias("_inner"),
        F.min_by(F.col(value), position).alias("_first"),
        F.max_by(F.col(value), position).alias("_last"),
    )
    wb = Window.partitionBy(key).orderBy("_b")
    edges = inner.withColumn("_prev_last", F.lag("_last").over(wb))
    boundary = F.col("_prev_last").isNotNull() & (F.col("_prev_last") != F.col("_first"))
    return edges.groupBy(key).agg((F.sum("_inner") + F.count_if(boundary)).cast("bigint").alias("changes"))


def bucketed_as_of(
    events: DataFrame,
    facts: DataFrame,
    key: str,
    event_ts: str,
    fact_ts: str,
    fact_order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """For each event, the latest fact of the same key at or before the event time.

    Facts sort before events at equal time, and among facts by (fact_ts, *fact_order).
    Within a (key, hour) the last fact so far is taken with a window; the last fact of
    earlier hours comes from a window over maxima per hour.
    """
    ev_cols = list(events.columns)
    fact = F.struct(*[F.col(v) for v in values])
    fact_type = facts.select(fact.alias("f")).schema["f"].dataType
    event_type = events.select(F.struct(*[F.col(c) for c in ev_cols]).alias("e")).schema["e"].dataType
    ordering = [F.col(fact_ts).alias("_ts"), *[F.col(c).alias(f"_o{i}") for i, c in enumerate(fact_order)]]
    tf = facts.select(
        F.col(key).alias("_key"), F.col(fact_ts).alias("_ts"), F.lit(0).alias("_side"),
        F.struct(*ordering).alias("_ord"), fact.alias("_fact"), F.lit(None).cast(event_type).alias("_event"),
    )
    ord_type = tf.schema["_ord"].dataType
    te = events.select(
        F.col(key).alias("_key"), F.col(event_ts).alias("_ts"), F.lit(1).alias("_side"),
        F.lit(None).cast(ord_type).alias("_ord"), F.lit(None).cast(fact_type).alias("_fact"),
        F.struct(*[F.col(c) for c in ev_cols]).alias("_event"),
    )
    both = tf.unionByName(te).withColumn("_b", _bucket("_ts"))
    w = (
        Window.partitionBy("_key", "_b")
        .orderBy("_ts", "_side", F.col("_ord").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local = both.withColumn("_last", F.last("_fact", ignorenulls=True).over(w))
    bucket_last = (
        tf.withColumn("_b", _bucket("_ts"))
        .groupBy("_key", "_b")
        .agg(F.max_by("_fact", "_ord").alias("_bucket_fact"))
    )
    earlier = Window.partitionBy("_key").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    ev = local.where(F.col("_side") == 1)
    bucket_keys = ev.select("_key", "_b").distinct()
    # An event's hour may have no facts; carry in the last fact of any earlier one.
    buckets = bucket_keys.unionByName(bucket_last.select("_key", "_b")).distinct()
    all_buckets = buckets.join(bucket_last, ["_key", "_b"], "left")
    carry = all_buckets.select(
        "_key", "_b", F.last("_bucket_fact", ignorenulls=True).over(earlier).alias("_carry")
    )
    j = ev.join(carry, ["_key", "_b"], "left")
    chosen = F.coalesce(F.col("_last"), F.col("_carry"))
    return j.select(
        *[F.col(f"_event.{c}").alias(c) for c in ev_cols],
        *[chosen[v].alias(v) for v in values],
    )
