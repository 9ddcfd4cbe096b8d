"""Picking one row per key.

Two forms:

* ``top_by_struct`` — a hash aggregate of ``max(struct(order..., payload...))``. It combines
  partially on the map side, so a key that holds a third of all rows costs one row per map
  task in the shuffle. Use it when every order field sorts the same way.
* ``latest_per_key`` — ``row_number`` over a window, filtered to the first row. Catalyst
  turns the filter into a ``WindowGroupLimit`` that also runs before the shuffle. Use it for
  mixed directions and explicit NULL ordering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_by_struct(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    payload: Sequence[str] | None = None,
    largest: bool = True,
    count_as: str | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the largest (or smallest) ``order`` tuple.

    ``order`` fields compare left to right, NULL below any value. ``payload`` columns are
    carried from the chosen row (default: every non-key column). ``count_as`` adds the
    group's row count.
    """
    payload = [c for c in (payload or df.columns) if c not in keys]
    fields = [_col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(c) for c in payload]
    pick = F.max if largest else F.min
    aggs = [pick(F.struct(*fields)).alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_best.{c}").alias(c) for c in payload]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank_col: str | None = None
) -> DataFrame:
    """First row per ``keys`` under the sort ``order`` (give explicit asc/desc, NULL order)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "_rn"
    out = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) == 1)
    return out if rank_col else out.drop(name)


def group_extremes(
    df: DataFrame, keys: Sequence[str], value: str, min_as: str | None, max_as: str | None
) -> DataFrame:
    """Attach the group's minimum and maximum of ``value`` to every row.

    Aggregates first and joins back, so no group is buffered in one task; rows with a NULL
    key get NULL extremes.
    """
    aggs = []
    if min_as:
        aggs.append(F.min(value).alias(min_as))
    if max_as:
        aggs.append(F.max(value).alias(max_as))
    ext = df.dropna(subset=list(keys)).groupBy(*keys).agg(*aggs)
    return df.join(ext, list(keys), "left")


def dedup_known_keys(
    df: DataFrame, key: Column, order: Sequence[Column], known: Column | None = None
) -> DataFrame:
    """Latest row per key, but every row whose key is unknown is kept.

    ``known`` decides which keys are real (default: not NULL). Unknown rows bypass the
    window, so a flood of NULL keys never lands in one task.
    """
    known = key.isNotNull() if known is None else known
    tagged = df.withColumn("_known", F.coalesce(known, F.lit(False))).withColumn("_key", key)
    keyed = latest_per_key(tagged.where("_known"), ["_key"], order)
    unknown = tagged.where(~F.col("_known"))
    return keyed.unionByName(unknown).drop("_key")
