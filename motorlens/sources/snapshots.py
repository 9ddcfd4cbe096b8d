"""Dated result snapshots: compute a report once per day and parameter set, reuse it
while it is fresh, and replace only its own partition when it is not."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Mapping
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.config import BUSINESS_TZ


def last_cutoff(now: dt.datetime | None = None, hour: int = 11, tz: str = BUSINESS_TZ) -> dt.datetime:
    """The most recent ``hour``:00 in the business zone before ``now``, as naive UTC."""
    now = now or dt.datetime.now(dt.timezone.utc)
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    local = now.astimezone(ZoneInfo(tz))
    cut = local.replace(hour=hour, minute=0, second=0, microsecond=0)
    if cut > local:
        cut -= dt.timedelta(days=1)
    return cut.astimezone(dt.timezone.utc).replace(tzinfo=None)


def parameter_key(params: Mapping[str, object]) -> str:
    """Stable folder-safe key of a parameter set."""
    text = "|".join(f"{k}={params[k]!r}" for k in sorted(params))
    return "p" + hashlib.sha1(text.encode()).hexdigest()[:16]


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def snapshot(
    spark: SparkSession,
    path: str,
    as_of: dt.date,
    params: Mapping[str, object],
    compute: Callable[[], DataFrame],
    force: bool = False,
    now: dt.datetime | None = None,
) -> DataFrame:
    """The stored result for (``as_of``, ``params``), recomputed when stale or forced.

    Layout ``{path}/as_of=<date>/params=<key>``. A fresh copy was written after the most
    recent cutoff. Recomputing replaces only that folder, also by an empty result; a copy that
    an interrupted run left incomplete has no ``_SUCCESS`` marker and is computed again.
    """
    key = parameter_key(params)
    leaf = f"{path}/as_of={as_of.isoformat()}/params={key}"
    if not force and _exists(spark, f"{leaf}/_SUCCESS"):
        stored = spark.read.parquet(leaf)
        written = stored.agg(F.min("written_at")).first()[0]
        if written is not None and written >= last_cutoff(now):
            return stored.drop("written_at").select(F.lit(as_of).alias("as_of"), "*")
    stamp = (now or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).replace(tzinfo=None)
    fresh = compute().withColumn("written_at", F.lit(stamp).cast("timestamp_ntz"))
    fresh.write.mode("overwrite").parquet(leaf)
    return spark.read.schema(fresh.schema).parquet(leaf).drop("written_at").select(F.lit(as_of).alias("as_of"), "*")
