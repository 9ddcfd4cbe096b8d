"""Writers: export round trips in every format, versioned replacement, dated snapshots."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from motorlens.jobs import operations as jo
from motorlens.sources import sinks, snapshots


def _frame(spark):
    return spark.createDataFrame(
        [("b1", dt.date(2025, 1, 2), None, "x,y"), ("b2", None, dt.date(2025, 3, 4), None), ("b3", None, None, "")],
        "booking_id string, booked_on date, returned_on date, note string",
    )


def test_export_round_trip_keeps_nulls(spark):
    df = _frame(spark)
    root = sinks.export_tables(spark, {"t": df}, tempfile.mkdtemp(prefix="exp-"))
    want = sorted(tuple(r) for r in df.collect())
    for fmt in ("parquet", "csv", "json"):
        back = sinks.read_export(spark, root, "t", df.schema, fmt)
        got = sorted(tuple(r) for r in back.collect())
        if fmt == "csv":
            # CSV cannot tell an empty string from NULL; everything else survives.
            want_csv = sorted(tuple(None if v == "" else v for v in r) for r in want)
            assert got == want_csv
        else:
            assert got == want
    text = spark.read.text(f"{root}/csv/t").collect()
    assert not any("NaT" in r[0] for r in text)


def test_replace_table_leaves_the_new_rows_only(spark):
    path = tempfile.mkdtemp(prefix="tbl-") + "/t"
    sinks.replace_table(spark, _frame(spark), path)
    second = sinks.replace_table(spark, _frame(spark).where("booking_id = 'b1'"), path)
    assert second.count() == 1
    assert spark.read.parquet(path).count() == 1


def test_snapshot_reuses_fresh_copy_and_recomputes_when_forced(spark):
    path = tempfile.mkdtemp(prefix="snap-") + "/s"
    calls = []

    def compute():
        calls.append(1)
        return spark.createDataFrame([(len(calls),)], "n int")

    as_of = dt.date(2026, 7, 1)
    now = dt.datetime(2026, 7, 1, 18, 0, tzinfo=dt.timezone.utc)
    first = snapshots.snapshot(spark, path, as_of, {"p": 1}, compute, now=now)
    again = snapshots.snapshot(spark, path, as_of, {"p": 1}, compute, now=now + dt.timedelta(hours=1))
    assert [r["n"] for r in first.collect()] == [r["n"] for r in again.collect()] == [1]
    forced = snapshots.snapshot(spark, path, as_of, {"p": 1}, compute, force=True, now=now)
    assert [r["n"] for r in forced.collect()] == [2]
    other = snapshots.snapshot(spark, path, as_of, {"p": 2}, compute, now=now)
    assert [r["n"] for r in other.collect()] == [3]
    stale = snapshots.snapshot(spark, path, as_of, {"p": 1}, compute, now=now + dt.timedelta(days=2))
    assert [r["n"] for r in stale.collect()] == [4]
    assert spark.read.parquet(f"{path}/as_of=2026-07-01/params={snapshots.parameter_key({'p': 1})}").count() == 1


def test_cutoff_is_eleven_in_mexico_city():
    # 16:30 UTC in January is 10:30 in Mexico City: the cutoff is the previous day's 11:00.
    cut = snapshots.last_cutoff(dt.datetime(2026, 1, 15, 16, 30, tzinfo=dt.timezone.utc))
    assert cut == dt.datetime(2026, 1, 14, 17, 0)
    cut = snapshots.last_cutoff(dt.datetime(2026, 1, 15, 17, 30, tzinfo=dt.timezone.utc))
    assert cut == dt.datetime(2026, 1, 15, 17, 0)


def test_clean_bookings_splits_every_row_once(spark, sf0001):
    out_dir = tempfile.mkdtemp(prefix="clean-")
    accepted = jo.clean_bookings(spark, sf0001, out_dir)
    quarantine = spark.read.parquet(f"{out_dir}/booking_quarantine")
    raw = spark.read.parquet(f"{sf0001}/booking_history.parquet").select("booking_id").distinct().count()
    assert accepted.count() + quarantine.count() == raw
    assert accepted.where(F.col("stock_id").isNull()).count() == 0
    assert quarantine.where(F.col("reason") != "missing_stock_id").count() == 0
