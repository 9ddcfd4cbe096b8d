"""Laws the contracts state, checked on the sf0.01 tables, plus rule examples."""

import datetime as dt

from pyspark.sql import functions as F

from motorlens.jobs import bookings as jb
from motorlens.jobs import inventory as ji
from motorlens.jobs import lending as jl
from motorlens.jobs.context import Bookings
from motorlens.plans import booking_metrics as bm
from motorlens.plans import bookings as bk
from motorlens.plans import inventory as inv
from motorlens.plans import lending as ld
from motorlens.sources.tables import Tables


def test_dedup_is_idempotent(spark, sf001):
    b = Bookings(spark, sf001)
    once = bk.dedupe_bookings(b.facts)
    twice = bk.dedupe_bookings(once.drop("n_bookings"))
    assert sorted(r[0] for r in once.select("booking_id").collect()) == sorted(
        r[0] for r in twice.select("booking_id").collect()
    )


def test_views_agree_over_all_months(spark, sf001):
    d = jb.deliveries_by_month(spark, sf001)
    totals = {r["view"]: (r["g"], r["r"]) for r in d.groupBy("view").agg(F.sum("gross").alias("g"), F.sum("returns").alias("r")).collect()}
    assert totals["event"] == totals["cohort"]


def test_category_levels_sum_to_total(spark, sf001):
    rep = jb.category_report(spark, sf001)
    sums = {r["level"]: r["s"] for r in rep.groupBy("level").agg(F.sum("deliveries").alias("s")).collect()}
    assert len(set(sums.values())) == 1 and set(sums) == {"detail", "category", "bucket", "total"}


def test_results_survive_repartitioning(spark, sf001):
    b = Bookings(spark, sf001)
    a = sorted(tuple(r) for r in jb.sell_through_event(spark, sf001).collect())
    shuffled = b.classified.repartition(13, "booking_id")
    c = sorted(tuple(r) for r in bm.sell_through_event(shuffled).collect())
    assert a == c


def test_credit_tier_examples(spark):
    df = spark.createDataFrame(
        [("1", "A1X"), ("2", "B_R"), ("3", "AR"), ("4", "R"), ("5", "Z_A"), ("6", "C1"), ("7", None), ("8", "A2")],
        "lead_id string, profiling_status string",
    )
    got = {r["lead_id"]: r["tier"] for r in ld.credit_tier(df).collect()}
    assert got == {"1": "Tier X", "2": "Rejected", "3": "Rejected", "4": "R", "5": "Tier A", "6": "Tier C", "7": None, "8": "Tier A"}


def test_approval_window_day_14_in_flight_day_15_expired(spark):
    as_of = dt.date(2026, 1, 31)
    rows = [
        ("d14", True, None, dt.datetime(2026, 1, 17, 9), "APPROVED"),
        ("d15", True, None, dt.datetime(2026, 1, 16, 9), "APPROVED"),
        ("null_state", True, None, dt.datetime(2026, 1, 30, 9), None),
        ("cancelled", True, None, dt.datetime(2025, 12, 1, 9), "CANCELLED"),
    ]
    df = spark.createDataFrame(rows, "lead_id string, approved boolean, first_contract_on date, resolved_at timestamp_ntz, state string")
    got = {r["lead_id"]: (r["age_days"], r["expired"], r["in_flight"]) for r in ld.approval_aging(df, as_of).collect()}
    assert got == {
        "d14": (14, False, True), "d15": (15, True, False),
        "null_state": (1, False, False), "cancelled": (61, True, False),
    }


def test_every_lead_stage_is_a_known_label(spark, sf001):
    labels = {r[0] for r in jl.lead_stage(spark, sf001).select("stage").distinct().collect()}
    assert labels <= {"cancelled", "disbursed", "signed", "down_payment_validated", "approved", "rejected",
                      "pre_approved", "not_scored", "failed_scoring", None}


def test_inventory_summaries_add_up(spark, sf001):
    t = Tables(spark, sf001)
    mix = inv.status_mix(t.listings).collect()
    assert sum(r["cars"] for r in mix) == t.listings.count()
    assert abs(sum(r["share"] for r in mix) - 100.0) < 0.6
    aging = ji.inventory_aging(spark, sf001)
    assert sum(r["listings"] for r in inv.aging_summary(aging).collect()) == aging.count()
    cur = ji.current_inventory(spark, sf001)
    monthly = inv.price_index_monthly(ji.price_index(spark, sf001), cur)
    assert sum(r["cars"] for r in monthly.collect()) == cur.count()


def test_event_view_grains_agree(spark, sf001):
    b = Bookings(spark, sf001)
    monthly = bm.sell_through_event(b.with_dealer)
    weekly = bm.sell_through_event(b.with_dealer, grain="week", by=("bucket", "dealer_id"))
    m = monthly.agg(F.sum("deliveries"), F.sum("returns"), F.sum("booking_cancels")).first()
    w = weekly.agg(F.sum("deliveries"), F.sum("returns"), F.sum("booking_cancels")).first()
    assert tuple(m) == tuple(w)
    assert {f.name for f in weekly.schema} >= {"bucket", "dealer_id", "week"}


def test_regional_breakdown_sums_to_buckets(spark, sf001):
    by_region = jb.sell_through_by_region(spark, sf001)
    total = jb.sell_through_event(spark, sf001)
    a = {(r["bucket"], r["month"]): r["d"] for r in by_region.groupBy("bucket", "month").agg(F.sum("deliveries").alias("d")).collect()}
    b = {(r["bucket"], r["month"]): r["deliveries"] for r in total.collect()}
    assert a == b


def test_return_overrides_from_a_file(spark, sf0001, tmp_path):
    """A corrected return date reaches the outcomes of the booking it names."""
    from motorlens.jobs.context import Bookings

    one = Bookings(spark, sf0001).outcomes.where("delivered = 1 AND returned = 0 AND email IS NOT NULL AND stock_id IS NOT NULL").orderBy("booking_id").first()
    path = tmp_path / "overrides.csv"
    path.write_text(f"stock_id,email,returned_on,dealer\n{one.stock_id}.0, {one.email.upper()} ,2026-06-30,\n")
    outcomes = Bookings(spark, sf0001, overrides_path=str(path)).outcomes
    changed = outcomes.where(outcomes.booking_id == one.booking_id).first()
    assert (changed.returned, str(changed.returned_on), changed.any_cancel) == (1, "2026-06-30", 1)
    assert outcomes.count() == Bookings(spark, sf0001).outcomes.count()
