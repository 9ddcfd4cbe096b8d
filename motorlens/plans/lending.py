"""Dealer car-loan funnel: lead facts, stages, tiers, funnels, aging and agency activity.

Agency ids carry historical errors and are corrected through a crosswalk (one hop) before
anything groups by agency. Several leads may share one contract; the contract's milestones
join each lead once, so the lead stays one row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlens.config import LENDING, LendingConfig
from motorlens.functions.numeric import pct
from motorlens.functions.time import month_start
from motorlens.operators.aggregates import event_counts
from motorlens.operators.joins import correct_ids
from motorlens.operators.ranking import dedup_known_keys

# Milestone flags: output name -> formalization timestamp that sets it.
MILESTONES = {
    "invoice_registered": "invoice_registered_first_at",
    "invoice_validated": "invoice_validated_last_at",
    "down_payment_validated": "down_payment_validated_at",
    "contract_generated": "contract_generated_first_at",
    "contract_signed": "contract_signed_first_at",
    "disbursed": "disbursed_first_at",
    "three_lights": "three_lights_at",
    "second_key": "second_key_at",
    "gps_validated": "gps_validated_at",
    "signed_off": "signoff_at",
}

LEAD_FACT_COLUMNS = (
    "lead_id", "agency_final", "project", "origin_on", "contract_id", "state", "resolved_at",
    "scored", "pre_approved", "approved", "rejected", *MILESTONES, "first_contract_on",
    "full_name", "priority",
)


def crosswalk_table(spark, crosswalk: DataFrame | Mapping[str, str] | None) -> DataFrame:
    if isinstance(crosswalk, DataFrame):
        return crosswalk.select("wrong_id", "right_id")
    rows = list((crosswalk or {}).items())
    return spark.createDataFrame(rows, "wrong_id string, right_id string")


def _profiles(spark, profiles: DataFrame | Mapping[str, str] | None) -> DataFrame:
    if isinstance(profiles, DataFrame):
        return profiles.select("agency_id", "category")
    rows = list((profiles or {}).items())
    return spark.createDataFrame(rows, "agency_id string, category string")


def in_scope(cfg: LendingConfig) -> Column:
    """Listed project, listed asset, or listed agency outside the excluded project."""
    cond = F.coalesce(F.col("project").isin(list(cfg.projects)), F.lit(False))
    if cfg.assets:
        cond = cond | F.coalesce(F.col("asset_id").isin(list(cfg.assets)), F.lit(False))
    if cfg.agencies:
        cond = cond | F.coalesce(
            F.col("agency_final").isin(list(cfg.agencies)) & (F.col("project") != F.lit(cfg.excluded_project)),
            F.lit(False),
        )
    return cond


def lead_facts(
    leads: DataFrame,
    formalization: DataFrame,
    crosswalk: DataFrame | Mapping[str, str] | None = None,
    profiles: DataFrame | Mapping[str, str] | None = None,
    cfg: LendingConfig = LENDING,
    extra: Sequence[str] = (),
) -> DataFrame:
    """One row per in-scope lead with corrected agency, credit and contract milestones.

    ``extra`` carries further lead or contract columns through (for stages and reports).
    """
    spark = leads.sparkSession
    l = correct_ids(leads, crosswalk_table(spark, crosswalk), "agency_id", "agency_final")
    l = l.where(in_scope(cfg))
    f = formalization.select(
        F.col("contract_id").alias("_cid"), *[F.col(c) for c in formalization.columns if c != "contract_id"]
    ).dropDuplicates(["_cid"])
    live = F.coalesce(F.col("state") != "CANCELLED", F.lit(True))
    j = l.join(f, (l["contract_id"] == f["_cid"]) & live, "left")
    prof = _profiles(spark, profiles).groupBy("agency_id").agg(F.min("category").alias("_category"))
    j = j.join(prof.withColumnRenamed("agency_id", "_pa"), F.col("agency_final") == F.col("_pa"), "left")
    scored = F.col("profiling_status").isNotNull()
    approved = F.coalesce((F.col("first_resolution") == "APPROVED") | (F.col("state") == "APPROVED"), F.lit(False))
    rejected = (F.col("first_resolution") == "REJECTED") | (F.col("state") == "REJECTED")
    flags = [F.col(ts).isNotNull().alias(name) for name, ts in MILESTONES.items()]
    return j.select(
        "lead_id",
        "agency_final",
        "project",
        "origin_on",
        "contract_id",
        "state",
        "resolved_at",
        scored.alias("scored"),
        (scored & (F.substring("profiling_status", -1, 1) != "R")).alias("pre_approved"),
        approved.alias("approved"),
        rejected.alias("rejected"),
        *flags,
        F.to_date("contract_signed_first_at").alias("first_contract_on"),
        F.concat(F.col("given_names"), F.lit(" "), F.col("surnames")).alias("full_name"),
        F.coalesce(F.col("_category"), F.lit("non-priority")).alias("priority"),
        *extra,
    )


def _is(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def commercial_stage() -> Column:
    """Commercial stage: first true rule of nine (a NULL test is not true)."""
    return (
        F.when(_is(F.col("state") == "CANCELLED"), "cancelled")
        .when(_is(F.col("disbursed")), "disbursed")
        .when(_is(F.col("contract_signed")), "signed")
        .when(_is(F.col("down_payment_validated")), "down_payment_validated")
        .when(_is(F.col("approved")), "approved")
        .when(_is(F.col("rejected")), "rejected")
        .when(_is(F.col("pre_approved")), "pre_approved")
        .when(_is(~F.col("scored")), "not_scored")
        .when(_is(~F.col("pre_approved")), "failed_scoring")
    )


def lead_stage(facts: DataFrame) -> DataFrame:
    return facts.select("lead_id", commercial_stage().alias("stage"))


def formalization_stage_of_lead() -> Column:
    """Formalization stage from twelve ordered milestone rules, or NULL."""
    c = F.col
    approved = _is(c("approved"))
    disbursed = _is(c("disbursed"))
    return (
        F.when(_is(c("state") == "CANCELLED") & approved, "closed")
        .when(disbursed & _is(c("gps_validated")) & _is(c("second_key")) & _is(c("signed_off")), "disbursed_signed_off")
        .when(disbursed & ~_is(c("three_lights")) & c("identity_checked_at").isNull(), "awaiting_three_lights")
        .when(disbursed & ~_is(c("second_key")), "awaiting_second_key")
        .when(disbursed & ~_is(c("gps_validated")), "awaiting_gps")
        .when(disbursed, "disbursed_pending_signoff")
        .when(_is(c("contract_signed")), "awaiting_disbursement")
        .when(_is(c("state") == "INCOMPLETE_DOCUMENT") & approved, "conditioned")
        .when(c("state").isNull() & approved, "restarted")
        .when(_is(c("down_payment_validated")) & _is(c("resolved_at") > c("invoice_validated_last_at")), "restarted")
        .when(_is(c("down_payment_validated")), "awaiting_signature")
        .when(~_is(c("down_payment_validated")) & approved, "awaiting_down_payment")
    )


def formalization_stage(facts: DataFrame) -> DataFrame:
    return facts.select("lead_id", formalization_stage_of_lead().alias("formalization_stage"))


def tier() -> Column:
    """Tier label from the profiling status code (case-sensitive LIKE rules, first match)."""
    s = F.col("profiling_status")
    label = F.when(s.like("%_R"), "Rejected").when(s.like("A%X"), "Tier X").when(s.like("A%"), "Tier A")
    for letter in "BCDEF":
        label = label.when(s.like(f"{letter}%"), f"Tier {letter}")
    return label.when(s.like("%_A"), "Tier A").otherwise(s)


def credit_tier(facts: DataFrame) -> DataFrame:
    return facts.select("lead_id", "profiling_status", tier().alias("tier"))


def _decided() -> Column:
    return _is(F.col("approved")) | _is(F.col("rejected"))


def lead_funnel(facts: DataFrame) -> DataFrame:
    """Monthly lead funnel in the event view (each stage by its own date) and the cohort
    view (every stage by origin month, later stages only when not before origin)."""
    res_on = F.to_date("resolved_at")
    origin = F.col("origin_on")
    ev = event_counts(
        facts,
        [],
        {
            "leads": (origin, None),
            "scored": (origin, _is(F.col("scored"))),
            "pre_approved": (origin, _is(F.col("pre_approved"))),
            "decided": (origin, _decided()),
            "approved": (res_on, _is(F.col("approved"))),
            "contracts": (F.col("first_contract_on"), None),
        },
    ).withColumn("view", F.lit("event"))
    co = event_counts(
        facts,
        [],
        {
            "leads": (origin, None),
            "scored": (origin, _is(F.col("scored"))),
            "pre_approved": (origin, _is(F.col("pre_approved"))),
            "decided": (origin, _decided()),
            "approved": (origin, _is(F.col("approved")) & _is(res_on >= origin)),
            "contracts": (origin, _is(F.col("first_contract_on") >= origin)),
        },
    ).withColumn("view", F.lit("cohort"))
    cols = ["view", "month", "leads", "scored", "pre_approved", "decided", "approved", "contracts"]
    return ev.select(*cols).unionByName(co.select(*cols))


def approval_aging(facts: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Approved leads without a contract: expired after ``days``, else in flight."""
    res_on = F.to_date("resolved_at")
    a = F.lit(as_of).cast("date")
    rows = facts.where(_is(F.col("approved")) & F.col("first_contract_on").isNull() & F.col("resolved_at").isNotNull())
    age = F.datediff(a, res_on)
    return rows.select(
        "lead_id",
        age.alias("age_days"),
        (F.date_add(res_on, days) < a).alias("expired"),
        _is((age < F.lit(days + 1)) & ~F.col("state").isin("CANCELLED", "REJECTED")).alias("in_flight"),
    )


def contract_rate(facts: DataFrame, aging: DataFrame) -> DataFrame:
    """Contracts over contracts plus expired approvals, per origin month."""
    exp = aging.where("expired").select("lead_id").withColumn("_expired", F.lit(True))
    j = facts.join(exp, "lead_id", "left")
    agg = j.groupBy(month_start(F.col("origin_on")).alias("month")).agg(
        F.count_if(F.col("first_contract_on").isNotNull()).alias("contracts"),
        F.count_if(_is(F.col("_expired"))).alias("expired"),
    )
    return agg.where(F.col("month").isNotNull()).withColumn(
        "rate", pct(F.col("contracts"), F.col("contracts") + F.col("expired"))
    )


CYCLE_STEPS = {
    "invoice": ("invoice_registered_first_at", "invoice_validated_last_at"),
    "contract": ("invoice_validated_last_at", "contract_generated_first_at"),
    "signature": ("contract_generated_first_at", "contract_signed_first_at"),
    "disbursement": ("contract_signed_first_at", "disbursed_first_at"),
    "signoff": ("disbursed_first_at", "signoff_at"),
    "total": ("invoice_registered_first_at", "disbursed_first_at"),
}


def loan_cycle_times(formalization: DataFrame) -> DataFrame:
    """Per step of a loan contract and the month it started in: contracts started, still waiting and
    finished, with the median and 90th percentile of the days it took.

    A step that ends before it starts is a data error: it counts as started only.
    """
    steps = [F.struct(F.lit(s).alias("step"), F.to_date(a).alias("start"), F.to_date(b).alias("end")) for s, (a, b) in CYCLE_STEPS.items()]
    rows = formalization.select(F.explode(F.array(*steps)).alias("_s")).select("_s.*").where(F.col("start").isNotNull())
    days = F.datediff("end", "start")
    took = F.when(days >= 0, days)
    return rows.groupBy("step", month_start(F.col("start")).alias("month")).agg(
        F.count(F.lit(1)).alias("started"),
        F.count_if(F.col("end").isNull()).alias("waiting"),
        F.count(took).alias("finished"),
        F.percentile(took, F.lit(0.5)).alias("median_days"),
        F.percentile(took, F.lit(0.9)).alias("p90_days"),
    )


def restarted_leads(facts: DataFrame, start=None, end=None) -> DataFrame:
    """Approved leads originating in [start, end] whose resolution predates the origin."""
    res_on = F.to_date("resolved_at")
    r = facts.where(_is(F.col("approved")) & _is(res_on < F.col("origin_on")))
    if start is not None:
        r = r.where(F.col("origin_on") >= F.lit(start))
    if end is not None:
        r = r.where(F.col("origin_on") <= F.lit(end))
    return r.select(
        "lead_id", "agency_final", "origin_on", "resolved_at",
        F.datediff(F.col("origin_on"), res_on).alias("days_before"),
    )


def leaderboard(facts: DataFrame, test_agencies: Sequence[str] = (), start=None, end=None) -> DataFrame:
    """Account managers by contracts and financing managers by decided leads, ranked."""
    f = facts
    if test_agencies:
        f = f.where(~_is(F.col("agency_final").isin(list(test_agencies))))
    if start is not None:
        f = f.where(F.col("origin_on") >= F.lit(start))
    if end is not None:
        f = f.where(F.col("origin_on") <= F.lit(end))
    am = f.where(F.col("account_manager").isNotNull()).groupBy(F.col("account_manager").alias("manager")).agg(
        F.count_if(F.col("first_contract_on").isNotNull()).alias("value")
    ).withColumn("role", F.lit("account_manager"))
    fm = f.where(F.col("financing_manager").isNotNull()).groupBy(F.col("financing_manager").alias("manager")).agg(
        F.count_if(_decided()).alias("value")
    ).withColumn("role", F.lit("financing_manager"))
    both = am.unionByName(fm)
    w = Window.partitionBy("role").orderBy(F.col("value").desc())
    return both.select("role", "manager", "value", F.rank().over(w).alias("rank"))


def agency_activity(facts: DataFrame, as_of) -> DataFrame:
    """Inactive, churned and 30-day volume flags per corrected agency at ``as_of``."""
    a = F.lit(as_of).cast("date")
    since = F.date_sub(a, 30)
    agg = facts.where(F.col("agency_final").isNotNull()).groupBy("agency_final").agg(
        F.max(F.when(F.col("origin_on") <= a, F.col("origin_on"))).alias("last_lead_on"),
        F.count_if(F.col("origin_on") >= since).alias("leads_30"),
        F.count_if(F.col("first_contract_on") >= since).alias("contracts_30"),
    )
    gap = F.datediff(a, F.col("last_lead_on"))
    return agg.select(
        "agency_final",
        "last_lead_on",
        "leads_30",
        "contracts_30",
        (F.col("last_lead_on").isNull() | (gap > 30)).alias("inactive"),
        (F.col("last_lead_on").isNull() | (gap > 90)).alias("churned"),
        (F.col("leads_30") > 5).alias("over_5"),
        (F.col("leads_30") > 12).alias("over_12"),
        (F.col("contracts_30") > 0).alias("any_contract"),
    )


def latest_lead_per_asset(leads: DataFrame) -> DataFrame:
    """Latest lead per financed asset; every lead with an unknown asset id is kept."""
    key = F.trim(F.col("asset_id"))
    known = key.isNotNull() & (key != "") & (F.lower(key) != "nan")
    out = dedup_known_keys(
        leads,
        key,
        [F.col("origin_on").desc(), F.col("resolved_at").desc_nulls_first(), F.col("lead_id").desc()],
        known,
    )
    return out.select("lead_id", "asset_id", "origin_on", "resolved_at", F.col("_known").alias("known_asset"))
