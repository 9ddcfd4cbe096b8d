"""Agency onboarding, from the first ticket to the first lead and contract.

The ticketing export is a text sheet with one row per onboarding ticket. Its stage dates come in
two orders: those that people type are day-first, those that the ticketing system stamps are
month-first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.functions.sheets import clean_sheet
from motorlens.functions.time import month_start
from motorlens.operators.joins import correct_ids
from motorlens.operators.ranking import latest_per_key
from motorlens.plans import lending as ld
from motorlens.plans.assistant import VALID_STATUSES, steps_per_lead

TICKET_TIMES = {
    "opened_at": "mdy",
    "data_started_at": "dmy",
    "data_ended_at": "dmy",
    "vendor_started_at": "dmy",
    "vendor_ended_at": "dmy",
    "legal_started_at": "dmy",
    "legal_ended_at": "dmy",
    "training_started_at": "dmy",
    "training_ended_at": "dmy",
    "compliance_approved_at": "mdy",
    "contract_generated_at": "mdy",
    "contract_signed_at": "mdy",
}
TRAINED = "TRAINING COMPLETED"
WITHOUT_TICKET = "completed without ticket"
# Agencies that joined before tickets existed count as set up on this day.
TICKETS_SINCE = dt.date(2025, 3, 3)
SET_UP_STAGES = ("opened_at", "data_ended_at", "compliance_approved_at", "vendor_ended_at", "legal_ended_at")

FUNNEL_STAGES = {
    "ticket": "opened_at",
    "data": "data_ended_at",
    "compliance": "compliance_approved_at",
    "contract generated": "contract_generated_at",
    "contract signed": "contract_signed_at",
    "trained": "trained_at",
    "first lead": "first_lead_on",
}


def latest_tickets(sheet: DataFrame, crosswalk: DataFrame | Mapping[str, str] | None = None) -> DataFrame:
    """Newest ticket of each corrected agency (ties: smallest ticket id), with typed times.

    ``trained_at`` is set only for a completed training: its end, or its start if no end was
    noted. Tickets without an agency are left out.
    """
    typed = clean_sheet(sheet, timestamps=TICKET_TIMES)
    known = correct_ids(typed, ld.crosswalk_table(sheet.sparkSession, crosswalk), "agency_id", "agency_final").where(F.col("agency_final").isNotNull())
    latest = latest_per_key(known, ["agency_final"], [F.col("opened_at").desc_nulls_last(), F.col("ticket_id").asc_nulls_last()])
    trained = F.when(F.upper("training_status") == TRAINED, F.coalesce("training_ended_at", "training_started_at"))
    return latest.select("agency_final", "ticket_id", "status", *TICKET_TIMES, trained.alias("trained_at"))


def agency_onboarding(facts: DataFrame, tickets: DataFrame, tickets_since: dt.date = TICKETS_SINCE) -> DataFrame:
    """One row per corrected agency: its latest ticket's stages, first and last lead and contract.

    An agency with leads but no ticket joined before there were tickets: its first stages carry
    the day tickets began, and it has no training date.
    """
    leads = facts.where(F.col("agency_final").isNotNull()).groupBy("agency_final").agg(
        F.min("origin_on").alias("first_lead_on"),
        F.max("origin_on").alias("last_lead_on"),
        F.min("first_contract_on").alias("first_contract_on"),
        F.max("first_contract_on").alias("last_contract_on"),
        F.count(F.lit(1)).alias("leads"),
        F.count("first_contract_on").alias("contracts"),
    )
    rows = tickets.withColumn("_ticket", F.lit(True)).join(leads, "agency_final", "full")
    old = F.col("_ticket").isNull()
    since = F.lit(tickets_since).cast("timestamp_ntz")
    times = [F.when(old, since).otherwise(F.col(c)).alias(c) if c in SET_UP_STAGES else F.col(c) for c in TICKET_TIMES]
    return rows.select(
        "agency_final", "ticket_id", F.when(old, WITHOUT_TICKET).otherwise(F.col("status")).alias("status"), *times, "trained_at",
        "first_lead_on", "last_lead_on", "first_contract_on", "last_contract_on",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("leads", "contracts")],
    )


def onboarding_sla(onboarding: DataFrame) -> DataFrame:
    """Ten durations of each agency's onboarding, in days with fractions.

    Negative values are kept: they flag agencies whose stages were noted out of order. A training
    without a noted end is counted from the end of the legal stage to its start.
    """

    def days(start: str | Column, end: str | Column) -> Column:
        start, end = (F.col(c).cast("timestamp_ntz") if isinstance(c, str) else c for c in (start, end))
        return F.timestamp_diff("MINUTE", start, end) / F.lit(1440.0)

    training_start = F.when(F.col("training_ended_at").isNull(), F.col("legal_ended_at")).otherwise(F.col("training_started_at"))
    return onboarding.select(
        "agency_final",
        days("data_started_at", "data_ended_at").alias("data_days"),
        days("data_ended_at", "compliance_approved_at").alias("compliance_days"),
        days("vendor_started_at", "vendor_ended_at").alias("vendor_days"),
        days("legal_started_at", "legal_ended_at").alias("legal_days"),
        days("legal_started_at", "contract_generated_at").alias("contract_generated_days"),
        days("legal_started_at", "contract_signed_at").alias("contract_signed_days"),
        days(training_start, "trained_at").alias("training_days"),
        days("opened_at", "trained_at").alias("onboarding_days"),
        days("opened_at", "first_lead_on").alias("ticket_to_first_lead_days"),
        days("trained_at", "first_lead_on").alias("training_to_first_lead_days"),
    )


def onboarding_funnel(onboarding: DataFrame) -> DataFrame:
    """Agencies that reached each of seven onboarding stages, with their share of all tickets."""
    counts = onboarding.agg(*[F.count(c).alias(c) for c in FUNNEL_STAGES.values()])
    rows = [F.struct(F.lit(i).alias("step"), F.lit(s).alias("stage"), F.col(c).alias("agencies")) for i, (s, c) in enumerate(FUNNEL_STAGES.items(), 1)]
    share = F.round(F.try_divide(100.0 * F.col("_s.agencies"), F.nullif("opened_at", F.lit(0))), 1)
    return counts.select("opened_at", F.explode(F.array(*rows)).alias("_s")).select("_s.*", share.alias("pct_of_tickets"))


def agency_cohort_matrix(onboarding: DataFrame, facts: DataFrame) -> DataFrame:
    """Loan contracts by the month their agency was trained and the month of the contract."""
    cohort = onboarding.where("trained_at is not null").select("agency_final", month_start(F.to_date("trained_at")).alias("training_month"))
    contracts = facts.where(F.col("first_contract_on").isNotNull()).select("agency_final", month_start(F.col("first_contract_on")).alias("contract_month"))
    return contracts.join(cohort, "agency_final").groupBy("training_month", "contract_month").agg(
        F.count(F.lit(1)).alias("contracts"), F.count_distinct("agency_final").alias("agencies")
    )


LEAD_OVERVIEW_EXTRA = ("profiling_status", "identity_checked_at", "invoice_validated_last_at", "vin", "asset_id", "user_id")


def lead_overview(
    facts: DataFrame, commissions: DataFrame, files: DataFrame, events: DataFrame, messages: DataFrame, onboarding: DataFrame
) -> DataFrame:
    """One wide row per lead: its facts, stages and tier, the commission on its car, its vehicle file,
    what the chat assistant reached with it, and its agency's onboarding.

    ``facts`` carry LEAD_OVERVIEW_EXTRA. Every other side is reduced to one row per key first, so
    a lead stays one row; of several commissions on a car the latest contract's counts.
    """
    rows = facts.select(
        *ld.LEAD_FACT_COLUMNS, "vin", "asset_id", "user_id",
        ld.commercial_stage().alias("stage"), ld.formalization_stage_of_lead().alias("formalization_stage"), ld.tier().alias("tier"),
    )
    latest = F.max(F.struct("contract_on", "commission_status", "commission"))
    paid = commissions.where("vin is not null").groupBy("vin").agg(latest.alias("_c")).select("vin", "_c.commission_status", "_c.commission")
    reached = messages.groupBy("user_id").agg(
        F.max(F.lower("channel_status").isin(*VALID_STATUSES)).alias("message_sent"), F.max("created_at").alias("last_message_at")
    )
    return (
        rows.join(paid, "vin", "left")
        .join(files.select("asset_id", F.col("status").alias("vehicle_file_status"), "last_review_at"), "asset_id", "left")
        .join(steps_per_lead(events), "lead_id", "left")
        .join(reached, "user_id", "left")
        .join(onboarding.select("agency_final", F.col("status").alias("onboarding_status"), "trained_at", "first_lead_on"), "agency_final", "left")
    )
