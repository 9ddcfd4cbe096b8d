"""Lending jobs: lead facts, stages, funnels, aging, leaderboards and agency activity."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.config import LENDING, LendingConfig
from motorlens.jobs.context import data_end
from motorlens.plans import agencies as ag
from motorlens.plans import assistant, commissions, loan_files
from motorlens.plans import lending as ld
from motorlens.sources.tables import Tables


def _facts(t: Tables, cfg: LendingConfig = LENDING, crosswalk=None, profiles=None, extra=()) -> DataFrame:
    return ld.lead_facts(t.leads, t.formalization, crosswalk, profiles, cfg, extra)


def _as_of(t: Tables):
    """Day after the latest lead origin: the default reporting date of lending jobs."""
    last = t.leads.agg(F.max("origin_on")).first()[0]
    return (last or dt.date.today()) + dt.timedelta(days=1)


def lead_facts(
    spark: SparkSession,
    data_dir: str,
    crosswalk: DataFrame | Mapping[str, str] | None = None,
    profiles: DataFrame | Mapping[str, str] | None = None,
    cfg: LendingConfig = LENDING,
) -> DataFrame:
    """One row per in-scope lead with corrected agency and milestones."""
    return _facts(Tables(spark, data_dir), cfg, crosswalk, profiles)


def lead_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commercial stage of each lead."""
    return ld.lead_stage(_facts(Tables(spark, data_dir)))


def formalization_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formalization stage of each lead."""
    t = Tables(spark, data_dir)
    return ld.formalization_stage(_facts(t, extra=("identity_checked_at", "invoice_validated_last_at")))


def credit_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit tier label per lead."""
    return ld.credit_tier(_facts(Tables(spark, data_dir), extra=("profiling_status",)))


def lead_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly lead funnel in event and cohort views."""
    return ld.lead_funnel(_facts(Tables(spark, data_dir)))


def approval_aging(spark: SparkSession, data_dir: str, as_of=None, days: int = 14) -> DataFrame:
    """Approved leads without a contract: expired or in flight."""
    t = Tables(spark, data_dir)
    return ld.approval_aging(_facts(t), as_of or _as_of(t), days)


def contract_rate(spark: SparkSession, data_dir: str, as_of=None, days: int = 14) -> DataFrame:
    """Contract rate per origin month."""
    t = Tables(spark, data_dir)
    facts = _facts(t)
    return ld.contract_rate(facts, ld.approval_aging(facts, as_of or _as_of(t), days))


def loan_cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that loan contracts take from each milestone to the next, per month."""
    return ld.loan_cycle_times(Tables(spark, data_dir).formalization)


def restarted_leads(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Approved leads whose resolution comes from an earlier cycle."""
    return ld.restarted_leads(_facts(Tables(spark, data_dir)), start, end)


def leaderboard(
    spark: SparkSession, data_dir: str, test_agencies: Sequence[str] = (), start=None, end=None
) -> DataFrame:
    """Managers ranked by contracts and decided leads."""
    t = Tables(spark, data_dir)
    facts = _facts(t, extra=("account_manager", "financing_manager"))
    return ld.leaderboard(facts, test_agencies or LENDING.test_agencies, start, end)


def agency_activity(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Agency activity flags at a date."""
    t = Tables(spark, data_dir)
    return ld.agency_activity(_facts(t), as_of or _as_of(t))


def latest_lead_per_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest lead per financed asset, keeping leads with unknown assets."""
    return ld.latest_lead_per_asset(Tables(spark, data_dir).leads)


def agency_onboarding(spark: SparkSession, data_dir: str, tickets: DataFrame, crosswalk=None) -> DataFrame:
    """Per corrected agency: stages of its latest onboarding ticket, first and last lead and contract.
    ``tickets`` is the ticketing export, all text."""
    return ag.agency_onboarding(_facts(Tables(spark, data_dir), crosswalk=crosswalk), ag.latest_tickets(tickets, crosswalk))


def agency_cohort_matrix(spark: SparkSession, data_dir: str, tickets: DataFrame, crosswalk=None) -> DataFrame:
    """Loan contracts per agency training month and contract month."""
    facts = _facts(Tables(spark, data_dir), crosswalk=crosswalk)
    return ag.agency_cohort_matrix(ag.agency_onboarding(facts, ag.latest_tickets(tickets, crosswalk)), facts)


def assistant_funnel(spark: SparkSession, data_dir: str, events: DataFrame, messages: DataFrame) -> DataFrame:
    """Scored leads per origin month and how far the chat assistant got with them."""
    return assistant.assistant_funnel(_facts(Tables(spark, data_dir), extra=("user_id",)), events, messages)


def lead_overview(
    spark: SparkSession, data_dir: str, ledger: DataFrame, files: DataFrame, events: DataFrame, messages: DataFrame, tickets: DataFrame, crosswalk=None
) -> DataFrame:
    """One wide row per lead with its commission, vehicle file, assistant steps and agency onboarding."""
    facts = _facts(Tables(spark, data_dir), crosswalk=crosswalk, extra=ag.LEAD_OVERVIEW_EXTRA)
    return ag.lead_overview(
        facts,
        commissions.commission_status(ledger).withColumnRenamed("status", "commission_status"),
        files,
        events,
        messages,
        ag.agency_onboarding(facts, ag.latest_tickets(tickets, crosswalk)),
    )


def commission_exceptions(spark: SparkSession, data_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Dealer commissions that were paid wrongly, are overdue or are missing."""
    t = Tables(spark, data_dir)
    return loan_files.commission_exceptions(t.commission_sheets, t.formalization, as_of or data_end(t), days)


def file_review_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """How document files of financed cars get through review, per month of creation."""
    return loan_files.file_review_flow(Tables(spark, data_dir).vehicle_files)
