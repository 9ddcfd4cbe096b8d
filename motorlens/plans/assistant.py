"""Chat-assistant funnel of loan leads: audit events and messaging-channel statuses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.functions.time import month_start
from motorlens.operators.joins import membership_flag

# Funnel steps and the audit event name that marks each one.
FUNNEL_EVENTS = {
    "answered": "message_answered",
    "simulation_created": "simulation_created",
    "simulation_chosen": "simulation_chosen",
    "handoff_started": "handoff_started",
    "handoff_completed": "handoff_completed",
}
# Channel statuses of a message that went out.
VALID_STATUSES = ("sent", "delivered", "read")


def scored_project_leads(leads: DataFrame, project: str) -> DataFrame:
    return leads.where((F.col("project") == project) & F.col("profiling_status").isNotNull())


def assistant_events(audit_events: DataFrame, leads: DataFrame, project: str) -> DataFrame:
    """Audit events of scored leads in one project (semi-join on the lead id)."""
    keys = scored_project_leads(leads, project).select("lead_id")
    return audit_events.join(keys, "lead_id", "left_semi")


def assistant_messages(messages: DataFrame, leads: DataFrame, project: str, since=None) -> DataFrame:
    """Channel statuses since ``since`` for users holding a lead in the project."""
    users = leads.where(F.col("project") == project).select("user_id")
    m = messages if since is None else messages.where(F.col("created_at") >= F.lit(since).cast("timestamp_ntz"))
    return m.join(users, "user_id", "left_semi")


def steps_per_lead(events: DataFrame, steps: Mapping[str, str] = FUNNEL_EVENTS) -> DataFrame:
    """One row per lead with the first time of each assistant step."""
    return events.groupBy("lead_id").agg(*[F.min(F.when(F.col("event_name") == name, F.col("occurred_at"))).alias(step) for step, name in steps.items()])


def assistant_funnel(facts: DataFrame, events: DataFrame, messages: DataFrame, steps: Mapping[str, str] = FUNNEL_EVENTS) -> DataFrame:
    """Per origin month: scored leads, and how many of them each assistant step reached.

    'sent' counts leads whose user got a message, by the channel's status; the other steps come
    from the audit events; 'decided' counts leads approved or rejected in the end. ``facts``
    carry the lead's user_id. Events are reduced to one row per lead before the join, so a
    chatty lead never multiplies rows.
    """
    users = messages.where(F.lower("channel_status").isin(*VALID_STATUSES)).select("user_id")
    scored = membership_flag(facts.where("scored"), users, ["user_id"], "sent").join(steps_per_lead(events, steps), "lead_id", "left")
    return scored.groupBy(month_start(F.col("origin_on")).alias("month")).agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if("sent").alias("sent"),
        *[F.count(step).alias(step) for step in steps],
        F.count_if(F.coalesce("approved", F.lit(False)) | F.coalesce("rejected", F.lit(False))).alias("decided"),
    )
