"""Dealer commissions on financed cars and the status of each car's document file.

Commission sheets arrive as text exports (see :mod:`motorlens.functions.sheets`): an
active sheet for open commissions, a history sheet for settled ones and a log of file
releases. Dates in these sheets are day-first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.config import BUSINESS_TZ
from motorlens.functions.keys import vin_key
from motorlens.functions.sheets import clean_sheet
from motorlens.operators.ranking import latest_per_key
from motorlens.operators.sets import union_preferring

SHEET_DATES = (
    "contract_on", "disbursed_on", "loaded_on", "invoice_requested_on", "invoice_received_on", "paid_on",
)
SHEET_MONEY = ("financed_amount", "commission")


def _typed(sheet: DataFrame) -> DataFrame:
    dates = {c: "dmy" for c in SHEET_DATES if c in sheet.columns}
    money = [c for c in SHEET_MONEY if c in sheet.columns]
    t = clean_sheet(sheet, dates=dates, money=money)
    return t.withColumn("vin", vin_key(F.col("vin")))


def commission_ledger(
    active: DataFrame, history: DataFrame, releases: DataFrame, projects: Sequence[str]
) -> DataFrame:
    """One row per VIN commission: in-scope history rows (their file forced to released)
    plus active rows whose VIN is not in that history, with the latest file release.

    A VIN listed twice in a sheet keeps both rows: the sheets do not promise uniqueness.
    """
    h = _typed(history).where(F.col("project").isin(list(projects)))
    h = h.withColumn("file_status", F.lit("released")).withColumn("source", F.lit("history"))
    a = _typed(active).withColumn("source", F.lit("active"))
    merged = union_preferring(h, a, ["vin"])
    r = clean_sheet(releases, dates={"released_on": "dmy"}).withColumn("vin", vin_key(F.col("vin")))
    latest = latest_per_key(
        r.where(F.col("vin").isNotNull()), ["vin"],
        [F.col("released_on").desc_nulls_last(), F.col("status").asc_nulls_last()],
    ).select("vin", F.col("status").alias("release_status"), F.col("substatus").alias("release_substatus"), "released_on")
    return merged.join(latest, "vin", "left")


def commission_status(ledger: DataFrame) -> DataFrame:
    """Status of each commission, first match of five.

    A step counts as done by its flag in the sheet or by its date; people often note only one.
    """

    def done(flag: str, words: tuple[str, ...], date: str):
        return F.coalesce(F.lower(F.col(flag)).isin(*words, "yes"), F.lit(False)) | F.col(date).isNotNull()

    released = (
        F.coalesce(F.lower(F.col("file_status")) == "released", F.lit(False))
        | F.coalesce(F.lower(F.col("release_status")) == "released", F.lit(False))
        | F.col("released_on").isNotNull()
    )
    status = (
        F.when(done("payment_status", ("paid",), "paid_on"), "paid")
        .when(done("invoice_received", ("received",), "invoice_received_on"), "invoice_received")
        .when(done("invoice_requested", ("requested",), "invoice_requested_on"), "invoice_requested")
        .when(released, "released")
        .otherwise("not_released")
    )
    return ledger.select("vin", "source", status.alias("status"), "contract_on", "commission")


def commission_sla(ledger: DataFrame) -> DataFrame:
    """Six day counts along the commission path (NULL where a step is missing)."""
    d = F.datediff
    c = F.col
    return ledger.select(
        "vin",
        "source",
        d(c("disbursed_on"), c("contract_on")).alias("contract_to_disbursement_days"),
        d(c("loaded_on"), c("disbursed_on")).alias("disbursement_to_load_days"),
        d(c("released_on"), c("loaded_on")).alias("load_to_release_days"),
        d(c("invoice_requested_on"), c("released_on")).alias("release_to_request_days"),
        d(c("invoice_received_on"), c("invoice_requested_on")).alias("request_to_receipt_days"),
        d(c("paid_on"), c("invoice_requested_on")).alias("request_to_payment_days"),
    )


def _local(c):
    return F.convert_timezone(F.lit("UTC"), F.lit(BUSINESS_TZ), c)


def vehicle_file_status(documents: DataFrame, reviews: DataFrame, events: DataFrame) -> DataFrame:
    """Newest document file per asset with its first and last review, last event and status.

    The last review is the one reviewed last; a review still waiting comes after all others.
    Status, first match: open and conditioned by the last review; open; approved (closed, with the
    last review approved, or waiting while the last event approves); restarted (cancelled, last
    event a reset); rejected (closed with a rejection); else cancelled. Stored times are UTC and
    come out in business time.
    """
    doc = latest_per_key(documents, ["asset_id"], [F.col("created_at").desc(), F.col("document_id").desc()]).select(
        "document_id", "asset_id", F.lower("status").alias("_status"), "created_at",
        F.get_json_object("version_data", "$.condition").alias("car_condition"),
    )
    order = (F.col("reviewed_at").isNull().alias("waiting"), "reviewed_at", "created_at")
    by_document = reviews.groupBy("document_id").agg(
        F.min(F.struct(*order, "status", "requested_by", "reviewed_by")).alias("_first"), F.max(F.struct(*order, "status", "reason")).alias("_last")
    )
    last_event = events.groupBy("document_id").agg(F.max(F.struct("event_at", "created_at", "event_name")).alias("_event"))
    j = doc.join(by_document, "document_id", "left").join(last_event, "document_id", "left")

    def is_one(c: str, *values: str):
        return F.coalesce(F.lower(F.col(c)).isin(*values), F.lit(False))

    closed = is_one("_status", "closed")
    is_open = is_one("_status", "open", "in_review")
    conditioned = is_one("_last.status", "conditioned")
    approved = closed & (is_one("_last.status", "approved") | (is_one("_last.status", "pending") & is_one("_event.event_name", "approve")))
    restarted = is_one("_status", "cancelled") & is_one("_event.event_name", "reset")
    rejected = closed & is_one("_last.status", "reject", "rejected")
    status = (
        F.when(is_open & conditioned, "open_conditioned")
        .when(is_open, "open")
        .when(approved, "approved")
        .when(restarted, "restarted")
        .when(rejected, "rejected")
        .otherwise("cancelled")
    )
    return j.select(
        "asset_id", "document_id", "car_condition",
        _local(F.col("created_at")).alias("created_at"),
        F.col("_first.requested_by").alias("first_requested_by"),
        F.col("_first.reviewed_by").alias("first_reviewed_by"),
        _local(F.col("_first.reviewed_at")).alias("first_review_at"),
        F.col("_last.status").alias("last_review_status"),
        F.col("_last.reason").alias("last_review_reason"),
        _local(F.col("_last.reviewed_at")).alias("last_review_at"),
        F.col("_event.event_name").alias("last_event"),
        _local(F.col("_event.event_at")).alias("last_event_at"),
        status.alias("status"),
        is_open.alias("is_open"),
        conditioned.alias("is_conditioned"),
        approved.alias("is_approved"),
        rejected.alias("is_rejected"),
        restarted.alias("is_restarted"),
    )
