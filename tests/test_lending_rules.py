"""Onboarding, commissions, vehicle files and the chat assistant on small rows made up for the test."""

import datetime as dt

from motorlens.plans import agencies as ag
from motorlens.plans import assistant, commissions

DAY, AT = dt.date, dt.datetime


def tickets(spark, *rows):
    columns = ["ticket_id", "agency_id", "status", "training_status", *ag.TICKET_TIMES]
    return spark.createDataFrame([[r.get(c, "nan") for c in columns] for r in rows], ", ".join(f"{c} string" for c in columns))


def facts(spark, *rows):
    return spark.createDataFrame(
        rows, "lead_id string, agency_final string, origin_on date, first_contract_on date, scored boolean, approved boolean, rejected boolean, user_id string"
    )


def onboarding(spark):
    sheet = tickets(
        spark,
        {"ticket_id": "T1", "agency_id": "a", "opened_at": "1/2/2026 0:00:00", "status": "Old"},
        {
            "ticket_id": "T2", "agency_id": "wrong", "opened_at": "2/1/2026 0:00:00", "status": "Done", "training_status": "TRAINING COMPLETED",
            "legal_ended_at": "9/2/2026 12:00:00", "training_started_at": "10/2/2026 0:00:00",
        },
        {"ticket_id": "T3", "agency_id": "b", "opened_at": "1/1/2026", "training_status": "TRAINING SCHEDULED", "training_ended_at": "5/1/2026"},
        {"ticket_id": "T4", "opened_at": "1/1/2026"},
    )
    leads = facts(
        spark, ("1", "a", DAY(2026, 2, 20), DAY(2026, 3, 5), True, True, False, "u"), ("2", "c", DAY(2025, 1, 1), DAY(2025, 1, 9), True, True, False, "v")
    )
    return ag.agency_onboarding(leads, ag.latest_tickets(sheet, {"wrong": "a"})), leads


def test_onboarding_takes_the_latest_ticket_and_agencies_without_one(spark):
    found = {r["agency_final"]: r for r in onboarding(spark)[0].collect()}
    assert sorted(found) == ["a", "b", "c"]
    assert (found["a"]["ticket_id"], found["a"]["trained_at"], found["a"]["contracts"]) == ("T2", AT(2026, 2, 10), 1)
    assert found["b"]["trained_at"] is None and found["b"]["leads"] == 0
    assert (found["c"]["status"], found["c"]["data_ended_at"], found["c"]["trained_at"]) == (ag.WITHOUT_TICKET, AT(2025, 3, 3), None)


def test_onboarding_durations_funnel_and_cohorts(spark):
    rows, leads = onboarding(spark)
    sla = {r["agency_final"]: r.asDict() for r in ag.onboarding_sla(rows).collect()}["a"]
    assert len(sla) == 11
    assert (sla["training_days"], sla["onboarding_days"], sla["ticket_to_first_lead_days"], sla["training_to_first_lead_days"]) == (0.5, 9, 19, 10)
    funnel = {r["stage"]: r["agencies"] for r in ag.onboarding_funnel(rows).collect()}
    assert funnel == {"ticket": 3, "data": 1, "compliance": 1, "contract generated": 0, "contract signed": 0, "trained": 1, "first lead": 2}
    assert [tuple(r) for r in ag.agency_cohort_matrix(rows, leads).collect()] == [(DAY(2026, 2, 1), DAY(2026, 3, 1), 1, 1)]


def test_commission_status_reads_flags_without_dates(spark):
    columns = "vin string, project string, file_status string, commission string, contract_on string, invoice_requested string, invoice_received string, invoice_requested_on string, invoice_received_on string"
    active = spark.createDataFrame(
        [
            ("V1", "P", "released", "$1,000.00", "1/2/2026", "Requested", "", "", ""),
            ("V2", "P", "released", "$5", "1/2/2026", "Yes", "Received", "", "nan"),
            ("V3", "P", "in_review", "$5", "1/2/2026", "", "", "", ""),
            ("V4", "P", "in_review", "$5", "1/2/2026", "", "", "3/2/2026", ""),
            ("V5", "P", "in_review", "$5", "1/2/2026", "", "", "", ""),
        ],
        columns,
    )
    history = spark.createDataFrame([("V5", "P", "Paid", "nan"), ("V6", "P", "Pending", ""), ("V7", "other", "Paid", "")], "vin string, project string, payment_status string, paid_on string")
    releases = spark.createDataFrame([("V3", "released", "ok", "2/2/2026"), ("V3", "pending", "ok", "nan")], "vin string, status string, substatus string, released_on string")
    status = {r["vin"]: r["status"] for r in commissions.commission_status(commissions.commission_ledger(active, history, releases, ["P"])).collect()}
    assert status == {"V1": "invoice_requested", "V2": "invoice_received", "V3": "released", "V4": "invoice_requested", "V5": "paid", "V6": "released"}


def test_vehicle_file_status_rules(spark):
    # asset, document status, reviews as (status, created, reviewed), events in order, expected status
    cases = [
        ("waits", "CLOSED", [("REJECTED", 1, 5), ("PENDING", 2, None)], ["APPROVE"], "approved"),
        ("not approved", "CLOSED", [("PENDING", 2, None)], ["APPROVE", "DISAPPROVE"], "cancelled"),
        ("reviewed last", "CLOSED", [("APPROVED", 1, 9), ("REJECTED", 3, 4)], [], "approved"),
        ("conditioned", "IN_REVIEW", [("CONDITIONED", 1, 2)], [], "open_conditioned"),
        ("open", "OPEN", [("REJECTED", 1, 2)], [], "open"),
        ("restarted", "CANCELLED", [("REJECTED", 1, 2)], ["APPROVE", "RESET"], "restarted"),
        ("rejected", "CLOSED", [("REJECT", 1, 2)], ["RESET"], "rejected"),
    ]
    day = lambda d: d and AT(2026, 1, d, 3)
    documents = spark.createDataFrame(
        [(a, a, s, '{"condition": "conditioned"}', day(1)) for a, s, *_ in cases] + [("older", "open", "CLOSED", "{}", AT(2025, 1, 1))],
        "document_id string, asset_id string, status string, version_data string, created_at timestamp_ntz",
    )
    reviews = spark.createDataFrame(
        [(a, s, "r", "x", "y", day(c), day(r)) for a, _, reviews, *_ in cases for s, c, r in reviews],
        "document_id string, status string, reason string, requested_by string, reviewed_by string, created_at timestamp_ntz, reviewed_at timestamp_ntz",
    )
    events = spark.createDataFrame(
        [(a, e, day(1), day(i + 1)) for a, _, _, names, _ in cases for i, e in enumerate(names)],
        "document_id string, event_name string, created_at timestamp_ntz, event_at timestamp_ntz",
    )
    found = {r["asset_id"]: r for r in commissions.vehicle_file_status(documents, reviews, events).collect()}
    assert {a: r["status"] for a, r in found.items()} == {a: expected for a, *_, expected in cases}
    assert found["reviewed last"]["last_review_at"] == AT(2026, 1, 8, 21)  # business time is six hours behind


def test_assistant_funnel_counts_messages_that_went_out(spark):
    day = DAY(2026, 1, 5)
    leads = facts(
        spark, ("1", "a", day, None, True, True, False, "u"), ("2", "a", day, None, True, False, None, "v"), ("3", "a", day, None, False, True, False, "u")
    )
    at = AT(2026, 1, 6)
    events = spark.createDataFrame([("1", "message_answered", at), ("1", "message_answered", at), ("3", "handoff_started", at)], "lead_id string, event_name string, occurred_at timestamp_ntz")
    messages = spark.createDataFrame([("u", "DELIVERED", at), ("u", "read", at), ("v", "failed", at)], "user_id string, channel_status string, created_at timestamp_ntz")
    row = assistant.assistant_funnel(leads, events, messages).first().asDict()
    assert row == {
        "month": DAY(2026, 1, 1), "scored": 2, "sent": 1, "answered": 1, "simulation_created": 0, "simulation_chosen": 0,
        "handoff_started": 0, "handoff_completed": 0, "decided": 1,
    }


def test_commission_day_counts(spark):
    dates = "contract_on date, disbursed_on date, loaded_on date, released_on date, invoice_requested_on date, invoice_received_on date, paid_on date"
    days = [DAY(2026, 1, d) for d in (1, 3, 6, 10, 15, 21, 28)]
    ledger = spark.createDataFrame([("V1", "active", *days), ("V2", "history", None, days[1], *[None] * 4, days[6])], f"vin string, source string, {dates}")
    got = {r["vin"]: tuple(r)[2:] for r in commissions.commission_sla(ledger).collect()}
    assert got == {"V1": (2, 3, 4, 5, 6, 13), "V2": (None,) * 6}


def test_assistant_rows_belong_to_the_project(spark):
    leads = spark.createDataFrame(
        [("1", "u", "P", "A1"), ("1b", "u", "P", "A1"), ("2", "v", "P", None), ("3", "w", "other", "A1")], "lead_id string, user_id string, project string, profiling_status string"
    )
    events = spark.createDataFrame([("1", "a"), ("1", "a"), ("2", "b"), ("3", "c"), (None, "d")], "lead_id string, event_name string")
    assert [tuple(r) for r in assistant.assistant_events(events, leads, "P").collect()] == [("1", "a"), ("1", "a")]
    messages = spark.createDataFrame([("u", AT(2026, 1, 1)), ("u", AT(2026, 1, 3)), ("v", AT(2026, 1, 2)), ("w", AT(2026, 1, 3))], "user_id string, created_at timestamp_ntz")
    got = assistant.assistant_messages(messages, leads, "P", since="2026-01-02").collect()
    assert sorted(tuple(r) for r in got) == [("u", AT(2026, 1, 3)), ("v", AT(2026, 1, 2))]
