"""Every job that has reference SQL, compared on the small tables with nulls, repeated rows
and repeated keys."""

import importlib
import os

import pytest
from oracle import assert_same, duck

from motorlens.plans import booking_sql, demand_sql, inventory_sql, lending_sql, report_sql

CASES = [
    ("bookings", "sell_through_event", booking_sql.SELL_THROUGH_EVENT_SQL),
    ("bookings", "booking_facts", booking_sql.BOOKING_FACTS_SQL),
    ("bookings", "classify_bookings", booking_sql.CLASSIFY_BOOKINGS_SQL),
    ("bookings", "booking_sla", booking_sql.BOOKING_SLA_SQL),
    ("bookings", "resolve_region", report_sql.RESOLVE_REGION_SQL),
    ("inventory", "current_inventory", inventory_sql.CURRENT_INVENTORY_SQL),
    ("inventory", "reconcile_inventory", inventory_sql.RECONCILE_INVENTORY_SQL),
    ("inventory", "inventory_aging", inventory_sql.INVENTORY_AGING_SQL),
    ("inventory", "price_at_booking", booking_sql.PRICE_AT_BOOKING_SQL),
    ("demand", "dealer_daily_views", demand_sql.DEALER_DAILY_VIEWS_SQL),
    ("demand", "hub_appointments", demand_sql.HUB_APPOINTMENTS_SQL),
    ("demand", "dealer_scorecard", report_sql.DEALER_SCORECARD_SQL),
    ("lending", "lead_facts", lending_sql.LEAD_FACTS_SQL),
    ("lending", "latest_lead_per_asset", lending_sql.LATEST_LEAD_PER_ASSET_SQL),
    ("lending", "agency_activity", lending_sql.AGENCY_ACTIVITY_SQL),
]


@pytest.fixture(scope="module")
def odd_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root or not os.path.isdir(os.path.join(root, "odd")):
        pytest.skip("no odd tables")
    return os.path.join(root, "odd")


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_odd_tables_match_reference_sql(spark, odd_dir, duck_odd, module, name, sql):
    job = getattr(importlib.import_module(f"motorlens.jobs.{module}"), name)
    assert_same(job(spark, odd_dir), duck_odd, sql)
