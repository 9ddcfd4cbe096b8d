"""Traffic, opportunity and appointment jobs against independently written DuckDB SQL."""

import importlib

import pytest
from oracle import assert_same

from motorlens.jobs import demand as jd
from motorlens.plans import demand_sql as q
from motorlens.plans import report_sql

CASES = [
    ("daily_views", q.DAILY_VIEWS_SQL),
    ("views_per_car", q.VIEWS_PER_CAR_SQL),
    ("dealer_daily_views", q.DEALER_DAILY_VIEWS_SQL),
    ("opportunity_interests", q.OPPORTUNITY_INTERESTS_SQL),
    ("daily_opportunities", q.DAILY_OPPORTUNITIES_SQL),
    ("hub_appointments", q.HUB_APPOINTMENTS_SQL),
    ("opportunity_kpis", q.OPPORTUNITY_KPIS_SQL),
    ("traffic_kpis", q.TRAFFIC_KPIS_SQL),
    ("appointment_kpis", q.APPOINTMENT_KPIS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck_sf001, name, sql):
    assert_same(getattr(jd, name)(spark, sf001), duck_sf001, sql)


REPORTS = [
    ("bookings", "sell_through_mom", "SELL_THROUGH_MOM_SQL"),
    ("demand", "marketplace_funnel", "MARKETPLACE_FUNNEL_SQL"),
    ("bookings", "resolve_region", "RESOLVE_REGION_SQL"),
    ("demand", "dealer_scorecard", "DEALER_SCORECARD_SQL"),
    ("bookings", "sell_through_by_region", "SELL_THROUGH_BY_REGION_SQL"),
]


@pytest.mark.parametrize("module,name,const", REPORTS, ids=[r[1] for r in REPORTS])
def test_composed_jobs(spark, sf001, duck_sf001, module, name, const):
    job = getattr(importlib.import_module(f"motorlens.jobs.{module}"), name)
    assert_same(job(spark, sf001), duck_sf001, getattr(report_sql, const))
