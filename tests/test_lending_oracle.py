"""Lending jobs against independently written DuckDB SQL on the sf0.01 tables."""

import pytest
from oracle import assert_same

from motorlens.jobs import lending as jl
from motorlens.plans import lending_sql as q

CASES = [
    ("lead_facts", q.LEAD_FACTS_SQL),
    ("lead_stage", q.LEAD_STAGE_SQL),
    ("formalization_stage", q.FORMALIZATION_STAGE_SQL),
    ("credit_tier", q.CREDIT_TIER_SQL),
    ("lead_funnel", q.LEAD_FUNNEL_SQL),
    ("approval_aging", q.APPROVAL_AGING_SQL),
    ("contract_rate", q.CONTRACT_RATE_SQL),
    ("agency_activity", q.AGENCY_ACTIVITY_SQL),
    ("latest_lead_per_asset", q.LATEST_LEAD_PER_ASSET_SQL),
    ("leaderboard", q.LEADERBOARD_SQL),
    ("restarted_leads", q.RESTARTED_LEADS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck_sf001, name, sql):
    assert_same(getattr(jl, name)(spark, sf001), duck_sf001, sql)
