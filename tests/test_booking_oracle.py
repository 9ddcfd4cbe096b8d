"""The booking chain against independently written DuckDB SQL on the sf0.01 tables."""

import importlib

import pytest
from oracle import assert_same

from motorlens.jobs import bookings as jb
from motorlens.plans import booking_sql as q

CASES = [
    ("booking_facts", q.BOOKING_FACTS_SQL),
    ("dedup_bookings", q.DEDUP_BOOKINGS_SQL),
    ("unique_bookings", q.UNIQUE_BOOKINGS_SQL),
    ("booking_outcomes", q.BOOKING_OUTCOMES_SQL),
    ("purchased_stocks", q.PURCHASED_STOCKS_SQL),
    ("consignment_history", q.CONSIGNMENT_HISTORY_SQL),
    ("classify_bookings", q.CLASSIFY_BOOKINGS_SQL),
    ("sell_through_event", q.SELL_THROUGH_EVENT_SQL),
    ("booking_volume", q.BOOKING_VOLUME_SQL),
    ("cancellation_rates", q.CANCELLATION_RATES_SQL),
    ("resolve_dealer", q.RESOLVE_DEALER_SQL),
    ("deliveries_by_month", q.DELIVERIES_BY_MONTH_SQL),
    ("sell_through_cohort", q.SELL_THROUGH_COHORT_SQL),
    ("booking_sla", q.BOOKING_SLA_SQL),
    ("category_report", q.CATEGORY_REPORT_SQL),
]

OTHER = [
    ("price_at_booking", "inventory", q.PRICE_AT_BOOKING_SQL),
    ("rekeyed_deliveries", "inventory", q.REKEYED_DELIVERIES_SQL),
    ("purchase_volume", "sales", q.PURCHASE_VOLUME_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck_sf001, name, sql):
    df = getattr(jb, name)(spark, sf001)
    assert_same(df, duck_sf001, sql)


@pytest.mark.parametrize("name,module,sql", OTHER, ids=[c[0] for c in OTHER])
def test_other_booking_jobs(spark, sf001, duck_sf001, name, module, sql):
    mod = importlib.import_module(f"motorlens.jobs.{module}")
    assert_same(getattr(mod, name)(spark, sf001), duck_sf001, sql)
