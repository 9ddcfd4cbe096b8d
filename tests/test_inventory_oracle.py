"""Inventory jobs against independently written DuckDB SQL on the sf0.01 tables."""

import pytest
from oracle import assert_same

from motorlens.jobs import inventory as ji
from motorlens.plans import inventory_sql as q

CASES = [
    ("current_inventory", q.CURRENT_INVENTORY_SQL),
    ("daily_inventory", q.DAILY_INVENTORY_SQL),
    ("average_inventory", q.AVERAGE_INVENTORY_SQL),
    ("inventory_flow", q.INVENTORY_FLOW_SQL),
    ("inventory_aging", q.INVENTORY_AGING_SQL),
    ("historical_car_meta", q.HISTORICAL_CAR_META_SQL),
    ("first_last_price", q.FIRST_LAST_PRICE_SQL),
    ("reconcile_inventory", q.RECONCILE_INVENTORY_SQL),
    ("price_index", q.PRICE_INDEX_SQL),
    ("price_bands", q.PRICE_BANDS_SQL),
    ("price_history", q.PRICE_HISTORY_SQL),
    ("inventory_by_hub_type", q.INVENTORY_BY_HUB_TYPE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck_sf001, name, sql):
    assert_same(getattr(ji, name)(spark, sf001), duck_sf001, sql)
