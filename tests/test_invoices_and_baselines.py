"""Invoice checks, usual ranges and the adjusted price index against reference SQL and numpy."""

import datetime as dt
import importlib
import os

import numpy as np
import pytest
from oracle import assert_same, duck

from motorlens.jobs import inventory as ji
from motorlens.plans import baselines
from motorlens.plans import invoice_sql as q
from motorlens.plans.sales import revenue_recognition

CASES = [
    ("sales", "mistyped_vins", q.MISTYPED_VINS_SQL),
    ("sales", "invoice_balance", q.INVOICE_BALANCE_SQL),
    ("inventory", "unusual_days", q.UNUSUAL_DAYS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, sf001, tables, module, name, sql):
    folder = os.path.join(os.path.dirname(sf001), tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    job = getattr(importlib.import_module(f"motorlens.jobs.{module}"), name)
    assert_same(job(spark, folder), duck(folder), sql)


def test_a_car_sold_twice_has_an_invoice_for_each_sale(spark):
    def day(month, d):
        return dt.date(2026, month, d)

    sales = [("1", day(1, 10), day(2, 5)), ("1", day(5, 20), None), ("2", day(1, 3), None), ("3", None, None), (None, day(3, 1), None)]
    delivered = spark.createDataFrame(sales, "stock_id string, delivered_final date, returned_on date")
    invoices = spark.createDataFrame([("1", day(1, 8)), ("1", day(6, 1)), ("2", day(4, 1)), ("3", day(1, 1))], "stock_id string, invoiced_on date")
    got = {r.month: (r.recognised, r.credits, r.net) for r in revenue_recognition(delivered, invoices).collect()}
    assert got == {day(1, 1): (1, 0, 1), day(2, 1): (0, 1, -1), day(3, 1): (1, 0, 1), day(4, 1): (1, 0, 1), day(6, 1): (1, 0, 1)}


def fitted(rows):
    """Month levels by least squares on all rows: (month, line, age, km, log price)."""
    months, lines = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    x = np.zeros((len(rows), len(months) + len(lines) + 2))
    for i, (month, line, age, km, _) in enumerate(rows):
        x[i, months.index(month)] = x[i, len(months) + lines.index(line)] = 1
        x[i, -2:] = age, km / 1e5
    levels = np.linalg.lstsq(x, np.array([r[4] for r in rows]), rcond=None)[0][: len(months)]
    return {m: 100 * np.exp(v - levels[0]) for m, v in zip(months, levels, strict=True)}


def test_adjusted_index_equals_a_fit_on_all_rows(spark, sf001):
    con = duck(sf001)
    rows = con.sql(r"""
        WITH d AS (SELECT regexp_extract(stock_id, '\d+') AS s, day, min(list_price) AS p, min(km) AS km, min(sku) AS sku FROM inventory_history
          GROUP BY 1, 2 HAVING bool_or(published = 1 AND upper(status) IN ('AVAILABLE', 'BOOKED')))
        SELECT CAST(date_trunc('month', day) AS DATE), make || '/' || model_line, year(day) - year, CAST(km AS DOUBLE), ln(CAST(p AS DOUBLE))
        FROM d JOIN skus USING (sku) WHERE p > 0 AND km IS NOT NULL AND year IS NOT NULL
    """).fetchall()
    want = fitted(rows)
    got = {r.month: r for r in ji.adjusted_price_index(spark, sf001).collect()}
    assert len(got) == len(want) and sum(r.stock_days for r in got.values()) == len(rows)
    for month, index in want.items():
        assert got[month].adjusted_index == pytest.approx(index, rel=1e-6)


def test_undetermined_months_have_no_adjusted_index(spark):
    # Each model line was on sale in one month only, so its level and the month's can't be told apart.
    history = [(str(i), dt.date(2026, 1 + i % 2, 5), "AVAILABLE", 1, f"s{i % 2}", 1000.0 * (i + 1), 100.0 * (i + 3)) for i in range(12)]
    ih = spark.createDataFrame(history, "stock_id string, day date, status string, published int, sku string, km double, list_price double")
    skus = spark.createDataFrame([("s0", "m", "a", "x", 2020), ("s1", "m", "b", "x", 2021)], "sku string, make string, model_line string, model string, year int")
    got = baselines.adjusted_price_index(ih, skus).collect()
    assert [r.adjusted_index for r in got] == [None, None] and all(r.raw_index for r in got)
    assert baselines.adjusted_price_index(ih.limit(0), skus).collect() == []
