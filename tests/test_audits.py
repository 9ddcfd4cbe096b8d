"""Link audits, loan files and refreshed feeds against reference SQL and small rows."""

import datetime as dt
import importlib
import os

import pytest
from oracle import assert_same, duck

from motorlens.jobs import operations as jo
from motorlens.plans import audit_sql as q
from motorlens.plans import demand as dm
from motorlens.plans.audits import refresh_feeds

CASES = [
    ("lending", "commission_exceptions", q.COMMISSION_EXCEPTIONS_SQL),
    ("lending", "file_review_flow", q.FILE_REVIEW_FLOW_SQL),
    ("operations", "audit_links", q.AUDIT_LINKS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, sf001, tables, module, name, sql):
    folder = os.path.join(os.path.dirname(sf001), tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    job = getattr(importlib.import_module(f"motorlens.jobs.{module}"), name)
    assert_same(job(spark, folder), duck(folder), sql)


def test_incomplete_feeds_keep_their_last_version(spark, tmp_path):
    def feed(*rows):
        return spark.createDataFrame([(dt.date(2026, m, 1), v) for m, v in rows], "month date, v string")

    limits = {("a", "v"): 40}
    first = {r.feed: r for r in refresh_feeds(spark, {"a": feed((1, "x"), (2, "y")), "b": feed((1, "x"))}, str(tmp_path), limits).collect()}
    assert first["a"].accepted and first["b"].accepted
    second = refresh_feeds(spark, {"a": feed((1, "x"), (2, None)), "b": feed((1, "new"), (4, None)), "c": feed()}, str(tmp_path), limits)
    got = {(r.feed, r.column_name): tuple(r)[2:] for r in second.collect()}
    assert got == {
        ("a", "month"): (2, 0, 0.0, 0, False), ("a", "v"): (2, 1, 50.0, 0, False), ("b", "month"): (2, 0, 0.0, 2, False), ("b", "v"): (2, 1, 50.0, 2, False),
        ("c", "month"): (0, 0, None, None, False), ("c", "v"): (0, 0, None, None, False),
    }
    assert sorted(r.v for r in spark.read.parquet(f"{tmp_path}/a").collect()) == ["x", "y"]
    assert [r.v for r in spark.read.parquet(f"{tmp_path}/b").collect()] == ["x"]
    refresh_feeds(spark, {"b": feed((5, "newer"))}, str(tmp_path), limits)
    assert [r.v for r in spark.read.parquet(f"{tmp_path}/b").collect()] == ["newer"]


def test_dashboard_holds_the_feeds(spark, sf0001, tmp_path):
    report = {(r.feed, r.column_name): r for r in jo.dashboard_export(spark, sf0001, out_dir=str(tmp_path)).collect()}
    assert {f for f, _ in report} == set(jo.FEEDS)
    for name in {r.feed for r in report.values() if r.accepted}:
        assert spark.read.parquet(f"{tmp_path}/{name}").count() == next(r.row_count for r in report.values() if r.feed == name) > 0


def test_feeds_share_the_daily_views(spark, sf0001, tmp_path, monkeypatch):
    computed = []
    monkeypatch.setattr(dm, "views_by_stock_day", lambda *a, f=dm.views_by_stock_day: computed.append(a) or f(*a))
    jo.dashboard_export(spark, sf0001, out_dir=str(tmp_path))
    assert len(computed) == 1
