"""Reusable operators on hand-built rows with ties, NULL keys and repeated keys."""

import datetime as dt
import random

from pyspark.sql import functions as F

from motorlens.operators.aggregates import bucket_shares, event_counts, subtotals
from motorlens.operators.joins import as_of_value, cascade_lookup, correct_ids, membership_flag
from motorlens.operators.ranking import dedup_known_keys, group_extremes, latest_per_key, top_by_struct


def test_top_by_struct_ties_and_null_keys(spark):
    df = spark.createDataFrame(
        [("a", 1, "x1"), ("a", 3, "x2"), ("a", 3, "x3"), (None, 5, "n1"), (None, 2, "n2"), ("b", None, "b1")],
        "k string, v int, id string",
    )
    got = {r["k"]: (r["v"], r["id"], r["n"]) for r in top_by_struct(df, ["k"], ["v", "id"], ["v", "id"], count_as="n").collect()}
    assert got == {"a": (3, "x3", 3), None: (5, "n1", 2), "b": (None, "b1", 1)}


def test_latest_per_key_null_first(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", 5, 2), ("b", 1, 3)], "k string, t int, id int")
    got = sorted(r["id"] for r in latest_per_key(df, ["k"], [F.col("t").desc_nulls_first()]).collect())
    assert got == [1, 3]


def test_dedup_known_keys_keeps_unknown(spark):
    df = spark.createDataFrame(
        [("1", 1, "l1"), ("1", 2, "l2"), (None, 1, "l3"), (" nan ", 1, "l4"), ("", 1, "l5"), (" 1", 3, "l6")],
        "asset string, d int, id string",
    )
    key = F.trim("asset")
    known = key.isNotNull() & (key != "") & (F.lower(key) != "nan")
    got = sorted(r["id"] for r in dedup_known_keys(df, key, [F.col("d").desc()], known).collect())
    assert got == ["l3", "l4", "l5", "l6"]


def test_group_extremes_and_membership_keep_rows(spark):
    df = spark.createDataFrame([("a", 1), ("a", 4), (None, 2)], "k string, v int")
    ext = group_extremes(df, ["k"], "v", "lo", "hi").collect()
    assert sorted((r["k"] or "", r["lo"], r["hi"]) for r in ext) == [("", None, None), ("a", 1, 4), ("a", 1, 4)]
    keys = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    flagged = membership_flag(df, keys, ["k"], "hit")
    assert flagged.count() == 3
    assert sorted((r["k"] or "", r["hit"]) for r in flagged.collect()) == [("", False), ("a", True), ("a", True)]


def test_correct_ids_one_hop(spark):
    df = spark.createDataFrame([("x",), ("y",), (None,)], "agency string")
    cw = spark.createDataFrame([("x", "y"), ("y", "z")], "wrong_id string, right_id string")
    got = sorted((r["agency"] or "", r["fixed"] or "") for r in correct_ids(df, cw, "agency", "fixed").collect())
    assert got == [("", ""), ("x", "y"), ("y", "z")]


def test_cascade_lookup_first_hit(spark):
    df = spark.createDataFrame([("v1", "s1"), ("v2", "s2"), ("v3", "s3")], "vin string, stock string")
    by_vin = spark.createDataFrame([("v1", 10)], "vin string, dealer int")
    by_stock = spark.createDataFrame([("s1", 20), ("s2", 30)], "stock string, dealer int")
    out = cascade_lookup(df, [(by_vin, "vin", "dealer"), (by_stock, "stock", "dealer")], "dealer", "rule")
    got = sorted((r["vin"], r["dealer"], r["rule"]) for r in out.collect())
    assert got == [("v1", 10, 1), ("v2", 30, 2), ("v3", None, None)]


def test_as_of_value_matches_brute_force(spark):
    rng = random.Random(7)
    facts = [(f"k{rng.randint(0, 4)}", rng.randint(0, 50), rng.randint(0, 3), rng.randint(1, 9)) for _ in range(60)]
    events = [(f"e{i}", f"k{rng.randint(0, 5)}", rng.randint(0, 60)) for i in range(40)]
    fdf = spark.createDataFrame(facts, "key string, ts int, upd int, price int")
    edf = spark.createDataFrame(events, "eid string, key string, ts int")
    out = as_of_value(edf, fdf, "key", "ts", "ts", ["upd", "price"], ["price"])
    got = {r["eid"]: r["price"] for r in out.collect()}
    for eid, key, ts in events:
        cands = [f for f in facts if f[0] == key and f[1] <= ts]
        want = max(cands, key=lambda f: (f[1], f[2], f[3]))[3] if cands else None
        assert got[eid] == want, eid


def test_event_counts_event_view(spark):
    d = dt.date
    df = spark.createDataFrame(
        [("core", d(2025, 1, 5), None, True), ("core", d(2025, 2, 1), d(2025, 1, 9), False), ("partner", None, None, True)],
        "bucket string, delivered date, returned date, uniq boolean",
    )
    out = event_counts(df, ["bucket"], {"deliveries": (F.col("delivered"), None), "returns": (F.col("returned"), F.col("uniq"))})
    got = sorted((r["bucket"], r["month"], r["deliveries"], r["returns"]) for r in out.collect())
    assert got == [("core", d(2025, 1, 1), 1, 0), ("core", d(2025, 2, 1), 1, 0)]


def test_subtotals_levels_sum_to_total(spark):
    rows = [("core", "a", "fleet"), ("core", "a", "agencies"), ("core", "b", "fleet"), ("partner", "c", None)]
    df = spark.createDataFrame(rows, "bucket string, category string, source string")
    out = subtotals(df, ["bucket", "category", "source"], [F.count(F.lit(1)).alias("n")], ["total", "bucket", "category", "detail"])
    by_level = {}
    for r in out.collect():
        by_level.setdefault(r["level"], 0)
        by_level[r["level"]] += r["n"]
    assert by_level == {"total": 4, "bucket": 4, "category": 4, "detail": 4}
    detail_null = [r for r in out.collect() if r["level"] == "detail" and r["source"] is None]
    assert len(detail_null) == 1


def test_bucket_edges_are_half_open(spark):
    df = spark.createDataFrame([(199999.0,), (200000.0,), (1000000.0,), (None,)], "p double")
    out = bucket_shares(df, F.col("p"), [200000, 350000, 500000, 700000, 1000000],
                        ["<200k", "200k-350k", "350k-500k", "500k-700k", "700k-1M", ">=1M"], "price")
    got = sorted((r["band"], r["cars"], r["share"]) for r in out.collect())
    assert got == [("200k-350k", 1, 33.3), ("<200k", 1, 33.3), (">=1M", 1, 33.3)]
