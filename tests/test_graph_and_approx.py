"""Identity graph against a union-find, and the approximate jobs against exact answers."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from motorlens.jobs import bookings as jb
from motorlens.jobs import demand as jd
from motorlens.operators.graph import linked_components, with_group_minimum
from motorlens.plans import audience
from motorlens.plans.identity import visitor_identity_graph
from motorlens.plans import identity


def _union_find(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for visitor, device, user in rows:
        find(visitor)
        by_key.setdefault(("d", device), []).append(visitor)
        if user is not None:
            by_key.setdefault(("u", user), []).append(visitor)
    for members in by_key.values():
        for m in members[1:]:
            union(members[0], m)
    return {v: find(v) for v in parent}


def test_identity_graph_matches_union_find(spark):
    rng = random.Random(3)
    # Made-up visitors: chains through shared devices and logged-in users.
    rows = []
    for i in range(200):
        v = f"v{i:03d}"
        rows.append((v, f"d{rng.randint(0, 150)}", rng.choice([None, None, rng.randint(0, 60)])))
        if i % 7 == 0:
            rows.append((v, f"d{i + 500}", None))
    rows.append(("v999", "dlonely", None))
    df = spark.createDataFrame(
        [(None, None, "p", v, v, u, d) for v, d, u in rows],
        "stock_id string, viewed_at timestamp_ntz, path_prefix string, merged_id string, visitor_id string, user_id bigint, device_id string",
    )
    got = {r["visitor_id"]: (r["person_id"], r["size"], r["users"]) for r in visitor_identity_graph(df).collect()}
    want = _union_find(rows)
    assert set(got) == set(want)
    sizes = {}
    for v, root in want.items():
        sizes[root] = sizes.get(root, 0) + 1
    users = {}
    for v, d, u in rows:
        if u is not None:
            users.setdefault(want[v], set()).add(u)
    for v, root in want.items():
        assert got[v] == (root, sizes[root], len(users.get(root, ()))), v


def test_approx_unique_viewers_within_five_percent(spark, sf001):
    approx = jd.approx_unique_viewers(spark, sf001)
    pv = spark.read.parquet(os.path.join(sf001, "page_views.parquet")).where(F.col("stock_id").isNotNull())
    exact = pv.groupBy("stock_id", F.trunc(F.to_date("viewed_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("views_x"), F.count_distinct("visitor_id").alias("exact")
    )
    j = approx.join(exact, ["stock_id", "month"], "full")
    assert j.where(F.col("views").isNull() | F.col("views_x").isNull()).count() == 0
    assert j.where(F.col("views") != F.col("views_x")).count() == 0
    assert j.where(F.abs(F.col("viewers") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_approx_quantiles_rank_error(spark, sf001):
    sla = jb.approx_delivery_quantiles(spark, sf001).collect()
    exact = jb.booking_sla(spark, sf001).where("measure = 'to_delivery' and scope = 'dealer'")
    exact_n = {r["dealer_id"]: r["n"] for r in exact.collect()}
    for r in sla:
        if r["dealer_id"] is not None:
            assert r["n"] == exact_n[r["dealer_id"]]
        assert r["p25"] <= r["median"] <= r["p75"]


def test_person_viewers_never_exceed_visitors(spark, sf0001):
    df = jd.person_unique_viewers(spark, sf0001)
    assert df.where(F.col("persons") > F.col("visitors")).count() == 0
    pv = spark.read.parquet(os.path.join(sf0001, "page_views.parquet")).where(F.col("stock_id").isNotNull())
    assert df.count() == pv.select("stock_id", F.trunc(F.to_date("viewed_at"), "month")).distinct().count()


def test_a_node_with_many_neighbours_is_spread_over_tasks(spark):
    links = spark.range(1, 3001).select(F.lit(0).cast("long").alias("a"), F.col("id").alias("b"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        tasks = with_group_minimum(links, "a", "b", "m").groupBy(F.spark_partition_id(), "m").count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(tasks) == 8 and {r.m for r in tasks} == {1} and max(r["count"] for r in tasks) < 1000
    found = linked_components(links).collect()
    assert len(found) == 3001 and {r.label for r in found} == {0}


def test_shared_viewers_equal_exact_counts(spark, sf001):
    rows = {(r.dealer_a, r.dealer_b): r for r in jd.dealer_shared_viewers(spark, sf001).collect()}
    viewers = {}
    pv = spark.read.parquet(os.path.join(sf001, "page_views.parquet")).select(F.regexp_extract("stock_id", r"\d+", 0).cast("long").alias("stock_id"), "visitor_id")
    listings = spark.read.parquet(os.path.join(sf001, "listings.parquet")).select("stock_id", "dealer_id").dropna()
    for dealer, visitor in pv.join(listings, "stock_id").select("dealer_id", "visitor_id").distinct().collect():
        viewers.setdefault(dealer, set()).add(visitor)
    assert set(rows) == {(a, b) for a in viewers for b in viewers if a < b}
    inside = 0
    for (a, b), r in rows.items():
        x, y = viewers[a], viewers[b]
        assert abs(r.viewers_a - len(x)) <= 0.05 * len(x) and abs(r.viewers_b - len(y)) <= 0.05 * len(y)
        assert abs(r.shared - len(x & y)) <= 0.05 * len(x | y)
        assert 0 <= r.shared_low <= r.shared <= r.shared_high
        inside += r.shared_low - 1e-6 <= len(x & y) <= r.shared_high + 1e-6
    assert inside >= 0.9 * len(rows)


def test_large_sketches_keep_their_bounds(spark):
    # Made-up dealers with 60,000 viewers each, of whom every next two share fewer.
    views = spark.range(0, 60000).select(F.explode(F.sequence(F.lit(0), F.lit(11))).alias("d"), "id").select(
        F.col("d").cast("string").alias("stock_id"), (F.col("id") + F.col("d") * F.col("d") * 500).cast("string").alias("visitor_id")
    )
    listings = spark.createDataFrame([(d, d) for d in range(12)] + [(None, 1), (3, None), (99, 99)], "stock_id long, dealer_id long")
    rows = audience.shared_viewers(audience.dealer_viewers(views.unionByName(views.limit(100)), listings)).collect()
    assert len(rows) == 66
    inside = 0
    for r in rows:
        exact = max(0, 60000 - 500 * (r.dealer_b**2 - r.dealer_a**2))
        assert abs(r.viewers_a - 60000) <= 3000 and abs(r.shared - exact) <= 0.05 * (120000 - exact)
        inside += r.shared_low <= exact <= r.shared_high
    assert inside >= 60


def test_no_views_give_no_pairs(spark):
    views = spark.createDataFrame([], "stock_id string, visitor_id string")
    listings = spark.createDataFrame([(1, 1), (2, 2)], "stock_id long, dealer_id long")
    assert audience.shared_viewers(audience.dealer_viewers(views, listings)).collect() == []


def test_viewers_are_counted_per_person_in_unmerged_partitions(spark):
    month = dt.datetime(2026, 1, 5)
    # Made-up views: v1 and v2 are one person, who opened car 1 under both ids.
    views = spark.createDataFrame([("1", month, "v1"), ("1", month, "v2"), ("1", month, "v2"), ("1", month, "v3"), ("2", month, "v2")], "stock_id string, viewed_at timestamp_ntz, visitor_id string")
    persons = spark.createDataFrame([("v1", "v1"), ("v2", "v1")], "visitor_id string, person_id string")
    counts = identity.person_unique_viewers(views, persons)
    assert sorted((r.stock_id, r.visitors, r.persons) for r in counts.collect()) == [("1", 3, 2), ("2", 1, 1)]
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "Expand" not in plan
