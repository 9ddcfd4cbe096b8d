"""Amounts meet their targets; the flow equals the best of all ways to route."""

import itertools
import random
from collections import Counter

from motorlens.llm.mixing import capped_targets, mix, route, word_count


def test_targets():
    assert capped_targets({"a": 100, "b": 100, "c": 100}, {"a": 5, "b": 2, "c": 1}) == {"a": 187.5, "b": 75.0, "c": 37.5}
    # b stops at 30, and what it leaves goes to the others by weight
    assert capped_targets({"a": 190, "b": 10}, {"a": 1, "b": 1}) == {"a": 170.0, "b": 30.0}
    assert capped_targets({"a": 0, None: 0}, {"a": 5, None: 2}) == {"a": 0.0, None: 0.0}
    assert capped_targets({}, {}) == {}


def test_flow_is_cheapest():
    rng = random.Random(1)
    for _ in range(60):
        patterns = [(p, rng.randrange(4)) for p in [("a",), ("b",), ("a", "b"), ("other",)]]
        needs = {"a": rng.randrange(9), "b": rng.randrange(9)}
        given = route(patterns, needs, 3)

        def fits(amounts):
            a, b, both, other = amounts
            return not other and a <= needs["a"] and b <= needs["b"] and a + b + both <= needs["a"] + needs["b"]

        def cost(amounts):
            return sum(max(0, g - size) + max(0, g - 2 * size) for g, (_, size) in zip(amounts, patterns, strict=True))

        ways = [w for w in itertools.product(*(range(3 * size + 1) for _, size in patterns)) if fits(w)]
        most = max(map(sum, ways))
        assert fits(given) and sum(given) == most
        assert cost(given) == min(cost(w) for w in ways if sum(w) == most)


def test_documents_meet_their_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([["a"], ["a"], ["a"], ["b", "a"], ["b"], [None], None, ["unwanted"]]), rng.choice([0, 1, 50, 3000])) for i in range(3000)]
    rows += [rows[5]] * 3
    docs = spark.createDataFrame(rows, "doc_id long, taken array<string>, size long").withColumnRenamed("taken", "sources").selectExpr("*", "'x' AS taken")
    sizes = Counter()
    for _, sources, size in rows:
        for s in sources or []:
            sizes[s] += size
    targets = {"a": 0.4 * sizes["a"], "b": 2.2 * sizes["b"], None: 5.0 * sizes[None]}
    got = mix(docs, targets, "sources", "size").collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in got)
    by_pattern = Counter()
    for r in got:
        by_pattern[str(sorted(r.sources or [], key=str))] += r.taken
    assert by_pattern["['unwanted']"] == by_pattern["[]"] == 0
    assert by_pattern["[None]"] == 3 * sizes[None]
    assert by_pattern["['a']"] + by_pattern["['b']"] + by_pattern["['a', 'b']"] == round(targets["a"]) + round(targets["b"])
    again = mix(docs.repartition(7), targets, "sources", "size").collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    assert sorted(map(str, mix(docs, targets, "sources", "size", seed=1).collect())) != sorted(map(str, got))


def test_empty_tables_and_word_counts(spark):
    docs = spark.createDataFrame([], "doc_id long, sources array<string>, size long")
    assert mix(docs, {"a": 10.0}, "sources", "size").collect() == []
    texts = spark.createDataFrame([(None,), ("",), (" \n",), ("a\x0bb c d ",)], "text string")
    assert [r[0] for r in texts.select(word_count("text")).collect()] == [0, 0, 0, 3]
