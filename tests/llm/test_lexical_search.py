"""Ranks equal those of a plain computation over all documents."""

import math
import random
import re
from collections import Counter

import pytest

from motorlens.llm import lexical_search as ls

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, k):
    counts = [(doc, Counter(plain_terms(text))) for doc, text in docs]
    n_docs, length = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scored = []
        for doc, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // max(1, length)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(plain_terms(text)) if c[t]
            )
            scored += [(-score, doc is None, doc or 0)] * (score > 0)
        rows += [(item, rank, None if unknown else doc, -s) for rank, (s, unknown, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows, key=str)


def odd_text(rng, words):
    return "".join(rng.choice(["the", "The", "of", f"w{rng.randrange(60)}", "É", "é", "中", "x1", "don't"]) + rng.choice([" ", ", ", "\n", "-", " "]) for _ in range(words))


@pytest.mark.parametrize("block", [4, 512])
def test_equals_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(ls, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(ls, "BLOCK_ITEMS", 8)
    rng = random.Random(block)
    docs = [(i, odd_text(rng, rng.choice([1, 3, 20, 20, 20, 200]))) for i in range(400)]
    docs += [(500 + i, docs[7][1]) for i in range(15)] + [(None, docs[3][1]), (9, docs[9][1]), (600, None), (601, ""), (602, " .,")]
    docs.append((603, odd_text(rng, 60_000)))
    items = [(i, odd_text(rng, 12)) for i in range(15)] + [(20, docs[7][1]), (21, "nowhere-found"), (22, None), (23, "")]
    got = ls.ranked_search(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS score", "text AS terms"), spark.createDataFrame(items, "item_id long, text string"), k=5
    ).collect()
    assert sorted(map(tuple, got), key=str) == expected(docs, items, 5)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ls.ranked_search(none, some).collect() == []
    assert ls.ranked_search(some.withColumnRenamed("item_id", "doc_id"), none.withColumnRenamed("doc_id", "item_id")).collect() == []
