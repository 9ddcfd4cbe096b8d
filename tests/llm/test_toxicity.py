"""Held-out accuracy on made-up texts whose toxic words are invented."""

import random

from pyspark.sql import functions as F

from motorlens.llm.toxicity import fit_toxicity, held_out


def made_up(rng, toxic):
    words = [f"{rng.choice('abdgk')}{rng.choice('aeiou')}{rng.choice('lmnr')}{rng.choice('aeiou')}" for _ in range(rng.randrange(5, 80))]
    if toxic:  # insults made up for the test, with endings that no other row may share
        for _ in range(rng.randrange(1, 4)):
            words.insert(rng.randrange(len(words)), rng.choice(["zwopp", "Zwopp!", "grulk", f"vexxi{rng.randrange(99)}"]))
    return " ".join(words)


def test_held_out_rows_are_told_apart(spark):
    rng = random.Random(1)
    rows = [(i, made_up(rng, i % 7 == 0), int(i % 7 == 0)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.drop("toxic"), docs.where(~held_out("doc_id")), rounds=5)
    scored = model.score(docs).where(held_out("doc_id")).collect()
    assert len(scored) > 200 and all(0 <= r.score <= 1 for r in scored)
    assert sum((r.score >= 0.7) == r.toxic for r in scored) >= 0.95 * len(scored)

    odd = [(None, None, "x"), (1, "", "x"), (1, "", "x"), (2, "zwopp " * 50_000, "x")]
    clash = spark.createDataFrame(odd, "doc_id long, text string, features string").withColumn("score", F.lit("x"))
    got = model.score(clash.withColumn("prediction", F.lit(1)), keep_text=True).collect()
    assert len(got) == 4 and max(r.score for r in got if r.doc_id == 2) > 0.7 > max(r.score for r in got if r.doc_id != 2)
    assert model.score(clash.limit(0)).collect() == []


def test_one_class_or_none(spark):
    docs = spark.createDataFrame([(1, "a", 0), (2, None, 0)], "doc_id long, text string, toxic int")
    assert {r.score for r in fit_toxicity(docs, docs).score(docs).collect()} == {0.0}
    assert {r.score for r in fit_toxicity(docs.limit(0), docs).score(docs).collect()} == {0.0}
