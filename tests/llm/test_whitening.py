"""Whitened components equal those of numpy on all distinct vectors."""

import numpy as np
import pytest

from motorlens.llm.whitening import squared_deviation, whiten


@pytest.mark.parametrize("count_copies", [False, True])
def test_equals_numpy(spark, count_copies):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32)
    vectors[100:300] = vectors[7]  # one vector holds much of the table
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[8].tolist()), (None, vectors[9].tolist())]
    odd = [(900, None), (901, [1.0] * 5 + [None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [1.0]), (905, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").selectExpr("*", "1 AS x", "2 AS copies")
    got = whiten(table, count_copies=count_copies).collect()

    x = np.floor(256 * np.array([v for _, v in rows], np.float64)).astype(np.int64)
    distinct, copies = np.unique(x, axis=0, return_counts=True)
    weight = copies if count_copies else np.ones_like(copies)
    n, sums = int(weight.sum()), weight @ distinct
    centred = distinct - sums / n
    variance, axes = np.linalg.eigh((centred * weight[:, None]).T @ centred / n)
    assert len(got) == 4 * len(rows)
    found = {c: np.array(sorted((str(r.vec_id), abs(r.whitened)) for r in got if r.component == c), object)[:, 1].astype(float) for c in range(1, 5)}
    for c in range(1, 5):
        want = np.array(sorted((str(i), abs(v)) for (i, _), v in zip(rows, (x - sums / n) @ axes[:, -c] / np.sqrt(variance[-c]), strict=True)), object)[:, 1]
        assert np.allclose(found[c], want.astype(float), atol=1e-9)
        assert all(r.explained == pytest.approx(variance[-c] / variance.sum()) for r in got if r.component == c)
    assert {r.n for r in got} == {n} and {r.identity_error for r in got}.pop() < 1e-9
    exact = sorted(sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums, strict=True)) for v in x)
    assert sorted(r.deviation for r in got if r.component == 1) == exact


def test_deviation_beyond_64_bits():
    x = np.array([[2**40, 0], [1, 2]])
    assert squared_deviation(x, 2, x.sum(axis=0)) == [None, None]
    assert squared_deviation(x // 2**12, 2, (x // 2**12).sum(axis=0)) == [2**56, 2**56]


def test_tables_without_variance(spark):
    fields = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whiten(spark.createDataFrame(rows, fields)).collect() == []
    got = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], fields)).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9), r.explained) for r in got) == [(1, 1, 1.0, 1.0), (2, 1, 1.0, 1.0)]
