"""Both searches against a comparison with every vector."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from motorlens.llm.inner_products import best_of_block, top_inner_products
from motorlens.llm.neighbours import hilbert_keys, nearest_neighbours


def test_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def odd_vectors(n=700, size=12):
    rng = np.random.default_rng(8)
    x = (rng.normal(size=(n, size)) * rng.lognormal(size=(n, 1))).astype(np.float32).astype(float)
    x[5:40] = x[4]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)]
    rows += [(n, None, "x"), (n + 50, [0.0] * size, "x"), (n + 100, [float("nan")] * size, "x"), (n + 150, [None] * size, "x"),
             (n + 200, [float("inf")] + [0.0] * (size - 1), "x"), (n + 250, [1.0], "x"), (None, x[0].tolist(), "x"), (7, x[7].tolist(), "x")]
    return x, rows


SCHEMA = "vec_id long, embedding array<float>, score string"


def best(scores, query, k):
    order = sorted((j for j in range(len(scores)) if j != query), key=lambda j: (-scores[j], j))
    return order[:k]


def test_small_tables_are_searched_completely(spark):
    x, rows = odd_vectors()
    got = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("id") % 50 == 0, k=5).collect()
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got}
    cosine = (x @ x.T) / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(x, axis=1))
    assert len(found) == len(got) == 5 * 14
    for q in range(0, 700, 50):
        for rank, j in enumerate(best(np.round(cosine[q], 12), q, 5), 1):
            assert found[q, rank][0] == j and found[q, rank][1] == pytest.approx(cosine[q, j], abs=1e-12)


def test_narrow_windows_find_most(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 16))[rng.integers(0, 60, 9000)] + 0.3 * rng.normal(size=(9000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, F.col("id") % 50 == 0, k=5, reach=0.02, least_reach=10).collect()
    x /= np.linalg.norm(x, axis=1)[:, None]
    want = {(q, j) for q in range(0, 9000, 50) for j in best(x[q] @ x.T, q, 5)}
    assert len({(r.query_id, r.vec_id) for r in got} & want) >= 0.9 * len(want)


def test_many_equal_vectors_leave_windows_free(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(40, 16))[rng.integers(0, 40, 3000)] + 0.3 * rng.normal(size=(3000, 16))
    x[1::3] = x[1]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, F.col("id") % 20 == 0, k=5, reach=0.03, least_reach=10).collect()
    found = {(r.query_id, r["rank"]): r.vec_id for r in got}
    assert len(found) == len(got) == 5 * 150
    copies = [q for q in range(0, 3000, 20) if q % 3 == 1]
    assert all([found[q, rank] for rank in range(1, 6)] == [1, 4, 7, 10, 13] for q in copies)
    x /= np.linalg.norm(x, axis=1)[:, None]
    want = {(q, j) for q in range(0, 3000, 20) for j in best(np.round(x[q] @ x.T, 12), q, 5)}
    assert len({(q, j) for (q, _), j in found.items()} & want) >= 0.9 * len(want)


def test_greatest_products_are_exact(spark):
    x, rows = odd_vectors()
    got = top_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("id") % 100 == 0, k=10).collect()
    whole = np.floor(1024 * np.vstack([x, np.zeros((1, 12))])).astype(np.int64)  # the zero vector takes part here
    ids = [*range(700), 750]
    products = whole @ whole.T
    want = {(q, rank): (ids[j], int(products[q, j])) for q in range(0, 700, 100) for rank, j in enumerate(best(products[q], q, 10), 1)}
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got} == want


def test_pruning_leaves_out_short_vectors():
    import pandas as pd

    x = np.array([[8.0, 0, 0], [7, 1, 0], [1, 0, 0], [0, 1, 0]])
    block = pd.DataFrame({"id": range(4), "vector": list(x), "length": np.linalg.norm(x, axis=1)})
    asking = pd.DataFrame({"id": [9], "vector": [np.array([1.0, 0, 0])], "threshold": [7.0]})
    assert best_of_block(asking, block, np.eye(3), 2)["vec_id"].tolist() == [0, 1]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(empty, F.col("id") >= 0).collect() == [] == top_inner_products(empty, F.col("id") >= 0).collect()
