"""Approximate nearest neighbours by cosine, along shifted space-filling curves.

Each curve projects the unit vectors on a few random directions, shifts them and puts them in
the order of a Hilbert curve, on which near points mostly lie near each other. What one curve
tears apart, another with other directions and another shift keeps together. Spark sorts the
curves by range; a query then meets the rows in a window around its own place on every curve,
and the best of all windows, by exact cosine, are its neighbours.

Equal vectors lie side by side on every curve and would fill each other's windows. So each
distinct vector is placed once, with the smallest of its ids, and windows count distinct vectors.
Answers are found for distinct vectors and then given to every query that has one.

``reach`` is the window to either side as a share of all vectors. Embeddings without clusters need
wide windows: with 8 curves and a tenth to either side, 97 % of the five nearest of 51,000
random unit vectors in 64 dimensions are found. Clustered ones do with far less.

Work is cut into slices of a curve and blocks of queries, so no task gets more than a few
thousand rows of either, whatever the size of the table or the number of equal vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlens.llm.vectors import BLOCK_ROWS, bounded_sample, every_block, in_query_blocks, matrix, meet, nearest_first, usable_vectors
from motorlens.sources.sinks import materialize

CURVE_DIMENSIONS, CURVE_BITS = 8, 6


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points with unsigned integer coordinates of ``bits`` bits.

    The coordinates are turned into the curve's transposed Gray code, whose bits are then read
    across the dimensions, highest first.
    """
    x = cells.astype(np.uint64).T.copy()
    dimensions, one = len(x), np.uint64(1)
    for level in range(bits - 1, 0, -1):
        bit, below = one << np.uint64(level), (one << np.uint64(level)) - one
        for i in range(dimensions):
            flips = (x[i] & bit) != 0
            swapped = np.where(flips, np.uint64(0), (x[0] ^ x[i]) & below)
            x[0] ^= np.where(flips, below, swapped)
            x[i] ^= swapped
    for i in range(1, dimensions):
        x[i] ^= x[i - 1]
    last = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        last ^= np.where((x[-1] >> np.uint64(level)) & one != 0, (one << np.uint64(level)) - one, np.uint64(0))
    x ^= last
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(dimensions):
            key = key << one | (x[i] >> np.uint64(level)) & one
    return key.astype(np.int64)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def placed_on_curves(vectors: DataFrame, curves: int) -> DataFrame:
    """``curve``, ``key``, ``id`` and ``vector``, a row for each vector and curve. The spread of
    the projections is taken from at most 10,000 vectors."""
    sample = unit(bounded_sample(vectors, 10_000))
    rng = np.random.default_rng(2)
    size = sample.shape[1]
    bases = [np.linalg.qr(rng.normal(size=(size, size)))[0][:, :CURVE_DIMENSIONS] for _ in range(curves)]
    shifts = rng.random((curves, CURVE_DIMENSIONS))
    centres, spreads = [(sample @ b).mean(axis=0) for b in bases], [(sample @ b).std(axis=0) + 1e-9 for b in bases]

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            points = unit(matrix(frame["vector"])) if len(frame) else np.empty((0, size))
            for c in range(curves):
                cells = ((points @ bases[c] - centres[c]) / spreads[c] + 4 + shifts[c]) / 9 * (1 << CURVE_BITS)
                yield frame.assign(curve=c, key=hilbert_keys(np.clip(cells, 0, (1 << CURVE_BITS) - 1), CURVE_BITS))

    return vectors.select("id", "vector").mapInPandas(place, "id long, vector array<double>, curve int, key long")


def ranked(placed: DataFrame) -> DataFrame:
    """Adds ``at``, the row's place on its curve from 0, from sorted ranges and their sizes."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part, seen = TaskContext.get().partitionId(), np.zeros(1 << 10, np.int64)
        for frame in frames:
            within = frame.groupby("curve").cumcount().to_numpy() + seen[frame["curve"]]
            np.add.at(seen, frame["curve"].to_numpy(), 1)
            yield frame.assign(part=part, within=within)

    ordered = placed.repartitionByRange("curve", "key", "id").sortWithinPartitions("curve", "key", "id")
    fields = "id long, vector array<double>, curve int, key long, part int, within long"
    counted = materialize(placed.sparkSession, ordered.mapInPandas(count, fields), "curves")
    earlier = Window.partitionBy("curve").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = counted.groupBy("curve", "part").agg(F.count("*").alias("n"))
    before = sizes.select("curve", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return counted.join(before, ["curve", "part"]).select("curve", "id", "vector", (F.col("before") + F.col("within")).alias("at"))


def distinct_vectors(vectors: DataFrame, ids: int) -> DataFrame:
    """Each ``vector`` once with its smallest ``ids``, ascending, and the first of them as ``id``."""
    order = Window.partitionBy("vector").orderBy("id")
    first = vectors.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= ids)
    return first.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("id", F.col("ids")[0])


def nearest_neighbours(
    table: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
    curves: int = 8, reach: float = 0.1, least_reach: int = 1000,
) -> DataFrame:
    """The ``k`` nearest rows found for each row where ``is_query`` holds, a condition on ``id``.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score`` (cosine, double precision). A query
    isn't its own neighbour. Unusable and zero vectors take no part. The window reaches at least
    ``least_reach`` distinct vectors to either side, so small tables are searched completely.
    """
    spark = table.sparkSession
    vectors = usable_vectors(table, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    vectors = materialize(spark, vectors, "vectors")
    # One more than k, as a query's own row is left out at the end.
    distinct = materialize(spark, distinct_vectors(vectors, k + 1), "distinct_vectors")
    rows = distinct.count()
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    window = max(least_reach, int(reach * rows))
    placed = ranked(placed_on_curves(distinct, curves))
    asked = vectors.where(is_query).join(distinct.select("vector", F.col("id").alias("first")), "vector").select("id", "first")
    asked = materialize(spark, asked, "queries")
    queries, blocks = in_query_blocks(asked.select(F.col("first").alias("id")).distinct())

    def slice_of(at: Column) -> Column:
        return F.floor(at / BLOCK_ROWS)

    places = placed.join(queries, "id").select(
        "curve", "query_block", "id", "vector",
        F.explode(F.sequence(slice_of(F.greatest(F.col("at") - window, F.lit(0))), slice_of(F.least(F.col("at") + window, F.lit(rows - 1))))).alias("slice"),
    )
    candidates = placed.select("curve", slice_of(F.col("at")).alias("slice"), "id", "vector", every_block(blocks))

    def closest(asking: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or near.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        near = near.sort_values("id")
        a, b = unit(matrix(asking["vector"])), unit(matrix(near["vector"]))
        ids, own = near["id"].to_numpy(), asking["id"].to_numpy()
        # Equal vectors must tie, whatever the order in which a product adds up.
        best = np.argsort(-np.round(a @ b.T, 12), axis=1, kind="stable")[:, : k + 1]
        row, column = np.repeat(np.arange(len(a)), best.shape[1]), best.ravel()
        x, y = matrix(asking["vector"])[row], matrix(near["vector"])[column]
        score = (x * y).sum(axis=1) / (np.sqrt((x * x).sum(axis=1)) * np.sqrt((y * y).sum(axis=1)))
        return pd.DataFrame({"query_id": own[row], "vec_id": ids[column], "score": score})

    keys = ["curve", "slice", "query_block"]
    found = meet(places, candidates, keys, closest, "query_id long, vec_id long, score double")
    found = nearest_first(found, k + 1).select("query_id", F.col("vec_id").alias("near"), "score")
    found = found.join(distinct.select(F.col("id").alias("near"), "ids"), "near").select("query_id", F.explode("ids").alias("vec_id"), "score")
    answers = nearest_first(found, k + 1).groupBy(F.col("query_id").alias("first")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("near")
    )
    others = F.slice(F.filter("near", lambda n: n.vec_id != F.col("id")), 1, k)
    each = asked.join(answers, "first").select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "near"))
    return each.select("query_id", (F.col("at") + 1).alias("rank"), "near.vec_id", "near.score")
