"""Exact top-k search by inner product over vectors sorted by length.

An inner product is at most the product of both lengths (Cauchy-Schwarz). Vectors are therefore
sorted by descending length: the longest ones give every query a first threshold, its k-th best
score so far, and a block whose longest vector can't reach a query's threshold is skipped, like
all after it. In the blocks that stay, vectors are turned into the basis of their singular
value decomposition, where the first coordinates hold most of a product. The sum over those plus
the product of what is left of both lengths bounds the whole; only vectors whose bound reaches the
threshold are multiplied in full.

The bounds only leave out what can't be among the best, so results are exact: components are
scaled to integers, and integer products below 2**53 have no rounding. The basis is fitted on at
most 10,000 vectors, which changes how much is pruned, never what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.llm.vectors import BLOCK_ROWS, bounded_sample, every_block, in_query_blocks, matrix, meet, nearest_first, usable_vectors
from motorlens.sources.sinks import materialize

HEAD = 16  # rotated coordinates in the partial sums
STEP = 512  # vectors between two looks at the thresholds
SLACK = 1e-6  # the bounds are floating-point, the scores are not


def kth_best(scores: np.ndarray, k: int) -> np.ndarray:
    """The k-th greatest of each row; minus infinity where a row has fewer."""
    if scores.shape[1] < k:
        return np.full(len(scores), -np.inf)
    return np.partition(scores, -k, axis=1)[:, -k]


def rotated(vectors: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First coordinates in the basis, and the length of the rest."""
    turned = vectors @ basis
    return turned[:, :HEAD], np.sqrt((turned[:, HEAD:] ** 2).sum(axis=1))


def best_of_block(asking: pd.DataFrame, block: pd.DataFrame, basis: np.ndarray, k: int) -> pd.DataFrame:
    """Rows of a block that may be among the ``k`` best of each query, with exact scores."""
    empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    if asking.empty or block.empty:
        return empty
    block = block.sort_values(["length", "id"], ascending=[False, True])
    q, own, floor = matrix(asking["vector"]), asking["id"].to_numpy(), asking["threshold"].to_numpy(float)
    x, ids, lengths = matrix(block["vector"]), block["id"].to_numpy(), block["length"].to_numpy()
    (q_head, q_rest), (x_head, x_rest) = rotated(q, basis), rotated(x, basis)
    q_length, found = np.sqrt((q * q).sum(axis=1)), []
    best = np.empty((len(q), 0))
    for start in range(0, len(x), STEP):
        part = slice(start, start + STEP)
        open_ = np.flatnonzero(q_length * lengths[start] * (1 + SLACK) + SLACK >= floor)
        if not len(open_):
            break
        bound = q_head[open_] @ x_head[part].T + q_rest[open_, None] * x_rest[part]
        bound += SLACK * (1 + q_length[open_, None] * lengths[part])
        row, column = np.nonzero((bound >= floor[open_, None]) & (ids[part] != own[open_, None]))
        if not len(row):
            continue
        row, column = open_[row], column + start
        needed = np.unique(column)
        products = q @ x[needed].T
        score = products[row, np.searchsorted(needed, column)]
        found.append((own[row], ids[column], score))
        seen = np.full((len(q), STEP), -np.inf)
        seen[row, column - start] = score
        best = np.concatenate([best, seen], axis=1)
        best = np.partition(best, -k, axis=1)[:, -k:] if best.shape[1] > k else best
        floor = np.maximum(floor, kth_best(best, k))
    if not found:
        return empty
    result = pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))
    result = result.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return result.groupby("query_id").head(k)


def top_inner_products(
    table: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` greatest inner products of each row where ``is_query`` holds, a condition on ``id``.

    Components x count as floor(``scale`` * x). Returns ``query_id``, ``rank``, ``vec_id`` and
    ``score`` (long); a query isn't its own partner, ties go to smaller ids, and unusable vectors
    take no part.
    """
    spark = table.sparkSession
    whole = F.transform("vector", lambda x: F.floor(x * float(scale)).cast("double"))
    vectors = usable_vectors(table, id_col, vector_col).select("id", whole.alias("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    vectors = materialize(spark, vectors.withColumn("length", length), "whole_vectors")
    longest = vectors.orderBy(F.desc("length"), "id").limit(2 * STEP).toPandas()
    if longest.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample = bounded_sample(vectors, 10_000)
    basis = np.linalg.svd(sample.T @ sample)[0]  # the right singular vectors of the sample
    leaders = spark.sparkContext.broadcast((longest["id"].to_numpy(), matrix(longest["vector"])))

    def first_thresholds(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, x = leaders.value
        for frame in frames:
            if len(frame):
                scores = matrix(frame["vector"]) @ x.T
                scores[ids == frame["id"].to_numpy()[:, None]] = -np.inf
                yield frame.assign(threshold=kth_best(scores, k))

    queries, query_blocks = in_query_blocks(vectors.where(is_query))
    fields = "id long, vector array<double>, query_block int"
    queries = queries.select("id", "vector", "query_block").mapInPandas(first_thresholds, f"{fields}, threshold double")

    def number(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part, seen = TaskContext.get().partitionId() << 32, 0
        for frame in frames:
            yield frame.assign(block=part + (seen + np.arange(len(frame))) // BLOCK_ROWS)
            seen += len(frame)

    ordered = vectors.repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
    blocks = materialize(spark, ordered.mapInPandas(number, "id long, vector array<double>, length double, block long"), "length_blocks")
    # Which blocks each block of queries has to meet: those that reach at least one threshold.
    reaches = blocks.groupBy("block").agg(F.max("length").alias("longest"))
    own_length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    needs = F.when(own_length > 0, F.col("threshold") / own_length).when(F.col("threshold") > 0, float("inf")).otherwise(float("-inf"))
    least = queries.groupBy("query_block").agg(F.min(needs).alias("needs"))
    meetings = reaches.select("block", "longest", every_block(query_blocks)).join(least, "query_block").where(
        F.col("longest") * (1 + SLACK) + SLACK >= F.col("needs")
    ).select("block", "query_block")
    keys = ["block", "query_block"]
    found = meet(
        queries.join(meetings, "query_block"), blocks.join(meetings, "block"), keys,
        lambda asking, block: best_of_block(asking, block, basis, k), "query_id long, vec_id long, score double",
    )
    return nearest_first(found.withColumn("score", F.col("score").cast("long")), k)
