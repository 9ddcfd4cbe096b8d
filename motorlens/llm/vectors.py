"""What both vector searches share: which vectors take part, and merging what blocks found."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (array<double>), one row for each id.

    Null ids take no part, nor do vectors that are null, hold null or non-finite components or
    differ in length from most others. Of several vectors under one id the least counts.
    """
    found = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = found.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite)
    usual = found.agg(F.mode(F.size("vector"))).first()[0] or 0
    return found.where((F.size("vector") == usual) & (usual > 0)).groupBy("id").agg(F.min("vector").alias("vector"))


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()) if len(vectors) else np.empty((0, 0))


def bounded_sample(vectors: DataFrame, rows: int) -> np.ndarray:
    """About ``rows`` vectors, or all if there are fewer, chosen by the hash of their ids."""
    share = min(1.0, rows / max(1, vectors.count()))
    drawn = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("vector").toPandas()
    return matrix(drawn["vector"])


def in_query_blocks(queries: DataFrame) -> tuple[DataFrame, int]:
    """Deals queries into blocks of about ``BLOCK_ROWS``; returns their number too."""
    blocks = -(-queries.count() // BLOCK_ROWS)
    return queries.withColumn("query_block", F.pmod(F.xxhash64("id"), F.lit(max(1, blocks))).cast("int")), blocks


def every_block(blocks: int) -> Column:
    """One row for each block of queries that a row has to meet."""
    return F.explode(F.sequence(F.lit(0), F.lit(max(1, blocks) - 1))).alias("query_block")


def nearest_first(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query as ``query_id``, ``rank``, ``vec_id``, ``score``; ties go to smaller ids."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    distinct = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return distinct.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def meet(asking: DataFrame, rows: DataFrame, keys: list[str], search: Callable, fields: str) -> DataFrame:
    """Runs ``search(queries, rows)`` for every key; both sides may come from one table."""
    own = rows.select(*(F.col(c).alias(c) for c in rows.columns))
    return asking.groupBy(*keys).cogroup(own.groupBy(*keys)).applyInPandas(search, fields)
