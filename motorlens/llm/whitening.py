"""Embedding whitening, fitted on distinct vectors.

Vectors are rounded down to integers on a grid, so that copies become equal and their group is
known by its vector. A group counts in the fit as one vector or with the number of its rows.
Spark adds up integer sums first and then, over vectors centred on the mean, the products of all
pairs of dimensions: each task multiplies its vectors in blocks and hands over one square matrix.
Only the covariance, as wide as a vector, reaches the driver, which finds its eigenvectors. Each
distinct vector is whitened once, and its rows take the result by a join in which a vector with
very many rows is dealt out over many tasks.

Rows whose vector is null, holds null or non-finite entries or differs in length from most others
drop out. Null and repeated ids stay rows of their own. Components without variance have no rows,
so that a table with a single distinct vector, or none, gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.sources.sinks import materialize

LEAST_SHARE = 1e-12  # of the whole variance; a component with less has none but rounding errors


def block_of(column: pa.Array) -> np.ndarray:
    """A list column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def weighted_total(rows: DataFrame, vector: str, outer: bool, centre: np.ndarray | None = None) -> np.ndarray:
    """Sum of the vectors of all rows times their ``weight``, or of their outer products.

    Every task adds up its own rows; the sums of the tasks are added position by position.
    """
    kind = rows.schema[vector].dataType.elementType.simpleString() if centre is None else "double"

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            vectors, weight = block_of(batch.column(0)), batch.column(1).to_numpy()
            if not len(vectors):
                continue
            vectors = vectors if centre is None else vectors - centre
            part = (vectors * weight[:, None]).T @ vectors if outer else weight @ vectors
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["part"])

    parts = rows.select(vector, "weight").mapInArrow(add_up, f"part array<{kind}>")
    added = parts.select(F.posexplode("part").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(added.collect())])


def weighted_covariance(rows: DataFrame, vector: str, n: int, mean: np.ndarray) -> np.ndarray:
    return weighted_total(rows, vector, True, mean).reshape(len(mean), len(mean)) / n


def squared_deviation(vectors: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact sum of ``(n * x - sum) ** 2`` over the dimensions, or None beyond 64 bits."""
    widest = float(np.abs(vectors).max(initial=0)) * n + float(np.abs(sums).max(initial=0))
    if widest**2 * max(1, len(sums)) < 2**62:
        return ((n * vectors - sums) ** 2).sum(axis=1).tolist()
    exact = ((n * vectors.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return [x if x < 2**63 else None for x in exact]


def whiten(
    table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4, scale: int = 256, count_copies: bool = False
) -> DataFrame:
    """Whitened components of every vector, a row for each: the id column, ``component`` (from 1, by
    falling variance), ``n`` (weight of the fit), ``deviation`` (squared distance from the mean
    times n squared, exact; null beyond 64 bits), ``whitened``, ``explained`` (the component's share
    of the variance) and ``identity_error`` (how far the covariance of what came out is from the
    identity, at most).

    ``count_copies`` weighs a distinct vector by its rows instead of once.
    """
    spark = table.sparkSession
    found = table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    found = found.where(F.col("vector").isNotNull() & F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    usual = found.agg(F.mode(F.size("vector"))).first()[0] or 0
    rows = found.where((F.size("vector") == usual) & (usual > 0)).select("id", F.transform("vector", lambda c: F.floor(c * scale)).alias("x"))

    distinct = rows.groupBy("x").agg(F.count("*").alias("copies"))
    distinct = materialize(spark, distinct.withColumn("weight", F.col("copies") if count_copies else F.lit(1).cast("long")), "distinct_vectors")
    fields = f"`{id_col}` {table.schema[id_col].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    n, all_rows = distinct.agg(F.coalesce(F.sum("weight"), F.lit(0)), F.coalesce(F.sum("copies"), F.lit(0))).first()
    if not n:
        return spark.createDataFrame([], fields)

    sums = weighted_total(distinct, "x", False)
    covariance = weighted_covariance(distinct, "x", n, sums / n)
    variance, axes = np.linalg.eigh(covariance)
    variance, axes = variance[::-1], axes[:, ::-1]
    whole = float(np.trace(covariance))
    kept = min(components, int((variance > LEAST_SHARE * whole).sum())) if whole > 0 else 0
    if not kept:
        return spark.createDataFrame([], fields)
    projection = axes[:, :kept] / np.sqrt(variance[:kept])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = block_of(batch.column(0))
            white = pa.array(list((x - sums / n) @ projection), pa.list_(pa.float64()))
            deviation = pa.array(squared_deviation(x, n, sums), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, white, deviation], [*batch.schema.names, "white", "deviation"])

    white = distinct.mapInArrow(project, "x array<long>, copies long, weight long, white array<double>, deviation long")
    white = materialize(spark, white, "white_vectors")
    mean = weighted_total(white, "white", False) / n
    error = float(np.abs(weighted_covariance(white, "white", n, mean) - np.eye(kept)).max())

    # A vector with over a thousandth of all rows, of which there are less than a thousand, is dealt
    # out: each of its parts has about a thousandth of the rows.
    parts = F.ceil(F.col("copies") * 1000 / all_rows).cast("int")
    common = white.where(F.col("copies") * 1000 > all_rows).select("x", parts.alias("parts"))
    dealt = rows.join(F.broadcast(common), "x", "left").select("id", "x", F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1))).cast("int").alias("part"))
    each = white.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    shares = F.array(*(F.lit(float(v) / whole) for v in variance[:kept]))
    return dealt.join(each, ["x", "part"]).select("id", "deviation", F.posexplode("white").alias("at", "whitened")).select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
    )
