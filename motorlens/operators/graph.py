"""Connected components as iterated DataFrame joins.

Large-star and small-star steps alternate. In a large-star step every node hands its smallest
neighbour to its larger neighbours, in a small-star step to its smaller ones; each keeps the
components as they are and shortens the ways inside them, so that after a few rounds (about the
logarithm of the longest way) every node hangs directly from the smallest node of its
component. The loop ends when a round changes nothing, however many rounds that takes.

Each round is written once to the shared checkpoint folder and read back, which keeps the plan
short and lets a lost executor read files instead of computing again. Links are dealt into slices
by their far end, so a node with very many neighbours is aggregated and joined in as many tasks
as there are slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlens.sources.sinks import materialize

SLICES = 64


def with_group_minimum(rows: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Adds ``out``, the smallest ``value`` of the row's ``key``; rows with a null key or value go.

    Rows meet the minimum by key and slice of the value. A key has one row for each of its slices
    at most, so neither the window nor the join holds a large group in one task.
    """
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(value), F.lit(SLICES)))
    parts = sliced.where(F.col(value).isNotNull()).groupBy(key, "_slice").agg(F.min(value).alias(out))
    smallest = parts.withColumn(out, F.min(out).over(Window.partitionBy(key)))
    return sliced.join(smallest, [key, "_slice"]).drop("_slice")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    nearest = with_group_minimum(both, "u", "v", "m").where("v > u")
    return nearest.select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # Of u's links, the one to its smallest neighbour stays and the others move to their far end.
    nearest = with_group_minimum(edges, "u", "v", "m")
    return nearest.select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v")).distinct()


def linked_components(links: DataFrame) -> DataFrame:
    """Label the nodes of undirected ``links(a, b)`` with the smallest node of their component.

    Returns ``(node, label)`` for every node that has a link to another node; links with a null
    end count for nothing.
    """
    spark = links.sparkSession
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, seen = materialize(spark, edges, "graph_edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        edges, seen = materialize(spark, _small_star(_large_star(edges)), "graph_edges"), state
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("label")).unionByName(roots.withColumn("label", F.col("node")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges(node, key)`` with the smallest node of its component, where
    nodes are linked by sharing a key. Returns ``(node, label)`` for every distinct node.

    Every node is linked to the smallest node of each of its keys, so a key shared by very many
    nodes adds one link for each of them.
    """
    known = edges.select("node", "key").dropna().distinct()
    found = linked_components(with_group_minimum(known, "key", "node", "b").select(F.col("node").alias("a"), "b"))
    return known.select("node").distinct().join(found, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
