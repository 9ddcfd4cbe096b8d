"""Mixing documents to target amounts of each source, as a min-cost flow.

A document may belong to several sources. Documents with the same sources form one pattern, and
only the patterns, with their sizes, are routed: each can give its size once, and again at a higher
cost for every further copy, to the sources it belongs to, up to what these still need. As the cost
depends only on the copy, the cheapest flow comes from opening one copy after the other and sending
all that fits each time, moving earlier amounts between shared sources where that makes room.

What a pattern gives is then spread over its documents: all of them as many whole times as it
covers, and once more those that come first in a seeded order, the last of them in part. The order
is a hash, so the running total is taken per bucket of hashes and carried over between buckets; no
task sees a whole source.

Null and empty texts have size 0 and are never taken. A null source is a source of its own. Rows
that are equal in all columns may swap what they give; else reruns agree.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from motorlens.sources.sinks import materialize

BUCKET_BITS = 12


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sizes: dict, weights: dict, most_copies: int = 3) -> dict:
    """Shares of all sizes by weight, each at most ``most_copies`` times its source's size; what is
    above goes to the others by weight until none is above."""
    targets, free, left = {}, set(sizes), float(sum(sizes.values()))
    while free:
        each = left / sum(weights[s] for s in free)
        above = {s for s in free if each * weights[s] > most_copies * sizes[s]}
        for s in above or free:
            targets[s] = float(most_copies * sizes[s]) if above else each * weights[s]
        left = float(sum(sizes.values())) - sum(targets.values())
        free -= above or free
    return targets


def route(patterns: list[tuple[tuple, int]], needs: dict, most_copies: int = 3) -> list[int]:
    """How much each pattern ``(sources, size)`` gives, so that as much of ``needs`` as can be is met
    with as few repetitions as can be."""
    room, given, sent = dict(needs), [0] * len(patterns), {s: {} for s in needs}

    def way_to_room(start: int) -> list | None:
        """Alternating patterns and sources up to one with room; a full source leads on to the
        patterns that could send elsewhere what they send to it."""
        came_from, waiting = {("pattern", start): None}, deque([("pattern", start)])
        while waiting:
            at = waiting.popleft()
            kind, name = at
            if kind == "source" and room[name] > 0:
                way = []
                while at is not None:
                    way.append(at[1])
                    at = came_from[at]
                return way[::-1]
            ahead = [("source", s) for s in patterns[name][0] if s in room] if kind == "pattern" else [("pattern", p) for p, n in sent[name].items() if n > 0]
            for step in ahead:
                if step not in came_from:
                    came_from[step] = at
                    waiting.append(step)
        return None

    for copy in range(1, most_copies + 1):
        for p, (_, size) in enumerate(patterns):
            while given[p] < copy * size and (way := way_to_room(p)):
                # way: pattern, source, pattern, source, ... ; later patterns take back from the source before them.
                back = [(way[i], way[i - 1]) for i in range(2, len(way), 2)]
                amount = min([copy * size - given[p], room[way[-1]], *(sent[s][q] for q, s in back)])
                for q, s in back:
                    sent[s][q] -= amount
                for i in range(0, len(way), 2):
                    sent[way[i + 1]][way[i]] = sent[way[i + 1]].get(way[i], 0) + amount
                given[p] += amount
                room[way[-1]] -= amount
    return given


def mix(docs: DataFrame, targets: dict, sources_col: str, size_col: str, most_copies: int = 3, seed: int = 0) -> DataFrame:
    """Adds ``taken``: how much of each document the mix takes, repetitions counted.

    ``sources_col`` holds the array of a document's sources, ``size_col`` its size as a long and
    ``targets`` the amount wanted of each source; documents of other sources aren't taken. The
    distinct sets of sources, not the documents, are gathered on the driver. Pass only the columns
    you need: all of them go through a shuffle.
    """
    spark = docs.sparkSession
    kind = ArrayType(docs.schema[sources_col].dataType.elementType)
    order = F.xxhash64(F.lit(seed), *(F.col(f"`{c}`") for c in docs.columns if c not in ("taken", sources_col)))
    rows = docs.select(
        *(F.col(f"`{c}`") for c in docs.columns if c != "taken"),
        F.coalesce(F.array_sort(F.array_distinct(sources_col)), F.array().cast(kind)).alias("_pattern"),
        order.alias("_order"),
    )
    rows = rows.withColumn("_bucket", F.shiftrightunsigned("_order", 64 - BUCKET_BITS))
    buckets = materialize(spark, rows.groupBy("_pattern", "_bucket").agg(F.sum(size_col).alias("_in_bucket")), "mix_buckets")
    patterns = sorted(
        ((tuple(r["_pattern"]), r["size"] or 0) for r in buckets.groupBy("_pattern").agg(F.sum("_in_bucket").alias("size")).collect()), key=repr
    )
    given = route(patterns, {s: round(t) for s, t in targets.items()}, most_copies)
    shares = [(list(p), *(divmod(g, size) if size else (0, 0))) for (p, size), g in zip(patterns, given, strict=True)]
    schema = StructType([StructField("_pattern", kind), StructField("_copies", LongType()), StructField("_rest", LongType())])

    carried = F.coalesce(F.sum("_in_bucket").over(Window.partitionBy("_pattern").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    buckets = buckets.withColumn("_before", carried).join(spark.createDataFrame(shares, schema), "_pattern").drop("_in_bucket")
    earlier = Window.partitionBy("_pattern", "_bucket").orderBy("_order", size_col).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_before") + F.coalesce(F.sum(size_col).over(earlier), F.lit(0))
    once_more = F.greatest(F.lit(0), F.least(F.col(size_col), F.col("_rest") - before))
    taken = (F.col("_copies") * F.col(size_col) + once_more).cast("long")
    return rows.join(buckets, ["_pattern", "_bucket"]).withColumn("taken", F.coalesce(taken, F.lit(0))).drop("_pattern", "_bucket", "_order", "_before", "_copies", "_rest")
