"""Checks of stored tables before reports rely on them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from motorlens.functions.keys import stock_key
from motorlens.functions.numeric import pct
from motorlens.session import fresh_workspace


# The columns that joins follow, and where they lead.
LINKS = {
    "offers.listing_id": "listings.listing_id",
    "inventory_history.stock_id": "listings.stock_id",
    "page_views.stock_id": "listings.stock_id",
    "interests.stock_id": "listings.stock_id",
    "appointments.stock_id": "listings.stock_id",
    "booking_history.stock_id": "listings.stock_id",
    "ledger_lines.stock_id": "listings.stock_id",
    "interests.opportunity_id": "opportunities.opportunity_id",
    "appointments.opportunity_id": "opportunities.opportunity_id",
    "booking_history.opportunity_id": "opportunities.opportunity_id",
    "listings.sku": "guide_prices.sku",
    "leads.contract_id": "formalization.contract_id",
}


def link_key(rows: DataFrame, column: str) -> Column:
    """A link's key as text, blank as NULL; stock ids in their common form where they have one."""
    kind = rows.schema[column].dataType
    text = F.col(column).cast("string")
    text = F.when(F.trim(text) != "", text)
    return F.coalesce(stock_key(F.col(column), kind), text) if column == "stock_id" else text


def audit_links(tables, links: Mapping[str, str]) -> DataFrame:
    """How many rows of each link lead somewhere. ``links`` maps a source column to the column it
    points to, both as ``table.column``.

    All keys are counted before they meet, so a key that very many rows share is one row by then.
    """
    parts = []
    for link, target in links.items():
        for name, is_source in ((link, True), (target, False)):
            table, column = name.split(".")
            rows = getattr(tables, table)
            count = F.lit(1 if is_source else 0).cast("long").alias("n")
            parts.append(rows.select(F.lit(link).alias("link"), link_key(rows, column).alias("key"), count, F.lit(not is_source).alias("known")))
    keys = reduce(DataFrame.unionByName, parts).groupBy("link", "key").agg(F.sum("n").alias("n"), F.max("known").alias("known"))
    empty = F.col("key").isNull()
    dangling, used = ~empty & ~F.col("known"), F.col("n") > 0

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    counted = keys.groupBy("link").agg(
        F.sum("n").alias("row_count"), rows_where(empty).alias("empty"), rows_where(~empty & F.col("known")).alias("linked"), rows_where(dangling).alias("dangling"),
        F.count_if(dangling & used).alias("dangling_keys"), F.count_if(~empty & F.col("known") & ~used).alias("unused_keys"),
    )
    return counted.where("row_count > 0").select("*", pct(F.col("linked"), F.col("linked") + F.col("dangling"), None).alias("linked_pct"))


def refresh_feeds(
    spark: SparkSession, feeds: Mapping[str, DataFrame], folder: str, limits: Mapping[tuple[str, str], float], month_col: str = "month"
) -> DataFrame:
    """Writes every feed that is complete enough to ``folder``, replacing its last version there, and
    reports how complete each column is.

    A feed is accepted if it has rows, no month between its first and last lacks one, and no column
    has more NULLs than its limit in percent. Rows, NULLs and months are counted while a feed is
    written to a folder of its own; the published version is touched only after that.
    """
    report = []
    for name, feed in feeds.items():
        seen, staged = Observation(name), fresh_workspace(spark, f"feeds/{name}")
        months = F.collect_set(F.col(month_col).cast("date")) if month_col in feed.columns else F.max(F.lit(None).cast("int"))
        counts = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"nulls_{i}") for i, c in enumerate(feed.columns)]
        feed.observe(seen, F.count(F.lit(1)).alias("rows"), months.alias("months"), *counts).write.parquet(staged)
        found = seen.get
        rows = found["rows"]
        missing = missing_months(found["months"]) if found["months"] else None
        nulls = [found[f"nulls_{i}"] for i in range(len(feed.columns))]
        gappy = any(rows and 100 * n / rows > limits.get((name, c), 100) for c, n in zip(feed.columns, nulls, strict=True))
        accepted = rows > 0 and not missing and not gappy
        if accepted:
            spark.read.schema(feed.schema).parquet(staged).write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{name}")
        report += [(name, c, rows, n, 100 * n / rows if rows else None, missing, accepted) for c, n in zip(feed.columns, nulls, strict=True)]
    return spark.createDataFrame(report, "feed string, column_name string, row_count long, nulls long, null_pct double, missing_months int, accepted boolean")


def missing_months(months: list[dt.date]) -> int:
    """Calendar months between the first and the last that aren't there."""
    numbers = {m.year * 12 + m.month for m in months}
    return max(numbers) - min(numbers) + 1 - len(numbers)
