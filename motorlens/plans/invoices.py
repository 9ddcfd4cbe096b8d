"""Checks of sale invoices against cars and deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.functions.attributes import listing_details
from motorlens.functions.keys import stock_key, vin_key


def one_deletion_apart(text: Column) -> Column:
    """A text and all that remains of it when one character goes. Two texts with one character
    changed, added or removed between them have one of these in common."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.array_union(F.array(text), F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))


def mistyped_vins(sale_invoices: DataFrame, listings: DataFrame) -> DataFrame:
    """Invoice VINs that no listing has, with the listed VINs one character away.

    Only VINs that share a shortened form are compared.
    """
    known = listings.select(vin_key(listing_details(F.col("details"))["vin"]).alias("known")).where("known IS NOT NULL").distinct()
    unknown = (
        sale_invoices.select(vin_key(F.col("vin")).alias("vin"), "amount").where("vin IS NOT NULL")
        .groupBy("vin").agg(F.count("*").alias("invoices"), F.sum("amount").cast("decimal(20,2)").alias("amount"))
        .join(known, F.col("vin") == F.col("known"), "left_anti")
    )
    typed = unknown.select("vin", F.explode(one_deletion_apart(F.col("vin"))).alias("form"))
    meant = known.select("known", F.explode(one_deletion_apart(F.col("known"))).alias("form"))
    near = typed.join(meant, "form").where(F.levenshtein("vin", "known") == 1).select("vin", "known").distinct()
    found = near.groupBy("vin").agg(F.count("*").alias("candidates"), F.min("known").alias("likely_vin"))
    return unknown.join(found, "vin", "left").select(
        "vin", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"), F.when(F.col("candidates") == 1, F.col("likely_vin")).alias("likely_vin"),
        "invoices", "amount",
    )


def invoice_balance(outcomes: DataFrame, sale_invoices: DataFrame) -> DataFrame:
    """Deliveries less returns against invoices less credits, car by car, and what is amiss."""
    zero = F.lit(0).cast("long")
    sold = outcomes.where((F.col("delivered") == 1) & F.col("stock_id").isNotNull()).groupBy("stock_id").agg(
        F.count("*").alias("deliveries"), F.count_if(F.col("returned") == 1).alias("returns")
    )
    kind = F.lower(F.trim("kind"))
    billed = (
        sale_invoices.withColumn("stock_id", stock_key(F.col("stock_id"), sale_invoices.schema["stock_id"].dataType)).where("stock_id IS NOT NULL")
        .groupBy("stock_id").agg(F.count_if(kind == "sale").alias("invoices"), F.count_if(kind == "credit").alias("credits"), F.sum("amount").alias("amount"))
    )
    both = sold.join(billed, "stock_id", "full").select(
        "stock_id", *(F.coalesce(c, zero).alias(c) for c in ("deliveries", "returns", "invoices", "credits")),
        F.coalesce("amount", F.lit(0)).cast("decimal(20,2)").alias("amount"),
    )
    difference = (F.col("invoices") - F.col("credits")) - (F.col("deliveries") - F.col("returns"))
    status = (
        F.when(F.col("difference") == 0, "balanced").when(F.col("difference") < 0, "missing_invoice").when(F.col("deliveries") == 0, "not_delivered")
        .when(F.col("credits") < F.col("returns"), "not_credited").otherwise("extra_invoice")
    )
    return both.withColumn("difference", difference).withColumn("status", status)
