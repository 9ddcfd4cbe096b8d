"""What goes wrong with loan commissions, and how document files of financed cars get through review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.functions.keys import vin_key
from motorlens.functions.numeric import pct
from motorlens.functions.time import business_date, month_start
from motorlens.operators.aggregates import exact_median

PAID = ("pagada", "si")


def typed_date(text: Column) -> Column:
    """Date at the start of a typed text, year first or day first; NULL for anything else."""
    iso = F.regexp_extract(text, r"^(\d{4}-\d{2}-\d{2})", 1)
    parts = [F.regexp_extract(text, r"^(\d{1,2})/(\d{1,2})/(\d{4})", i) for i in (3, 2, 1)]
    return F.when(iso != "", iso.try_cast("date")).when(parts[0] != "", F.concat_ws("-", *parts).try_cast("date"))


def commission_exceptions(sheets: DataFrame, formalization: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Commissions per VIN that were paid twice, paid without a disbursed loan, are overdue by more
    than ``days`` since the file's release, or are missing from the sheets."""
    rows = sheets.withColumn("vin", vin_key(F.col("vin"))).where("vin IS NOT NULL")
    line = F.coalesce(F.col("sheet") != "releases", F.lit(True))
    paid = line & F.coalesce(F.lower(F.trim("payment")).isin(*PAID), F.lit(False))
    per_vin = rows.groupBy("vin").agg(
        F.count_if(line).alias("lines"), F.count_if(paid).alias("paid_lines"), F.sum(F.when(paid, F.col("commission"))).alias("paid_amount"),
        F.max(F.when(~line, typed_date(F.col("released_on")))).alias("released_on"),
    )
    disbursed = formalization.where("disbursed_first_at IS NOT NULL").select(vin_key(F.col("vin")).alias("vin"), F.lit(True).alias("disbursed")).where("vin IS NOT NULL").distinct()
    both = per_vin.join(disbursed, "vin", "full").fillna({"lines": 0, "paid_lines": 0, "disbursed": False})
    late = F.datediff(F.lit(as_of).cast("date"), "released_on") > days
    problems = F.array(
        F.when(F.col("paid_lines") >= 2, "paid_twice"),
        F.when((F.col("paid_lines") > 0) & ~F.col("disbursed"), "not_disbursed"),
        F.when((F.col("lines") > 0) & (F.col("paid_lines") == 0) & late, "overdue"),
        F.when(F.col("disbursed") & (F.col("lines") == 0), "missing"),
    )
    return both.select(
        "vin", F.explode(F.array_compact(problems)).alias("problem"), "paid_lines", F.coalesce("paid_amount", F.lit(0)).cast("decimal(20,2)").alias("paid_amount"), "released_on"
    )


def file_review_flow(files: DataFrame) -> DataFrame:
    """Rounds and days that document files need until approval, per month of creation."""
    placed = F.transform("reviews", lambda r, i: F.struct(r.reviewed_at.alias("at"), i.alias("place"), F.upper(F.trim(r.status)).alias("status")))
    rounds = F.array_sort(F.filter(placed, lambda r: r["at"].isNotNull()))
    events = F.transform("events", lambda e: F.upper(F.trim(e.event_name)))
    created = business_date(F.col("created_at"))
    each = files.select(created.alias("created_on"), rounds.alias("rounds"), events.alias("events"), F.upper(F.trim("status")).alias("status"))
    statuses = F.transform("rounds", lambda r: F.coalesce(r.status, F.lit("")))
    each = each.withColumn("needed", F.nullif(F.array_position(statuses, "APPROVED"), F.lit(0)))
    approved_at = F.get("rounds", (F.col("needed") - 1).cast("int"))["at"]
    each = each.select(
        month_start(F.col("created_on")).alias("month"), "needed", "status", (F.coalesce(F.size("rounds"), F.lit(0)) > 0).alias("reviewed"),
        F.coalesce(F.array_contains("events", "RESET"), F.lit(False)).alias("restarted"), F.datediff(business_date(approved_at), "created_on").alias("days"),
    )
    at_once = F.count_if(F.col("needed") == 1)
    months = each.groupBy("month").agg(
        F.count("*").alias("files"), F.count("needed").alias("approved"), at_once.alias("approved_at_once"),
        pct(at_once, F.count_if("reviewed"), None).alias("approved_at_once_pct"), F.avg("needed").alias("avg_rounds"),
        F.count_if("restarted").alias("restarted"), F.count_if(F.col("status").isin("OPEN", "IN_REVIEW")).alias("open"),
    )
    return months.join(exact_median(each, "month", "days", "median_days"), "month", "left").select(
        "month", "files", "approved", "approved_at_once", "approved_at_once_pct", "avg_rounds", "median_days", "restarted", "open"
    )
