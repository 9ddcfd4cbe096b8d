"""Business dates and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from motorlens.config import BUSINESS_TZ


def business_date(utc_ts: Column, tz: str = BUSINESS_TZ) -> Column:
    """Date of a UTC wall-clock timestamp in the business time zone."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_ts))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def days_in_month(month: Column) -> Column:
    return F.dayofmonth(F.last_day(month))
