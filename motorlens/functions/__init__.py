"""Column expressions shared by the jobs. All are built-in Spark expressions (JVM side)."""

from motorlens.functions.keys import (
    blank_to_null,
    email_key,
    is_internal_email,
    parse_flag,
    stock_key,
    stock_key_from_item_name,
    vin_key,
)
from motorlens.functions.numeric import pct, ratio, round_half_up
from motorlens.functions.time import business_date, days_in_month, month_start

__all__ = [
    "blank_to_null",
    "business_date",
    "days_in_month",
    "email_key",
    "is_internal_email",
    "month_start",
    "parse_flag",
    "pct",
    "ratio",
    "round_half_up",
    "stock_key",
    "stock_key_from_item_name",
    "vin_key",
]
