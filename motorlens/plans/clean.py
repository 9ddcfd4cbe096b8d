"""Typing and normalization of raw booking rows, with a quarantine for unkeyable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.plans.bookings import normalized_bookings

CLEAN_BOOKING_COLUMNS = (
    "booking_id", "opportunity_id", "stock_id", "vin", "email", "b2b", "car_type", "created_at",
    "cancelled_on", "delivered_on", "completed_on", "returned_on", "is_deleted", "country",
)


def clean_rows(booking_history: DataFrame) -> DataFrame:
    """One normalized row per booking id with a quarantine ``reason`` (NULL if accepted)."""
    n = normalized_bookings(booking_history)
    return n.select(
        *CLEAN_BOOKING_COLUMNS,
        F.when(F.col("stock_id").isNull(), F.lit("missing_stock_id")).alias("reason"),
    )
