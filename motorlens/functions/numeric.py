"""Ratios and rounding. Ratios with a zero or NULL denominator are NULL, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def round_half_up(c: Column, digits: int) -> Column:
    """Half-up rounding of the decimal value (Spark's ``round``)."""
    return F.round(c.cast("double"), digits)


def pct(num: Column, den: Column, digits: int | None = 1) -> Column:
    """``100 * num / den``, rounded half-up when ``digits`` is given."""
    v = ratio(num * F.lit(100.0), den)
    return v if digits is None else round_half_up(v, digits)
