"""Typed attributes lifted out of JSON text columns, parsed once per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LISTING_DETAILS = "vin string, km string, condition string, notes string"
OFFER_DETAILS = "amount string, suggestedPrice string, currency string"


def listing_details(details: Column) -> Column:
    """Struct of the listing's vin, km and condition; malformed JSON gives NULL fields."""
    return F.from_json(details, LISTING_DETAILS)


def offer_details(details: Column) -> Column:
    return F.from_json(details, OFFER_DETAILS)


def money(text: Column) -> Column:
    return text.try_cast("decimal(20,2)")


def whole_km(text: Column) -> Column:
    """Mileage when the text is all digits, else NULL (``12,300`` is NULL)."""
    return F.when(text.rlike(r"^\d+$"), text.try_cast("bigint"))
