"""Normalization of join keys: stock ids, VINs, emails and text booleans.

Stock ids arrive as integers, as text (sometimes ``'1234567.0'``) and as doubles; every
job compares them as integer text.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType, StringType

_INTEGER_TEXT = r"^\s*(\d+)(\.0*)?\s*$"


def blank_to_null(c: Column) -> Column:
    """Empty text becomes NULL."""
    return F.nullif(c, F.lit(""))


def stock_key(c: Column, dtype: DataType) -> Column:
    """Integer text of a stock id stored as ``dtype``; anything non-integral gives NULL."""
    if isinstance(dtype, StringType):
        return blank_to_null(F.regexp_extract(c, _INTEGER_TEXT, 1))
    if isinstance(dtype, (DoubleType, FloatType, DecimalType)):
        whole = c.try_cast("decimal(38,0)")
        return F.when(whole == c, whole.cast("string"))
    return c.cast("string")


def stock_key_from_item_name(item_name: Column) -> Column:
    """The second blank-separated word of a ledger item name when it is all digits."""
    word = F.split_part(F.trim(item_name), F.lit(" "), F.lit(2))
    return F.when(word.rlike(r"^\d+$"), word)


def vin_key(c: Column) -> Column:
    return blank_to_null(F.upper(F.trim(c)))


def email_key(c: Column) -> Column:
    return blank_to_null(F.lower(F.trim(c)))


def parse_flag(c: Column) -> Column:
    """``true``/``1`` and ``false``/``0`` in any case and padding; anything else NULL."""
    v = F.lower(F.trim(c.cast("string")))
    return F.when(v.isin("true", "1"), F.lit(True)).when(v.isin("false", "0"), F.lit(False))


def is_internal_email(email: Column, domains: Iterable[str], denylist: Iterable[str]) -> Column:
    """Staff or test account: lower-cased address ends in ``@domain`` or is denylisted.

    NULL emails are not internal, so callers keep them.
    """
    e = F.lower(F.trim(email))
    tests = [e.endswith(f"@{d.lower()}") for d in domains]
    deny = [d.strip().lower() for d in denylist]
    if deny:
        tests.append(e.isin(deny))
    if not tests:
        return F.lit(False)
    return F.coalesce(reduce(lambda a, b: a | b, tests), F.lit(False))
