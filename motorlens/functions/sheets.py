"""Typing of spreadsheet imports, where every cell arrives as text.

Blank cells, the texts 'nan', 'NaT', 'None' and 'null', and text that does not match the
column's pattern all become NULL. Date columns are ISO (``yyyy-MM-dd``) or day-first
(``d/M/yyyy``); timestamp columns are day-first or month-first, chosen per column,
with optional ``H:mm`` and ``:ss`` parts. Trailing text after a valid value is ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENTINELS = ("", "nan", "nat", "none", "null")

_DATE = {
    "iso": (r"^\s*(\d{4}-\d{1,2}-\d{1,2})", "yyyy-M-d"),
    "dmy": (r"^\s*(\d{1,2}/\d{1,2}/\d{4})", "d/M/yyyy"),
}
_TS = {
    "iso": (r"^\s*(\d{4}-\d{1,2}-\d{1,2}(?:[ T]\d{1,2}:\d{2}(?::\d{2})?)?)", "yyyy-M-d[ H:mm[:ss]][['T']H:mm[:ss]]"),
    "dmy": (r"^\s*(\d{1,2}/\d{1,2}/\d{4}(?: \d{1,2}:\d{2}(?::\d{2})?)?)", "d/M/yyyy[ H:mm[:ss]]"),
    "mdy": (r"^\s*(\d{1,2}/\d{1,2}/\d{4}(?: \d{1,2}:\d{2}(?::\d{2})?)?)", "M/d/yyyy[ H:mm[:ss]]"),
}


def cell(c: Column) -> Column:
    """Trimmed text, NULL for blanks and sentinel texts."""
    t = F.trim(c.cast("string"))
    return F.when(~F.lower(t).isin(*SENTINELS), t)


def sheet_date(c: Column, order: str = "iso") -> Column:
    pattern, fmt = _DATE[order]
    head = F.nullif(F.regexp_extract(cell(c), pattern, 1), F.lit(""))
    return F.to_date(F.try_to_timestamp(head, F.lit(fmt)))


def sheet_timestamp(c: Column, order: str = "dmy") -> Column:
    pattern, fmt = _TS[order]
    head = F.nullif(F.regexp_extract(cell(c), pattern, 1), F.lit(""))
    return F.try_to_timestamp(head, F.lit(fmt)).cast("timestamp_ntz")


def sheet_money(c: Column) -> Column:
    """Amounts with thousands separators and currency signs; anything else NULL."""
    t = F.regexp_replace(cell(c), r"[$,\s]", "")
    return t.try_cast("decimal(20,2)")


def clean_sheet(
    df: DataFrame,
    dates: Mapping[str, str] | None = None,
    timestamps: Mapping[str, str] | None = None,
    money: Iterable[str] = (),
    text: Iterable[str] | None = None,
) -> DataFrame:
    """Type a text-only sheet. ``dates`` and ``timestamps`` map columns to their order
    ('iso', 'dmy' or 'mdy'); ``money`` lists amount columns; every other column is
    cleaned text."""
    dates, timestamps, money = dict(dates or {}), dict(timestamps or {}), set(money)
    out = []
    for c in df.columns:
        if c in dates:
            out.append(sheet_date(F.col(c), dates[c]).alias(c))
        elif c in timestamps:
            out.append(sheet_timestamp(F.col(c), timestamps[c]).alias(c))
        elif c in money:
            out.append(sheet_money(F.col(c)).alias(c))
        elif text is None or c in set(text):
            out.append(cell(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)
