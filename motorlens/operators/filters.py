"""Row filters shared by the jobs: internal accounts, periods, ordered extracts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.functions.keys import is_internal_email


def exclude_internal(
    df: DataFrame,
    email: str,
    domains: Iterable[str],
    denylist: Iterable[str] = (),
    keep_null: bool = True,
    case_sensitive: bool = False,
) -> DataFrame:
    """Drop staff and test accounts by domain suffix or exact address.

    Most reports keep NULL emails (``keep_null``); the legacy booking view compares case
    sensitively and drops them. The denylist is applied as an anti-join, however long it is.
    """
    c = F.col(email)
    if case_sensitive:
        internal = F.lit(False)
        for d in domains:
            internal = internal | c.endswith(f"@{d}")
        internal = F.coalesce(internal, F.lit(False))
    else:
        internal = is_internal_email(c, domains, ())
    addresses = [(d if case_sensitive else d.strip().lower(),) for d in denylist]
    denied = df.sparkSession.createDataFrame(addresses, "_deny string")
    key = c if case_sensitive else F.lower(F.trim(c))
    out = df.where(~internal).join(denied, key == denied["_deny"], "left_anti")
    if not keep_null:
        out = out.where(c.isNotNull())
    return out


def in_period(df: DataFrame, col: str, start=None, end=None) -> DataFrame:
    """Rows whose ``col`` lies in the inclusive range; a missing bound is open."""
    c = F.to_date(F.col(col))
    if start is not None:
        df = df.where(c >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(c <= F.lit(end).cast("date"))
    return df


def trailing(df: DataFrame, col: str, as_of, months: int) -> DataFrame:
    """Rows dated in the ``months`` before ``as_of``: add_months(as_of, -m) <= d < as_of."""
    a = F.lit(as_of).cast("date")
    c = F.col(col)  # compared as it is, so that the filter reaches the Parquet scan
    return df.where((c >= F.add_months(a, -months)) & (c < a))


def ordered_extract(df: DataFrame, order: Sequence[Column | str], limit: int | None = None) -> DataFrame:
    """Multi-key sort with an optional row cap (no cap unless asked: a top-k report)."""
    out = df.orderBy(*order)
    return out.limit(limit) if limit is not None else out


def recode(c: Column, rules: Sequence[tuple[str, str]], default: Column | str | None = None, how: str = "ilike") -> Column:
    """First-match relabelling by pattern: ``rules`` is an ordered (pattern, label) list.

    ``how`` is 'ilike' (SQL pattern, case ignored), 'like', 'equals' or 'prefix'. With no
    match the default applies: a column (for "unknown stays unchanged"), a label, or NULL.
    """
    tests = {
        "ilike": lambda p: c.ilike(p),
        "like": lambda p: c.like(p),
        "equals": lambda p: c == F.lit(p),
        "prefix": lambda p: F.lower(c).startswith(p.lower()),
    }[how]
    out = None
    for pattern, label in rules:
        out = F.when(tests(pattern), F.lit(label)) if out is None else out.when(tests(pattern), F.lit(label))
    fallback = default if isinstance(default, Column) else F.lit(default)
    return fallback if out is None else out.otherwise(fallback)
