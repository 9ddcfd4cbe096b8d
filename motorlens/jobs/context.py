"""Shared building blocks of the jobs: tables and the booking chain, built once per job."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.config import MARKETPLACE, MarketplaceConfig
from motorlens.plans import bookings as bk
from motorlens.sources import sinks
from motorlens.sources.tables import Tables, read_overrides


def data_end(tables: Tables, table: str = "inventory_history", column: str = "day") -> dt.date:
    """Day after the latest inventory snapshot, or after the latest day of another table that the
    report reads: its default ``as_of``.

    A single scalar aggregate; Parquet footers answer most of it.
    """
    last = getattr(tables, table).agg(F.max(F.to_date(column))).first()[0]
    return (last or dt.date.today()) + dt.timedelta(days=1)


class Bookings:
    """The booking chain over one set of tables (lazy; nothing runs until an action)."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        cfg: MarketplaceConfig = MARKETPLACE,
        overrides_path: str | None = None,
    ):
        self.spark = spark
        self.t = Tables(spark, data_dir)
        self.cfg = cfg
        self.overrides_path = overrides_path

    @cached_property
    def facts(self) -> DataFrame:
        return bk.booking_facts(
            self.t.booking_history, self.t.opportunities, self.t.ledger_lines, self.cfg
        )

    @cached_property
    def deduped(self) -> DataFrame:
        return bk.dedupe_bookings(self.facts)

    @cached_property
    def unique(self) -> DataFrame:
        return bk.mark_unique(self.deduped)

    @cached_property
    def outcomes(self) -> DataFrame:
        return bk.booking_outcomes(self.unique, read_overrides(self.spark, self.overrides_path))

    @cached_property
    def purchased(self) -> DataFrame:
        return bk.purchased_stocks(self.t.ledger_lines, self.cfg)

    @cached_property
    def history(self) -> DataFrame:
        return bk.consignment_history(self.t.booking_history, self.t.listings)

    @cached_property
    def classified(self) -> DataFrame:
        return bk.classify_bookings(self.outcomes, self.purchased, self.history, self.t.listings)

    @cached_property
    def with_dealer(self) -> DataFrame:
        """Classified outcomes with the resolved dealer."""
        return bk.resolve_dealer(self.classified, self.t.listings, self.purchased, self.cfg)

    def materialized(self) -> DataFrame:
        """Classified outcomes with the dealer, written once to the shared folder.

        Reports that aggregate the bookings many ways read this copy instead of
        re-planning the whole chain in every branch.
        """
        return sinks.materialize(self.spark, self.with_dealer, "bookings")

    def dealer_only(self) -> DataFrame:
        """Outcomes with the dealer but without classification."""
        return bk.resolve_dealer(self.outcomes, self.t.listings, self.purchased, self.cfg)
