"""Uniform star schema access for reports and audits, with or without a loaded warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tantiem.marts import facts
from tantiem.sources import Sources
from tantiem.storage import Warehouse

TableBuilder = Callable[[SparkSession, str], DataFrame]


class Star:
    """Fact and dimension tables, read from ``warehouse_dir`` if given, else built from sources."""

    def __init__(
        self, spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
    ):
        self.sources = Sources(spark, source_dir)
        self._warehouse = Warehouse(spark, warehouse_dir) if warehouse_dir else None

    def read(self, builder: TableBuilder) -> DataFrame:
        """Read or build the table for ``builder``. Stored tables are named after their builder."""
        if self._warehouse:
            return self._warehouse.table(builder.__name__).read()
        return builder(self.sources.spark, self.sources.folder)

    def payments(self, by_report: bool = False) -> DataFrame:
        """Return the payment fact table.

        When building from sources, ``by_report`` co-locates the rows of each report.
        """
        if by_report and not self._warehouse:
            return self.read(facts.payments_by_report)
        return self._fact(facts.fact_payments, "payments")

    def reservations(self) -> DataFrame:
        """Return the reservation fact table."""
        return self._fact(facts.fact_reservations, "reservations")

    def _fact(self, builder: TableBuilder, source: str) -> DataFrame:
        """Read a fact table, raising if the stored table is missing a source load year.

        Reports cover all years, so they cannot use a partially loaded table.
        """
        df = self.read(builder)
        if self._warehouse:
            self._warehouse.table(builder.__name__).require(
                self.sources.load_years(source)
            )
        return df
