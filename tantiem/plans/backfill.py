"""Resumable backfill of both fact tables for all years.

A unit of work is one fact table for one year. Its attempt number is committed together with its
rows, so a partially written year never counts as complete and a restart needs no other state.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnull, lit

from tantiem.functions.money import total
from tantiem.marts.staging import staging_from_sources
from tantiem.operators.shape import inline_rows, project, union_by_name
from tantiem.plans.facts import FACT_SOURCES, FACTS
from tantiem.session import in_background
from tantiem.sources import Sources
from tantiem.sources.schemas import INT, TEXT
from tantiem.storage import Warehouse

_ATTEMPT_MARKER_PREFIX = "backfill attempt for "


def get_completed_units(warehouse: Warehouse) -> dict[tuple[int, str], int]:
    """Return the attempt number of each completed unit, keyed by load year and fact."""
    return {
        (int(marker.removeprefix(_ATTEMPT_MARKER_PREFIX)), fact.source): attempt
        for fact in FACTS
        for marker, attempt in warehouse.table(fact.table).progress().items()
        if marker.startswith(_ATTEMPT_MARKER_PREFIX)
    }


def run_attempt(
    sources: Sources, warehouse: Warehouse, max_units: int | None = None
) -> None:
    """Load the pending units, oldest year first, stopping after ``max_units`` if given."""
    sources.verify(FACT_SOURCES)
    for fact in FACTS:
        warehouse.table(fact.table).update_views()
    completed_units = get_completed_units(warehouse)
    attempt = max(completed_units.values(), default=0) + 1
    years = sorted({year for fact in FACTS for year in sources.load_years(fact.source)})
    units = [(year, fact) for year in years for fact in FACTS]
    pending_units = [
        (year, fact)
        for year, fact in units
        if (year, fact.source) not in completed_units
    ][:max_units]

    # Prefetch lookups separately for each year, so that a bad record does not fail earlier years.
    lookup_tasks = [
        partial(fact.lookups, staging_from_sources(sources, year))
        for year, fact in pending_units
    ]
    with in_background(sources.spark, lookup_tasks) as futures:
        for (year, fact), future in zip(pending_units, futures):
            progress = {f"{_ATTEMPT_MARKER_PREFIX}{year}": attempt}
            fact.store(
                warehouse, sources.read(fact.source), future.result(), year, progress
            )


def get_backfill_status(warehouse: Warehouse) -> DataFrame:
    """Return the attempt number, stored row count and total amount of each completed unit."""
    units = [
        (year, fact, attempt)
        for (year, fact), attempt in get_completed_units(warehouse).items()
    ]
    markers_df = inline_rows(
        warehouse.spark, units, {"load_year": INT, "fact": TEXT, "attempt": INT}
    )
    # Aggregate the markers together with the stored rows so that empty units are reported too.
    dfs = [markers_df.withColumn("amount", lit(0))]
    for fact in FACTS:
        if (table := warehouse.table(fact.table)).exists():
            stored_df = project(table.read(), load_year="load_year", amount=fact.net)
            dfs.append(stored_df.withColumn("fact", lit(fact.source)))
    grouped = union_by_name(dfs).groupBy("load_year", "fact")
    return grouped.agg(
        F.max("attempt").alias("attempt"),
        count_if(isnull("attempt")).alias("row_count"),
        total("amount").alias("amount"),
    ).filter("attempt IS NOT NULL")


def backfill_facts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    max_units: int | None = None,
    case_insensitive: bool = False,
) -> DataFrame:
    """Load both fact tables for each year not yet backfilled, and return the overall status."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_attempt(Sources(spark, source_dir, case_insensitive), warehouse, max_units)
    return get_backfill_status(warehouse)


def backfill_with_restart(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    max_units: int = 3,
) -> DataFrame:
    """Backfill in two attempts: stop after ``max_units``, then resume with the remaining units."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_attempt(Sources(spark, source_dir), warehouse, max_units)
    return backfill_facts(spark, source_dir, warehouse.root)
