"""Yearly load pipeline from the source tables to the star schema."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tantiem.functions.money import total
from tantiem.operators.aggregates import row_count
from tantiem.operators.shape import project, union_with_source
from tantiem.plans.dimensions import (
    STAGING_BASED_DIMENSIONS,
    DIMENSION_SOURCES,
    DIMENSIONS,
    get_dimension_builders,
    store_dimensions,
)
from tantiem.plans.facts import FACTS, Fact
from tantiem.plans.staging import (
    DEFAULT_YEAR,
    STAGING_SOURCES,
    store_staging,
    read_staging,
)
from tantiem.plans.unique import Offer
from tantiem.session import run_concurrently
from tantiem.sources import Sources
from tantiem.storage import Warehouse

log = logging.getLogger(__name__)


def load_warehouse_year(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    year: int = DEFAULT_YEAR,
    case_insensitive: bool = False,
    collation: str | None = None,
) -> DataFrame:
    """Load one year into the warehouse and return its totals by area and type of right.

    Staging is written first. Dimensions, payments and reservations are independent of each other
    and then load concurrently. If a global staging table is rejected, its dimension keeps its
    previous version, but the facts are still loaded. ``case_insensitive`` and ``collation``
    behave as they do in the individual stages.
    """
    sources = Sources(spark, source_dir, case_insensitive)
    warehouse = Warehouse(spark, warehouse_dir)
    sources.verify({*STAGING_SOURCES, *DIMENSION_SOURCES, "reservations"})
    staging = store_staging(sources, warehouse, year)
    _, payments, reservations = run_concurrently(
        spark,
        [
            partial(_store_dimensions, sources, warehouse, staging, collation),
            *(partial(_store_fact, fact, sources, warehouse, year) for fact in FACTS),
        ],
    )
    return totals_by_area_and_right(payments, reservations)


def totals_by_area_and_right(payments: DataFrame, reservations: DataFrame) -> DataFrame:
    """Aggregate line counts and gross-to-net amounts by fact table, area and type of right."""
    payment_amounts = project(
        payments,
        DistAreaCodeKey="DistAreaCodeKey",
        TypeOfRight="TypeOfRight",
        gross="AmountToDistribute",
        commission="CommissionAmount",
        deductions="DeductAmountTot",
        net="AmountDistributed",
    )
    reservation_amounts = project(
        reservations,
        DistAreaCodeKey="DistAreaCodeKey",
        gross="AmountToReserve",
        commission="CommissionAmount",
        net="AmountReserved",
    )
    sum_exprs = [
        total(name).alias(name) for name in ("gross", "commission", "deductions", "net")
    ]
    combined = union_with_source(
        {"payments": payment_amounts, "reservations": reservation_amounts}, "fact"
    )
    return combined.groupBy("fact", "DistAreaCodeKey", "TypeOfRight").agg(
        row_count("line_count"), *sum_exprs
    )


def _store_dimensions(
    sources: Sources,
    warehouse: Warehouse,
    staging: Mapping[str, Offer],
    collation: str | None,
) -> None:
    builders = get_dimension_builders(
        sources, DIMENSIONS, lambda name: staging[name].rows, collation
    )
    for dimension, (staging_table, _) in STAGING_BASED_DIMENSIONS.items():
        if not staging[staging_table].accepted:
            log.warning(
                "%s is held back because %s was refused", dimension, staging_table
            )
            del builders[dimension]
    store_dimensions(warehouse, builders)


def _store_fact(
    fact: Fact, sources: Sources, warehouse: Warehouse, year: int
) -> DataFrame:
    lookups = fact.lookups(read_staging(warehouse, year, sources.case_blind))
    return fact.store(warehouse, sources.read(fact.source), lookups, year)
