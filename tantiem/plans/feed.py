"""Load the second payment feed and its two dimensions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tantiem.marts.feed import (
    build_feed_fact,
    fact_feed_payments,
    feed_work_map,
    map_feed_holders,
)
from tantiem.marts.runs import feed_distribution, feed_process
from tantiem.marts.star import TableBuilder
from tantiem.plans.catalogue import get_catalogue_table, copy_catalogue_kind
from tantiem.session import run_concurrently
from tantiem.sources import Sources
from tantiem.storage import Warehouse, materialize
from tantiem.storage.layout import range_partition_by_keys

FEED_FACT_TABLE = fact_feed_payments.__name__
FEED_SOURCES = ("feed_payments", "catalogue_records", "process_records", "code_lists")


def load_second_feed(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    case_blind: bool = False,
) -> DataFrame:
    """Store the second feed mapped to catalogue IDs, plus its runs and processes; return the fact.

    Holder names come from the warehouse's copy of the catalogue, so every name the fact references
    exists there. The copy is created first if it is missing. With ``case_blind``, reference types
    are matched case-insensitively, so "ndref" also links a work.
    """
    sources = Sources(spark, source_dir, case_blind)
    warehouse = Warehouse(spark, warehouse_dir)
    sources.verify(FEED_SOURCES)
    run_concurrently(
        spark,
        [
            partial(_store_fact, sources, warehouse),
            partial(_store_by_run, sources, warehouse, feed_distribution),
            partial(_store_by_run, sources, warehouse, feed_process),
        ],
    )
    return warehouse.table(FEED_FACT_TABLE).read()


def _store_fact(sources: Sources, warehouse: Warehouse) -> None:
    names_table = get_catalogue_table(warehouse, "holder_name")
    if not names_table.exists():
        copy_catalogue_kind(sources, warehouse, "holder_name")
    holder_map_df = map_feed_holders(
        sources.read("catalogue_records", "holder_link"), names_table.read()
    )
    work_map_df = feed_work_map(sources.spark, sources)
    # Materialize the mappings, or hot key detection before each join would recompute their joins.
    work_map_df = materialize(work_map_df, "feed-works")
    holder_map_df = materialize(holder_map_df, "feed-holders")
    fact_df = build_feed_fact(sources.read("feed_payments"), work_map_df, holder_map_df)
    warehouse.table(FEED_FACT_TABLE).replace(fact_df)


def _store_by_run(sources: Sources, warehouse: Warehouse, build: TableBuilder) -> None:
    df = build(sources.spark, sources.folder)
    warehouse.table(build.__name__).replace(range_partition_by_keys(df, ["DistKey"]))
