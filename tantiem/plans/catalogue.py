"""Load the work catalogue into the warehouse, range-partitioned for key lookups."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tantiem.operators.shape import union_with_source
from tantiem.session import run_concurrently
from tantiem.sources import SOURCE_TABLES, Sources
from tantiem.storage import StoredTable, Warehouse
from tantiem.storage.layout import range_partition_by_keys

# Catalogue record kinds to copy, mapped to the sort key of each table.
CATALOGUE_SORT_KEYS = {
    "header": "workkey",
    "artist": "workkey",
    "holder_name": "ipnamekey",
    "work_share": "workkey",
    "title": "workkey",
    "reference": "workkey",
}


def get_catalogue_table(warehouse: Warehouse, kind: str) -> StoredTable:
    """Return the warehouse table for one kind of catalogue record."""
    return warehouse.table(f"catalogue_{kind}")


def copy_catalogue_kind(
    sources: Sources, warehouse: Warehouse, kind: str
) -> StoredTable:
    """Overwrite the table for one record kind with the raw, untrimmed source values."""
    columns = SOURCE_TABLES["catalogue_records"].relation(kind)
    records_df = (
        sources.raw("catalogue_records").filter(col("kind") == kind).select(*columns)
    )
    table = get_catalogue_table(warehouse, kind)
    table.replace(range_partition_by_keys(records_df, [CATALOGUE_SORT_KEYS[kind]]))
    return table


def load_catalogue(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Copy the six work catalogue tables and return the union of their stored rows."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    sources.verify(["catalogue_records"])
    copy_tasks = [
        partial(copy_catalogue_kind, sources, warehouse, kind)
        for kind in CATALOGUE_SORT_KEYS
    ]
    tables = run_concurrently(spark, copy_tasks)
    return union_with_source(
        {table.name: table.read() for table in tables}, "table_name"
    )
