"""Maintain the latest snapshot of every work by upserting yearly deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

from tantiem.sources import Sources, Years
from tantiem.storage import Warehouse

WORK_VERSIONS = "work_versions"

_DESCRIPTIVE_COLUMNS = ("worktitle", "workduration", "iceworkkeyorig")


def upsert_work_snapshots(warehouse: Warehouse, delivery_df: DataFrame) -> None:
    """Upsert work snapshots into the stored table, reading only the delivery and that table.

    A snapshot from a newer run replaces the stored one, a snapshot from the same run is merged with
    it column by column, and a snapshot from an older run is ignored. The upsert is idempotent and
    does not depend on the order of deliveries.
    """
    table = warehouse.table(WORK_VERSIONS)
    snapshots_df = delivery_df.dropna(
        subset=["iceworkkey", "distributionkey"]
    ).selectExpr(
        "iceworkkey",
        "distributionkey",
        *_DESCRIPTIVE_COLUMNS,
        "load_year AS inserted_year",
        "load_year AS version_year",
    )
    if table.exists():
        snapshots_df = snapshots_df.unionByName(table.read())
    per_run_df = snapshots_df.groupBy("iceworkkey", "distributionkey").agg(
        *(F.max(name).alias(name) for name in _DESCRIPTIVE_COLUMNS),
        *(F.min(name).alias(name) for name in ("inserted_year", "version_year")),
    )
    version_struct = struct("distributionkey", *_DESCRIPTIVE_COLUMNS, "version_year")
    latest_df = per_run_df.groupBy("iceworkkey").agg(
        max_by(version_struct, "distributionkey").alias("latest"),
        F.min("inserted_year").alias("inserted_year"),
    )
    table.replace(latest_df.select("*", "latest.*").select(*snapshots_df.columns))


def load_work_versions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    years: Years | None = None,
) -> DataFrame:
    """Upsert the work snapshots of all or selected load years into the table of latest versions.

    ``inserted_year`` is the first load year that delivered a work, and ``version_year`` is the
    first that delivered its latest run.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    sources.verify(["work_history"])
    upsert_work_snapshots(warehouse, sources.read("work_history", "work", years))
    return warehouse.table(WORK_VERSIONS).read()
