"""Export both feeds' payments denormalised, for tools that cannot join the star schema safely."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tantiem import marts
from tantiem.marts.star import Star
from tantiem.operators.aggregates import max_by_key
from tantiem.operators.joins import join_skewed
from tantiem.operators.shape import project, union_with_source
from tantiem.session import run_concurrently
from tantiem.storage import Warehouse, materialize
from tantiem.storage.layout import assign_write_tasks
from tantiem.storage.sizes import is_broadcastable
from tantiem.storage.warehouse import COMPRESSION

PAYMENT_DETAIL_TABLE = "payment_detail"

_PARTITION_COLUMNS = ["feed", "DistKey"]
_TASK_COLUMN = "_task"
_EXPORT_COLUMNS = (
    "feed load_year DistKey DistDesc DistDate DistAreaCodeKey DistAreaDesc ProcessKey UsageKey"
    " IceWorkKey WorkTitle IceIPBaseKey IceIPNameKey IPInfoName SocietyCode SocietyName"
    " CountryOfUseCode CountryNameEng ProductionKey ProductionName MandateID MandateName CAECode"
    " TypeOfRight DateOfUse SharePrc AmountToDistribute CommissionAmount DeductAmountTot"
    " AmountDistributed"
).split()


def export_payment_detail(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store and return every row of both payment facts, enriched with dimension labels.

    A key with several dimension rows gets the maximum of each label, so the joins neither drop nor
    duplicate rows. If a warehouse is given, the facts and dimensions are read from it. The output
    is partitioned by feed and distribution run, so each run can be read on its own.
    """
    star = Star(spark, source_dir, warehouse_dir)
    steps = [partial(_deduplicate_labels, *item) for item in _labels(star).items()]
    payments_df, *labels = run_concurrently(
        spark, [partial(_materialize_fact_rows, star), *steps]
    )
    table = Warehouse(spark, warehouse_dir).table(PAYMENT_DETAIL_TABLE)
    table.replace(
        _join_labels(payments_df, labels).select(*_EXPORT_COLUMNS), _PARTITION_COLUMNS
    )
    return table.read()


def _materialize_fact_rows(star: Star) -> DataFrame:
    """Materialize the exported columns of both facts, since their keys are read more than once."""
    payments_df = _union_feeds(
        star.payments(by_report=True), star.read(marts.fact_feed_payments)
    )
    export_df = payments_df.select(
        *(name for name in _EXPORT_COLUMNS if name in payments_df.columns)
    )
    return materialize(export_df, "unlabelled-payments", compression=COMPRESSION)


def _join_labels(
    payments_df: DataFrame, labels: Iterable[tuple[list[str], DataFrame]]
) -> DataFrame:
    """Shuffle the payments once into their write tasks, and join the labels each task needs.

    Each label is transferred once per task rather than once per row, and hot keys cause no skew.
    """
    task_id, num_tasks = assign_write_tasks(payments_df, _PARTITION_COLUMNS)
    assigned_df = payments_df.withColumn(_TASK_COLUMN, task_id)
    result_df = assigned_df.repartitionById(num_tasks, _TASK_COLUMN)
    for join_keys, labels_df in labels:
        if is_broadcastable(labels_df):
            result_df = result_df.join(labels_df, join_keys, "left")
        else:
            task_labels_df = join_skewed(
                assigned_df.select(*join_keys, _TASK_COLUMN).distinct(),
                labels_df,
                join_keys,
            )
            copartitioned_df = task_labels_df.repartitionById(
                num_tasks, _TASK_COLUMN
            ).hint("shuffle_hash")
            result_df = result_df.join(
                copartitioned_df, [*join_keys, _TASK_COLUMN], "left"
            )
    return result_df


def _deduplicate_labels(key: str, labels: DataFrame) -> tuple[list[str], DataFrame]:
    """Return the join keys and one row of labels per key.

    The labels are materialized so that Spark bases its broadcast decision on their actual size.
    """
    join_keys = [key, "feed"] if "feed" in labels.columns else [key]
    return join_keys, materialize(max_by_key(labels, join_keys), "labels")


def _labels(star: Star) -> dict[str, DataFrame]:
    """Return the label lookup table for each join key."""

    def read_catalogue(kind: str, **columns: str) -> DataFrame:
        return project(star.sources.read("catalogue_records", kind), **columns)

    distribution_dfs = (
        star.read(builder)
        for builder in (marts.dim_distribution, marts.feed_distribution)
    )
    names_df = star.read(marts.dim_rights_holder_name)
    countries_df = star.read(marts.dim_country)
    return {
        "IceWorkKey": _union_feeds(
            star.read(marts.dim_work).select("IceWorkKey", "WorkTitle").distinct(),
            read_catalogue("header", IceWorkKey="workkey", WorkTitle="label"),
        ),
        "IceIPNameKey": _union_feeds(
            project(names_df, IceIPNameKey="IPNameKey", IPInfoName="IPInfoName"),
            read_catalogue("holder_name", IceIPNameKey="ipnamekey", IPInfoName="label"),
        ),
        "ProductionKey": star.read(marts.dim_production).select(
            "ProductionKey", "ProductionName"
        ),
        "DistKey": _union_feeds(
            *(df.select("DistKey", "DistDesc", "DistDate") for df in distribution_dfs)
        ),
        "DistAreaCodeKey": star.read(marts.dim_area).select(
            "DistAreaCodeKey", "DistAreaDesc"
        ),
        "SocietyCode": star.read(marts.dim_society).select(
            "SocietyCode", "SocietyName"
        ),
        "CountryOfUseCode": countries_df.selectExpr(
            "CountryCode AS CountryOfUseCode", "CountryNameEng"
        ),
        "MandateID": star.read(marts.dim_mandate).selectExpr(
            "MandateId AS MandateID", "MandateName"
        ),
    }


def _union_feeds(main_df: DataFrame, second_df: DataFrame) -> DataFrame:
    return union_with_source({"main": main_df, "second": second_df}, "feed")
