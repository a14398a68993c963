"""Publish the grade list: one current grade per work, for downstream systems that score works."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tantiem.marts.works import LATEST_GRADE_COLUMN, get_work_grades
from tantiem.operators.aggregates import max_by_key, row_count
from tantiem.operators.shape import project
from tantiem.plans.unique import publish_if_unique
from tantiem.storage import Warehouse
from tantiem.storage.layout import range_partition_by_keys

GRADE_LIST_TABLE = "grade_list"

_KEY = ["iceworkkey"]


def publish_resolved_grades(warehouse: Warehouse, attributes_df: DataFrame) -> None:
    """Publish the grade list from attribute rows, breaking ties with the maximum grade."""
    resolved_df = max_by_key(_build_grade_list(attributes_df), _KEY)
    warehouse.table(GRADE_LIST_TABLE).replace(
        range_partition_by_keys(resolved_df, _KEY)
    )


def reload_grades(warehouse: Warehouse, attributes_df: DataFrame) -> DataFrame:
    """Publish a new grade list, or reject it entirely if it contains a duplicate work key.

    Returns the list that is published afterwards, with its ``published_version`` and
    ``offered_rows``, the number of rows for each work in the candidate list.
    """
    publish_result = publish_if_unique(
        warehouse, GRADE_LIST_TABLE, _build_grade_list(attributes_df), _KEY
    )
    candidate_counts_df = publish_result.rows.groupBy(*_KEY).agg(
        row_count("offered_rows")
    )
    table = warehouse.table(GRADE_LIST_TABLE)
    published_df = table.read().withColumn("published_version", lit(table.version()))
    return published_df.join(candidate_counts_df, _KEY, "left").fillna(
        {"offered_rows": 0}
    )


def _build_grade_list(attributes_df: DataFrame) -> DataFrame:
    return project(
        get_work_grades(attributes_df),
        iceworkkey="iceworkkey",
        grade=LATEST_GRADE_COLUMN,
    )
