"""Streaming aggregation of reported usage by week of use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, trunc
from pyspark.sql.streaming import StreamingQuery

from tantiem.functions.dates import date_of_use
from tantiem.operators.aggregates import row_count
from tantiem.sources import tidy
from tantiem.storage import Warehouse
from tantiem.streaming.runtime import (
    DEFAULT_STREAM_OPTIONS,
    MergeSink,
    StreamOptions,
    upsert_by_key,
    start,
)

USAGE_WEEKS = "usage_weeks"
# A row is late if it is delivered at least this many calendar years after the date of use.
LATE_AFTER_YEARS = 2

_KEY = ["week_start", "selecttype"]


def maintain_usage_weeks(
    report_rows: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Upsert counts per week of use (starting on Monday) and reporting system.

    There is no watermark, so late data can update any week.
    """
    weekly_counts = (
        tidy(report_rows, "report_rows")
        .withColumn("week_start", trunc(date_of_use("dateofuse"), "week"))
        .filter("week_start IS NOT NULL")
        .groupBy(*_KEY)
        .agg(
            row_count("row_count"),
            expr(
                f"count_if(load_year - year(dateofuse) >= {LATE_AFTER_YEARS}) AS late_rows"
            ),
            F.min("dateofuse").alias("first_use"),
            F.max("dateofuse").alias("last_use"),
        )
    )
    table = warehouse.table(USAGE_WEEKS)
    sink = MergeSink(table, upsert_by_key(_KEY), options.fold_every)
    return start(
        weekly_counts.writeStream.outputMode("update").foreachBatch(sink),
        table,
        options,
    )


def usage_weeks(warehouse: Warehouse) -> DataFrame:
    """Return the weekly counts for all report rows streamed so far."""
    return MergeSink(warehouse.table(USAGE_WEEKS), upsert_by_key(_KEY)).current()
