"""Streaming maintenance of rights holder totals and latest snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from tantiem.functions.money import totals
from tantiem.operators.aggregates import row_count
from tantiem.operators.versions import keep_latest_version
from tantiem.sources import tidy
from tantiem.storage import Warehouse
from tantiem.streaming.runtime import (
    DEFAULT_STREAM_OPTIONS,
    MergeSink,
    StreamOptions,
    upsert_by_key,
    start,
)

HOLDER_TOTALS = "holder_totals"
HOLDER_SNAPSHOTS = "holder_snapshots"

_HOLDER, _RUN = "iceipbasekey", "distributionkey"
_TOTALS_KEY = ["load_year", _HOLDER]


def maintain_holder_totals(
    payments: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Upsert each holder's yearly paid and withheld totals as payment lines arrive."""
    running_totals = payments.groupBy(*_TOTALS_KEY).agg(
        row_count("line_count"),
        count_if(col("amount") < 0).alias("reversals"),
        *totals(paid="amount", withheld="deductamount"),
        F.max("distributionkey").alias("latest_run"),
    )
    table = warehouse.table(HOLDER_TOTALS)
    sink = MergeSink(table, upsert_by_key(_TOTALS_KEY), options.fold_every)
    return start(
        running_totals.writeStream.outputMode("update").foreachBatch(sink),
        table,
        options,
    )


def holder_totals(warehouse: Warehouse) -> DataFrame:
    """Return the totals per load year and holder for all payment lines streamed so far."""
    return MergeSink(
        warehouse.table(HOLDER_TOTALS), upsert_by_key(_TOTALS_KEY)
    ).current()


def maintain_holder_snapshots(
    holder_history: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Keep the snapshots from each holder's latest run, including ties, regardless of arrival order.

    The target table is the only state, so a holder's tied rows are never collected in one place.
    """
    snapshots = tidy(holder_history, "holder_history", "holder").drop("load_year")
    table = warehouse.table(HOLDER_SNAPSHOTS)
    sink = MergeSink(table, _keep_latest_snapshots, options.fold_every)
    writer = snapshots.dropna(subset=[_HOLDER, _RUN]).writeStream
    return start(writer.foreachBatch(sink), table, options)


def latest_holder_snapshots(warehouse: Warehouse) -> DataFrame:
    """Return each holder's latest snapshots among those streamed so far."""
    return MergeSink(
        warehouse.table(HOLDER_SNAPSHOTS), _keep_latest_snapshots
    ).current()


def _keep_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    return keep_latest_version(snapshots, _HOLDER, _RUN)
