"""Ingest and deduplicate the second feed, which may redeliver any line at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tantiem.operators.aggregates import row_count
from tantiem.sources import tidy
from tantiem.storage import Warehouse
from tantiem.streaming.runtime import (
    DEFAULT_STREAM_OPTIONS,
    AppendSink,
    StreamOptions,
    start,
)

FEED_LINES = "feed_lines"


def store_distinct_feed_lines(
    feed_payments: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Deduplicate the feed, appending only the first occurrence of each line to the stored table.

    ``dropDuplicates`` would shuffle all duplicates of a line to one task, whereas an aggregation
    combines them map-side. A line is new if its count in the batch equals its cumulative count.
    """
    lines_df = tidy(feed_payments, "feed_payments")
    table = warehouse.table(FEED_LINES)
    cumulative_counts_df = lines_df.groupBy(*lines_df.columns).agg(row_count("copies"))

    def append_new_lines(batch_df: DataFrame, batch_id: int) -> None:
        prior_counts_df = batch_df.groupBy(*lines_df.columns).agg(
            F.sum("copies").alias("copies")
        )
        AppendSink(table)(prior_counts_df.filter("copies = 0").drop("copies"), batch_id)

    writer = cumulative_counts_df.unionByName(
        lines_df.withColumn("copies", lit(-1))
    ).writeStream
    return start(
        writer.outputMode("update").foreachBatch(append_new_lines), table, options
    )


def distinct_feed_lines(warehouse: Warehouse) -> DataFrame:
    """Read all distinct feed lines ingested so far."""
    return warehouse.table(FEED_LINES).read()
