"""Streaming file sources, query startup and exactly-once ``foreachBatch`` sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tantiem.session import temporary_settings, filter_unset_settings
from tantiem.sources.schemas import SOURCE_TABLES, to_ddl
from tantiem.storage import StoredTable
from tantiem.storage.warehouse import Progress

# In a MergeSink table, the column that records which micro-batch wrote each row.
BATCH_ID_COLUMN = "batch"
# One day of micro-batches at a five-minute trigger interval.
COMPACTION_INTERVAL_BATCHES = 288

_LAST_BATCH_KEY = "last stream batch"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# State that never expires must be kept on disk. Values set on the session take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Options for running a streaming query.

    Attributes:
        every: the trigger interval, such as ``"5 minutes"``. If unset, the query processes the
            available data and stops, and the next run resumes from the checkpoint.
        state_partitions: the number of state store partitions, fixed permanently by the first
            run. Defaults to the session's number of shuffle partitions.
        fold_every: the number of batches between compactions, which rewrite a merged table
            without its superseded rows.
    """

    every: str | None = None
    state_partitions: int | None = None
    fold_every: int = COMPACTION_INTERVAL_BATCHES


DEFAULT_STREAM_OPTIONS = StreamOptions()


def read_arrivals(
    spark: SparkSession, table: str, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``input_dir``, using a source table's schema."""
    reader = spark.readStream.schema(to_ddl(SOURCE_TABLES[table].columns))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def start(
    writer: DataStreamWriter, table: StoredTable, options: StreamOptions
) -> StreamingQuery:
    """Start the query that writes to ``table``. The checkpoint is stored and moves with the table."""
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", f"{table.path}/_checkpoint"
    )
    spark = table.spark
    settings = filter_unset_settings(spark, _STATE_SETTINGS)
    if options.state_partitions:
        settings[_SHUFFLE_PARTITIONS_SETTING] = options.state_partitions
    # A query copies the session's settings when it starts, so they can be restored afterwards.
    with temporary_settings(spark, settings):
        return writer.start()


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether a batch is already committed. Spark replays the last batch after a restart."""
    return batch_id <= table.progress().get(_LAST_BATCH_KEY, -1)


def batch_progress(batch_id: int) -> Progress:
    """Return the progress marker to commit with a batch, as read by :func:`is_batch_committed`."""
    return {_LAST_BATCH_KEY: batch_id}


@dataclass(frozen=True)
class AppendSink:
    """A ``foreachBatch`` sink that appends each micro-batch to a table exactly once."""

    table: StoredTable
    partition_by: Sequence[str] = ()

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.table, batch_id):
            # Evaluate the replayed batch anyway, or the query's state would not advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.append(batch_df, self.partition_by, batch_progress(batch_id))


@dataclass(frozen=True)
class MergeSink:
    """An exactly-once, merge-on-read ``foreachBatch`` sink whose write cost scales with batch size.

    Rows are appended with their batch ID, and :meth:`current` filters out superseded rows.
    Every ``fold_every`` batches the table is compacted to its current rows.

    Attributes:
        table: the target table.
        resolve: a function that takes the rows of all batches and returns those to keep.
    """

    table: StoredTable
    resolve: Callable[[DataFrame], DataFrame]
    fold_every: int = COMPACTION_INTERVAL_BATCHES

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = batch_df.withColumn(BATCH_ID_COLUMN, lit(batch_id).cast("long"))
        if (
            not batch_id
            or batch_id % self.fold_every
            or is_batch_committed(self.table, batch_id)
        ):
            AppendSink(self.table)(changes.hint("rebalance"), batch_id)
        else:
            # Materialize first: resolve may read its input twice, and a batch must run only once.
            changes = self.table.read(self.table.draft(changes))
            compacted = self.resolve(self.table.read().unionByName(changes))
            self.table.replace(compacted, progress=batch_progress(batch_id))

    def current(self) -> DataFrame:
        """Return the merged rows of all batches so far."""
        return self.resolve(self.table.read()).drop(BATCH_ID_COLUMN)


def upsert_by_key(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that keeps the latest row per key. Null is a valid key value."""

    def keep_latest(df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*df.drop(*keys).columns), BATCH_ID_COLUMN).alias(
            "newest"
        )
        return df.groupBy(*keys).agg(latest_row).select(*keys, "newest.*")

    return keep_latest
