"""File layout helpers that enable data skipping based on Parquet footer metadata."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from tantiem.functions.columns import ColumnOrName, column
from tantiem.storage.sizes import rows_per_task, wide_rows_per_task

# Bloom filters skip whole row groups, so use a quarter of the default row group size.
ROW_GROUP_BYTES = 32 * 2**20

# Partitions are hashed into this many buckets to bound the row counts collected to the driver.
_CELL_SLOTS = 2048
# Rows whose index within a file differs only in this many low bits form a block. A block's rows
# in the same partition are assigned to the same task.
_STRETCH_BITS = 8


def range_partition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows so that they are ordered by key across files.

    A hot key is spread over adjacent files by row hash, and large groups of duplicate rows by
    their input partition ID. Unlike a random salt, both are deterministic across task retries.
    """
    tie_breakers = [xxhash64(*df.columns), spark_partition_id()]
    return df.repartitionByRange(*keys, *tie_breakers).sortWithinPartitions(*keys)


def cluster_by_partition(
    df: DataFrame,
    partition_cols: Sequence[ColumnOrName],
    then_by: Sequence[str] = (),
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Rebalance rows by ``partition_cols``, such as year and month, and sort within partitions.

    Adaptive execution splits large partitions and coalesces small ones, giving evenly sized files.
    Unlike a global sort, this needs no sampling pass, which would compute the input twice.
    ``transform`` is applied just before the sort, so the columns it derives are not shuffled.
    """
    temp_cols = [f"_cell{index}" for index in range(len(partition_cols))]
    keyed_df = df.withColumns(dict(zip(temp_cols, map(column, partition_cols))))
    rebalanced_df = keyed_df.hint("rebalance", *temp_cols).drop(*temp_cols)
    return (
        transform(rebalanced_df) if transform else rebalanced_df
    ).sortWithinPartitions(*partition_cols, *then_by)


def assign_write_tasks(
    parquet_df: DataFrame, partition_cols: Sequence[str]
) -> tuple[Column, int]:
    """Return the write task ID for each row of a Parquet-backed DataFrame, and the task count.

    As in :func:`cluster_by_partition`, large partitions are split and small ones coalesced. Here
    the task ID is known before the shuffle, so related data can be co-partitioned with each row.
    """
    spark = parquet_df.sparkSession
    bucket = pmod(F.hash(*partition_cols), lit(_CELL_SLOTS))
    counts_by_bucket = dict(parquet_df.groupBy(bucket).count().collect())
    bucket_sizes = [
        counts_by_bucket.get(bucket_id, 0) for bucket_id in range(_CELL_SLOTS)
    ]
    total_rows = max(sum(bucket_sizes), 1)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_tasks = max(
        ceil(total_rows / wide_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )
    num_tasks = max(
        min(target_tasks, shuffle_partitions), ceil(total_rows / rows_per_task(spark))
    )
    bucket_offset, bucket_size = (
        expr(f"array({', '.join(f'{value}L' for value in values)})")[bucket]
        for values in (accumulate(bucket_sizes, initial=0), bucket_sizes)
    )
    block_hash = xxhash64(
        "_metadata.file_name", shiftright("_metadata.row_index", _STRETCH_BITS)
    )
    return (
        (bucket_offset + pmod(block_hash, bucket_size)) / ceil(total_rows / num_tasks)
    ).cast("int"), num_tasks


def bloom_filter_options(columns: Sequence[str]) -> dict[str, object]:
    """Return Parquet writer options that let point lookups on these columns skip row groups.

    Min/max statistics only help for the sort column. A bloom filter works for any column and is
    sized adaptively to the row group's distinct values. Dictionary encoding is disabled because
    Parquet omits the filter for such columns, and a dictionary is several times larger to read.
    """
    options = {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.bloom.filter.adaptive.enabled": True,
    }
    for name in columns:
        options[f"parquet.bloom.filter.enabled#{name}"] = True
        options[f"parquet.bloom.filter.candidates.number#{name}"] = 12
        options[f"parquet.enable.dictionary#{name}"] = False
    return options
