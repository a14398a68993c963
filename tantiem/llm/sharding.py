"""Range partitioning into shards of near-equal bytes by histogram sort (Kale and Krishnan, 1993).

Sampling balances only row counts, and only approximately. Instead, all partitions count the exact
bytes between candidate split keys (probes). Probes are added wherever a boundary is still too far
from its target, until all are within tolerance. These passes read only keys and sizes; the full
rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    lpad,
    octet_length,
    row_number,
    struct,
)

from tantiem.llm.arrays import lengths_to_offsets
from tantiem.llm.batches import add_computed_columns, checkpoint
from tantiem.llm.texts import utf8_bytes

# Shards are sorted and numbered in partitions of about this size, so no task holds a whole shard.
PART_BYTES = 256 * 2**20

# New probes per pass, divided among the buckets that are still too wide. Each gets at least three.
_NUM_PROBES = 4096
_KEY_DIGITS = 16


def document_size() -> Column:
    """Return the byte size of ``text`` plus one for a terminator. A null text has size 1."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def shard_by_bytes(
    df: DataFrame,
    keys: Sequence[Column | str],
    size: Column,
    num_shards: int,
    tolerance: float = 0.002,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Sort rows by integer ``keys``, and add their ``shard`` and consecutive ``slot`` within it.

    Each boundary is within ``tolerance`` times the mean shard size of its ideal position, or as
    close as possible without splitting a key. Rows with equal keys stay together in arbitrary
    order, so add a tie-breaker key for large groups. A null key sorts as the minimum value, and a
    null or negative size counts as 0. With too few rows, some shards are empty. Existing ``shard``
    or ``slot`` columns are replaced. ``df`` is evaluated twice and must be deterministic.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key = concat(*map(_to_sortable_hex, keys)).alias("key")
    sizes = df.select(key, greatest(size.cast("long"), lit(0)).alias("size"))
    sizes = checkpoint(sizes, "sizes")
    initial_histogram = _Histogram.count(sizes, [])
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions_per_shard = -(
        -max(
            shuffle_partitions, int(initial_histogram.bytes_below[-1]) // part_bytes + 1
        )
        // num_shards
    )
    splitters, rows_below = _find_splitters(
        sizes, initial_histogram, num_shards, partitions_per_shard, tolerance
    )
    first_slots = rows_below - np.repeat(
        rows_below[::partitions_per_shard], partitions_per_shard
    )

    def assign_partitions(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        partition_ids = _count_at_or_below(splitters, batch)
        return partition_ids, first_slots[partition_ids]

    keyed_df = df.select(struct("*").alias("row"), key)
    assigned_df = add_computed_columns(
        keyed_df, ["key"], assign_partitions, "part int, first_slot long"
    )
    index_in_partition = (
        row_number().over(Window.partitionBy("part").orderBy("key")) - 1
    )
    row = col("row").withField("shard", expr(f"int(part DIV {partitions_per_shard})"))
    row = row.withField("slot", col("first_slot") + index_in_partition)
    repartitioned_df = assigned_df.repartitionById(
        num_shards * partitions_per_shard, "part"
    )
    return repartitioned_df.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with files in slot order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


@dataclass(frozen=True)
class _Histogram:
    """The non-empty buckets between probes, with exact byte and row counts before each bucket."""

    lowest: list[str]
    highest: list[str]
    bytes_below: np.ndarray
    rows_below: np.ndarray

    @classmethod
    def count(cls, sizes: DataFrame, probes: Sequence[str]) -> _Histogram:
        if probes:
            sorted_probes = np.array(sorted(probes), "S")
            bucketed_df = add_computed_columns(
                sizes,
                ["key"],
                lambda keys: [_count_at_or_below(sorted_probes, keys)],
                "gap long",
            )
        else:
            bucketed_df = sizes.withColumn("gap", lit(0))
        aggregates = F.min("key"), F.max("key"), F.sum("size"), F.count("*")
        bucket_stats = (
            bucketed_df.groupBy("gap")
            .agg(*aggregates)
            .toArrow()
            .sort_by("gap")
            .to_pydict()
        )
        _, min_keys, max_keys, n_bytes, n_rows = bucket_stats.values()
        return cls(
            min_keys, max_keys, lengths_to_offsets(n_bytes), lengths_to_offsets(n_rows)
        )

    def probes_in(self, bucket: int, count: int) -> Iterator[str]:
        """Return evenly spaced keys above a bucket's minimum key, up to its maximum inclusive."""
        low = int(self.lowest[bucket], 16)
        high = int(self.highest[bucket], 16)
        digits = len(self.lowest[bucket])
        return (
            f"{high - (high - low) * step // count:0{digits}X}" for step in range(count)
        )


def _find_splitters(
    sizes: DataFrame,
    histogram: _Histogram,
    num_shards: int,
    partitions_per_shard: int,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first key of every partition but the first, and every partition's row offset."""
    total_bytes = int(histogram.bytes_below[-1])
    partition_ids = np.arange(1, num_shards * partitions_per_shard)
    targets = partition_ids * (total_bytes / (num_shards * partitions_per_shard))
    # Boundaries inside a shard only balance task load, so they have their own tolerance.
    max_error = (
        total_bytes
        / num_shards
        * np.where(
            partition_ids % partitions_per_shard, 0.25 / partitions_per_shard, tolerance
        )
    )
    while True:
        bytes_below, num_buckets = histogram.bytes_below, len(histogram.lowest)
        buckets = np.clip(
            np.searchsorted(bytes_below, targets, "right") - 1,
            0,
            max(num_buckets - 1, 0),
        )
        undershoot = targets - bytes_below[buckets]
        overshoot = bytes_below.take(buckets + 1, mode="clip") - targets
        wide_buckets = np.unique(buckets[np.minimum(undershoot, overshoot) > max_error])
        wide_buckets = [
            bucket
            for bucket in wide_buckets
            if histogram.lowest[bucket] != histogram.highest[bucket]
        ]
        if not wide_buckets:
            nearest = buckets + (overshoot < undershoot)
            splitters = np.array([*histogram.lowest, "G"], "S")[nearest]
            return splitters, np.append(0, histogram.rows_below[nearest])
        probes = {
            histogram.lowest[bucket]
            for bucket in np.union1d(buckets, buckets + 1)
            if bucket < num_buckets
        }
        for bucket in wide_buckets:
            probes.update(
                histogram.probes_in(bucket, max(3, _NUM_PROBES // len(wide_buckets)))
            )
        histogram = _Histogram.count(sizes, list(probes))


def _to_sortable_hex(key: Column | str) -> Column:
    """Encode an integer as order-preserving hexadecimal. "G" sorts after every encoded key."""
    min_long = lit(-(2**63))
    return lpad(F.hex(coalesce(key, min_long).bitwiseXOR(min_long)), _KEY_DIGITS, "0")


def _count_at_or_below(boundaries: np.ndarray, keys: pa.Array) -> np.ndarray:
    key_bytes, offsets = utf8_bytes(keys)
    return np.searchsorted(boundaries, key_bytes.view(f"S{offsets[1]}"), "right")
