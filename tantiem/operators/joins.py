"""Joins for skewed data, where a single key may account for a large share of the rows.

The library uses no broadcast hints. Spark broadcasts a side when its measured size is below
``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from tantiem.functions.columns import ColumnOrName
from tantiem.storage.scratch import materialize
from tantiem.storage.sizes import is_broadcastable, rows_per_task, wide_rows_per_task

_KEY_HASH = "_key_hash"
_ENTRY = "_entry"
_PIECE = "_piece"
_PIECES = "_pieces"
_TASK_COLUMN = "_task"
# A partition is skewed if its row count would exceed this multiple of the average.
_SKEW_FACTOR = 3


def join_skewed(
    rows: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed join partition only if both inputs come directly from a shuffle and
    nothing downstream relies on the join's partitioning. A lookup that was just aggregated or
    joined on the same keys breaks the first condition, and a subsequent aggregation breaks the
    second; the hot key then silently ends up in one task. Adding the key hash as an extra join key
    gives the join a partitioning that no adjacent operator shares. The result is the same as
    ``rows.join(lookup, keys, how)``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    left_types, right_types = (
        {name.lower(): dtype for name, dtype in df.dtypes} for df in (rows, lookup)
    )
    if mismatched_keys := [
        key for key in keys if left_types[key.lower()] != right_types[key.lower()]
    ]:
        raise TypeError(
            f"join keys must have one type on both sides: {', '.join(mismatched_keys)}"
        )
    select_exprs = ["*", f"hash({', '.join(keys)}) AS {_KEY_HASH}"]
    joined_df = rows.selectExpr(*select_exprs).join(
        lookup.selectExpr(*select_exprs), [*keys, _KEY_HASH], how
    )
    return joined_df.drop(_KEY_HASH)


def join_in_blocks(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    block_cols: Sequence[ColumnOrName],
    how: str = "inner",
) -> DataFrame:
    """Equi-join two large tables, co-locating rows with the same ``block_cols`` values.

    Shuffling by the full key scatters similar rows, which hurts compression in that shuffle and in
    every later stage. ``block_cols`` must be derived from the join keys only.

    Unless ``rows`` is small enough to broadcast, both sides are counted first. Partitions skewed
    by a hot block fall back to :func:`join_skewed`. The result is always the same as that of
    :func:`join_skewed`.
    """
    if is_broadcastable(rows):
        return join_skewed(rows, lookup, keys, how)
    spark = rows.sparkSession
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_task_rows = wide_rows_per_task(spark)
    bucket = pmod(F.hash(*block_cols), lit(num_buckets))
    buckets_df = rows.select(bucket).union(lookup.select(bucket)).toDF("slot")
    bucket_sizes = dict(buckets_df.groupBy("slot").count().collect())
    total_rows = sum(bucket_sizes.values())
    if total_rows <= max_task_rows:
        return join_skewed(rows, lookup, keys, how)
    skewed_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > max(max_task_rows, _SKEW_FACTOR * total_rows / num_buckets)
    ]
    buckets_per_task = max(
        min(
            num_buckets * max_task_rows // total_rows,
            num_buckets // spark.sparkContext.defaultParallelism,
        ),
        1,
    )
    left_df, right_df = (
        df.filter(~bucket.isin(skewed_buckets))
        .withColumn(_TASK_COLUMN, (bucket / buckets_per_task).cast("int"))
        .repartitionById(ceil(num_buckets / buckets_per_task), _TASK_COLUMN)
        for df in (rows, lookup)
    )
    # Force a sort-merge join: both sides are already co-partitioned, and a lookup that compresses
    # well is far larger than its size estimate.
    non_skewed_df = left_df.join(
        right_df.hint("merge"), [*keys, _TASK_COLUMN], how
    ).drop(_TASK_COLUMN)
    if not skewed_buckets:
        return non_skewed_df
    skewed_sides = (df.filter(bucket.isin(skewed_buckets)) for df in (rows, lookup))
    return non_skewed_df.union(join_skewed(*skewed_sides, keys, how))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: str | Sequence[str]
) -> DataFrame:
    """Left join to a lookup that may itself be skewed, as Spark can only split the left side.

    Unless the lookup is small enough to broadcast, its keys are counted first. Keys with too many
    lookup rows for one task are salted, and the matching left rows are replicated once per salt.
    Without hot keys, the plan is that of :func:`join_skewed`. The result is the same either way.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if is_broadcastable(lookup) or _find_hot_keys(lookup, keys).isEmpty():
        return join_skewed(rows, lookup, keys, "left")
    # Materialize the row ids so that salts are stable across task retries, even for duplicate rows.
    with_ids_df = lookup.dropna(subset=keys).withColumn(
        _ENTRY, monotonically_increasing_id()
    )
    entries_df = materialize(with_ids_df, "lookup-entries")
    hot_keys_df = materialize(_find_hot_keys(entries_df, keys), "hot-keys")
    num_salts = coalesce(_PIECES, lit(1))
    entries_df = join_skewed(entries_df, hot_keys_df, keys, "left")
    entries_df = entries_df.withColumn(_PIECE, pmod(xxhash64(_ENTRY), num_salts)).drop(
        _PIECES
    )
    replicated_df = join_skewed(rows, hot_keys_df, keys, "left")
    replicated_df = replicated_df.withColumn(
        _PIECE, explode(sequence(lit(0), num_salts - 1))
    )
    joined_df = join_skewed(replicated_df, entries_df, [*keys, _PIECE], "left")
    # A hot key always has matches, so an empty salt bucket must not add an unmatched row.
    return joined_df.filter(isnull(_PIECES) | isnotnull(_ENTRY)).drop(
        _ENTRY, _PIECE, _PIECES
    )


def remap_key(
    rows: DataFrame,
    mapping_df: DataFrame,
    key: str,
    target_col: str,
    scope_keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``target_col`` from ``mapping_df``, falling back to ``key``. Not applied transitively."""
    mapped_df = join_lookup(rows, mapping_df, [*scope_keys, key])
    return mapped_df.withColumn(target_col, coalesce(target_col, key))


def _find_hot_keys(lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    num_salts = F.ceil(count("*") / rows_per_task(lookup.sparkSession)).alias(_PIECES)
    return (
        lookup.dropna(subset=keys)
        .groupBy(*keys)
        .agg(num_salts)
        .filter(col(_PIECES) > 1)
    )
