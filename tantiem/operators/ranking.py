"""Exact ranks and quantiles within groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p, signum, struct, when, zeroifnull

from tantiem.operators.aggregates import row_count
from tantiem.operators.joins import join_skewed

# Values in adjacent buckets differ by about 0.1%.
_BUCKETS_PER_LOG_UNIT = 1000


def rank_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct non-null value, with its rank within the group.

    Adds ``copies`` (the value's row count), ``rows_below`` and ``sum_below`` (count and sum of the
    group's smaller values), and ``group_rows`` and ``group_sum``. Null keys form their own groups.

    Values are assigned to narrow log-scale buckets, which requires no sampling and limits a group
    to tens of thousands of buckets. Each bucket is sorted independently, and only the bucket
    totals are shuffled to a single task to compute each bucket's offset.
    """
    value = col(value_col)
    bucket = floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    value_counts_df = (
        df.filter(value.isNotNull())
        .groupBy(*keys, value_col)
        .agg(row_count("copies"))
        .withColumns({"_band": struct(*keys, bucket), "_sum": value * col("copies")})
    )
    group_window = Window.partitionBy(*(f"_band.{key}" for key in keys))
    preceding_buckets = group_window.orderBy("_band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_totals_df = value_counts_df.groupBy("_band").agg(
        F.sum("copies").alias("rows"), F.sum("_sum").alias("sum")
    )
    offsets_df = bucket_totals_df.select(
        "_band",
        _running_sum("rows", preceding_buckets).alias("_rows_before"),
        _running_sum("sum", preceding_buckets).alias("_sum_before"),
        F.sum("rows").over(group_window).alias("group_rows"),
        F.sum("sum").over(group_window).alias("group_sum"),
    )
    preceding_values = (
        Window.partitionBy("_band")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return join_skewed(value_counts_df, offsets_df, "_band").select(
        *keys,
        value_col,
        "copies",
        (col("_rows_before") + _running_sum("copies", preceding_values)).alias(
            "rows_below"
        ),
        (col("_sum_before") + _running_sum("_sum", preceding_values)).alias(
            "sum_below"
        ),
        "group_rows",
        "group_sum",
    )


def quantile(value_col: str, percent: int) -> Column:
    """Return a nearest-rank percentile aggregate over the output of :func:`rank_values`."""
    reaches_percentile = (col("rows_below") + col("copies")) * 100 >= col(
        "group_rows"
    ) * percent
    return F.min(when(reaches_percentile, col(value_col)))


def _running_sum(column: str, window: WindowSpec) -> Column:
    return zeroifnull(F.sum(column).over(window))
