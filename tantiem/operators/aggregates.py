"""Grouped aggregations. All use partial aggregation, so a hot key shuffles one row per task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collate,
    collect_list,
    concat,
    count,
    explode,
    expr,
    lit,
    sort_array,
    struct,
)

from tantiem.functions.money import ratio, total
from tantiem.functions.text import fold_case

# Swedish sort order (ending in Z, Å, Ä, Ö), ignoring case and trailing spaces.
SWEDISH_COLLATION = "sv_CI_RTRIM"


def row_count(name: str) -> Column:
    """Return a row count aggregate aliased as ``name``."""
    return expr(f"count(*) AS {name}")


def max_collated(column: str, collation: str) -> Column:
    """Return an aggregate for the maximum string under a Spark collation, in its original form.

    Ties under the collation are broken by code point, so the result does not depend on row order.
    The result is a plain string with the default collation.
    """
    sort_key = struct(
        collate(column, collation).alias("rank"), col(column).alias("spelling")
    )
    return F.max(sort_key)["spelling"]


def max_by_key(
    df: DataFrame, keys: str | Sequence[str], collation: str | None = None
) -> DataFrame:
    """Return one row per key with the maximum of every other column, computed independently.

    Strings are ordered by code point, or by a ``collation`` such as :data:`SWEDISH_COLLATION`.
    Keys are always compared exactly.
    """
    keys = [keys] if isinstance(keys, str) else keys
    max_exprs = [
        (
            max_collated(name, collation).alias(name)
            if collation and dtype == "string"
            else expr(f"max({name}) AS {name}")
        )
        for name, dtype in df.dtypes
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*max_exprs)


def share_of_total(
    df: DataFrame, keys: Sequence[str], buckets: Mapping[str, Column], amount_col: str
) -> DataFrame:
    """Sum each bucket per key and add its fraction of the key's total as ``<bucket>share``.

    Rows that match no bucket still count towards the total. Keys with a total of 0 have undefined
    shares and are dropped.
    """
    sums = [
        total(amount_col, where=condition).alias(name)
        for name, condition in buckets.items()
    ]
    shares = [ratio(name, "_total").alias(f"{name}share") for name in buckets]
    totals_df = df.groupBy(*keys).agg(total(amount_col).alias("_total"), *sums)
    return totals_df.filter("_total != 0").select(*keys, *buckets, *shares)


def list_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str, maxima: Sequence[str] = ()
) -> DataFrame:
    """Return ``value_count`` and ``value_list`` of each key's distinct non-null strings.

    Values are compared case-insensitively. The list holds the smallest variant of each value
    followed by ``;``, in ascending order. Values are deduplicated first, so a task collects no
    more for a key than the list it returns. Also returns the maximum of each column in ``maxima``.
    """
    max_exprs = [F.max(name).alias(name) for name in maxima]
    deduped_df = df.groupBy(*keys, fold_case(value_col)).agg(
        F.min(value_col).alias("spelling"), *max_exprs
    )
    sorted_values = sort_array(collect_list(concat("spelling", lit(";"))))
    return deduped_df.groupBy(*keys).agg(
        count("spelling").alias("value_count"),
        array_join(sorted_values, "").alias("value_list"),
        *max_exprs,
    )


def distinct_values_across_columns(
    df: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Return the distinct values across several columns, including null, in a single scan."""
    return df.select(explode(array(*columns)).alias(output_col)).distinct()
