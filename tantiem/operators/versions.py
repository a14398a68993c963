"""Operators for versioned data, where an entity has one or more tied snapshots per version.

The latest version is found by aggregation, because a window over the raw snapshots would sort all
snapshots of a hot key in one task. Window functions are only applied to data that has already been
reduced to a few rows per entity and version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    isnull,
    lag,
    last,
    lead,
    max_by,
    row_number,
    struct,
)

from tantiem.operators.aggregates import max_by_key
from tantiem.operators.joins import join_skewed
from tantiem.operators.shape import union_by_name


def keep_latest_version(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Return the rows at each key's latest version. Keeps ties; drops null keys and versions."""
    latest_df = max_by_key(df.select(key, version_col), key)
    return join_skewed(df, latest_df, [key, version_col], "left_semi").select(
        *df.columns
    )


def drop_superseded(df: DataFrame, key: str, sequence_col: str) -> DataFrame:
    """Drop rows below their key's highest sequence. Keeps ties, null keys and null sequences."""
    max_sequence_df = df.groupBy(key).agg(F.max(sequence_col).alias("_highest"))
    joined_df = join_skewed(df, max_sequence_df, key, "left")
    return joined_df.filter(f"({sequence_col} < _highest) IS NOT TRUE").select(
        *df.columns
    )


def get_latest_state(
    df: DataFrame, keys: Sequence[str], version_col: str, collation: str | None = None
) -> DataFrame:
    """Return one row per key at its latest version, merging ties by each column's maximum.

    Null keys form their own group; rows with a null version are ignored.
    """
    states_df = max_by_key(
        df.filter(f"{version_col} IS NOT NULL"), [*keys, version_col], collation
    )
    state = struct(*(name for name in states_df.columns if name not in keys))
    latest_df = states_df.groupBy(*keys).agg(max_by(state, version_col).alias("_state"))
    return latest_df.select(*keys, "_state.*")


def build_validity_periods(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Collapse consecutive versions with unchanged values into validity periods (SCD Type 2).

    Tied snapshots are merged by each column's maximum. Adds ``valid_from``, ``valid_until`` (the
    start of the next period, null for the last) and ``snapshots`` (the number of versions in the
    period). Null keys and versions are ignored.
    """
    value_cols = [name for name in df.columns if name not in (key, version_col)]
    states_df = max_by_key(df.dropna(subset=[key, version_col]), [key, version_col])
    window = Window.partitionBy(key).orderBy(version_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state = struct(*value_cols)
    period_starts_df = states_df.withColumns(
        {
            "_begins": ~state.eqNullSafe(lag(state).over(window)),
            "_position": row_number().over(window),
            "_end": count("*").over(full_window) + 1,
        }
    ).filter("_begins")
    next_position = coalesce(lead("_position").over(window), "_end")
    return period_starts_df.select(
        key,
        col(version_col).alias("valid_from"),
        lead(version_col).over(window).alias("valid_until"),
        *value_cols,
        (next_position - col("_position")).alias("snapshots"),
    )


def add_as_of_and_current_value(
    df: DataFrame, history_df: DataFrame, key: str, version_col: str, value_col: str
) -> DataFrame:
    """Add ``<value_col>_then`` (as of each row's version) and ``<value_col>_now`` (the latest).

    ``history_df`` must have at most one non-null value per key and version, and ``df`` must be
    aggregated to a few rows per key and version. The two are unioned and forward-filled, which
    avoids joining each row to its key's full history.
    """
    changes_df = history_df.select(key, version_col, value_col).dropna()
    window = Window.partitionBy(key).orderBy(
        asc_nulls_first(version_col), isnull(value_col)
    )
    as_of_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_value = last(value_col, ignorenulls=True)
    filled_df = union_by_name([df, changes_df]).withColumns(
        {
            f"{value_col}_then": last_value.over(as_of_window),
            f"{value_col}_now": last_value.over(full_window),
        }
    )
    return filled_df.filter(isnull(value_col)).drop(value_col)
