"""Key counts and duplicate detection. Unlike in a join, null keys are treated as equal."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tantiem.operators.aggregates import row_count
from tantiem.operators.shape import inline_rows, project, union_with_source


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count as ``copies``. Reads only the key columns."""
    return df.groupBy(*keys).agg(row_count("copies")).filter("copies > 1")


def find_duplicate_keys_with_variants(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`find_duplicate_keys`, but also count each key's distinct rows as ``variants``."""
    variants_df = df.groupBy(*df.columns).agg(row_count("copies"))
    counts_df = variants_df.groupBy(*keys).agg(
        F.sum("copies").alias("copies"), row_count("variants")
    )
    return counts_df.filter("copies > 1")


def collect_examples(df: DataFrame, limit: int = 5) -> list[dict]:
    """Collect up to ``limit`` rows for a log message. Returns an empty list if ``df`` is empty."""
    return [row.asDict() for row in df.take(limit)]


def count_keys(key_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``row_count``, ``key_count`` and ``null_keys`` per ``table_name``, even if empty.

    Each DataFrame must contain only its table's key columns. All tables share the same two shuffles.
    """
    keys_df = union_with_source(
        {name: _combine_key_columns(df) for name, df in key_dfs.items()}, "table_name"
    )
    counts_df = (
        keys_df.groupBy("table_name", "key")
        .agg(row_count("copies"))
        .groupBy("table_name")
        .agg(
            F.sum("copies").alias("row_count"),
            row_count("key_count"),
            expr("sum(copies) FILTER (WHERE key[0] IS NULL) AS null_keys"),
        )
    )
    table_names_df = inline_rows(
        keys_df.sparkSession, zip(key_dfs), {"table_name": "string"}
    )
    return table_names_df.join(counts_df, "table_name", "left").fillna(0)


def _combine_key_columns(df: DataFrame) -> DataFrame:
    cast_exprs = ", ".join(f"CAST({name} AS string)" for name in df.columns)
    return project(df, key=f"array({cast_exprs})")
