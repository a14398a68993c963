"""DataFrame helpers for projections, schema alignment and unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct


def project(df: DataFrame, **columns: str) -> DataFrame:
    """Select the given columns or SQL expressions, aliased and ordered by keyword."""
    return df.selectExpr(*(f"{expr} AS {name}" for name, expr in columns.items()))


def extend(df: DataFrame, **columns: str) -> DataFrame:
    """Add columns from SQL expressions, named by keyword, keeping the existing columns."""
    return df.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def conform_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing ones with typed nulls."""
    existing_cols = {name.lower() for name in df.columns}
    source_exprs = {
        name: name if name.lower() in existing_cols else "NULL" for name in schema
    }
    return project(
        df, **{name: f"CAST({source_exprs[name]} AS {schema[name]})" for name in schema}
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Like :func:`union_by_name`, but prepend a column with each row's source table name."""
    return union_by_name(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def inline_rows(
    spark: SparkSession, rows: Iterable[tuple], schema: Mapping[str, str]
) -> DataFrame:
    """Build a small DataFrame of literals. Unlike ``createDataFrame``, needs no Python worker."""
    row_type = ", ".join(f"{name}: {dtype}" for name, dtype in schema.items())
    values = array(*(struct(*map(lit, row)) for row in rows))
    single_row_df = spark.range(0, 1, numPartitions=1)
    return single_row_df.select(inline(values.cast(f"array<struct<{row_type}>>")))
