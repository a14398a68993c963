"""Test helpers for writing source tables and comparing results."""

from __future__ import annotations

import math
import random
from collections import Counter
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tantiem.session import temporary_settings
from tantiem.sources import SOURCE_TABLES, schemas
from tantiem.storage import StoredTable

_ARROW_TYPES = {
    schemas.INT: pa.int32(),
    schemas.LONG: pa.int64(),
    schemas.TEXT: pa.string(),
    schemas.DATE: pa.date32(),
    schemas.TIMESTAMP: pa.timestamp("us"),
    schemas.MONEY: pa.decimal128(19, 4),
    schemas.SHARE: pa.decimal128(9, 4),
    schemas.PERCENT: pa.decimal128(5, 2),
}


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def source_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table in the source schema. ``load_year`` defaults to 2017, the rest to null."""
    column_types = SOURCE_TABLES[table_name].columns
    assert {name for row in rows for name in row} <= set(column_types)
    columns = {}
    for name, type_ in column_types.items():
        values = [row.get(name, 2017 if name == "load_year" else None) for row in rows]
        if type_.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[type_])
    return pa.table(columns)


def write_sources(output_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables as Parquet. Tables with no rows supplied are written empty."""
    assert set(tables) <= set(SOURCE_TABLES)
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SOURCE_TABLES:
        pq.write_table(
            source_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def read_source(source_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()


def write_dirty_sources(source_dir: str, output_dir: Path, seed: int = 7) -> str:
    """Copy the source tables, injecting nulls, duplicate rows and duplicate keys for testing."""
    rng = random.Random(seed)
    tables = {}
    for table_name in SOURCE_TABLES:
        rows = read_source(source_dir, table_name)
        nullable_columns = [
            name for name in rows[0] if name not in ("kind", "load_year")
        ]
        for row in rng.sample(rows, len(rows) // 25):
            name = rng.choice(nullable_columns)
            rows.append({**row, name: rng.choice(rows)[name]})
        for row in rows:
            row.update({name: None for name in nullable_columns if rng.random() < 0.02})
        rows += rng.sample(rows, len(rows) // 20)
        rng.shuffle(rows)
        tables[table_name] = rows
    return write_sources(output_dir, **tables)


def run_sql(statement: str, source_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with every source table registered as a view."""
    with duckdb.connect() as connection:
        for table_name in SOURCE_TABLES:
            connection.read_parquet(f"{source_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_table(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Only floats get a tolerance."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    assert _columns(actual) == _columns(
        expected
    ), f"{actual.schema}\n\n{expected.schema}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    actual_counts, expected_counts = (
        Counter(_tuples(table.select(exact_columns))) for table in (actual, expected)
    )
    surplus = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not surplus and not missing
    ), f"surplus: {surplus[:3]}\nmissing: {missing[:3]}"
    sort_keys = [(name, "ascending") for name in (*exact_columns, *float_columns)]
    for name in float_columns:
        values = (
            table.sort_by(sort_keys)[name].to_pylist() for table in (actual, expected)
        )
        for left, right in zip(*values):
            assert left == right or math.isclose(
                left, right, rel_tol=1e-9, abs_tol=1e-12
            ), name


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted in ascending order, nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def data_files(table: StoredTable) -> list[str]:
    """Return the sorted local paths of a stored table's Parquet files."""
    return sorted(unquote(urlparse(file).path) for file in table.read().inputFiles())


def final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def count_scanned_rows(df: DataFrame, table_name: str = "") -> int:
    """Execute a DataFrame and count the rows its Parquet scans read, optionally for one table."""
    with temporary_settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        replanned_df = df.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in map(leaves.apply, range(leaves.size()))
        if scan.nodeName().startswith("Scan parquet")
        and f"/{table_name}" in scan.relation().location().rootPaths().toString()
    )


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _tuples(table: pa.Table) -> list[tuple]:
    rows = zip(*(values.to_pylist() for values in table.columns))
    return [
        tuple(tuple(cell) if isinstance(cell, list) else cell for cell in row)
        for row in rows
    ]
