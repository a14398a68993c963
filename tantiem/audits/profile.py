"""Source column profiling to detect unpopulated columns, unexpected values and skewed keys."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tantiem.operators.aggregates import row_count
from tantiem.operators.shape import union_by_name
from tantiem.session import temporary_settings
from tantiem.sources import SOURCE_TABLES, Sources
from tantiem.sources.schemas import INT, TEXT, TIMESTAMP
from tantiem.storage import materialize
from tantiem.storage.sizes import get_setting_bytes, rows_per_task

_GROUP_COLUMNS = {"kind": TEXT, "load_year": INT}
# During aggregation, a column is identified by its index in this list, not by table and name.
_SOURCE_COLUMNS = [
    (table, name, dtype)
    for table, table_schema in SOURCE_TABLES.items()
    for name, dtype in table_schema.columns.items()
    if name not in _GROUP_COLUMNS
]
_PROFILE_KEY = ["place", *_GROUP_COLUMNS]

_PARTITION_SIZE_CONFIGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
# Approximate ratio of an aggregated value's in-memory size to its size in a file or shuffle.
_EXPANSION_FACTOR = 8


def profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute null, blank and distinct counts, min, max and mode per table, kind, year and column.

    Statistics are exact and computed on raw values. Ties for the mode go to the smallest value.
    Columns that are always null for a record kind are omitted. Each column is scanned once, together
    with the others of its type, and values are pre-aggregated before the shuffle. The profile is
    computed eagerly, and memory per task does not grow with the input size.
    """
    sources = Sources(spark, source_dir)
    dfs_by_type = defaultdict(list)
    for table, table_schema in SOURCE_TABLES.items():
        for dtype in {
            table_schema.columns[name]
            for name in table_schema.columns.keys() - _GROUP_COLUMNS
        }:
            dfs_by_type[dtype].append(_unpivot_values(sources, table, dtype))
    profiles = union_by_name(
        _profile_values(union_by_name(dfs), dtype) for dtype, dfs in dfs_by_type.items()
    )
    max_distinct = F.max("distinct_values").over(Window.partitionBy("place", "kind"))
    with temporary_settings(spark, _get_partition_size_configs(sources)):
        populated = materialize(
            profiles.withColumn("ever", max_distinct).filter("ever > 0"), "profile"
        )
    table_names, column_names, _ = zip(*_SOURCE_COLUMNS)
    return populated.selectExpr(
        f"array{table_names}[place] AS table_name",
        *_GROUP_COLUMNS,
        f"array{column_names}[place] AS column_name",
        *profiles.drop(*_PROFILE_KEY).columns,
    )


def _get_partition_size_configs(sources: Sources) -> dict[str, int]:
    """Return configs that size tasks by in-memory data volume, as Spark uses compressed bytes."""
    spark = sources.spark
    size_configs = {
        name: max(get_setting_bytes(spark, name) // _EXPANSION_FACTOR, 1)
        for name in _PARTITION_SIZE_CONFIGS
    }
    total_rows = union_by_name(
        sources.raw(table).select() for table in SOURCE_TABLES
    ).count()
    num_partitions = max(
        total_rows // rows_per_task(spark),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return size_configs | {"spark.sql.shuffle.partitions": num_partitions}


def _unpivot_values(sources: Sources, table: str, dtype: str) -> DataFrame:
    columns = SOURCE_TABLES[table].columns
    group_exprs = (
        f"CAST({name if name in columns else 'NULL'} AS {col_type}) AS {name}"
        for name, col_type in _GROUP_COLUMNS.items()
    )
    structs_sql = ", ".join(
        f"named_struct('place', {index}, 'value', {name})"
        for index, (col_table, name, col_type) in enumerate(_SOURCE_COLUMNS)
        if (col_table, col_type) == (table, dtype)
    )
    return sources.raw(table).selectExpr(*group_exprs, f"inline(array({structs_sql}))")


def _profile_values(df: DataFrame, dtype: str) -> DataFrame:
    """Compute column statistics, grouping by frequency first to rank only one value per frequency."""

    def format_value(expr: str) -> str:
        string_expr = f"CAST({expr} AS string)"
        return (
            f"substring_index({string_expr}, '.', 1)"
            if dtype == TIMESTAMP
            else string_expr
        )

    is_blank = "trim(value) = ''" if dtype == TEXT else "false"
    frequency_measures = {
        "members": "count(*)",
        "known": "count(value)",
        "blanks": f"count_if({is_blank})",
        "least": "min(value)",
        "greatest": "max(value)",
    }
    mode_expr = "(min(struct(-copies AS rank, least)) FILTER (WHERE known > 0))"
    measures = {
        "row_count": "sum(copies * members)",
        "null_count": "sum(copies * (members - known))",
        "blank_count": "sum(copies * blanks)",
        "distinct_values": "sum(known)",
        "min_value": format_value("min(least)"),
        "max_value": format_value("max(greatest)"),
        "top_value": format_value(f"{mode_expr}.least"),
        "top_count": f"zeroifnull(-{mode_expr}.rank)",
    }
    value_counts = df.groupBy(*_PROFILE_KEY, "value").agg(row_count("copies"))
    return _aggregate_measures(
        _aggregate_measures(
            value_counts, [*_PROFILE_KEY, "copies"], frequency_measures
        ),
        _PROFILE_KEY,
        measures,
    )


def _aggregate_measures(
    df: DataFrame, keys: list[str], measures: dict[str, str]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.expr(expr).alias(name) for name, expr in measures.items())
    )
