"""Rebuild the seventeen dimensions from the source data of all years."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tantiem import marts
from tantiem.marts.codes import CODE_DIMENSIONS
from tantiem.marts.holders import describe_holders
from tantiem.marts.works import describe_works
from tantiem.operators.keys import count_keys
from tantiem.plans.staging import read_staging
from tantiem.session import run_concurrently
from tantiem.sources import Sources
from tantiem.storage import Warehouse
from tantiem.storage.layout import range_partition_by_keys

DIMENSION_SOURCES = (
    "payments",
    "report_rows",
    "report_productions",
    "process_records",
    "work_history",
    "holder_history",
    "member_register",
    "code_lists",
)

# Large dimensions are always joined in full, so sorting them does not pay off. They start first.
_LARGE_DIMENSIONS = (
    marts.dim_rights_holder,
    marts.dim_work,
    marts.dim_production,
    marts.dim_rights_holder_name,
)
_SMALL_DIMENSIONS = (
    marts.dim_distribution,
    marts.dim_society,
    marts.dim_country,
    marts.dim_process,
    marts.dim_code_group,
    marts.dim_area,
    marts.dim_mandate,
    *CODE_DIMENSIONS,
)
_SORTED_DIMENSIONS = {builder.__name__ for builder in _SMALL_DIMENSIONS}
DIMENSIONS = {
    builder.__name__: builder for builder in (*_LARGE_DIMENSIONS, *_SMALL_DIMENSIONS)
}

# Source tables per dimension. Dimensions not listed here read only the code lists.
_SOURCES_BY_DIMENSION = {
    "dim_rights_holder": ("holder_history", "member_register", "code_lists"),
    "dim_work": ("work_history",),
    "dim_production": ("payments", "report_rows", "report_productions", "code_lists"),
    "dim_rights_holder_name": ("holder_history",),
    "dim_society": ("payments", "code_lists"),
    "dim_country": ("report_rows", "code_lists"),
    "dim_process": ("process_records",),
    "dim_code_group": ("process_records",),
}
# Dimensions that take the maximum of several strings, and so depend on the collation.
_COLLATED_DIMENSIONS = {
    "dim_work",
    "dim_production",
    "dim_code_group",
    "dim_distribution_code",
}

# Dimensions that depend on a global staging table, mapped to that table and their builder.
STAGING_BASED_DIMENSIONS = {
    "dim_work": ("stg_work_grade", describe_works),
    "dim_rights_holder": ("stg_member", describe_holders),
}


def get_dimension_builders(
    sources: Sources,
    names: Iterable[str] = DIMENSIONS,
    staging_reader: Callable[[str], DataFrame] | None = None,
    collation: str | None = None,
) -> dict[str, Callable[[], DataFrame]]:
    """Return dimension builders by table name. They read the sources, plus staging if provided."""
    builders = {
        name: partial(DIMENSIONS[name], sources.spark, sources.folder) for name in names
    }
    for name, (staging_table, builder) in STAGING_BASED_DIMENSIONS.items():
        if staging_reader and name in builders:
            builders[name] = partial(builder, sources, staging_reader(staging_table))
    for name in _COLLATED_DIMENSIONS & builders.keys():
        builders[name] = partial(builders[name], collation=collation)
    return builders


def apply_dimension_layout(name: str, df: DataFrame) -> DataFrame:
    """Range-partition a small dimension by its key for writing; return a large one unchanged."""
    return (
        range_partition_by_keys(df, df.columns[:1])
        if name in _SORTED_DIMENSIONS
        else df
    )


def store_dimensions(
    warehouse: Warehouse, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Overwrite dimensions concurrently and read them back. Each stays readable throughout."""

    def store_dimension(name: str) -> DataFrame:
        table = warehouse.table(name)
        table.replace(apply_dimension_layout(name, builders[name]()))
        return table.read()

    stored_dfs = run_concurrently(
        warehouse.spark, [partial(store_dimension, name) for name in builders]
    )
    return dict(zip(builders, stored_dfs))


def load_dimensions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    tables: Iterable[str] | None = None,
    from_staging: bool = False,
    collation: str | None = None,
) -> DataFrame:
    """Rebuild and store all or selected dimensions, and return their row, key and null key counts.

    A dimension's key is its first column. Duplicate keys are stored as is. With ``from_staging``,
    grades and member profiles come from an earlier staging load; if that load rejected them or
    never ran, this one raises an error and writes nothing. Where a key has several string values,
    the maximum is taken, compared by code point or by the given Spark ``collation``.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    names = list(tables or DIMENSIONS)
    required_sources = {
        table
        for name in names
        for table in _SOURCES_BY_DIMENSION.get(name, ["code_lists"])
    }
    sources.verify(
        required_sources - {"member_register"} if from_staging else required_sources
    )
    staging_reader = read_staging(warehouse).read if from_staging else None
    stored_dfs = store_dimensions(
        warehouse, get_dimension_builders(sources, names, staging_reader, collation)
    )
    return count_keys(
        {name: df.select(df.columns[0]) for name, df in stored_dfs.items()}
    )
