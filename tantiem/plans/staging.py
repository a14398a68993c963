"""Store the staging tables that the dimension and fact loads read."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tantiem.marts.members import member_profiles
from tantiem.marts.staging import (
    PROCESS_TABLES,
    REPORT_ROW_KEY,
    REPORT_TABLES,
    USAGE_KEY,
    Staging,
    reports_paid_on,
)
from tantiem.marts.works import stg_work_grade
from tantiem.operators.keys import count_keys
from tantiem.plans.unique import Offer, publish_if_unique, refused_keys
from tantiem.session import run_concurrently
from tantiem.sources import Sources, Years, as_years
from tantiem.storage import MissingTableError, Warehouse
from tantiem.storage.buckets import BucketedPair
from tantiem.storage.layout import range_partition_by_keys

DEFAULT_YEAR = 2017

STAGING_SOURCES = (
    "process_records",
    "report_rows",
    "report_works",
    "work_history",
    "member_register",
    "code_lists",
)

_KEYS = {
    "stg_commission": ["processkey"],
    "stg_deduction_shares": ["processkey", "typeofright"],
    "stg_report_process": ["processkey"],
    "stg_completed_process": ["processkey"],
    "stg_report_rows": REPORT_ROW_KEY,
    "stg_report_works": USAGE_KEY,
    "stg_member": ["MdlMedlemsnr"],
    "stg_work_grade": ["iceworkkey"],
}
# The two largest tables are bucketed because every payment fact load joins them to each other.
_BUCKETED_REPORT_TABLES = BucketedPair(
    REPORT_ROW_KEY, {name: _KEYS[name] for name in reversed(REPORT_TABLES)}
)
# These two tables are not partitioned by year, and their keys must be unique.
_GLOBAL_TABLES = {"stg_member": member_profiles, "stg_work_grade": stg_work_grade}

PublishResults = dict[str, Offer]


def store_staging(sources: Sources, warehouse: Warehouse, year: int) -> PublishResults:
    """Overwrite one year in the six yearly staging tables, and the two global tables in full."""
    steps = [
        partial(_store_global_table, sources, warehouse, name)
        for name in _GLOBAL_TABLES
    ]
    return _run_staging_steps(
        sources, [partial(store_yearly_staging, sources, warehouse, year), *steps]
    )


def store_yearly_staging(
    sources: Sources, warehouse: Warehouse, years: Years
) -> PublishResults:
    """Overwrite the given years in the six yearly staging tables.

    The report tables are built from the stored ``stg_report_process``, so they are written after it.
    """
    years = as_years(years)
    case_markers = {
        _case_insensitive_marker(year): int(sources.case_blind) for year in years
    }

    def read_results(*names: str) -> PublishResults:
        return {
            name: Offer(warehouse.table(name).read_partitions(years)) for name in names
        }

    def store_table(name: str) -> PublishResults:
        df = PROCESS_TABLES[name](sources.spark, sources, years)
        if name == "stg_completed_process":
            df = range_partition_by_keys(df, ["load_year", *_KEYS[name]])
        warehouse.table(name).replace_partitions(df, ["load_year"], years, case_markers)
        results = read_results(name)
        if name == "stg_report_process":
            read_paid_reports = partial(
                reports_paid_on, sources, report_process=results[name].rows
            )
            report_dfs = {
                report_table: read_paid_reports(report_table)
                for report_table in REPORT_TABLES
            }
            _BUCKETED_REPORT_TABLES.replace_years(warehouse, report_dfs, years)
            results |= read_results(*REPORT_TABLES)
        return results

    return _run_staging_steps(
        sources, [partial(store_table, name) for name in PROCESS_TABLES]
    )


def read_staging(
    warehouse: Warehouse, years: Years = (), case_blind: bool = False
) -> Staging:
    """Return the staging tables stored by earlier runs.

    Reading a table raises an error if it is missing, was rejected, or was stored with a different
    ``case_blind`` setting.
    """
    years = as_years(years)

    def read_table(name: str) -> DataFrame:
        table = warehouse.table(name)
        rejected_keys_table = refused_keys(warehouse, name)
        if name not in _GLOBAL_TABLES:
            table.require(years)
            case_markers = table.progress()
            if any(
                case_markers.get(_case_insensitive_marker(year), case_blind)
                != case_blind
                for year in years
            ):
                raise MissingTableError(
                    f"{table.path} was stored with case_blind={not case_blind}"
                )
            return table.read_partitions(years)
        if rejected_keys_table.exists() and not rejected_keys_table.read().isEmpty():
            raise MissingTableError(
                f"{table.path} was refused for the keys in {rejected_keys_table.path}"
            )
        return table.read()

    def read_usages() -> DataFrame:
        for name in REPORT_TABLES:
            warehouse.table(name).require(years)
        return _BUCKETED_REPORT_TABLES.joined(warehouse, years)

    return Staging(read_table, read_usages, case_blind)


def load_staging(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    year: int = DEFAULT_YEAR,
    case_blind: bool = False,
) -> DataFrame:
    """Build, validate and store the eight staging tables for a year; return row and key counts.

    ``accepted`` is false for a global table that was not published because of duplicate keys. Those
    keys are written to the table ``<name>_refused_keys``. With ``case_blind``, codes are compared
    case-insensitively: phase "d7" also counts as final, and rights "pr" and "PR" share their
    deductions. Grades are always case-sensitive.
    """
    sources = Sources(spark, source_dir, case_blind)
    sources.verify(STAGING_SOURCES)
    results = store_staging(sources, Warehouse(spark, warehouse_dir), year)
    counts_df = count_keys(
        {
            name: results[name].rows.select(*key_columns)
            for name, key_columns in _KEYS.items()
        }
    )
    accepted_tables = [name for name, result in results.items() if result.accepted]
    return counts_df.drop("null_keys").withColumn(
        "accepted", col("table_name").isin(accepted_tables)
    )


def _case_insensitive_marker(year: int) -> str:
    return f"case-blind in {year}"


def _store_global_table(
    sources: Sources, warehouse: Warehouse, name: str
) -> PublishResults:
    df = _GLOBAL_TABLES[name](sources.spark, sources.folder)
    return {name: publish_if_unique(warehouse, name, df, _KEYS[name])}


def _run_staging_steps(
    sources: Sources, steps: Iterable[Callable[[], PublishResults]]
) -> PublishResults:
    step_results = run_concurrently(sources.spark, steps)
    return {
        name: result for results in step_results for name, result in results.items()
    }
