"""The six yearly staging tables: the reports and payment terms of each process.

Each builder accepts ``years`` to filter by load year and defaults to all years.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tantiem.functions.money import commission_factor
from tantiem.operators.aggregates import max_by_key, share_of_total
from tantiem.operators.joins import join_skewed, remap_key
from tantiem.operators.pruning import join_semi, prune_by_key_ranges
from tantiem.operators.shape import project
from tantiem.sources import Sources, Years, of_years

PROCESS_KEY = ["load_year", "processkey"]
REPORT_ROW_KEY = ["processkey", "reportkey", "reportrowkey"]
USAGE_KEY = [*REPORT_ROW_KEY, "workkey"]

# Source table and selected columns for each report staging table.
REPORT_TABLES = {
    "stg_report_rows": ("report_rows", [*REPORT_ROW_KEY, "countryofuse", "dateofuse"]),
    "stg_report_works": ("report_works", [*USAGE_KEY, "duration"]),
}

# Phase and status codes of a successfully completed process.
FINAL_PHASE, SUCCEEDED = "D7", "+"
# Deduction types with a dedicated column: stipends and the members' fund.
STIPEND_DEDUCTION, MEMBER_DEDUCTION = 3, 4


@dataclass(frozen=True)
class Staging:
    """Lazy access to the staging tables, whether persisted or built on demand.

    Attributes:
        read: Returns a table by name.
        usages: Returns the reported works joined to their report rows.
        case_blind: Whether codes were compared case-insensitively. If so, right types are
            lowercase in the deduction shares.
    """

    read: Callable[[str], DataFrame]
    usages: Callable[[], DataFrame]
    case_blind: bool = False


def stg_commission(
    spark: SparkSession, source_dir: str | Sources, years: Years | None = None
) -> DataFrame:
    """Return the maximum commission factor, type and percent per process.

    Each column is aggregated independently. Multiplying a net amount by the factor gives the
    commission that was deducted.
    """
    commissions = Sources.at(spark, source_dir).read(
        "process_records", "commission", years
    )
    factor = commission_factor("commissionpercent").alias("comfact")
    terms = commissions.select(*PROCESS_KEY, factor, "commtype", "commissionpercent")
    return max_by_key(terms, PROCESS_KEY)


def stg_deduction_shares(
    spark: SparkSession, source_dir: str | Sources, years: Years | None = None
) -> DataFrame:
    """Return the stipend, member and other shares of deductions per process and right type."""
    sources = Sources.at(spark, source_dir)
    deductions = sources.read("process_records", "deduction", years)
    deductions = deductions.withColumn("typeofright", sources.compared("typeofright"))
    keys = [*PROCESS_KEY, "typeofright"]
    deduction_type = col("deducttype")
    buckets = {
        "dedamstip": deduction_type == STIPEND_DEDUCTION,
        "dedammem": deduction_type == MEMBER_DEDUCTION,
        "dedamother": ~deduction_type.isin(STIPEND_DEDUCTION, MEMBER_DEDUCTION),
    }
    return share_of_total(deductions.dropna(subset=keys), keys, buckets, "deductamount")


def stg_report_process(
    spark: SparkSession, source_dir: str | Sources, years: Years | None = None
) -> DataFrame:
    """Map each process to the process whose reports it uses: its analogy target, or itself."""
    sources = Sources.at(spark, source_dir)
    processes = sources.read("process_records", "process", years).select(*PROCESS_KEY)
    analogies = project(
        sources.read("process_records", "analogy", years),
        load_year="load_year",
        processkey="selectionkey",
        ReportProcessKey="selectedprocesskey",
    )
    return remap_key(
        processes, analogies, "processkey", "ReportProcessKey", ["load_year"]
    )


def stg_completed_process(
    spark: SparkSession, source_dir: str | Sources, years: Years | None = None
) -> DataFrame:
    """Return successfully completed processes with their distribution area."""
    sources = Sources.at(spark, source_dir)
    completed = sources.read("process_records", "process", years).filter(
        sources.is_code("distributionphase", FINAL_PHASE)
        & sources.is_code("distributionstatus", SUCCEEDED)
    )
    return completed.select(*PROCESS_KEY, "distributionareacode")


def stg_report_rows(
    spark: SparkSession, source_dir: str, years: Years | None = None
) -> DataFrame:
    """Return the report rows used by each load year's processes, from any delivery year."""
    sources = Sources(spark, source_dir)
    return reports_paid_on(
        sources, "stg_report_rows", stg_report_process(spark, sources, years)
    )


def stg_report_works(
    spark: SparkSession, source_dir: str, years: Years | None = None
) -> DataFrame:
    """Return the reported works used by each load year's processes, from any delivery year."""
    sources = Sources(spark, source_dir)
    return reports_paid_on(
        sources, "stg_report_works", stg_report_process(spark, sources, years)
    )


PROCESS_TABLES = {
    builder.__name__: builder
    for builder in (
        stg_commission,
        stg_deduction_shares,
        stg_report_process,
        stg_completed_process,
    )
}


def reports_paid_on(
    sources: Sources, name: str, report_process: DataFrame
) -> DataFrame:
    """Return each report record once per load year in which its process is referenced."""
    table, columns = REPORT_TABLES[name]
    used_keys = project(
        report_process, load_year="load_year", processkey="ReportProcessKey"
    )
    reports = prune_by_key_ranges(
        sources.read(table).select(*columns), used_keys, ["processkey"]
    )
    return join_skewed(reports, used_keys.distinct(), "processkey").select(
        "load_year", *columns
    )


def staging_from_sources(
    sources: Sources,
    years: Years | None = None,
    report_process: DataFrame | None = None,
) -> Staging:
    """Build the staging tables for the facts on demand, without persisting them.

    Report records have no load year column and are not repeated per year. Pass
    ``report_process`` to reuse an existing result of :func:`stg_report_process`.
    """

    @cache
    def build_table(name: str) -> DataFrame:
        if name == "stg_report_process" and report_process is not None:
            return report_process if years is None else of_years(report_process, years)
        if name in PROCESS_TABLES:
            return PROCESS_TABLES[name](sources.spark, sources, years)
        table, columns = REPORT_TABLES[name]
        reports = sources.read(table).select(*columns)
        if years is None:
            return reports
        used_keys = project(
            build_table("stg_report_process"), processkey="ReportProcessKey"
        )
        return join_semi(reports, used_keys, ["processkey"], ordered_by=["processkey"])

    def build_usages() -> DataFrame:
        return join_skewed(
            build_table("stg_report_works"),
            build_table("stg_report_rows"),
            REPORT_ROW_KEY,
        )

    return Staging(build_table, build_usages, sources.case_blind)
