"""Reconciliation of source lines against the fact tables and the ledger."""

from __future__ import annotations

import operator
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, isnull, when, zeroifnull

from tantiem import marts
from tantiem.functions.money import total
from tantiem.marts.facts import (
    REPORTED_ROW_KEY,
    REPORTED_WORK_KEY,
    RESERVATION_APPROVAL_CODES,
)
from tantiem.marts.staging import PROCESS_KEY, REPORT_ROW_KEY, USAGE_KEY
from tantiem.operators.aggregates import row_count
from tantiem.operators.joins import join_skewed
from tantiem.operators.shape import union_with_source
from tantiem.sources import Sources

# Report table -> (join key, outcome for unmatched lines).
_REPORT_LOOKUPS = {
    "report_rows": (REPORTED_ROW_KEY, "no_report_row"),
    "report_works": (REPORTED_WORK_KEY, "no_report_work"),
}


def reconcile_payment_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report per year why the fact load drops or duplicates payment lines, with the amounts."""
    sources = Sources(spark, source_dir)
    lines = sources.read("payments").selectExpr(
        "load_year", *USAGE_KEY, "true AS wanted", "amount"
    )
    return _reconcile_load(lines, sources, ["report_rows", "report_works"])


def reconcile_reservation_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report per year why the fact load drops or duplicates reservations, with the amounts.

    A line is ``excluded`` if its approval code does not mean "reserved".
    """
    sources = Sources(spark, source_dir)
    is_reserved = (
        col("approvedfordistribution")
        .isin(*RESERVATION_APPROVAL_CODES)
        .eqNullSafe(True)
    )
    lines = sources.read("reservations").select(
        "load_year",
        *REPORT_ROW_KEY,
        is_reserved.alias("wanted"),
        expr("reservedamount AS amount"),
    )
    return _reconcile_load(lines, sources, ["report_rows"])


def reconcile_deductions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile deductions withheld on payments against the ledger, per process and type of right.

    ``finding`` gives the first reason the amounts differ or cannot be split by deduction type.
    """
    sources = Sources(spark, source_dir)
    key_cols = [*PROCESS_KEY, "typeofright"]
    sides = {
        "payments": sources.read("payments").select(*key_cols, "deductamount"),
        "ledger": sources.read("process_records", "deduction"),
    }
    in_ledger = col("side") == "ledger"
    comparison = (
        union_with_source(sides, "side")
        .dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(
            total("deductamount", where=~in_ledger).alias("withheld"),
            total("deductamount", where=in_ledger).alias("booked"),
            total("deductamount", where=in_ledger & isnull("deducttype")).alias(
                "untyped"
            ),
            bool_or(in_ledger).alias("has_ledger"),
            bool_or(~in_ledger).alias("has_payments"),
        )
    )
    difference = col("withheld") - col("booked")
    finding = (
        when(~col("has_ledger"), "no_ledger")
        .when(~col("has_payments"), "no_payments")
        .when(col("booked") == 0, "zero_ledger")
        .when(col("untyped") != 0, "untyped")
        .when(difference != 0, "differs")
        .otherwise("agrees")
    )
    classified = comparison.withColumns({"difference": difference, "finding": finding})
    return classified.drop("has_ledger", "has_payments")


def _reconcile_load(
    lines: DataFrame, sources: Sources, report_tables: list[str]
) -> DataFrame:
    """Classify each line by the first reason it is dropped, or else count the fact rows it produces.

    Join fan-out is computed by multiplying match counts instead of materializing the rows, so the
    job stays small even when the actual load would explode.
    """
    line_groups = lines.groupBy(*lines.drop("amount").columns)
    line_groups = line_groups.agg(row_count("lines"), F.sum("amount").alias("amount"))
    joined = join_skewed(
        line_groups, _build_process_routes(sources), PROCESS_KEY, "left"
    )
    failure_by_step = {
        "routes": "no_process",
        "completions": "not_complete",
        "commissions": "no_commission",
    }
    for table in report_tables:
        join_key, failure_by_step[table] = _REPORT_LOOKUPS[table]
        reported = sources.read(table).withColumnRenamed(
            "processkey", "ReportProcessKey"
        )
        # A report row can list any number of works, so its key may be skewed. Usages need no skew
        # handling because both sides are already aggregated to one row per usage.
        join_fn = DataFrame.join if join_key == REPORTED_WORK_KEY else join_skewed
        joined = join_fn(
            joined, reported.groupBy(*join_key).agg(row_count(table)), join_key, "left"
        )

    # Cumulative fan-out per route after each join step; null from the first unmatched step onward.
    fan_outs = list(accumulate(map(col, failure_by_step), operator.mul))
    match_counts = joined.groupBy(*line_groups.columns).agg(
        *(
            count(fan_out).alias(step)
            for step, fan_out in zip(failure_by_step, fan_outs)
        ),
        zeroifnull(F.sum(when(joined.wanted, fan_outs[-1]))).alias("yielded"),
    )
    outcome = when(~match_counts.wanted, "excluded")
    for step, failure in failure_by_step.items():
        outcome = outcome.when(match_counts[step] == 0, failure)
    outcome = outcome.when(match_counts.yielded > 1, "multiplied").otherwise("loaded")
    return match_counts.groupBy("load_year", outcome.alias("outcome")).agg(
        F.sum("lines").alias("source_lines"),
        total("amount").alias("source_amount"),
        F.sum(match_counts.yielded * match_counts.lines).alias("fact_rows"),
        total(match_counts.yielded * match_counts.amount).alias("fact_amount"),
    )


def _build_process_routes(sources: Sources) -> DataFrame:
    """Return route, completion and commission match counts per process and report process."""
    spark, source_dir = sources.spark, sources.folder
    routes = marts.stg_report_process(spark, source_dir).groupBy(
        *PROCESS_KEY, "ReportProcessKey"
    )
    completed = marts.stg_completed_process(spark, source_dir).groupBy(*PROCESS_KEY)
    commission = marts.stg_commission(spark, source_dir)
    return (
        routes.agg(row_count("routes"))
        .join(completed.agg(row_count("completions")), PROCESS_KEY, "left")
        .join(
            commission.selectExpr(*PROCESS_KEY, "1 AS commissions"), PROCESS_KEY, "left"
        )
    )
