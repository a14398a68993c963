"""Checks for source values that the loads cannot parse or would misinterpret."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, zeroifnull

from tantiem.functions.columns import as_text
from tantiem.functions.dates import birth_date, date_from_number, parse_duration_seconds
from tantiem.functions.money import (
    commission_factor,
    amount_or_zero,
    multiply_amount,
    totals,
)
from tantiem.functions.text import is_numeric
from tantiem.marts.members import PERSON_TYPES
from tantiem.marts.staging import PROCESS_KEY
from tantiem.marts.works import SCORED_GRADES, filter_grade_rows
from tantiem.operators.aggregates import row_count
from tantiem.operators.shape import union_with_source
from tantiem.sources import Sources


def audit_unconvertible_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """List values that a load would convert to null or fail on, with the rule and row count."""
    sources = Sources(spark, source_dir)
    works = sources.read("work_history", "work")
    holders = sources.read("holder_history", "holder")
    members = sources.read("member_register", "member")
    persons = members.filter(members.mdmdty.isin(*PERSON_TYPES) & (members.mdopnr != 0))
    feed_runs = sources.code_list("feed_distribution")
    commissions = sources.read("process_records", "commission")
    violations_by_rule = {
        "duration": _select_invalid_values(
            works, "workduration", parse_duration_seconds("workduration").isNull()
        ),
        "member_number": _select_invalid_values(
            holders, "localsocietyaffnbr", ~is_numeric("localsocietyaffnbr")
        ),
        "birth_date": _select_invalid_values(
            persons, "mdopnr", birth_date("mdopnr").isNull()
        ),
        "feed_date": _select_invalid_values(
            feed_runs, "distributionymd", date_from_number("distributionymd").isNull()
        ),
        "commission": _select_invalid_values(
            commissions, "commissionpercent", col("commissionpercent") == 100
        ),
    }
    violations = union_with_source(violations_by_rule, "rule_name")
    return violations.groupBy("rule_name", "bad_value").agg(row_count("row_count"))


def audit_grade_case(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize payments per run for works whose uppercase grade was scored as the default grade."""
    sources = Sources(spark, source_dir)
    join_key = ["iceworkkey", "distributionkey"]
    grade = col("localattributevalue")
    uppercase_grades = (
        filter_grade_rows(sources.read("work_history", "attribute"))
        .filter(grade.isin([code.upper() for code in SCORED_GRADES]))
        .select(*join_key, grade.alias("grade"))
        .dropna()
        .distinct()
    )
    payment_totals = (
        sources.read("payments")
        .groupBy(*join_key)
        .agg(row_count("lines"), *totals(paid="amount"))
    )
    return (
        uppercase_grades.join(payment_totals, join_key, "left")
        .groupBy("distributionkey", "grade")
        .agg(
            row_count("works"),
            count("lines").alias("paid_works"),
            zeroifnull(F.sum("lines")).alias("line_count"),
            *totals(amount="paid"),
        )
    )


def audit_commission_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find processes with conflicting commission percentages, and the commission affected.

    The fact tables use the highest percentage. ``commission_at_stake`` is how much the commission
    on the process's payment lines would decrease under the lowest. Percentages of 100 are excluded
    here and reported by ``audit_unconvertible_values``.
    """
    sources = Sources(spark, source_dir)
    commissions = sources.read("process_records", "commission")
    valid_commissions = commissions.filter(
        "processkey IS NOT NULL AND commissionpercent != 100"
    )
    factor = commission_factor("commissionpercent")
    percent_ranges = valid_commissions.groupBy(*PROCESS_KEY).agg(
        F.min("commissionpercent").alias("lowest_percent"),
        F.max("commissionpercent").alias("highest_percent"),
        (F.max(factor) - F.min(factor)).alias("factor_gap"),
    )
    by_process = sources.read("payments").groupBy(*PROCESS_KEY)
    payment_totals = by_process.agg(
        row_count("lines"), expr("sum(amount + deductamount) AS charged")
    )
    conflicts = percent_ranges.filter("lowest_percent < highest_percent").join(
        payment_totals, PROCESS_KEY, "left"
    )
    return conflicts.select(
        *PROCESS_KEY,
        "lowest_percent",
        "highest_percent",
        zeroifnull("lines").alias("line_count"),
        amount_or_zero(multiply_amount("charged", "factor_gap")).alias(
            "commission_at_stake"
        ),
    )


def _select_invalid_values(
    df: DataFrame, value_col: str, is_invalid: Column
) -> DataFrame:
    return df.filter(isnotnull(value_col) & is_invalid).select(
        as_text(value_col).alias("bad_value")
    )
