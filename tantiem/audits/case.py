"""Compare fact tables built with case-sensitive and case-insensitive code matching."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, lit

from tantiem.functions.money import amount_or_zero, total
from tantiem.marts.facts import (
    build_payment_fact,
    build_reservation_fact,
    build_payment_lookups,
    build_reservation_lookups,
)
from tantiem.marts.feed import (
    build_feed_fact,
    feed_holder_map,
    format_feed_reference,
    feed_work_map,
)
from tantiem.marts.staging import PROCESS_KEY, staging_from_sources
from tantiem.operators.joins import join_skewed
from tantiem.operators.shape import union_with_source
from tantiem.session import run_concurrently
from tantiem.sources import Sources
from tantiem.storage import materialize

_DEDUCTION_COLUMNS = {
    "stipend_change": "DeductAmountStip",
    "member_change": "DeductAmountMem",
    "other_change": "DeductAmountOther",
}


def audit_case_blind_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report row and amount changes per fact and process under case-insensitive code matching.

    A modified row counts as both lost and gained. Amounts are the case-insensitive totals minus the
    default totals. Only lines that a lowercase or non-ASCII code could affect are built both ways.
    """
    sources = Sources(spark, source_dir)
    codes = concat_ws("", "distributionphase", "distributionstatus", "typeofright")
    candidate_keys = (
        sources.raw("process_records")
        .filter(_may_be_case_sensitive(codes))
        .select(*PROCESS_KEY)
    )
    candidate_keys = materialize(
        candidate_keys.distinct().withColumn("doubtful", lit(True)), "doubtful"
    )
    diff_tasks = {
        "payments": partial(_diff_payment_fact, sources, candidate_keys),
        "reservations": partial(_diff_reservation_fact, sources, candidate_keys),
        "feed": partial(_diff_feed_fact, sources),
    }
    changes = union_with_source(
        dict(zip(diff_tasks, run_concurrently(spark, diff_tasks.values()))), "fact"
    )
    amount_cols = {"net_change": "net", **_DEDUCTION_COLUMNS}
    return changes.groupBy("fact", "load_year", "ProcessKey").agg(
        expr("sum(greatest(-surplus, 0)) AS rows_lost"),
        expr("sum(greatest(surplus, 0)) AS rows_gained"),
        *(
            total(amount_or_zero(col) * F.col("surplus")).alias(name)
            for name, col in amount_cols.items()
        ),
    )


def _diff_payment_fact(sources: Sources, doubtful: DataFrame) -> DataFrame:
    lines = join_skewed(sources.read("payments"), doubtful, PROCESS_KEY, "left")
    lines = lines.filter(lines.doubtful | _may_be_case_sensitive(lines.typeofright))

    def build_fact(variant: Sources) -> DataFrame:
        return build_payment_fact(
            lines, build_payment_lookups(staging_from_sources(variant)).combined()
        )

    return _diff_case_insensitive_load(sources, build_fact, "AmountDistributed")


def _diff_reservation_fact(sources: Sources, doubtful: DataFrame) -> DataFrame:
    lines = join_skewed(sources.read("reservations"), doubtful, PROCESS_KEY, "semi")

    def build_fact(variant: Sources) -> DataFrame:
        return build_reservation_fact(
            lines, build_reservation_lookups(staging_from_sources(variant))
        )

    return _diff_case_insensitive_load(sources, build_fact, "AmountReserved")


def _diff_feed_fact(sources: Sources) -> DataFrame:
    spark = sources.spark
    references = sources.read("catalogue_records", "reference")
    candidate_keys = (
        references.filter(_may_be_case_sensitive(references.reftype))
        .select("reference")
        .distinct()
    )
    lines = sources.read("feed_payments").withColumn(
        "reference", format_feed_reference("workkey")
    )
    lines = join_skewed(lines, candidate_keys, "reference", "semi")
    holder_map = feed_holder_map(spark, sources.folder)

    def build_fact(variant: Sources) -> DataFrame:
        return build_feed_fact(lines, feed_work_map(spark, variant), holder_map)

    return _diff_case_insensitive_load(sources, build_fact, "AmountDistributed")


def _diff_case_insensitive_load(
    sources: Sources, build_fact: Callable[[Sources], DataFrame], net_col: str
) -> DataFrame:
    """Return fact rows whose count changes in a case-insensitive load, with the delta as ``surplus``."""
    build_tasks = [
        partial(build_fact, replace(sources, case_blind=ignore_case))
        for ignore_case in (False, True)
    ]
    baseline, case_insensitive = run_concurrently(sources.spark, build_tasks)
    signed_rows = baseline.withColumn("sign", lit(-1)).union(
        case_insensitive.withColumn("sign", lit(1))
    )
    changes = signed_rows.groupBy(*baseline.columns).agg(F.sum("sign").alias("surplus"))
    return changes.filter("surplus != 0").withColumnRenamed(net_col, "net")


def _may_be_case_sensitive(code: Column) -> Column:
    """Check for lowercase or non-ASCII characters, without which case cannot affect a match."""
    return code.rlike(r"[a-z]|\P{ASCII}")
