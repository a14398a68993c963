"""Coverage checks for unpaid usage and payments that do not match the registered owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from tantiem import marts
from tantiem.functions.money import total, totals
from tantiem.marts.staging import PROCESS_KEY, USAGE_KEY
from tantiem.operators.aggregates import max_by_key
from tantiem.operators.joins import join_skewed
from tantiem.operators.shape import project, union_by_name, union_with_source
from tantiem.sources import Sources
from tantiem.storage import materialize


def unpaid_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find reported works that a completed process should have paid but neither paid nor reserved."""
    sources = Sources(spark, source_dir)
    completed_processes = (
        marts.stg_report_process(spark, source_dir)
        .join(marts.stg_completed_process(spark, source_dir), PROCESS_KEY, "semi")
        .select("processkey", "ReportProcessKey")
        .distinct()
    )
    reported = sources.read("report_works").dropna(subset=USAGE_KEY)
    reported = reported.withColumnRenamed("processkey", "ReportProcessKey")
    payable = join_skewed(reported, completed_processes, "ReportProcessKey").select(
        *USAGE_KEY, "duration"
    )
    handled = union_by_name(
        sources.read(name).select(*USAGE_KEY) for name in ("payments", "reservations")
    )
    usages = max_by_key(
        union_by_name([payable, handled.withColumn("handled", lit(True))]), USAGE_KEY
    )
    return usages.filter("handled IS NULL").drop("handled")


def catalogue_split_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find holders who are paid for a work but not registered as its owner, or vice versa.

    Only works that are both paid and registered are compared.
    """
    sources = Sources(spark, source_dir)
    key_cols = ["iceworkkey", "iceipbasekey"]
    sides = {
        "paid": sources.read("payments").select(*key_cols, "amount"),
        "registered": project(
            sources.read("catalogue_records", "work_share"),
            iceworkkey="workkey",
            iceipbasekey="ipbasekey",
            shareprc="shareprc",
        ),
    }
    grouped = (
        union_with_source(sides, "side").dropna(subset=key_cols).groupBy(*key_cols)
    )
    pairs = grouped.agg(
        count_if(col("side") == "paid").alias("line_count"),
        bool_or(col("side") == "registered").alias("is_registered"),
        *totals(amount="amount", registered_share="shareprc"),
    )
    pairs = materialize(pairs, "work-holder-pairs")
    is_paid = col("line_count") > 0
    is_registered = col("is_registered")
    works = pairs.groupBy("iceworkkey").agg(
        (bool_or(is_paid) & bool_or(is_registered)).alias("on_both_sides"),
        total("registered_share").alias("work_share_total"),
    )
    mismatches = pairs.filter(is_paid != is_registered)
    return join_skewed(mismatches, works.filter("on_both_sides"), "iceworkkey").select(
        *key_cols,
        when(is_paid, "paid_not_registered")
        .otherwise("registered_not_paid")
        .alias("finding"),
        "line_count",
        "amount",
        "registered_share",
        "work_share_total",
    )
