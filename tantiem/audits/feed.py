"""Audits of the mapping from the second feed's ids to catalogue ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, isnull, when

from tantiem.functions.money import totals
from tantiem.marts.feed import (
    FEED_REFERENCE_TYPE,
    feed_holder_map,
    format_feed_reference,
    feed_work_map,
)
from tantiem.operators.aggregates import row_count
from tantiem.operators.joins import join_skewed
from tantiem.sources import Sources


def feed_match_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize feed lines per run by whether they match zero, one or several works and holders."""
    sources = Sources(spark, source_dir)
    holder_map = feed_holder_map(spark, source_dir).withColumnRenamed("veikey", "ipkey")
    holder_counts = holder_map.groupBy("ipkey").agg(
        count_distinct("ipbasekey").alias("holders")
    )
    lines = sources.read("feed_payments").withColumn(
        "reference", format_feed_reference("workkey")
    )
    lines = join_skewed(lines, _count_works_per_reference(sources), "reference", "left")
    lines = join_skewed(lines, holder_counts, "ipkey", "left")
    match_cols = {
        "work_match": _classify_match_count("works"),
        "holder_match": _classify_match_count("holders"),
    }
    return (
        lines.withColumns(match_cols)
        .groupBy("distributionkey", *match_cols)
        .agg(
            row_count("line_count"),
            count_distinct("workkey").alias("feed_works"),
            *totals(amount="amount"),
        )
    )


def unmatched_feed_works(spark: SparkSession, source_dir: str) -> DataFrame:
    """List feed work ids that do not match exactly one catalogue work, with reason and amount.

    ``reason`` is one of ``no_id``, ``too_long`` (the id does not fit a reference), ``no_reference``,
    ``superseded`` (by a reference of another type), ``no_work`` (the reference has no work) or
    ``ambiguous``.
    """
    sources = Sources(spark, source_dir)
    references = sources.read("catalogue_records", "reference")
    by_reference = references.filter(references.reftype == FEED_REFERENCE_TYPE).groupBy(
        "reference"
    )
    link_counts = by_reference.agg(row_count("links")).join(
        _count_works_per_reference(sources), "reference", "left"
    )
    by_work_id = sources.read("feed_payments").groupBy(
        col("workkey").alias("feed_workkey")
    )
    work_totals = by_work_id.agg(row_count("line_count"), *totals(amount="amount"))
    work_totals = work_totals.withColumn(
        "reference", format_feed_reference("feed_workkey")
    )
    reason = (
        when(isnull("feed_workkey"), "no_id")
        .when(isnull("reference"), "too_long")
        .when(isnull("links"), "no_reference")
        .when(isnull("works"), "superseded")
        .when(col("works") == 0, "no_work")
        .otherwise("ambiguous")
    )
    unmatched = join_skewed(work_totals, link_counts, "reference", "left").filter(
        "works IS DISTINCT FROM 1"
    )
    return unmatched.select(
        "feed_workkey", reason.alias("reason"), "line_count", "amount"
    )


def _count_works_per_reference(sources: Sources) -> DataFrame:
    work_map = feed_work_map(sources.spark, sources.folder)
    return work_map.groupBy("reference").agg(count_distinct("workkey").alias("works"))


def _classify_match_count(count_col: str) -> Column:
    match_count = col(count_col)
    return (
        when(match_count == 1, "one").when(match_count > 1, "several").otherwise("none")
    )
