"""Compute digests of a fact's inputs, so that a refresh can detect what a delivery changed.

A fact row depends only on its own process: that year's lines and records for the process, and the
reports it pays on. There is therefore one digest per load year and process. Computing the digests
scans the sources, but does not shuffle or join individual lines or reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, isnull, lit, xxhash64

from tantiem.marts.staging import PROCESS_KEY, REPORT_TABLES, stg_report_process
from tantiem.operators.joins import join_skewed
from tantiem.operators.shape import union_by_name, union_with_source
from tantiem.plans.facts import Fact
from tantiem.sources import Sources


def digest(df: DataFrame, salt: str = "") -> Column:
    """Return an aggregate that sums row hashes, counting duplicates and ignoring row order.

    ``xxhash64`` skips nulls, so each column's null flag is hashed as well.
    """
    row_hash = xxhash64(lit(salt), *df.columns, *map(isnull, df.columns))
    return F.sum(row_hash.cast("decimal(28,0)")).alias("digest")


def compute_lookup_digests(sources: Sources, report_process: DataFrame) -> DataFrame:
    """Compute the ``digest`` of each lookup ``source`` per load year and process."""
    process_key = expr("if(kind = 'analogy', selectionkey, processkey)")
    records_df = sources.raw("process_records").filter("kind != 'feed_process'")
    digests_df = records_df.groupBy("load_year", process_key.alias("processkey")).agg(
        digest(records_df, "records")
    )
    tagged_df = digests_df.withColumn("source", lit("process_records"))
    return union_by_name(
        [tagged_df, _join_reports_to_paying_processes(sources, report_process)]
    )


def compute_input_digests(
    fact: Fact, sources: Sources, lookup_digests_df: DataFrame | None = None
) -> DataFrame:
    """Compute the ``digest`` of every load year and process that has lines in the fact's source.

    Pass the result of :func:`compute_lookup_digests` as ``lookup_digests_df`` to reuse it for
    both facts.
    """
    if lookup_digests_df is None:
        lookup_digests_df = compute_lookup_digests(
            sources, stg_report_process(sources.spark, sources)
        )
    lines_df = sources.read(fact.source)
    digest_dfs = [
        lines_df.groupBy(*PROCESS_KEY).agg(
            digest(lines_df, "lines"), lit(True).alias("has_lines")
        ),
        lookup_digests_df.filter(col("source").isin(*fact.lookup_sources)).drop(
            "source"
        ),
    ]
    aggregates = F.sum("digest").alias("digest"), bool_or("has_lines").alias(
        "has_lines"
    )
    return (
        union_by_name(digest_dfs)
        .groupBy(*PROCESS_KEY)
        .agg(*aggregates)
        .filter("has_lines")
        .drop("has_lines")
    )


def find_changed_processes(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the load years and processes whose digest was added, removed or changed."""
    combined_df = current_df.unionByName(
        previous_df.withColumn("digest", -col("digest"))
    )
    deltas_df = combined_df.groupBy(*PROCESS_KEY).agg(F.sum("digest").alias("change"))
    return deltas_df.filter("change != 0").drop("change")


def _join_reports_to_paying_processes(
    sources: Sources, report_process: DataFrame
) -> DataFrame:
    report_dfs = {
        table: sources.read(table).select(*columns)
        for table, columns in REPORT_TABLES.values()
    }
    digest_dfs = {
        table: df.groupBy(df.processkey.alias("ReportProcessKey")).agg(
            digest(df, table)
        )
        for table, df in report_dfs.items()
    }
    paying_processes_df = report_process.distinct()
    report_digests_df = union_with_source(digest_dfs, "source")
    return join_skewed(paying_processes_df, report_digests_df, "ReportProcessKey").drop(
        "ReportProcessKey"
    )
