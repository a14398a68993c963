"""Transitive closure of analogies that reference other analogies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tantiem.operators.graphs import shortest_paths
from tantiem.operators.joins import join_skewed
from tantiem.operators.shape import project, union_by_name
from tantiem.sources import Sources


def analogy_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every process reachable from each analogy, with its hop and report row counts.

    The load follows only one hop, so it drops payments whose reports are further down the chain.
    A process that reaches itself is part of a cycle.
    """
    sources = Sources(spark, source_dir)
    analogies = sources.read("process_records", "analogy")
    edges = project(
        analogies, source="selectionkey", target="selectedprocesskey"
    ).dropna()
    process_refs = [
        project(edges, target="source", is_link="true"),
        project(sources.read("report_rows"), target="processkey", is_link="false"),
    ]
    by_process = union_by_name(process_refs).groupBy("target")
    process_stats = by_process.agg(
        expr("bool_or(is_link) AS goes_on"),
        expr("count_if(NOT is_link) AS report_rows"),
    )
    return project(
        join_skewed(shortest_paths(edges), process_stats, "target", "left"),
        processkey="source",
        reached_process="target",
        hops="hops",
        is_end="goes_on IS NOT TRUE",
        report_row_count="coalesce(report_rows, 0)",
    )
