"""The work catalogue, aggregated to one row per work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_list, count, sort_array, when

from tantiem.functions.money import total
from tantiem.marts.feed import feed_work_map
from tantiem.operators.joins import join_skewed
from tantiem.operators.shape import project, union_by_name
from tantiem.sources import Sources

_RECORD_KINDS = ("header", "title", "artist", "work_share", "reference")


def catalogue_work_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each catalogue work with its titles, performers, owners and current feed work ids.

    Duplicates are pre-aggregated, so a task only collects the values that end up in the arrays.
    """
    sources = Sources(spark, source_dir)
    kind = col("kind")
    work_records = sources.raw("catalogue_records").filter(kind.isin(*_RECORD_KINDS))
    shares = sources.read("catalogue_records", "work_share").select(
        "workkey", "ipnamekey"
    )
    names = sources.read("catalogue_records", "holder_name").select(
        "ipnamekey", "label"
    )
    owner_names = join_skewed(shares.distinct(), names.distinct(), "ipnamekey")
    attribute_dfs = [
        work_records.selectExpr(
            "workkey",
            "kind",
            "if(kind = 'work_share', string(ipbasekey), label) AS label",
            "shareprc",
        ),
        project(owner_names, workkey="workkey", kind="'owner'", label="label"),
        project(
            feed_work_map(spark, source_dir),
            workkey="workkey",
            kind="'feed_id'",
            label="reference",
        ),
    ]
    by_label = (
        union_by_name(attribute_dfs)
        .filter("workkey IS NOT NULL")
        .groupBy("workkey", "kind", "label")
    )

    def label_for_kind(record_kind: str) -> Column:
        return when(kind == record_kind, col("label"))

    array_kinds = {
        "titles": "title",
        "artists": "artist",
        "owner_names": "owner",
        "feed_ids": "feed_id",
    }
    by_work = by_label.agg(F.sum("shareprc").alias("share")).groupBy("workkey")
    return by_work.agg(
        bool_or(kind == "header").alias("has_header"),
        F.max(label_for_kind("header")).alias("main_title"),
        *(
            sort_array(collect_list(label_for_kind(record_kind)))
            .cast("array<string>")
            .alias(name)
            for name, record_kind in array_kinds.items()
        ),
        count(label_for_kind("work_share")).alias("owners"),
        total("share", where=kind == "work_share").alias("share_total"),
    )
