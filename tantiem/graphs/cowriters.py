"""Connected components of writers, linked by the works they co-wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tantiem.marts.codes import PUBLISHER_ROLES
from tantiem.operators.aggregates import row_count
from tantiem.operators.graphs import connected_components, count_co_members
from tantiem.operators.joins import join_skewed
from tantiem.operators.shape import extend, project
from tantiem.sources import Sources
from tantiem.storage import materialize


def cowriter_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each writer to a connected component of co-writers, identified by its smallest key.

    Publishers are excluded because they would connect nearly all writers.
    """
    shares = Sources(spark, source_dir).read("catalogue_records", "work_share")
    writer_shares = shares.filter(
        shares.caecode.isNull() | ~shares.caecode.isin(*PUBLISHER_ROLES)
    )
    credits = (
        project(writer_shares, team="workkey", member="ipbasekey").dropna().distinct()
    )
    # Linking each writer to the work's lowest writer key gives the same components as all pairs.
    lead_writers = credits.groupBy("team").agg(F.min("member").alias("lead"))
    credits = materialize(join_skewed(credits, lead_writers, "team"), "writer-credits")

    components = connected_components(project(credits, one="member", other="lead"))
    writers = credits.groupBy("member").agg(
        expr("count_if(member = lead) AS works_led")
    )
    writers = writers.join(components.toDF("member", "component"), "member", "left")
    writers = materialize(
        extend(writers, component="coalesce(component, member)"), "writers"
    )
    group_stats = writers.groupBy("component").agg(
        F.min("member").alias("group_key"),
        row_count("group_holders"),
        F.sum("works_led").alias("group_works"),
    )
    writers = writers.join(count_co_members(credits.drop("lead")), "member")
    return join_skewed(writers, group_stats, "component").selectExpr(
        "member AS ipbasekey",
        "group_key",
        "group_holders",
        "group_works",
        "fellows AS cowriters",
    )
