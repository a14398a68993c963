"""Fuzzy-match rights holders to the member register when their member number has no match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tantiem.functions.text import normalise_text, format_full_name
from tantiem.marts.holders import get_latest_holders
from tantiem.marts.members import get_authors_and_publishers
from tantiem.operators.edit_distance import edit_distance_join
from tantiem.operators.joins import join_skewed
from tantiem.operators.shape import project
from tantiem.sources import Sources
from tantiem.storage import materialize


def match_holders_to_members(
    spark: SparkSession, source_dir: str, max_edits: int = 2
) -> DataFrame:
    """Match holders without a member profile to all members within ``max_edits`` of their name.

    Names are normalised for case and whitespace. ``is_best`` flags each holder's closest match,
    with ties broken by the lowest member number.
    """
    sources = Sources(spark, source_dir)
    member_numbers = project(
        get_authors_and_publishers(sources), member_number="mdmdnr"
    )
    unmatched = join_skewed(
        get_latest_holders(sources), member_numbers.distinct(), "member_number", "anti"
    )
    holders = _get_distinct_names(
        unmatched, "iceipbasekey", "ipbfirstname", "ipbname"
    ).toDF("IPBaseKey", "text")
    holders = materialize(holders, "unlinked-holders")
    members = _get_distinct_names(
        sources.read("member_register", "member"), "mdmdnr", "mdfnmn", "mdnamn"
    )

    pairs = edit_distance_join(holders, members, max_edits)
    pairs = join_skewed(pairs, holders.withColumnRenamed("text", "probe"), "probe")
    pairs = join_skewed(pairs, members.withColumnRenamed("text", "target"), "target")
    candidates = pairs.groupBy("IPBaseKey", "mdmdnr").agg(F.min("edits").alias("edits"))
    best_matches = candidates.groupBy("IPBaseKey").agg(
        expr("min((edits, mdmdnr)).mdmdnr AS best")
    )
    return join_skewed(candidates, best_matches, "IPBaseKey").selectExpr(
        *candidates.columns, "mdmdnr = best AS is_best"
    )


def _get_distinct_names(
    df: DataFrame, key: str, first_name_col: str, last_name_col: str
) -> DataFrame:
    names = df.select(
        key,
        normalise_text(format_full_name(first_name_col, last_name_col)).alias("text"),
    )
    return names.filter(f"{key} IS NOT NULL AND text != ''").distinct()
