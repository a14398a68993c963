"""The work dimension: the latest attributes and scoring grade of each musical work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tantiem.functions.dates import parse_duration_seconds
from tantiem.functions.text import label_with_key, allowed_or_default
from tantiem.operators.aggregates import max_by_key, list_distinct_values
from tantiem.operators.joins import join_lookup, join_skewed
from tantiem.operators.shape import project
from tantiem.operators.versions import get_latest_state
from tantiem.sources import Sources

# The attribute type that holds the grade, the grades recognised by scoring, and the default for
# any other value. Scoring is case-sensitive.
GRADE_ATTRIBUTE_TYPE = 2
SCORED_GRADES = ("b", "c", "d", "e")
DEFAULT_GRADE = "a"

LATEST_GRADE_COLUMN = "GraderingSenasteSomAvrakning"
VALUE_COUNT_COLUMN = "GraderingAntalUnikaSomRegistrerat"
VALUE_LIST_COLUMN = "GraderingarListaUnikaSomRegistrerat"
_UNGRADED_DEFAULTS = {
    LATEST_GRADE_COLUMN: DEFAULT_GRADE,
    VALUE_COUNT_COLUMN: 1,
    VALUE_LIST_COLUMN: "",
}


def filter_grade_rows(attributes: DataFrame) -> DataFrame:
    """Return the attribute rows that hold a grade."""
    return attributes.filter(col("localattributetype") == GRADE_ATTRIBUTE_TYPE)


def scored_grade() -> Column:
    """Return the grade used for scoring, mapping unrecognised values to the default."""
    return allowed_or_default("localattributevalue", SCORED_GRADES, DEFAULT_GRADE)


def get_work_grades(attributes: DataFrame) -> DataFrame:
    """Return each work's grade rows from its latest run, with its distinct historical values.

    Both the latest run and the historical values are computed across all attribute types, so a
    work whose latest run has no grade is omitted.
    """
    work_key = "iceworkkey"
    run_key = "distributionkey"
    value_history = list_distinct_values(
        attributes, [work_key], "localattributevalue", maxima=[run_key]
    )
    return join_skewed(
        filter_grade_rows(attributes), value_history, [work_key, run_key]
    ).select(
        "distributionkey",
        "iceworkkey",
        scored_grade().alias(LATEST_GRADE_COLUMN),
        col("value_count").alias(VALUE_COUNT_COLUMN),
        col("value_list").alias(VALUE_LIST_COLUMN),
    )


def get_latest_works(
    sources: Sources, among: DataFrame | None = None, collation: str | None = None
) -> DataFrame:
    """Return each work's latest run with its title, duration string and original work key.

    If ``among`` is given, only its work keys are included.
    """
    snapshots = sources.read("work_history", "work").filter("iceworkkey IS NOT NULL")
    if among is not None:
        snapshots = join_skewed(
            snapshots, among.toDF("iceworkkey"), "iceworkkey", "semi"
        )
    return get_latest_state(
        snapshots.drop("load_year"), ["iceworkkey"], "distributionkey", collation
    )


def describe_works(
    sources: Sources, grades: DataFrame, collation: str | None = None
) -> DataFrame:
    """Build the work dimension using ``grades``, the output of :func:`stg_work_grade`."""
    original_key = ["iceworkkeyorig", "distributionkey"]
    titles = project(
        sources.read("work_history", "original_title"),
        iceworkkeyorig="iceworkkey",
        distributionkey="distributionkey",
        OriginalWorkTitle="worktitleoriginal",
    )
    latest = get_latest_works(sources, collation=collation)
    graded = join_lookup(latest, grades.drop("distributionkey"), "iceworkkey")
    works = join_skewed(
        graded, max_by_key(titles, original_key, collation), original_key, "left"
    )
    return works.fillna(_UNGRADED_DEFAULTS).select(
        col("iceworkkey").alias("IceWorkKey"),
        col("worktitle").alias("WorkTitle"),
        label_with_key("worktitle", "iceworkkey").alias("WorkTitleKeyLatest"),
        parse_duration_seconds("workduration").alias("WorkDurationSec"),
        col("iceworkkeyorig").alias("OriginalWorkIceWorkKey"),
        "OriginalWorkTitle",
        label_with_key("OriginalWorkTitle", "iceworkkeyorig").alias(
            "OriginalWorkTitleAndKeyLatest"
        ),
        *_UNGRADED_DEFAULTS,
    )


def stg_work_grade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each work's latest grade, with a count and list of its distinct attribute values."""
    return get_work_grades(Sources(spark, source_dir).read("work_history", "attribute"))


def dim_work(
    spark: SparkSession, source_dir: str, collation: str | None = None
) -> DataFrame:
    """Return each work's latest title, duration and grade, and its original's title in that run."""
    return describe_works(
        Sources(spark, source_dir), stg_work_grade(spark, source_dir), collation
    )
