"""Reports on the earnings and change history of musical works."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    expr,
    isnotnull,
    isnull,
    row_number,
)

from tantiem import marts
from tantiem.functions.money import total, totals
from tantiem.marts.star import Star
from tantiem.marts.works import (
    DEFAULT_GRADE,
    filter_grade_rows,
    get_latest_works,
    scored_grade,
)
from tantiem.operators.aggregates import max_by_key, row_count
from tantiem.operators.shape import union_with_source
from tantiem.operators.versions import (
    build_validity_periods,
    add_as_of_and_current_value,
)
from tantiem.sources import Sources
from tantiem.storage import materialize

WORK_KEY = "IceWorkKey"

_RANKING_PARTITION_KEYS = ["load_year", "DistAreaCodeKey"]


def top_works_by_area(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    places: int = 10,
) -> DataFrame:
    """Return the top-earning works per year and distribution area, with their latest titles."""
    star = Star(spark, source_dir, warehouse_dir)
    top_works = materialize(top_earning_works(star.payments(), places), "charts")
    top_work_keys = top_works.select(WORK_KEY).distinct()
    if warehouse_dir:
        works = star.read(marts.dim_work).join(top_work_keys, WORK_KEY, "semi")
    else:
        works = get_latest_works(star.sources, among=top_work_keys)
    titles = max_by_key(works.select(WORK_KEY, "WorkTitle"), WORK_KEY)
    return top_works.join(titles, WORK_KEY, "left").select(
        *_RANKING_PARTITION_KEYS, "place", WORK_KEY, "WorkTitle", "net", "holders"
    )


def top_earning_works(payments: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` works by net earnings per year and area in a payment fact table."""
    earnings = payments.filter(isnotnull(WORK_KEY)).groupBy(
        *_RANKING_PARTITION_KEYS, WORK_KEY
    )
    earnings = earnings.agg(
        *totals(net="AmountDistributed"),
        count_distinct("IceIPBaseKey").alias("holders"),
    )
    # Spark applies the limit within each task first, so only top-N candidates are shuffled.
    rank = row_number().over(
        Window.partitionBy(*_RANKING_PARTITION_KEYS).orderBy(desc("net"), WORK_KEY)
    )
    return earnings.withColumn("place", rank).filter(col("place") <= places)


def work_earnings_all_sources(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sum each work's main payments, second-feed payments and reservations in separate columns."""
    star = Star(spark, source_dir, warehouse_dir)
    payment_cols = [WORK_KEY, "IceIPBaseKey", "AmountDistributed"]
    facts = {
        "main": star.payments().select(*payment_cols),
        "feed": star.read(marts.fact_feed_payments).select(*payment_cols),
        "held": star.reservations().select(WORK_KEY, "AmountReserved", "SettledDate"),
    }
    in_main = col("fact") == "main"
    in_feed = col("fact") == "feed"
    holder_totals = (
        union_with_source(facts, "fact")
        .groupBy(WORK_KEY, "IceIPBaseKey")
        .agg(
            total("AmountDistributed", where=in_main).alias("main"),
            total("AmountDistributed", where=in_feed).alias("feed"),
            total("AmountReserved").alias("held"),
            total("AmountReserved", where=isnull("SettledDate")).alias("open"),
            (bool_or(in_main) & bool_or(in_feed)).alias("in_both"),
        )
    )
    return holder_totals.groupBy(WORK_KEY).agg(
        *totals(
            main_paid="main", feed_paid="feed", total_paid=col("main") + col("feed")
        ),
        *totals(reserved="held", still_reserved="open"),
        count("IceIPBaseKey").alias("holders"),
        expr("count(IceIPBaseKey) FILTER (WHERE in_both) AS holders_in_both"),
    )


def earnings_by_grade_as_of(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate yearly payments by each work's grade as of the run and its current grade."""
    star = Star(spark, source_dir, warehouse_dir)
    grades = filter_grade_rows(star.sources.read("work_history", "attribute")).select(
        WORK_KEY, col("distributionkey").alias("DistKey"), scored_grade().alias("grade")
    )
    grouped = star.payments().groupBy(WORK_KEY, "DistKey", "load_year")
    earnings = grouped.agg(row_count("lines"), *totals(net="AmountDistributed"))
    grade_history = max_by_key(grades, [WORK_KEY, "DistKey"])
    return (
        add_as_of_and_current_value(
            earnings, grade_history, WORK_KEY, "DistKey", "grade"
        )
        .fillna(DEFAULT_GRADE, ["grade_then", "grade_now"])
        .groupBy("load_year", "grade_then", "grade_now")
        .agg(
            F.sum("lines").alias("line_count"),
            count_distinct(WORK_KEY).alias("works"),
            *totals(net="net"),
        )
    )


def work_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collapse consecutive unchanged per-run work snapshots into validity periods (SCD Type 2)."""
    snapshots = (
        Sources(spark, source_dir).read("work_history", "work").drop("load_year")
    )
    periods = build_validity_periods(snapshots, "iceworkkey", "distributionkey")
    return periods.withColumnsRenamed(
        {"valid_from": "from_run", "valid_until": "until_run"}
    )
