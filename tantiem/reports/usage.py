"""Reports on music usage, production earnings and payout delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, trunc, when, zeroifnull

from tantiem import marts
from tantiem.functions.money import total, totals
from tantiem.marts.runs import get_run_dates
from tantiem.marts.staging import USAGE_KEY
from tantiem.marts.star import Star
from tantiem.operators.aggregates import max_by_key, row_count
from tantiem.operators.joins import join_skewed
from tantiem.operators.ranking import quantile
from tantiem.operators.shape import project

LATE_AFTER_DAYS = 365


def country_usage_by_quarter(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate plays, music duration and net payments by country and quarter of use.

    Plays and duration repeat on every owner's payment line, so they are deduplicated per usage.
    """
    payments = Star(spark, source_dir, warehouse_dir).payments()
    group_cols = ["CountryOfUseCode", "quarter_start"]
    usages = (
        payments.withColumn("quarter_start", trunc("DateOfUse", "quarter"))
        .groupBy(*group_cols, *USAGE_KEY)
        .agg(
            F.max("NumberOfUsesByWork").alias("plays"),
            F.max("DurationSecByWork").alias("seconds"),
            F.sum("AmountDistributed").alias("net"),
        )
    )
    return usages.groupBy(*group_cols).agg(
        row_count("usages"),
        zeroifnull(F.sum("plays")).alias("plays"),
        zeroifnull(F.sum(usages.plays * usages.seconds)).alias("music_seconds"),
        *totals(net="net"),
    )


def production_earnings(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each programme's or film's earnings, in total and per minute of music."""
    star = Star(spark, source_dir, warehouse_dir)
    payments = star.payments().filter("ProductionKey IS NOT NULL")
    earnings = payments.groupBy("ProductionKey").agg(
        row_count("line_count"),
        count_distinct("IceWorkKey").alias("works"),
        count_distinct("ReportKey", "ReportRowKey").alias("showings"),
        *totals(net="AmountDistributed"),
    )
    productions = project(
        star.read(marts.dim_production),
        ProductionKey="ProductionKey",
        production_name="ProductionName",
        music_seconds="ProductionMusicDurationSec",
    )
    seconds = col("music_seconds")
    net_per_minute = when(seconds > 0, col("net").cast("double") * 60 / seconds)
    enriched = earnings.join(
        max_by_key(productions, "ProductionKey"), "ProductionKey", "left"
    )
    return enriched.select(
        *productions.columns,
        *earnings.columns[1:],
        net_per_minute.alias("net_per_minute"),
    )


def payout_delay(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the mean, exact median and 90th percentile days from use to run by year and area."""
    star = Star(spark, source_dir, warehouse_dir)
    group_cols = ["load_year", "DistAreaCodeKey"]
    payments = star.payments().filter("DateOfUse IS NOT NULL")
    with_run_date = join_skewed(payments, get_run_dates(star.sources), "DistKey")
    delays = with_run_date.groupBy(
        *group_cols, datediff("run_date", "DateOfUse").alias("days")
    ).agg(row_count("copies"), F.sum("AmountDistributed").alias("amount"))
    # Delays are whole days and have low cardinality, so a plain window can rank them.
    days = col("days")
    frequency = col("copies")
    group_window = Window.partitionBy(*group_cols)
    ranked = delays.withColumns(
        {
            "rows_below": F.sum(frequency).over(group_window.orderBy(days)) - frequency,
            "group_rows": F.sum(frequency).over(group_window),
        }
    )
    return ranked.groupBy(*group_cols).agg(
        F.sum(frequency).alias("line_count"),
        (F.sum(days * frequency) / F.sum(frequency)).alias("mean_days"),
        quantile("days", 50).alias("median_days"),
        quantile("days", 90).alias("p90_days"),
        total("amount", where=days > LATE_AFTER_DAYS).alias("late_amount"),
    )
