"""Ageing and monthly balance reports for reserved amounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    datediff,
    explode,
    isnull,
    lead,
    lit,
    months_between,
    sequence,
    trunc,
    when,
    zeroifnull,
)

from tantiem.functions.money import amount_or_zero, total, totals
from tantiem.marts.runs import get_run_dates
from tantiem.marts.star import Star
from tantiem.operators.aggregates import row_count
from tantiem.operators.joins import join_skewed

AREA_KEY = "DistAreaCodeKey"
# Inclusive upper bound of each age bucket, in days. The oldest bucket is unbounded.
AGE_BUCKET_LIMITS = (90, 365, 1095)


def reservation_ageing(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    closing_date: date = date(2017, 6, 30),
) -> DataFrame:
    """Aggregate reservations open on ``closing_date`` by area, reason and age since their run."""
    star = Star(spark, source_dir, warehouse_dir)
    reservations = star.reservations()
    with_run_date = join_skewed(
        reservations, get_run_dates(star.sources), "DistKey", "left"
    )
    age_days = datediff(lit(closing_date), "run_date")
    existed_at_close = age_days.isNull() | (age_days >= 0)
    unsettled_at_close = isnull("SettledDate") | (col("SettledDate") > closing_date)
    return (
        with_run_date.filter(existed_at_close & unsettled_at_close)
        .groupBy(
            AREA_KEY,
            "ApprovedForDistributionKey",
            _age_bucket(age_days).alias("age_band"),
        )
        .agg(
            row_count("line_count"),
            *totals(reserved="AmountReserved", gross="AmountToReserve"),
        )
    )


def reservation_balance(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each area's monthly opening balance, additions, releases and closing balance.

    A reservation is added in the month of its run and never released before that month.
    """
    star = Star(spark, source_dir, warehouse_dir)
    reservations = star.reservations().filter("AmountReserved IS NOT NULL")
    movements = _monthly_movements(
        join_skewed(reservations, get_run_dates(star.sources), "DistKey")
    )

    area_window = Window.partitionBy(AREA_KEY).orderBy("month")
    months_to_next = months_between(lead("month").over(area_window), "month").cast(
        "int"
    )
    net_change = col("added") - col("released")
    balances = movements.withColumns(
        {
            "closing": F.sum(net_change).over(area_window),
            "quiet_months": zeroifnull(months_to_next - 1),
        }
    )
    # Forward-fill each closing balance into the following months that have no movements.
    filled = balances.withColumn("later", explode(sequence(lit(0), "quiet_months")))
    has_movement = col("later") == 0
    return filled.select(
        AREA_KEY,
        add_months("month", "later").alias("month_start"),
        (col("closing") - amount_or_zero(when(has_movement, net_change))).alias(
            "opening"
        ),
        amount_or_zero(when(has_movement, col("added"))).alias("added"),
        amount_or_zero(when(has_movement, col("released"))).alias("released"),
        "closing",
    )


def _monthly_movements(reservations: DataFrame) -> DataFrame:
    added_month = trunc("run_date", "month")
    settled_month = trunc("SettledDate", "month")
    released_month = when(settled_month < added_month, added_month).otherwise(
        settled_month
    )
    periods = reservations.select(
        AREA_KEY,
        "AmountReserved",
        added_month.alias("added"),
        released_month.alias("released"),
    )
    directions = ["added", "released"]
    events = periods.unpivot(
        [AREA_KEY, "AmountReserved"], directions, "direction", "month"
    )
    sum_exprs = [
        total("AmountReserved", col("direction") == name).alias(name)
        for name in directions
    ]
    return events.filter("month IS NOT NULL").groupBy(AREA_KEY, "month").agg(*sum_exprs)


def _age_bucket(age_days: Column) -> Column:
    bucket = when(age_days.isNull(), "unknown")
    min_days = 0
    for max_days in AGE_BUCKET_LIMITS:
        bucket = bucket.when(age_days <= max_days, f"{min_days}-{max_days}")
        min_days = max_days + 1
    return bucket.otherwise(f"{min_days}+")
