"""Reports on rights holder earnings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    count_distinct,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from tantiem import marts
from tantiem.functions.money import amount_or_zero, total, totals
from tantiem.marts.members import YES_NO_LABELS
from tantiem.marts.runs import get_run_dates
from tantiem.marts.star import Star
from tantiem.operators.aggregates import max_by_key, row_count
from tantiem.operators.joins import join_skewed
from tantiem.operators.ranking import quantile, rank_values
from tantiem.operators.shape import project
from tantiem.storage import Warehouse, materialize
from tantiem.storage.layout import cluster_by_partition

HOLDER_KEY = "IceIPBaseKey"
STATEMENTS = "holder_statements"

_PAYOUTS_STOPPED = f"1 - {YES_NO_LABELS[1]}"
_PROFILE_COLUMNS = ("MdlMedlemstyp", "MdlKon", "MdlLan")


def yearly_net(payments: DataFrame) -> DataFrame:
    """Sum net payments by holder and load year, excluding null holder keys."""
    holder_payments = payments.filter(isnotnull(HOLDER_KEY))
    return holder_payments.groupBy(HOLDER_KEY, "load_year").agg(
        *totals(net="AmountDistributed")
    )


def holder_statements(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build a gross-to-net statement per holder and run, with a year-to-date total.

    The statements are written partitioned by run and sorted by holder, then read back.
    """
    star = Star(spark, source_dir, warehouse_dir)
    group_cols = ["load_year", "DistKey", HOLDER_KEY]
    sum_exprs = totals(
        gross="AmountToDistribute",
        commission="CommissionAmount",
        deductions="DeductAmountTot",
        net="AmountDistributed",
    )
    payments = star.payments().dropna(subset=group_cols)
    run_totals = payments.groupBy(*group_cols).agg(
        row_count("line_count"), count_distinct("IceWorkKey").alias("works"), *sum_exprs
    )
    holders = star.read(marts.dim_rights_holder)
    names = max_by_key(holders.select("IPBaseKey", "IPBaseName"), "IPBaseKey")
    ytd_window = Window.partitionBy(HOLDER_KEY, "load_year").orderBy("DistKey")
    statements = run_totals.join(
        names.toDF(HOLDER_KEY, "holder_name"), HOLDER_KEY, "left"
    ).select(
        *group_cols,
        "holder_name",
        *run_totals.drop(*group_cols).columns,
        F.sum("net").over(ytd_window).alias("net_year_to_date"),
    )
    table = Warehouse(spark, warehouse_dir).table(STATEMENTS)
    table.replace(
        cluster_by_partition(statements, ["DistKey"], then_by=[HOLDER_KEY]),
        partition_by=["DistKey"],
    )
    return table.read()


def holder_year_change(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each holder's year-over-year income change, starting from the first paid year.

    Each year is classified as new, continuing, returned, lapsed or inactive.
    """
    payments = Star(spark, source_dir, warehouse_dir).payments()
    paid_years = materialize(yearly_net(payments), "holder-years")
    max_year = paid_years.agg(F.max("load_year")).scalar()
    holder_window = Window.partitionBy(HOLDER_KEY).orderBy("load_year")
    fill_end_year = coalesce(lead("load_year").over(holder_window) - 1, max_year)
    # Fill gaps by exploding each paid year into itself and the unpaid years that follow it.
    all_years = paid_years.withColumn("until", fill_end_year).select(
        HOLDER_KEY,
        "net",
        posexplode(sequence("load_year", "until")).alias("idle", "load_year"),
    )
    is_paid = col("idle") == 0
    was_paid = lag(is_paid).over(holder_window)
    net = amount_or_zero(when(is_paid, col("net")))
    movement = (
        when(was_paid.isNull(), "new")
        .when(is_paid & was_paid, "continuing")
        .when(is_paid, "returned")
        .when(was_paid, "lapsed")
        .otherwise("inactive")
    )
    return all_years.select(
        HOLDER_KEY,
        "load_year",
        net.alias("net"),
        (net - lag(net).over(holder_window)).alias("net_change"),
        movement.alias("movement"),
    )


def member_earnings_by_region(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sum yearly payments by member type, gender and county, with the exact median per holder.

    A holder with several profiles is deduplicated to the first in ascending order, nulls last.
    """
    star = Star(spark, source_dir, warehouse_dir)
    nulls_last_key = struct(
        *(field for name in _PROFILE_COLUMNS for field in (isnull(name), name))
    )
    holders = star.read(marts.dim_rights_holder).withColumnRenamed(
        "IPBaseKey", HOLDER_KEY
    )
    profiles = holders.groupBy(HOLDER_KEY).agg(F.min(nulls_last_key).alias("first"))
    earnings = yearly_net(star.payments()).join(
        profiles.select(HOLDER_KEY, *(f"first.{name}" for name in _PROFILE_COLUMNS)),
        HOLDER_KEY,
        "left",
    )
    group_cols = ["load_year", *_PROFILE_COLUMNS]
    return (
        rank_values(earnings, group_cols, "net")
        .groupBy(*group_cols)
        .agg(
            F.sum("copies").alias("holders"),
            amount_or_zero(F.max("group_sum")).alias("net"),
            quantile("net", 50).alias("median_net"),
        )
    )


def earnings_concentration(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure yearly income concentration among holders with positive net earnings.

    Returns the Gini coefficient, the income share of the top 1%, and the minimum number of
    holders that account for half of the total.
    """
    payments = Star(spark, source_dir, warehouse_dir).payments()
    ranked = rank_values(yearly_net(payments).filter("net > 0"), ["load_year"], "net")
    net, frequency = col("net"), col("copies")
    holder_count = col("group_rows")
    total_net = col("group_sum")
    holders_below = col("rows_below")
    holders_above = holder_count - holders_below - frequency
    net_above = total_net - col("sum_below") - net * frequency

    # Number of holders at this income needed to reach each cutoff, counting from the top.
    top_percent_count = _clamp(
        _ceil_divide(holder_count, lit(100)) - holders_above, frequency
    )
    top_half_count = _clamp(_ceil_divide(total_net - 2 * net_above, 2 * net), frequency)
    income_share = net.cast("double") / total_net.cast("double")
    # Gini is the income-weighted mean of (holders_below - holders_above) / holder_count.
    return ranked.groupBy("load_year").agg(
        F.sum(frequency).alias("holders"),
        total(net * frequency).alias("net"),
        F.sum(
            income_share * frequency * (holders_below - holders_above) / holder_count
        ).alias("gini"),
        F.sum(income_share * top_percent_count).alias("top_percent_share"),
        F.sum(top_half_count).alias("holders_for_half"),
    )


def payments_to_flagged_holders(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sum payments by holder and run where the holder died before it or has payouts stopped."""
    star = Star(spark, source_dir, warehouse_dir)
    holders = star.read(marts.dim_rights_holder).withColumnRenamed(
        "IPBaseKey", HOLDER_KEY
    )
    flags = holders.groupBy(HOLDER_KEY).agg(
        F.min("IPBDateOfDeath").alias("date_of_death"),
        bool_or(holders.MdlStoppadUtbetalning.eqNullSafe(_PAYOUTS_STOPPED)).alias(
            "stopped"
        ),
    )
    grouped = (
        star.payments().filter("DistKey IS NOT NULL").groupBy(HOLDER_KEY, "DistKey")
    )
    run_totals = grouped.agg(row_count("line_count"), *totals(net="AmountDistributed"))
    flagged = run_totals.join(
        flags.filter("stopped OR date_of_death IS NOT NULL"), HOLDER_KEY
    )
    return project(
        join_skewed(flagged, get_run_dates(star.sources), "DistKey", "left"),
        IceIPBaseKey=HOLDER_KEY,
        DistKey="DistKey",
        run_date="run_date",
        date_of_death="date_of_death",
        after_death="(run_date > date_of_death) IS TRUE",
        payouts_stopped="stopped",
        line_count="line_count",
        net="net",
    ).filter("after_death OR payouts_stopped")


def _ceil_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient rounded up to an integer. The divisor must be positive."""
    return call_function("div", dividend, divisor) + (dividend % divisor > 0).cast(
        "int"
    )


def _clamp(count: Column, upper_bound: Column) -> Column:
    return least(greatest(count, lit(0)), upper_bound)
