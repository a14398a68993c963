"""Reports on distributed amounts by area, payout event, society, mandate and analogy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count_distinct,
    grouping_id,
    sort_array,
    try_divide,
    when,
)

from tantiem import marts
from tantiem.functions.money import amount_or_zero, totals
from tantiem.marts.codes import (
    OTHER_AREAS_LABEL,
    get_known_societies,
    society_name_or_unknown,
)
from tantiem.marts.facts import match_payments, build_payment_lookups
from tantiem.marts.runs import NO_EVENT_DEFAULTS
from tantiem.marts.staging import staging_from_sources
from tantiem.marts.star import Star
from tantiem.operators.aggregates import max_by_key, row_count
from tantiem.operators.joins import join_skewed
from tantiem.operators.shape import project, union_by_name
from tantiem.sources import Sources

_ROLLUP_AMOUNTS = {
    "gross": "AmountToDistribute",
    "commission": "CommissionAmount",
    "stipend_deduction": "DeductAmountStip",
    "member_deduction": "DeductAmountMem",
    "other_deduction": "DeductAmountOther",
    "net": "AmountDistributed",
}


def area_right_rollup(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Roll up gross-to-net amounts by year, distribution area and type of right.

    ``depth`` is the number of those three columns that a row is grouped by, which distinguishes
    a subtotal from a null in the data.
    """
    rollup_cols = ["load_year", "DistAreaCodeKey", "TypeOfRight"]
    payments = Star(spark, source_dir, warehouse_dir).payments()
    # A rollup duplicates its input once per level, so pre-aggregate to the finest grain first.
    base_totals = payments.groupBy(*rollup_cols).agg(
        row_count("line_count"), *totals(**_ROLLUP_AMOUNTS)
    )
    rolled_up = base_totals.rollup(*rollup_cols).agg(
        (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
        F.sum("line_count").alias("line_count"),
        *totals(**{name: name for name in _ROLLUP_AMOUNTS}),
    )
    return rolled_up.select("depth", *base_totals.columns)


def event_totals(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sum paid, reserved and commission amounts by payout event and area group."""
    star = Star(spark, source_dir, warehouse_dir)
    common_cols = ["DistKey", "DistAreaCodeKey", "CommissionAmount"]
    facts = union_by_name(
        [
            star.payments().select(*common_cols, "AmountDistributed"),
            star.reservations().select(*common_cols, "AmountReserved"),
        ]
    )
    run_totals = facts.groupBy("DistKey", "DistAreaCodeKey").agg(
        *totals(
            paid="AmountDistributed",
            reserved="AmountReserved",
            commission="CommissionAmount",
        )
    )
    events = star.read(marts.dim_distribution).select("DistKey", "DistEventKey")
    area_groups = star.read(marts.dim_area).select(
        "DistAreaCodeKey", "DistAreaGroupDesc"
    )
    return (
        run_totals.join(max_by_key(events, "DistKey"), "DistKey", "left")
        .join(max_by_key(area_groups, "DistAreaCodeKey"), "DistAreaCodeKey", "left")
        .fillna(
            {
                "DistEventKey": NO_EVENT_DEFAULTS["DistEventKey"],
                "DistAreaGroupDesc": OTHER_AREAS_LABEL,
            }
        )
        .groupBy("DistEventKey", "DistAreaGroupDesc")
        .agg(
            count_distinct("DistKey").alias("runs"),
            *totals(paid="paid", reserved="reserved", commission="commission"),
        )
    )


def society_flows(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sum yearly payments from reporting societies to holders' societies.

    ``balance`` is the amount net of the flow in the reverse direction.
    """
    star = Star(spark, source_dir, warehouse_dir)
    society_renames = {
        "UsageReportSocietyCode": "from_society",
        "SocietyCode": "to_society",
    }
    payments = star.payments().withColumnsRenamed(society_renames)
    flows = payments.groupBy("load_year", *society_renames.values()).agg(
        row_count("line_count"), *totals(amount="AmountDistributed")
    )
    from_society = col("from_society")
    to_society = col("to_society")
    amount = col("amount")
    pair_window = Window.partitionBy(
        "load_year", sort_array(array(from_society, to_society))
    )
    reverse_amount = when(from_society == to_society, amount).when(
        from_society != to_society, F.sum(amount).over(pair_window) - amount
    )
    flows = flows.withColumn("balance", amount - reverse_amount)

    grouped_societies = get_known_societies(star.sources).groupBy("scslsk")
    society_names = grouped_societies.agg(
        F.max(society_name_or_unknown("scakny", "scslsk"))
    )
    for code_col, name_col in (
        ("from_society", "from_name"),
        ("to_society", "to_name"),
    ):
        joined = flows.join(society_names.toDF(code_col, name_col), code_col, "left")
        flows = joined.withColumn(name_col, society_name_or_unknown(name_col, code_col))
    return flows.select(
        "load_year",
        *society_renames.values(),
        "from_name",
        "to_name",
        "line_count",
        "amount",
        "balance",
    )


def mandate_earnings(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sum the second feed's payments by run and mandate, with each mandate's share of its run."""
    star = Star(spark, source_dir, warehouse_dir)
    grouped = star.read(marts.fact_feed_payments).groupBy("DistKey", "MandateID")
    earnings = grouped.agg(
        row_count("line_count"),
        count_distinct("IceWorkKey").alias("works"),
        count_distinct("IceIPBaseKey").alias("holders"),
        *totals(amount="AmountDistributed"),
    )
    mandates = star.read(marts.dim_mandate).select("MandateId", "MandateName")
    run_total = F.sum("amount").over(Window.partitionBy("DistKey"))
    share = try_divide(col("amount").cast("double"), run_total.cast("double"))
    return earnings.join(max_by_key(mandates, "MandateId"), "MandateID", "left").select(
        "DistKey",
        "MandateID",
        "MandateName",
        "line_count",
        "works",
        "holders",
        "amount",
        share.alias("share_of_run"),
    )


def analogy_funding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum payments per analogy and report the age of the usage reports it was based on.

    An analogy is a process that pays out based on another process's reports.
    """
    sources = Sources(spark, source_dir)
    key_cols = ["load_year", "processkey", "ReportProcessKey"]
    is_analogy = col("processkey") != col("ReportProcessKey")
    analogies = (
        marts.stg_report_process(spark, source_dir).filter(is_analogy).distinct()
    )
    usage_lookup = build_payment_lookups(staging_from_sources(sources)).combined()
    matched = match_payments(sources.read("payments"), usage_lookup)
    payment_totals = (
        matched.filter(is_analogy)
        .groupBy(*key_cols)
        .agg(
            row_count("line_count"),
            count_distinct("iceworkkey").alias("works"),
            F.sum("amount").alias("net"),
        )
    )
    reports = project(
        sources.read("report_rows"), ReportProcessKey="processkey", year="load_year"
    )
    first_report_years = reports.groupBy("ReportProcessKey").agg(
        F.min("year").alias("report_year")
    )
    analogy_totals = analogies.join(payment_totals, key_cols, "left").fillna(
        {"line_count": 0, "works": 0}
    )
    return join_skewed(
        analogy_totals, first_report_years, "ReportProcessKey", "left"
    ).select(
        *key_cols,
        "report_year",
        (col("load_year") - col("report_year")).alias("years_back"),
        "line_count",
        "works",
        amount_or_zero("net").alias("net"),
    )
