"""Checks for duplicate payment lines and shares that do not sum to 100 percent."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tantiem.functions.money import total, totals
from tantiem.operators.aggregates import row_count
from tantiem.operators.shape import extend, union_by_name
from tantiem.sources import Sources

# Rounding tolerance for the sum of a usage's shares, in percentage points.
SHARE_TOLERANCE = Decimal("0.01")


def audit_repeated_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report duplicate payment lines and the overpaid amount per process, across all load years."""
    lines = Sources(spark, source_dir).read("payments").drop("load_year")
    duplicates = (
        lines.groupBy(*lines.columns).agg(row_count("copies")).filter("copies > 1")
    )
    extra_copies = col("copies") - 1
    return duplicates.groupBy("processkey").agg(
        row_count("copy_sets"),
        F.sum(extra_copies).alias("surplus_lines"),
        total(extra_copies * col("amount")).alias("surplus_amount"),
        F.max("copies").alias("most_copies"),
    )


def audit_share_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find usages whose paid and reserved shares, net of reversals, do not sum to 100 percent."""
    sources = Sources(spark, source_dir)
    key_cols = ["processkey", "usagekey"]
    paid = extend(sources.read("payments"), paid="if(amount < 0, -shareprc, shareprc)")
    reserved = sources.read("reservations").select(*key_cols, "reservedshare")
    shares = (
        union_by_name([paid.select(*key_cols, "paid"), reserved])
        .dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(
            row_count("line_count"),
            *totals(paid_share="paid", reserved_share="reservedshare"),
        )
    )
    gap = 100 - col("paid_share") - col("reserved_share")
    return shares.withColumn("gap", gap).filter(F.abs("gap") > SHARE_TOLERANCE)
