"""Fast approximate aggregations over all payment lines that shuffle only small sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
)

from tantiem.operators.aggregates import row_count
from tantiem.operators.joins import join_skewed
from tantiem.operators.shape import project
from tantiem.sources import Sources, Years, as_years
from tantiem.storage import Warehouse, materialize

REACH_SKETCHES = "reach_sketches"

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
_DISTINCT_COUNT_COLUMNS = {"works": "iceworkkey", "holders": "iceipbasekey"}

_PERCENTILES = (10, 50, 90, 99)
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000

# A frequent-items sketch with n counters has a count error of at most 3.5 / n of the rows. This
# many counters per potentially frequent work keep the error below an eighth of the threshold.
_COUNTERS_PER_FREQUENT_WORK = 32


def approx_reach(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    years: Years | None = None,
) -> DataFrame:
    """Estimate the distinct works and holders paid per distribution code, by year and overall.

    HyperLogLog sketches are stored per code and year, either for all years or only for ``years``.
    The result is computed from the stored sketches alone. All-year totals have a null year.
    """
    payments = Sources(spark, source_dir).read("payments", years=years)
    sketches = payments.groupBy("distributioncode", "load_year").agg(
        row_count("line_count"),
        *(
            hll_sketch_agg(key, _HLL_LG_CONFIG_K).alias(name)
            for name, key in _DISTINCT_COUNT_COLUMNS.items()
        ),
    )
    table = Warehouse(spark, warehouse_dir).table(REACH_SKETCHES)
    if years is None:
        table.replace(sketches, ["load_year"])
    else:
        table.replace_partitions(sketches, ["load_year"], as_years(years))
    grouping_sets = [["distributioncode", "load_year"], ["distributioncode"]]
    return (
        table.read()
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.sum("line_count").alias("line_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _DISTINCT_COUNT_COLUMNS
            ),
        )
    )


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact min/max and approximate quantiles of amounts by year and reporting system.

    The sketch uses doubles, so a thousand distinct large amounts can round to the same value. A
    second scan counts the lines at and between the estimates and selects the exact amounts with
    the nearest rank.
    """
    payments = Sources(spark, source_dir).read("payments").filter("amount IS NOT NULL")
    amounts = project(
        payments,
        series="struct(load_year, selectiontype)",
        amount="amount",
        near="double(amount)",
    )
    probabilities = [percent / 100 for percent in _PERCENTILES]
    estimates = amounts.groupBy("series").agg(
        row_count("line_count"),
        percentile_approx("near", probabilities, _PERCENTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    with_estimates = join_skewed(amounts, materialize(estimates, "quantiles"), "series")
    bin_id = sum(
        expr(f"sign(near - estimates[{i}])") for i in range(len(probabilities))
    )
    candidate = expr("if(array_contains(estimates, near), amount, NULL) AS candidate")
    histogram = with_estimates.groupBy("series", "line_count", bin_id, candidate).agg(
        row_count("lines"),
        F.min("amount").alias("smallest"),
        F.max("amount").alias("largest"),
    )
    last_rank = F.sum("lines").over(Window.partitionBy("series").orderBy("smallest"))

    def nearest_rank_quantile(percent: int) -> Column:
        target_rank = f"line_count * {percent} / 100"
        rank_error = f"greatest(0, {target_rank} - last_rank, last_rank - lines + 1 - {target_rank})"
        nearest = f"min_by(candidate, ({rank_error}, candidate)) FILTER (WHERE candidate IS NOT NULL)"
        return expr(f"{nearest} AS p{percent}")

    ranked = histogram.select("series.*", "*", last_rank.alias("last_rank"))
    return ranked.groupBy("load_year", "selectiontype", "line_count").agg(
        F.min("smallest").alias("smallest"),
        *map(nearest_rank_quantile, _PERCENTILES),
        F.max("largest").alias("largest"),
    )


def approx_frequent_works(
    spark: SparkSession, source_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the works that account for at least ``share`` of a year's payment lines.

    There are no false negatives, and a work with less than half that share is never reported.
    """
    payments = (
        Sources(spark, source_dir).read("payments").filter("iceworkkey IS NOT NULL")
    )
    top_k = math.ceil(2 / share)
    num_counters = math.ceil(_COUNTERS_PER_FREQUENT_WORK / share)
    yearly_top_k = payments.groupBy("load_year").agg(
        row_count("year_lines"),
        expr(f"approx_top_k(iceworkkey, {top_k}, {num_counters}) AS top"),
    )
    works = yearly_top_k.select(
        "load_year", inline("top").alias("iceworkkey", "approx_lines"), "year_lines"
    )
    return works.filter(works.approx_lines >= works.year_lines * (0.75 * share))
