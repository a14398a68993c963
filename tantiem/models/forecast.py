"""Forecast each work's annual earnings from its payment history."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    when,
)

from tantiem.functions.money import amount_or_zero, total
from tantiem.marts.staging import REPORT_ROW_KEY
from tantiem.models.evaluation import compute_mean_squared_errors
from tantiem.models.registry import report_metrics
from tantiem.operators.aggregates import row_count
from tantiem.operators.shape import extend, union_by_name
from tantiem.plans.staging import DEFAULT_YEAR
from tantiem.sources import Sources, of_years
from tantiem.storage import Warehouse, materialize

FORECAST_QUALITY_TABLE = "forecast_quality"

_REG_PARAM = 0.01
# Sample weight of a synthetic single-year example, relative to a year-over-year example.
_HINT_WEIGHT = 0.05
# Log of the largest amount that a total column can hold.
_MAX_LOG_TOTAL = 78.0


def forecast_work_earnings(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Return forecast and actual payments in ``year`` for every work paid in an earlier year.

    A regression is trained to predict the previous year from the years before it. Two kinds of
    low-weight synthetic examples allow training on a single year of history: predicting one half
    of that year's usages from the other and, because halves vary more than years do, assuming
    that year's earnings repeat. The errors of the model and of a previous-year baseline are
    written to ``forecast_quality``.
    """
    payments = Sources(spark, source_dir).read("payments")
    work_payments = payments.filter(
        payments.iceworkkey.isNotNull() & (payments.load_year <= year)
    )
    fold = pmod(F.hash(*REPORT_ROW_KEY), lit(2)).alias("half")
    fold_totals = work_payments.groupBy("iceworkkey", "load_year", fold).agg(
        total("amount").alias("amount"), row_count("lines")
    )
    forecasts = _forecast_year(materialize(fold_totals, "work-years"), year)
    metrics = compute_mean_squared_errors(
        forecasts,
        log1p("actual"),
        model_error=log1p("forecast"),
        previous_year_error=log1p("previous"),
    )
    report_metrics(Warehouse(spark, warehouse_dir), FORECAST_QUALITY_TABLE, metrics)
    return forecasts


def _forecast_year(fold_totals: DataFrame, year: int) -> DataFrame:
    output_cols = ["iceworkkey", "previous", "actual"]
    first_year = min(fold_totals.agg(F.min("load_year")).first()[0] or year, year)
    inference_df = _build_lag_features(fold_totals, first_year, year)
    if first_year == year:
        # There are no earlier payments, so there are no works to forecast.
        return inference_df.select(*output_cols, lit(0.0).alias("forecast"))
    previous_totals = of_years(fold_totals, year - 1)
    synthetic_dfs = [
        _build_lag_features(extend(previous_totals, load_year=year_expr), 0, 1)
        for year_expr in ("half", "1 - half")
    ]
    synthetic_dfs.append(extend(inference_df, actual="previous"))
    train_df = union_by_name(
        [
            _build_lag_features(fold_totals, first_year, year - 1).withColumn(
                "weight", lit(1.0)
            ),
            union_by_name(synthetic_dfs).withColumn("weight", lit(_HINT_WEIGHT)),
        ]
    ).withColumn("label", log1p("actual"))
    # Materialize because fitting scans the training data several times.
    train_df = materialize(
        train_df.select("features", "label", "weight"), "known-years"
    )
    model = LinearRegression(regParam=_REG_PARAM, weightCol="weight").fit(train_df)
    clipped = least(greatest("prediction", lit(0.0)), lit(_MAX_LOG_TOTAL))
    forecast = F.round(expm1(clipped), 4)
    return model.transform(inference_df).select(
        *output_cols, forecast.alias("forecast")
    )


def _build_lag_features(
    fold_totals: DataFrame, first_year: int, year: int
) -> DataFrame:
    """Build ``features`` for works paid before ``year``, using only earlier data (no leakage)."""
    load_year = col("load_year")
    is_earlier = load_year < year
    is_previous_year = load_year == year - 1

    def mean_per_year(value: Column) -> Column:
        return F.sum(when(is_earlier, value)).cast("double") / max(year - first_year, 1)

    features = {
        "log_previous": log1p(total("earned", where=is_previous_year)),
        "mean_log_earned": mean_per_year(log1p("earned")),
        "log_mean_earned": log1p(mean_per_year(col("earned"))),
        "log_mean_lines": log1p(mean_per_year(col("lines"))),
        "share_of_years_paid": mean_per_year(lit(1)),
    }
    history = fold_totals.filter(load_year <= year).repartition("iceworkkey")
    history = history.groupBy("iceworkkey", "load_year").agg(
        amount_or_zero(greatest(F.sum("amount"), lit(0))).alias("earned"),
        expr("sum(lines) lines"),
    )
    work_features = history.groupBy("iceworkkey").agg(
        total("earned", where=is_previous_year).alias("previous"),
        total("earned", where=load_year == year).alias("actual"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(work_features.filter("share_of_years_paid > 0"))
