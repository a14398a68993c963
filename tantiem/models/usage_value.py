"""Predict the value of reported usages, including those not yet paid."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    zeroifnull,
)

from tantiem.functions.money import AMOUNT_TYPE
from tantiem.marts.staging import USAGE_KEY
from tantiem.models.evaluation import is_held_out, compute_mean_squared_errors
from tantiem.models.registry import (
    get_current_model_folder,
    new_model_folder,
    publish_model,
)
from tantiem.operators.aggregates import max_by_key
from tantiem.operators.joins import join_skewed
from tantiem.operators.shape import extend, inline_rows
from tantiem.sources import Sources
from tantiem.storage import Warehouse, materialize

USAGE_VALUE_MODEL_NAME = "usage_value_model"

_FEATURES = {
    "area": "coalesce('area ' || distributionareacode, 'none')",
    "log_seconds": "if(duration > 0, round(ln(duration), 2), 0D)",
    "no_seconds": "if(duration > 0, 0D, 1D)",
}
_REG_PARAM = 1e-6
# Shrink each work's premium towards zero, as if it had this many extra zero-residual usages.
_PREMIUM_SHRINKAGE = 2.0
# Logs of the smallest and largest positive amounts that a payment row can hold.
_LOG_VALUE_RANGE = (-9.2, 34.5)


@dataclass(frozen=True)
class UsageValueModel:
    """Model of log usage value: a tariff by area and duration, plus a per-work premium."""

    tariff: PipelineModel
    premiums: DataFrame

    @classmethod
    def fit(cls, usages: DataFrame) -> UsageValueModel:
        """Fit on usages from :func:`get_reported_usages` with a positive ``paid`` column added."""
        labelled = extend(usages, **_FEATURES).withColumn("label", log("paid"))
        # Least squares on count-weighted group means is equivalent to least squares on all rows.
        train_df = labelled.groupBy(*_FEATURES).agg(
            avg("label").alias("label"), expr("double(count(*)) AS usages")
        )
        # A pseudo-observation with negligible weight keeps the fit defined on empty data.
        prior_rows = [("prior", 0.0, 0.0, 0.0, 1e-6)]
        prior_df = inline_rows(usages.sparkSession, prior_rows, dict(train_df.dtypes))
        stages = [
            StringIndexer(
                inputCol="area", outputCol="area_index", handleInvalid="keep"
            ),
            OneHotEncoder(inputCol="area_index", outputCol="areas"),
            VectorAssembler(
                inputCols=["areas", "log_seconds", "no_seconds"], outputCol="features"
            ),
            LinearRegression(weightCol="usages", regParam=_REG_PARAM),
        ]
        tariff = Pipeline(stages=stages).fit(
            materialize(train_df.union(prior_df), "tariff-cases")
        )
        predictions_by_work = tariff.transform(labelled).groupBy("workkey")
        premium = expr(
            f"sum(label - prediction) / (count(*) + {_PREMIUM_SHRINKAGE}) AS premium"
        )
        return cls(tariff, predictions_by_work.agg(premium))

    def value(self, usages: DataFrame) -> DataFrame:
        """Add the ``predicted`` amount to each usage."""
        with_premium = join_skewed(
            extend(usages, **_FEATURES), self.premiums, "workkey", "left"
        )
        log_value = col("prediction") + zeroifnull("premium")
        lower_bound, upper_bound = map(lit, _LOG_VALUE_RANGE)
        amount = exp(least(greatest(log_value, lower_bound), upper_bound))
        predicted = F.round(amount, 4).alias("predicted")
        return self.tariff.transform(with_premium).select(*usages.columns, predicted)

    def save(self, folder: str) -> UsageValueModel:
        """Save the model to a new folder and return a copy that reads its premiums from there."""
        self.tariff.save(f"{folder}/tariff")
        self.premiums.write.parquet(f"{folder}/premiums")
        reader = self.premiums.sparkSession.read.schema(self.premiums.schema)
        return UsageValueModel(self.tariff, reader.parquet(f"{folder}/premiums"))

    @classmethod
    def load(cls, warehouse: Warehouse) -> UsageValueModel:
        """Load the latest model published by :func:`predict_usage_value`."""
        folder = get_current_model_folder(warehouse, USAGE_VALUE_MODEL_NAME)
        premiums = warehouse.spark.read.parquet(f"{folder}/premiums")
        return cls(PipelineModel.load(f"{folder}/tariff"), premiums)


def get_reported_usages(sources: Sources) -> DataFrame:
    """Return one row per usage key, with its duration and its process's distribution area."""
    works = sources.read("report_works").dropna(subset=USAGE_KEY).drop("load_year")
    areas = sources.read("process_records", "process").select(
        "processkey", "distributionareacode"
    )
    usages = max_by_key(works, USAGE_KEY)
    return join_skewed(usages, max_by_key(areas, "processkey"), "processkey", "left")


def predict_usage_value(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train and publish the usage value model, and score every reported usage."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    payments_by_usage = sources.read("payments").groupBy(*USAGE_KEY)
    paid_totals = payments_by_usage.agg(F.sum("amount").cast(AMOUNT_TYPE).alias("paid"))
    usages = get_reported_usages(sources).withColumn(
        "held_out", is_held_out("reportrowkey")
    )
    usages = materialize(usages.join(paid_totals, USAGE_KEY, "left"), "usages")

    folder = new_model_folder(warehouse, USAGE_VALUE_MODEL_NAME)
    model = UsageValueModel.fit(usages.filter("paid > 0 AND NOT held_out")).save(folder)
    scored = model.value(usages)
    metrics = compute_mean_squared_errors(
        scored.filter("paid > 0 AND held_out"),
        log("paid"),
        model_error=log("predicted"),
    )
    publish_model(warehouse, USAGE_VALUE_MODEL_NAME, folder, metrics)
    return scored.select(*USAGE_KEY, "held_out", "paid", "predicted")
