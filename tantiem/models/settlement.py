"""Predict the probability that a reservation is settled."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tantiem.functions.dates import settled_date
from tantiem.models.evaluation import is_held_out, compute_mean_squared_errors
from tantiem.models.registry import (
    get_current_model_folder,
    new_model_folder,
    publish_model,
)
from tantiem.operators.aggregates import row_count
from tantiem.operators.shape import extend, inline_rows
from tantiem.sources import Sources
from tantiem.storage import Warehouse, materialize

SETTLEMENT_MODEL_NAME = "settlement_model"

# Bin the amount coarsely so that any number of rows aggregates to a small training set.
_FEATURES = {
    "reason": "coalesce(string(approvedfordistribution), 'none')",
    "vintage": "string(load_year)",
    "size": "coalesce(round(4 * log1p(abs(reservedamount))) / 4, 0D)",
    "no_size": "double(reservedamount IS NULL)",
}
_REG_PARAM = 0.002


def fit_settlement(reservations: DataFrame) -> PipelineModel:
    """Fit a logistic regression of ``settled`` on reason, load year and binned amount."""
    labelled = extend(reservations, **_FEATURES, label="double(settled)")
    train_df = labelled.groupBy(*_FEATURES, "label").agg(row_count("lines"))
    # One pseudo-observation per class keeps the fit defined on empty or single-class data.
    prior_rows = [("prior", "prior", 0.0, 1.0, label, 1) for label in (0.0, 1.0)]
    prior_df = inline_rows(train_df.sparkSession, prior_rows, dict(train_df.dtypes))
    categorical_cols = ["reason", "vintage"]
    index_cols = ["reason_index", "vintage_index"]
    one_hot_cols = ["reason_flags", "vintage_flags"]
    stages = [
        StringIndexer(
            inputCols=categorical_cols, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=[*one_hot_cols, "size", "no_size"], outputCol="features"
        ),
        LogisticRegression(weightCol="lines", regParam=_REG_PARAM),
    ]
    return Pipeline(stages=stages).fit(
        materialize(train_df.union(prior_df), "settlement-cases")
    )


def score_settlement(model: PipelineModel, reservations: DataFrame) -> DataFrame:
    """Add the predicted settlement ``probability`` to each reservation."""
    scored = model.transform(extend(reservations, **_FEATURES))
    probability = F.round(vector_to_array(scored.probability)[1], 6)
    return scored.select(*reservations.columns, probability.alias("probability"))


def load_settlement_model(warehouse: Warehouse) -> PipelineModel:
    """Load the latest model published by :func:`predict_settlement`."""
    return PipelineModel.load(
        get_current_model_folder(warehouse, SETTLEMENT_MODEL_NAME)
    )


def predict_settlement(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train and publish the settlement model, and score every reservation."""
    labels = {
        "held_out": is_held_out("usagekey"),
        "settled": settled_date("settledtimestp").isNotNull(),
    }
    reservations = Sources(spark, source_dir).read("reservations").withColumns(labels)
    model = fit_settlement(reservations.filter("NOT held_out"))
    scored = score_settlement(model, reservations)

    warehouse = Warehouse(spark, warehouse_dir)
    folder = new_model_folder(warehouse, SETTLEMENT_MODEL_NAME)
    model.save(folder)
    metrics = compute_mean_squared_errors(
        scored.filter("held_out"),
        scored.settled.cast("double"),
        model_error=scored.probability,
    )
    publish_model(warehouse, SETTLEMENT_MODEL_NAME, folder, metrics)
    output_cols = [
        "processkey",
        "usagekey",
        "approvedfordistribution",
        "reservedamount",
    ]
    return scored.select(*output_cols, *labels, "probability")
