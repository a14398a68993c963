"""Cluster rights holders into segments with similar earnings profiles."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count_distinct, lit

from tantiem.functions.money import totals
from tantiem.marts.codes import MECHANICAL_RIGHT
from tantiem.models.registry import (
    get_current_model_folder,
    new_model_folder,
    publish_model,
)
from tantiem.operators.shape import extend, inline_rows, project
from tantiem.sources import Sources
from tantiem.storage import Warehouse, materialize

SEGMENT_MODEL_NAME = "segment_model"

_FEATURES = {
    "log_paid": "log1p(greatest(paid, 0))",
    "log_works": "log1p(works)",
    "log_runs": "log1p(runs)",
    "mechanical": "mechanical_share",
}
_SEED = 1
_MAX_ITERATIONS = 100
# Training converges when no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.01


def build_holder_profiles(payments: DataFrame) -> DataFrame:
    """Aggregate per holder: total paid, distinct works and runs, and share of mechanical rows."""
    is_mechanical = payments.typeofright.eqNullSafe(MECHANICAL_RIGHT)
    by_holder = payments.filter("iceipbasekey IS NOT NULL").groupBy("iceipbasekey")
    return by_holder.agg(
        *totals(paid="amount"),
        count_distinct("iceworkkey").alias("works"),
        count_distinct("distributionkey").alias("runs"),
        avg(is_mechanical.cast("int")).alias("mechanical_share"),
    )


def fit_segments(profiles: DataFrame, segments: int) -> PipelineModel:
    """Fit a feature scaling and k-means pipeline on holder profiles."""
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(
            k=segments,
            seed=_SEED,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
            predictionCol="segment",
        ),
    ]
    if len(project(profiles, **_FEATURES).distinct().take(2)) == 1:
        # Spark's k-means fails on a single distinct point. The scaler's mean is the only centroid.
        stages[-1] = SQLTransformer(statement="SELECT *, 0 AS segment FROM __THIS__")
    return Pipeline(stages=stages).fit(extend(profiles, **_FEATURES))


def assign_segments(model: PipelineModel, profiles: DataFrame) -> DataFrame:
    """Add a ``segment`` column identifying the nearest centroid to each holder profile."""
    return model.transform(extend(profiles, **_FEATURES)).select(
        *profiles.columns, "segment"
    )


def load_segment_model(warehouse: Warehouse) -> PipelineModel:
    """Load the latest model published by :func:`segment_holders`."""
    return PipelineModel.load(get_current_model_folder(warehouse, SEGMENT_MODEL_NAME))


def segment_holders(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    segments: int = 5,
) -> DataFrame:
    """Cluster holders into segments and publish the scaler and centroids for scoring new holders.

    If all profiles are identical, the model has one centroid. If there are no holders, no model
    is saved.
    """
    payments = Sources(spark, source_dir).read("payments")
    profiles = materialize(build_holder_profiles(payments), "holder-profiles")
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    model = fit_segments(profiles, segments)

    warehouse = Warehouse(spark, warehouse_dir)
    folder = new_model_folder(warehouse, SEGMENT_MODEL_NAME)
    model.save(folder)
    holder_count = profiles.count()
    last_stage = model.stages[-1]
    metrics_row = (
        holder_count,
        (
            0.0
            if isinstance(last_stage, SQLTransformer)
            else last_stage.summary.trainingCost / holder_count
        ),
    )
    metrics = inline_rows(
        spark, [metrics_row], {"holders": "bigint", "squared_distance": "double"}
    )
    publish_model(warehouse, SEGMENT_MODEL_NAME, folder, metrics)
    return assign_segments(model, profiles)
