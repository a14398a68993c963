"""Holdout splitting and model evaluation metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col

from tantiem.operators.aggregates import row_count

HOLDOUT_MODULUS = 5


def is_held_out(key: str) -> Column:
    """Flag rows in the holdout set. The split depends only on the key, so it is deterministic."""
    return (col(key) % HOLDOUT_MODULUS).eqNullSafe(0)


def compute_mean_squared_errors(
    df: DataFrame, label: Column, **predictions: Column
) -> DataFrame:
    """Return one row with ``rows_tested`` and the mean squared error of each named prediction."""
    errors = [
        avg((prediction - label) ** 2).alias(name)
        for name, prediction in predictions.items()
    ]
    return df.agg(row_count("rows_tested"), *errors)
