"""Models trained with Spark ML.

Training data is pre-aggregated, so iterative solvers scan a small table and the sources are read
only once. Jobs persist their models along with holdout evaluation metrics.
"""

from tantiem.models.forecast import forecast_work_earnings
from tantiem.models.segments import segment_holders
from tantiem.models.settlement import predict_settlement
from tantiem.models.usage_value import predict_usage_value

__all__ = [
    "forecast_work_earnings",
    "predict_settlement",
    "predict_usage_value",
    "segment_holders",
]
