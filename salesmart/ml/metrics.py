"""Evaluation metrics for model comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.statistics import has_variance

REGRESSION_METRICS = ("mae", "rmse", "r2")


def regression_metrics(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute MAE, RMSE and R-squared of ``predicted_revenue`` against ``revenue`` per group.

    ``test_rows`` is the group's row count. ``r2`` is null when revenue has no variance.
    """
    error = F.col("revenue") - F.col("predicted_revenue")
    mse = F.avg(error * error)
    r2 = 1 - mse / F.var_pop("revenue")
    return predictions.groupBy(*keys).agg(
        F.count("*").cast("int").alias("test_rows"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        F.when(has_variance(F.avg("revenue"), F.stddev_pop("revenue")), r2).alias("r2"),
    )


def regression_metrics_long(predictions: DataFrame, *keys: str) -> DataFrame:
    """Unpivot ``regression_metrics`` to one row per group and ``metric``."""
    wide_df = regression_metrics(predictions, *keys)
    return wide_df.unpivot(
        list(keys), list(REGRESSION_METRICS), "metric", "metric_value"
    )


def anomaly_metrics(scored_df: DataFrame) -> DataFrame:
    """Return a single row with the point count, anomaly count and anomaly ratio."""
    return scored_df.selectExpr(
        "count(*) AS total_points",
        "count_if(is_anomaly = 1) AS num_anomalies",
        "coalesce(avg(is_anomaly), 0D) AS anomaly_ratio",
    )
