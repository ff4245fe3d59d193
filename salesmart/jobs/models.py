"""Model training, scoring and publishing jobs. They read silver and save artifacts alongside it."""

from __future__ import annotations

from argparse import Namespace
from datetime import datetime

from pyspark.sql import DataFrame

from salesmart.datasets import PAYMENTS
from salesmart.functions.dates import utc_now
from salesmart.jobs.options import job, option
from salesmart.ml import anomalies, forecasting, retraining, segmentation
from salesmart.ml.retraining import ANOMALIES, FORECASTING, SEGMENTATION, ModelTask
from salesmart.ml.store import ModelStore
from salesmart.sources.warehouse import Warehouse

RUN_TIME_OPTION = option(
    "--run-time", "the rows' created_at; now by default", type=datetime.fromisoformat
)
RESULT_FILE_OPTION = option(
    "--file", "CSV file or folder to publish; the scoring job's output by default"
)


def _get_model_store(warehouse: Warehouse) -> ModelStore:
    return ModelStore(warehouse.spark, warehouse.root)


def _publish(warehouse: Warehouse, args: Namespace, task: ModelTask) -> None:
    path = args.file or _get_model_store(warehouse).output_path(task.output)
    task.publish(warehouse, path, args.run_time or utc_now())


@job()
def train_forecaster(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Evaluate three revenue models on the latest months and save the best."""
    return FORECASTING.train(
        _get_model_store(warehouse), FORECASTING.prepare(warehouse.silver)
    )


@job()
def forecast_revenue(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Forecast three months of revenue with the saved model."""
    return FORECASTING.score(
        _get_model_store(warehouse), FORECASTING.prepare(warehouse.silver)
    )


@job()
def linear_forecast(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Fit the linear revenue model and forecast three months in a single run."""
    return forecasting.run_linear_forecast(
        _get_model_store(warehouse), FORECASTING.prepare(warehouse.silver)
    )


@job(RESULT_FILE_OPTION, RUN_TIME_OPTION)
def publish_forecast(warehouse: Warehouse, args: Namespace) -> None:
    """Append a forecast file to the sales_forecast table."""
    _publish(warehouse, args, FORECASTING)


@job()
def train_segmentation(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Compare models with three to six customer segments by silhouette score and save the best."""
    return SEGMENTATION.train(
        _get_model_store(warehouse), SEGMENTATION.prepare(warehouse.silver)
    )


@job()
def assign_segments(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Assign current customers to segments using the saved scaler and centroids."""
    segments = SEGMENTATION.score(
        _get_model_store(warehouse), SEGMENTATION.prepare(warehouse.silver)
    )
    return segmentation.segment_summary(segments)


@job(
    option("--segments", "how many", type=int, default=segmentation.FIXED_CLUSTER_COUNT)
)
def segment_customers(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Cluster customers into a fixed number of segments in a single run."""
    features = SEGMENTATION.prepare(warehouse.silver)
    segments = segmentation.segment_customers(
        _get_model_store(warehouse), features, args.segments
    )
    return segmentation.segment_summary(segments)


@job(RESULT_FILE_OPTION, RUN_TIME_OPTION)
def publish_segments(warehouse: Warehouse, args: Namespace) -> None:
    """Append a segment file to the customer_segments table."""
    _publish(warehouse, args, SEGMENTATION)


@job()
def train_detector(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Compare two daily anomaly detectors and save the one that flags closest to 2%."""
    return ANOMALIES.train(
        _get_model_store(warehouse), ANOMALIES.prepare(warehouse.silver)
    )


@job()
def score_anomalies(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Score daily revenue with the saved anomaly detector."""
    scored = ANOMALIES.score(
        _get_model_store(warehouse), ANOMALIES.prepare(warehouse.silver)
    )
    return scored.where("is_anomaly = 1")


@job()
def zscore_anomalies(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Compute daily revenue z-scores and flag days far below the mean in a single run."""
    scored = anomalies.run_zscore_detection(
        _get_model_store(warehouse), ANOMALIES.prepare(warehouse.silver)
    )
    return scored.where("is_anomaly = 1")


@job()
def flag_suspicious_orders(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Export the most anomalous 2% of paid orders and save the fitted isolation forest."""
    store = _get_model_store(warehouse)
    scored = anomalies.flag_suspicious_orders(store, warehouse.silver(PAYMENTS))
    flagged = scored.where("is_anomaly = 1")
    store.export({anomalies.ORDERS_TASK: flagged})
    return flagged


@job(RESULT_FILE_OPTION, RUN_TIME_OPTION)
def publish_anomalies(warehouse: Warehouse, args: Namespace) -> None:
    """Append a file of daily anomaly scores to the sales_anomalies table."""
    _publish(warehouse, args, ANOMALIES)


@job(RUN_TIME_OPTION)
def retrain_models(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Retrain the forecasting, segmentation and anomaly models, then score and publish."""
    return retraining.retrain_models(
        warehouse, _get_model_store(warehouse), args.run_time or utc_now()
    )
