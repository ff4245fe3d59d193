"""Periodic job that retrains, scores and publishes all three models from the silver layer."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from salesmart.ml import anomalies, forecasting, publishing, segmentation
from salesmart.ml.rfm import rfm_features
from salesmart.ml.store import ModelStore
from salesmart.plans.sales import delivered_sales
from salesmart.session import run_in_parallel, create_small_dataframe
from salesmart.sources.history import Reader
from salesmart.sources.warehouse import Warehouse
from salesmart.tables import CUSTOMER_SEGMENTS, SALES_ANOMALIES, SALES_FORECAST, Table


@dataclass(frozen=True)
class ModelTask:
    """The pipeline stages and target table for one model."""

    name: str
    prepare: Callable[[Reader], DataFrame]
    train: Callable[[ModelStore, DataFrame], DataFrame]
    score: Callable[[ModelStore, DataFrame], DataFrame]
    output: str
    publish: Callable[[Warehouse, str, datetime], None]
    table: Table


FORECASTING = ModelTask(
    name=forecasting.TASK,
    prepare=lambda read: forecasting.monthly_series(delivered_sales(read)),
    train=forecasting.train_forecaster,
    score=forecasting.forecast_with_saved_model,
    output=forecasting.FORECAST_OUTPUT,
    publish=publishing.publish_forecast,
    table=SALES_FORECAST,
)
SEGMENTATION = ModelTask(
    name=segmentation.TASK,
    prepare=rfm_features,
    train=segmentation.train_segmentation,
    score=segmentation.assign_segments,
    output=segmentation.SEGMENTS_OUTPUT,
    publish=publishing.publish_segments,
    table=CUSTOMER_SEGMENTS,
)
ANOMALIES = ModelTask(
    name=anomalies.TASK,
    prepare=lambda read: anomalies.daily_series(delivered_sales(read)),
    train=anomalies.train_detector,
    score=anomalies.score_anomalies,
    output=anomalies.ANOMALIES_OUTPUT,
    publish=publishing.publish_anomalies,
    table=SALES_ANOMALIES,
)


def retrain_models(
    warehouse: Warehouse, store: ModelStore, run_time: datetime
) -> DataFrame:
    """Run all tasks end to end and return each task's best model and published row count.

    Scoring reloads the best model from the store, so published results match the saved model.
    """

    def run_task(task: ModelTask) -> tuple[str, str, str | None, int]:
        input_df = task.prepare(warehouse.silver)
        task.train(store, input_df)
        task.score(store, input_df)
        task.publish(warehouse, store.output_path(task.output), run_time)
        saved_model = store.load(task.name)
        published_df = warehouse.read(task.table, publishing.run_load_id(run_time))
        return (
            task.name,
            saved_model.metadata["selection_metric"],
            saved_model.model_name,
            published_df.count(),
        )

    return create_small_dataframe(
        warehouse.spark,
        run_in_parallel(
            warehouse.spark, run_task, [FORECASTING, SEGMENTATION, ANOMALIES]
        ),
        "task string, selection_metric string, best_model_name string, published_rows bigint",
    )
