"""Load model result files into the warehouse tables that dashboards read."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import month_start, time_literal
from salesmart.ml.segmentation import segment_summary
from salesmart.sources.csv_files import read_exported_csv
from salesmart.sources.warehouse import Warehouse
from salesmart.tables import CUSTOMER_SEGMENTS, SALES_ANOMALIES, SALES_FORECAST, Table

# Required columns for each result file. Extra columns are allowed.
FORECAST_FILE_DDL = """forecast_month string, forecast_month_date date, predicted_revenue double,
    best_model_name string"""
SEGMENT_FILE_DDL = """customer_unique_id string, recency int, frequency int, monetary double,
    avg_order_value double, cluster_id int, best_model_name string"""
ANOMALY_FILE_DDL = "date date, revenue double, is_anomaly int, model_name string"


def run_load_id(run_time: datetime) -> str:
    """Return the load ID for a run. Republishing a run overwrites only that run's rows."""
    return f"run-{run_time:%Y%m%dT%H%M%S%f}"


def _publish(
    warehouse: Warehouse, table: Table, df: DataFrame, run_time: datetime
) -> None:
    warehouse.create(table)
    timestamped_df = df.withColumn("created_at", time_literal(run_time))
    warehouse.append(table, timestamped_df, run_load_id(run_time))


def publish_forecast(warehouse: Warehouse, path: str, run_time: datetime) -> None:
    """Append a forecast file, converting both month columns to first-of-month dates."""
    month_columns = {
        "forecast_month": F.to_date("forecast_month", "yyyy-MM"),
        "forecast_month_date": month_start("forecast_month_date"),
    }
    df = read_exported_csv(warehouse.spark, path, FORECAST_FILE_DDL).withColumns(
        month_columns
    )
    _publish(warehouse, SALES_FORECAST, df, run_time)


def publish_segments(warehouse: Warehouse, path: str, run_time: datetime) -> None:
    """Append a file of customer segment assignments."""
    df = read_exported_csv(warehouse.spark, path, SEGMENT_FILE_DDL)
    _publish(warehouse, CUSTOMER_SEGMENTS, df, run_time)


def publish_anomalies(warehouse: Warehouse, path: str, run_time: datetime) -> None:
    """Append a file of daily anomaly results, including days that weren't flagged."""
    df = read_exported_csv(warehouse.spark, path, ANOMALY_FILE_DDL)
    _publish(warehouse, SALES_ANOMALIES, df, run_time)


def read_latest_run(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read a result table's rows with the latest ``created_at``, without scanning earlier runs."""
    return warehouse.read(table, max(warehouse.loads(table), default=None))


def segment_profile(warehouse: Warehouse) -> DataFrame:
    """Return each segment's size and feature averages for the latest published run."""
    return segment_summary(read_latest_run(warehouse, CUSTOMER_SEGMENTS), "created_at")
