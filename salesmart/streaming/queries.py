"""Query entry points that run the streaming consumers over a data directory.

Each query streams an input table from start to end into a new warehouse under the session's shared
directory, then returns a result read from the stored tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.datasets import ITEMS, ORDER_DATASETS, ORDERS, PAYMENTS, REVIEWS, Dataset
from salesmart.operators.cleaning import MESSAGE_PLACEHOLDER
from salesmart.plans.gold import build_fact_order_items, read_fact, store_fact
from salesmart.sources.history import create_history_reader, table_path
from salesmart.sources.messages import (
    read_message_log,
    read_parquet_stream,
    read_stored_log,
)
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming import (
    bronze,
    constrained,
    monitoring,
    repair,
    totals,
    validation,
)
from salesmart.streaming.alerts import PaymentAlertConsumer
from salesmart.streaming.drift import SchemaDriftConsumer
from salesmart.streaming.gold import FactConsumer
from salesmart.tables import BRONZE

MESSAGE_LOG = "order_messages"


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_message_log(spark, table_path(data_dir, MESSAGE_LOG))


def _read_dataset_stream(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, dataset.name), dataset.ddl)


def _ingest_bronze(
    spark: SparkSession, data_dir: str, datasets: Sequence[Dataset] = ORDER_DATASETS
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    bronze.BronzeConsumer(warehouse, datasets).catch_up(
        _read_message_stream(spark, data_dir)
    )
    return warehouse


def _build_bronze_table(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    bronze_rows = _ingest_bronze(spark, data_dir, [dataset]).read(BRONZE[dataset])
    return bronze_rows.selectExpr("message_id", *dataset.columns)


def _ingest_constrained(
    spark: SparkSession, data_dir: str, datasets: Sequence[Dataset] = ORDER_DATASETS
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    consumer = constrained.ConstrainedConsumer(
        warehouse, create_history_reader(spark, data_dir), datasets
    )
    consumer.catch_up(_read_message_stream(spark, data_dir))
    consumer.end_stream()
    return warehouse


def stream_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the four order topics to bronze and count the rows written and rejected."""
    return monitoring.ingest_summary(_ingest_bronze(spark, data_dir))


def stream_bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order messages and return the typed bronze rows."""
    return _build_bronze_table(spark, data_dir, ORDERS)


def stream_bronze_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest item messages and return the typed bronze rows."""
    return _build_bronze_table(spark, data_dir, ITEMS)


def stream_bronze_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest payment messages and return the typed bronze rows."""
    return _build_bronze_table(spark, data_dir, PAYMENTS)


def stream_bronze_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest review messages and return the typed bronze rows."""
    return _build_bronze_table(spark, data_dir, REVIEWS)


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count written and rejected rows per bronze table and ten-second interval of log time."""
    return monitoring.ingest_audit(_ingest_bronze(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each order topic field was absent, missing, unreadable or undeclared."""
    consumer = SchemaDriftConsumer(Warehouse.scratch(spark))
    consumer.catch_up(_read_message_stream(spark, data_dir))
    return consumer.current()


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order message's null field count and any key, length or type violation."""
    messages = read_stored_log(spark, table_path(data_dir, MESSAGE_LOG))
    return validation.check_message_log(Warehouse.scratch(spark), messages)


def parent_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four constrained order tables and return each message's outcome."""
    outcomes = _ingest_constrained(spark, data_dir).read(constrained.OUTCOMES)
    return outcomes.selectExpr("message_id", "topic", "outcome")


def stream_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the constrained orders table, which keeps only each order's first valid version."""
    return (
        _ingest_constrained(spark, data_dir, [ORDERS])
        .constrained(ORDERS)
        .drop("logged_at")
    )


def retry_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned items, payments and reviews that were stored once their order arrived."""
    return constrained.released_orphans(_ingest_constrained(spark, data_dir))


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages whose parent was still missing on the final attempt."""
    return _ingest_constrained(spark, data_dir).read(constrained.DEAD_LETTERS)


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay dead letters after ingesting the full log and return the outcome of each."""
    warehouse = _ingest_constrained(spark, data_dir)
    return repair.replay_dead_letters(warehouse, create_history_reader(spark, data_dir))


def incremental_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from history, upsert the orders affected by messages, and return it."""
    warehouse = Warehouse.scratch(spark, create_history_reader(spark, data_dir))
    placeholder_ids = [MESSAGE_PLACEHOLDER]
    store_fact(warehouse, build_fact_order_items(warehouse.history, placeholder_ids))
    FactConsumer(warehouse, placeholder_ids).catch_up(
        _read_message_stream(spark, data_dir)
    )
    return read_fact(warehouse)


def stream_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per hour from an order stream, deduplicating replayed orders."""
    consumer = totals.HourlyOrdersConsumer(Warehouse.scratch(spark))
    consumer.catch_up(_read_dataset_stream(spark, data_dir, ORDERS))
    return consumer.current()


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue of delivered orders from separate order and payment streams."""
    consumer = totals.DailyRevenueConsumer(Warehouse.scratch(spark))
    orders = _read_dataset_stream(spark, data_dir, ORDERS)
    payments = _read_dataset_stream(spark, data_dir, PAYMENTS)
    consumer.catch_up(totals.sale_events(orders, payments))
    return consumer.current()


def stream_rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM features per unique customer from an order stream."""
    consumer = totals.RfmConsumer(
        Warehouse.scratch(spark), create_history_reader(spark, data_dir)
    )
    consumer.catch_up(_read_dataset_stream(spark, data_dir, ORDERS))
    return consumer.current()


def stream_payment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for payment messages that are outliers against their payment type's history."""
    historical_payments = create_history_reader(spark, data_dir)(PAYMENTS)
    consumer = PaymentAlertConsumer(Warehouse.scratch(spark), historical_payments)
    consumer.catch_up(_read_message_stream(spark, data_dir))
    return consumer.current()
