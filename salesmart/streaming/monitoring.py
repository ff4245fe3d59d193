"""Ingestion progress metrics computed from the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.datasets import ITEMS, ORDER_DATASETS, ORDERS, PAYMENTS, REVIEWS, Dataset
from salesmart.operators.constraints import REJECT_REASON
from salesmart.operators.joins import lookup_join
from salesmart.operators.ordering import with_running_total
from salesmart.operators.sets import (
    row_counts,
    row_counts_wide,
    union_with_label,
    union_all,
)
from salesmart.sources.messages import ORDER_TOPICS
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.bronze import (
    INGEST_AUDIT,
    REJECTED_MESSAGES,
    bronze_table_name,
)
from salesmart.tables import BRONZE, Table

BRONZE_OFFSETS = Table(
    "bronze_offsets",
    "topic string, partition_no int, next_offset bigint",
    release="offsets",
)

_COUNT_COLUMNS = {
    "order_rows": ORDERS,
    "item_rows": ITEMS,
    "payment_rows": PAYMENTS,
    "review_rows": REVIEWS,
}


def ingest_audit(warehouse: Warehouse) -> DataFrame:
    """Count written and rejected rows per bronze table and log-time interval, with a running total.

    The audit table stores rows per batch, so intervals that span batches are summed here.
    """
    intervals = (
        warehouse.read(INGEST_AUDIT)
        .groupBy("table_name", "interval_start")
        .agg(*(F.sum(name).alias(name) for name in ("rows_written", "rows_rejected")))
    )
    return with_running_total(
        intervals, "table_name", "interval_start", "rows_written", "rows_so_far"
    )


def _read_streamed_rows(warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    return warehouse.read(BRONZE[dataset]).where("message_id IS NOT NULL")


def ingest_summary(warehouse: Warehouse) -> DataFrame:
    """Count the written and rejected messages for each bronze order table."""
    written_counts = row_counts(
        {
            BRONZE[dataset].name: _read_streamed_rows(warehouse, dataset)
            for dataset in ORDER_DATASETS
        }
    )
    rejected_counts = (
        warehouse.read(REJECTED_MESSAGES).groupBy(bronze_table_name()).count()
    )
    return (
        written_counts.join(rejected_counts, "table_name", "left")
        .fillna({"count": 0})
        .selectExpr(
            "table_name",
            "row_count + count AS message_count",
            "row_count AS rows_written",
            "count AS rows_rejected",
        )
    )


def partition_progress(warehouse: Warehouse) -> DataFrame:
    """Return bronze's written and rejected counts and next offset for each topic partition."""
    written = {
        dataset.topic: _read_streamed_rows(warehouse, dataset).select(
            "partition_no", "offset_no"
        )
        for dataset in ORDER_DATASETS
    }
    processed = union_all(
        [union_with_label(written, "topic"), warehouse.read(REJECTED_MESSAGES)]
    )
    return processed.groupBy("topic", "partition_no").agg(
        F.expr(f"count_if({REJECT_REASON} IS NULL) AS rows_written"),
        F.expr(f"count({REJECT_REASON}) AS rows_rejected"),
        F.expr("max(offset_no) + 1 AS next_offset"),
    )


def consumer_lag(warehouse: Warehouse, message_log: DataFrame) -> DataFrame:
    """Compute the bronze consumer's lag for each partition of the order topics.

    Bronze's offsets are materialized first, which snapshots them while the consumer keeps running
    and tells Spark the table is small. ``next_offset`` is null for partitions not yet consumed.
    """
    warehouse.replace(BRONZE_OFFSETS, partition_progress(warehouse))
    partition_keys = ("topic", "partition_no")
    log_offsets = message_log.where(F.col("topic").isin(ORDER_TOPICS)).drop(
        "message_id", "payload"
    )
    is_unread = "next_offset IS NULL OR offset_no >= next_offset"
    return (
        lookup_join(log_offsets, warehouse.read(BRONZE_OFFSETS), *partition_keys)
        .groupBy(*partition_keys, "next_offset")
        .agg(
            F.expr("max(offset_no) + 1 AS end_offset"),
            F.expr(f"count_if({is_unread}) AS unread_messages"),
            F.expr(f"min(logged_at) FILTER (WHERE {is_unread}) AS oldest_unread_at"),
        )
    )


def store_counts(warehouse: Warehouse) -> DataFrame:
    """Return row counts of the four order tables, one row per store (bronze and constrained)."""
    readers = {"bronze": warehouse.bronze, "constrained": warehouse.constrained}
    counts = {
        store: row_counts_wide(
            {name: read(dataset) for name, dataset in _COUNT_COLUMNS.items()}
        )
        for store, read in readers.items()
    }
    return union_with_label(counts, "store")
