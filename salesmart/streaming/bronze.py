"""Ingests all parseable order messages into bronze, including duplicates, with an audit trail."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import floor_to_interval
from salesmart.operators.constraints import (
    REJECT_REASON,
    filter_accepted,
    filter_rejected,
)
from salesmart.session import cached
from salesmart.sources.messages import MESSAGE_DDL
from salesmart.streaming.consumer import TopicConsumer
from salesmart.streaming.decoding import (
    parse_messages,
    require_event_time,
    type_for_bronze,
    drop_accepted_payloads,
)
from salesmart.tables import BRONZE, Table

log = logging.getLogger(__name__)

AUDIT_INTERVAL_SECONDS = 10

REJECTED_MESSAGES = Table(
    "rejected_messages",
    f"{MESSAGE_DDL}, {REJECT_REASON} string",
    sort_by=("logged_at",),
    sparse=True,
)
INGEST_AUDIT = Table(
    "ingest_audit",
    "table_name string, interval_start timestamp_ntz, rows_written bigint, rows_rejected bigint",
    sort_by=("interval_start",),
)


def bronze_table_name() -> Column:
    """Derive the target bronze table from a message's topic, aliased as ``table_name``."""
    return F.expr("replace(topic, 'topic_', 'bronze_') AS table_name")


class BronzeConsumer(TopicConsumer):
    """Appends each order topic to its bronze table and quarantines rejected messages."""

    store = "bronze"
    batch_table = INGEST_AUDIT

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = parse_messages(stream_df, self.datasets)
        return drop_accepted_payloads(require_event_time(parsed_df, self.datasets))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        load_id = self.load_name(batch_id)
        with cached(batch_df):
            outputs = {
                REJECTED_MESSAGES: filter_rejected(batch_df),
                INGEST_AUDIT: _aggregate_audit_counts(batch_df),
            }
            for dataset in self.datasets:
                outputs[BRONZE[dataset]] = filter_accepted(
                    type_for_bronze(batch_df, dataset)
                )
            self.warehouse.append_all(outputs, load_id)
        if log.isEnabledFor(logging.INFO):
            audit_by_table = self.warehouse.read(INGEST_AUDIT, load_id).groupBy(
                "table_name"
            )
            log.info(
                "Batch %d wrote %s",
                batch_id,
                dict(audit_by_table.sum("rows_written").collect()),
            )


def _aggregate_audit_counts(validated_df: DataFrame) -> DataFrame:
    interval_start = floor_to_interval("logged_at", AUDIT_INTERVAL_SECONDS).alias(
        "interval_start"
    )
    return validated_df.groupBy(bronze_table_name(), interval_start).agg(
        F.expr(f"count_if({REJECT_REASON} IS NULL) AS rows_written"),
        F.expr(f"count({REJECT_REASON}) AS rows_rejected"),
    )
