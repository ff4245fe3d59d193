"""Dry-run the constrained tables' row-level checks against a stored message log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.datasets import ORDER_DATASETS
from salesmart.operators.constraints import REJECT_REASON, with_validation_status
from salesmart.operators.sets import union_all
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.decoding import (
    check_messages,
    parse_messages,
    drop_accepted_payloads,
)
from salesmart.tables import define_validation_table

VALIDATION_TABLES = {
    dataset: define_validation_table(
        "checked",
        dataset,
        f"message_id bigint, topic string, null_fields int, {REJECT_REASON} string, payload string",
    )
    for dataset in ORDER_DATASETS
}


def check_message_log(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Validate each order topic against key, length and type constraints and return all results.

    Valid messages are stored as typed rows. Quarantined ones keep their payload and reject reason.
    """
    outputs = {}
    for dataset, table in VALIDATION_TABLES.items():
        validated = check_messages(parse_messages(messages, [dataset]), dataset)
        outputs[table] = with_validation_status(
            drop_accepted_payloads(validated), F.isnotnull(REJECT_REASON)
        )
    warehouse.replace_all(outputs)
    return union_all(
        warehouse.read(table).selectExpr(
            "message_id", "topic", "null_fields", REJECT_REASON
        )
        for table in outputs
    )
