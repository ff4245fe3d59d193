"""Parse raw order messages into typed fields, using lenient bronze rules or strict constraints.

Payloads from several topics can be parsed in one pass because their field names don't collide.
Casting is done per topic: casting all fields at once would make Spark generate a method too large
for the JVM to compile. These functions work on both streaming and batch DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.datasets import Dataset, get_distinct_fields
from salesmart.functions.parsing import evaluate_once, parse_time
from salesmart.functions.payloads import decode_payload
from salesmart.operators.cleaning import (
    BRONZE_MESSAGE_RULES,
    CONSTRAINED_MESSAGE_RULES,
    MESSAGE_PLACEHOLDER,
    cast_fields,
    fill_defaults,
    normalize_nulls,
)
from salesmart.operators.constraints import (
    REJECT_REASON,
    row_violation,
    with_reject_reason,
)
from salesmart.sources.messages import MESSAGE_COLUMNS


def filter_by_topics(messages: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Filter messages to the topics of the given datasets."""
    return messages.where(F.col("topic").isin([dataset.topic for dataset in datasets]))


def parse_messages(messages: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Parse the datasets' payloads into string columns, rejecting invalid ones as ``bad_json``."""
    topic_messages = filter_by_topics(messages, datasets)
    fields = decode_payload(F.col("payload"), get_distinct_fields(datasets))
    return topic_messages.withColumn("fields", evaluate_once(fields)).selectExpr(
        *MESSAGE_COLUMNS,
        "fields.*",
        f"if(fields IS NULL, 'bad_json', NULL) AS {REJECT_REASON}",
    )


def _select_dataset_messages(parsed: DataFrame, dataset: Dataset) -> DataFrame:
    topic_messages = parsed.where(f"topic = '{dataset.topic}'")
    return topic_messages.selectExpr(*MESSAGE_COLUMNS, *dataset.columns, REJECT_REASON)


def require_event_time(parsed: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Reject messages that lack their topic's required event time as ``missing_time``."""
    is_missing = F.lit(False)
    for dataset in datasets:
        if dataset.event_time:
            event_time = parse_time(dataset.event_time, BRONZE_MESSAGE_RULES.fractions)
            is_missing |= F.expr(f"topic = '{dataset.topic}'") & F.isnull(event_time)
    return with_reject_reason(parsed, F.when(is_missing, "missing_time"))


def type_for_bronze(parsed: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast one topic's parsed messages, defaulting missing or invalid strings and numbers."""
    typed = cast_fields(
        _select_dataset_messages(parsed, dataset), dataset.fields, BRONZE_MESSAGE_RULES
    )
    return fill_defaults(typed, dataset.fields, MESSAGE_PLACEHOLDER)


def check_messages(parsed: DataFrame, dataset: Dataset) -> DataFrame:
    """Validate and strictly cast one topic's parsed messages, adding a ``null_fields`` count.

    The reject reason is the first of ``bad_json``, ``null_key``, ``too_long`` and ``bad_type`` that
    applies. ``bad_type`` means that a non-null string became null when cast.
    """
    fields = dataset.fields
    rules = CONSTRAINED_MESSAGE_RULES
    null_count = " + ".join(f"int({name} IS NULL)" for name in dataset.columns)
    normalized = normalize_nulls(
        _select_dataset_messages(parsed, dataset), fields, rules
    ).withColumn(
        "null_fields", F.expr(f"if({REJECT_REASON} IS NULL, {null_count}, NULL)")
    )
    typed = cast_fields(
        with_reject_reason(normalized, row_violation(dataset)), fields, rules
    )
    return with_reject_reason(
        typed, F.expr(f"if({null_count} > null_fields, 'bad_type', NULL)")
    )


def drop_accepted_payloads(messages: DataFrame) -> DataFrame:
    """Null out the payload of accepted messages, whose data is already in the parsed columns."""
    return messages.withColumn(
        "payload", F.expr(f"if({REJECT_REASON} IS NULL, NULL, payload)")
    )
