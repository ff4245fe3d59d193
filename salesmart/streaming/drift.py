"""Detect schema drift in the order topics: added, removed or unparseable fields.

Bronze ignores unknown fields and replaces invalid values with defaults, so a producer-side change
would otherwise go unnoticed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.datasets import DOUBLE, INT, TIME, Dataset, Field
from salesmart.functions.parsing import evaluate_once, null_if_token
from salesmart.functions.payloads import payload_entries
from salesmart.operators.cleaning import BRONZE_MESSAGE_RULES
from salesmart.session import checkpoint_dataframe
from salesmart.sources import files
from salesmart.streaming.consumer import TopicConsumer
from salesmart.streaming.decoding import filter_by_topics
from salesmart.tables import Table

FIELD_STATES = ("absent", "missing", "unreadable", "value")

# Each load is a full snapshot of the report as of its batch.
SCHEMA_DRIFT = Table(
    "schema_drift",
    """topic string, field_name string, is_declared boolean, absent_count bigint,
    missing_count bigint, unreadable_count bigint, value_count bigint, first_seen timestamp_ntz,
    last_seen timestamp_ntz""",
)

_PRESENT_COUNTS = [f"{state}_count" for state in FIELD_STATES[1:]]


def _declared_field_types(datasets: Sequence[Dataset]) -> Column:
    """Build a map of declared field names to types for each message's topic."""
    types_by_topic = (
        F.when(
            F.col("topic") == dataset.topic,
            F.map_from_arrays(
                F.lit(dataset.columns), F.lit([f.kind for f in dataset.fields])
            ),
        )
        for dataset in datasets
    )
    return F.coalesce(*types_by_topic)


def classify_fields(messages: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Return one row per JSON object and observed or declared field, with its ``state``."""
    field_name = F.col("field_name")
    field_type = F.col("kind")
    exploded_fields = (
        filter_by_topics(messages, datasets)
        .withColumn("entries", evaluate_once(payload_entries(F.col("payload"))))
        .where(F.isnotnull("entries"))
        .withColumn("kinds", _declared_field_types(datasets))
        .withColumn(
            "field_name", F.explode(F.array_union(F.map_keys("kinds"), "entries.key"))
        )
        .withColumn(
            "last",
            F.get(F.reverse(F.filter("entries", lambda e: e.key == field_name)), 0),
        )
        .withColumns(
            {
                "value": F.col("last.value"),
                "kind": F.try_element_at("kinds", field_name),
            }
        )
    )
    is_unreadable = F.coalesce(
        *(
            F.when(
                field_type == data_type,
                BRONZE_MESSAGE_RULES.parse(Field("value", data_type)).isNull(),
            )
            for data_type in (INT, DOUBLE, TIME)
        )
    )
    state = (
        F.when(F.isnull("last"), "absent")
        .when(
            null_if_token("value", BRONZE_MESSAGE_RULES.null_tokens).isNull(), "missing"
        )
        .when(is_unreadable, "unreadable")
        .otherwise("value")
    )
    return exploded_fields.select(
        "topic",
        field_name,
        field_type.isNotNull().alias("is_declared"),
        "logged_at",
        state.alias("state"),
    )


class SchemaDriftConsumer(TopicConsumer):
    """Maintains counts of absent, missing, unreadable and valid values per topic and field.

    Every JSON object is counted, even if bronze rejects it. Duplicate keys use the last value.
    """

    store = "schema_drift"
    batch_table = SCHEMA_DRIFT

    def prepare(self, stream: DataFrame) -> DataFrame:
        return classify_fields(stream, self.datasets)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        seen_at = F.when(F.col("state") != "absent", F.col("logged_at"))
        count_columns = {
            f"{state}_count": (F.col("state") == state).cast("long")
            for state in FIELD_STATES
        }
        observations = batch.withColumns(
            {**count_columns, "first_seen": seen_at, "last_seen": seen_at}
        )
        previous_totals = self.warehouse.read(
            SCHEMA_DRIFT, self.load_name(batch_id - 1)
        )
        totals = (
            previous_totals.unionByName(observations.select(*SCHEMA_DRIFT.columns))
            .groupBy("topic", "field_name", "is_declared")
            .agg(
                *(F.sum(name).alias(name) for name in count_columns),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
        )
        self.warehouse.append(
            SCHEMA_DRIFT, _fill_absent_counts(totals), self.load_name(batch_id)
        )

    def current(self) -> DataFrame:
        """Return the report as of the latest fully written batch."""
        warehouse = self.warehouse
        completed_loads = (
            load
            for load in reversed(self.own_loads(SCHEMA_DRIFT))
            if files.is_write_complete(
                warehouse.spark, warehouse.path(SCHEMA_DRIFT, load)
            )
        )
        return warehouse.read(SCHEMA_DRIFT, next(completed_loads, self.load_name(-1)))


def _fill_absent_counts(totals: DataFrame) -> DataFrame:
    """Derive undeclared fields' absent counts from the message totals of the declared fields."""
    totals = checkpoint_dataframe(totals)
    present_count = sum(map(F.col, _PRESENT_COUNTS))
    topic_counts = totals.groupBy("topic").agg(
        F.max(F.col("absent_count") + present_count).alias("messages")
    )
    with_topic_counts = totals.join(F.broadcast(topic_counts), "topic")
    return with_topic_counts.withColumn(
        "absent_count", F.col("messages") - present_count
    )
