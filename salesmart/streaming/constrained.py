"""Ingests order messages with primary and foreign key checks, recording each message's outcome.

For each key, the first valid message whose parents exist is ``stored`` and never updated; later
ones are ``duplicate``. A child that arrives before its order is retried at fixed intervals, and is
``dead`` if the order is still missing on the last attempt. Retries are evaluated by comparing log
timestamps, so outcomes don't depend on batch size, processing speed or restarts.

Outcomes are also independent of partition read order: a message stays pending until the watermark
reaches it (see ``clocks``). A message that arrives behind the watermark is still processed, against
the data stored at that point, and is recorded in ``late_messages``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.datasets import ORDER_DATASETS, ORDERS, Dataset
from salesmart.functions.dates import time_literal
from salesmart.operators.constraints import (
    REJECT_REASON,
    first_matching_reason,
    flag_orphans,
    orphan_flag_name,
)
from salesmart.operators.joins import lookup_join, bloom_prefilter
from salesmart.operators.sets import union_all
from salesmart.session import cached, checkpoint_dataframe, run_in_parallel
from salesmart.sources import files
from salesmart.sources.history import Reader
from salesmart.sources.messages import MESSAGE_DDL
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.clocks import (
    PartitionClocks,
    LogOrdering,
    LogPosition,
    get_partition_bounds,
)
from salesmart.streaming.consumer import END_SUFFIX, TopicConsumer, get_progress_dir
from salesmart.streaming.decoding import check_messages, parse_messages
from salesmart.tables import CONSTRAINED, Table

# Total attempts per message, including the first, and the delay in seconds between attempts.
MAX_ATTEMPTS = 10
RETRY_SECONDS = 2

STORED = "stored"
DUPLICATE = "duplicate"
DEAD = "dead"
INVALID = "invalid"
WAITING = "waiting"

OUTCOMES = Table(
    "message_outcomes",
    """message_id bigint, topic string, order_id string, outcome string, attempts int,
    settled_at timestamp_ntz""",
    sort_by=("settled_at",),
)
DEAD_LETTERS = Table(
    "dead_letters",
    """message_id bigint, topic string, order_id string, missing_parent string, attempts int,
    given_up_at timestamp_ntz, payload string""",
    sort_by=("given_up_at",),
    sparse=True,
)
INVALID_MESSAGES = Table(
    "invalid_messages",
    f"{MESSAGE_DDL}, {REJECT_REASON} string",
    sort_by=("logged_at",),
    sparse=True,
)
LATE_MESSAGES = Table(
    "late_messages",
    "message_id bigint, topic string, partition_no int, logged_at timestamp_ntz",
    sort_by=("logged_at",),
    sparse=True,
)

# Each load is a snapshot of all messages still pending at the end of its batch.
WAITING_MESSAGES = Table("waiting_messages", MESSAGE_DDL, sparse=True)

_RETRY_INTERVAL = f"INTERVAL {RETRY_SECONDS} SECONDS"


class ConstrainedConsumer(TopicConsumer):
    """Populates the constrained order tables, inserting orders before their child records.

    Args:
        master_data: Reader for customers, products and sellers. Defaults to the constrained store.
        order: Assumptions about the log's partitions and message ordering.
    """

    store = "constrained"
    batch_table = WAITING_MESSAGES

    def __init__(
        self,
        warehouse: Warehouse,
        master_data: Reader | None = None,
        datasets: Sequence[Dataset] = ORDER_DATASETS,
        order: LogOrdering = LogOrdering(),
    ) -> None:
        super().__init__(warehouse, datasets)
        self.master_data = master_data or warehouse.constrained
        self.order = order

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        load_id = self.load_name(batch_id)
        previous_clocks = self._clocks_after(batch_id - 1)
        bounds = get_partition_bounds(batch_df)
        batch_positions = {partition: last for partition, (_, last) in bounds.items()}
        clocks = previous_clocks.after(
            batch_positions, [dataset.topic for dataset in self.datasets], self.order
        )
        files.write_json(
            self.warehouse.spark, self._clocks_path(batch_id), clocks.as_document()
        )
        if previous_clocks.horizon and any(
            first <= previous_clocks.horizon for first, _ in bounds.values()
        ):
            self.warehouse.append(
                LATE_MESSAGES,
                batch_df.where(~_is_after_watermark(previous_clocks.horizon)),
                load_id,
            )
        pending_df = self._waiting_after(self.load_name(batch_id - 1))
        messages_df = (
            batch_df if pending_df is None else batch_df.unionByName(pending_df)
        )
        if clocks.horizon:
            self._settle(messages_df, load_id, clocks.horizon)
        else:
            self.warehouse.append(WAITING_MESSAGES, messages_df, load_id)

    def _clocks_path(self, batch_id: int) -> str:
        """Return the state file path. Two files alternate, as only the last batch can be replayed."""
        return (
            f"{get_progress_dir(self.warehouse, self.name)}/clocks-{batch_id % 2}.json"
        )

    def _clocks_after(self, batch_id: int) -> PartitionClocks:
        spark = self.warehouse.spark
        path = self._clocks_path(batch_id)
        if not files.exists(spark, path):
            return PartitionClocks()
        return PartitionClocks.from_document(files.read_json(spark, path))

    def end_stream(self) -> None:
        """Finalize pending messages at the end of the stream by running their remaining retries.

        Call this after consuming a finished log. Just stopping the consumer leaves them pending.
        """
        last_load_id = max(self.own_loads(WAITING_MESSAGES), default=None)
        if (
            last_load_id
            and (pending_df := self._waiting_after(last_load_id)) is not None
        ):
            self._settle(pending_df, last_load_id + END_SUFFIX, horizon=None)

    def _waiting_after(self, load_id: str) -> DataFrame | None:
        """Return the messages still pending after a load, or None if there are none."""
        if not self.warehouse.exists(WAITING_MESSAGES, load_id):
            return None
        if self.warehouse.exists(WAITING_MESSAGES, load_id + END_SUFFIX):
            return None
        pending_df = self.warehouse.read(WAITING_MESSAGES, load_id)
        return None if pending_df.isEmpty() else pending_df

    def _settle(
        self, messages_df: DataFrame, load_id: str, horizon: LogPosition | None
    ) -> None:
        """Process the messages up to the watermark, or all of them if ``horizon`` is None."""

        def validate(dataset: Dataset) -> DataFrame:
            parsed_df = parse_messages(messages_df, [dataset])
            return checkpoint_dataframe(
                check_messages(parsed_df, dataset).drop("null_fields")
            )

        def insert(dataset: Dataset) -> DataFrame:
            outcomes_df = checkpoint_dataframe(
                self._decide(validated[dataset], dataset, load_id, horizon)
            )
            self.warehouse.append(
                CONSTRAINED[dataset], _filter_by_outcome(outcomes_df, STORED), load_id
            )
            return outcomes_df

        spark = self.warehouse.spark
        with cached(messages_df):
            topics = {
                topic for (topic,) in messages_df.select("topic").distinct().collect()
            }
            batch_datasets = [
                dataset for dataset in self.datasets if dataset.topic in topics
            ]
            validated = dict(
                zip(
                    batch_datasets,
                    run_in_parallel(spark, validate, batch_datasets),
                    strict=True,
                )
            )
        if not batch_datasets:
            return
        order_outcomes = [insert(ORDERS)] if ORDERS in batch_datasets else []
        child_outcomes = run_in_parallel(
            spark, insert, [child for child in batch_datasets if child is not ORDERS]
        )
        self._record(union_all([*order_outcomes, *child_outcomes]), load_id)

    def _decide(
        self,
        messages_df: DataFrame,
        dataset: Dataset,
        load_id: str,
        horizon: LogPosition | None,
    ) -> DataFrame:
        """Assign an outcome to each of a topic's validated messages.

        Args:
            horizon: The watermark up to which the log is complete, or None if the stream has ended.
        """
        df = self._with_parents(messages_df, dataset)
        watermark_time = time_literal(horizon and horizon[0])
        can_retry = F.isnull("attempts") & (
            _attempt_timestamp(MAX_ATTEMPTS) >= watermark_time
        )
        outcome = (
            F.when(F.isnotnull(REJECT_REASON), INVALID)
            .when(_is_after_watermark(horizon) if horizon else F.lit(False), WAITING)
            .when(F.expr(f"holder = {_dedup_priority(is_new=True)}"), STORED)
            .when(F.expr(f"holder < {_dedup_priority(is_new=True)}"), DUPLICATE)
            .when(can_retry, WAITING)
            .otherwise(DEAD)
        )
        attempts_sql = f"""CASE outcome
            WHEN '{STORED}' THEN int(attempts) WHEN '{DEAD}' THEN {MAX_ATTEMPTS} END"""
        outcome_columns = {
            "attempts": F.expr(attempts_sql),
            "settled_at": _attempt_timestamp(attempts_sql),
            "payload": F.expr(
                f"if(outcome IN ('{STORED}', '{DUPLICATE}'), NULL, payload)"
            ),
        }
        min_priority_df = self._key_holders(df, messages_df, dataset, load_id)
        return (
            lookup_join(df, min_priority_df, *dataset.key, like=messages_df)
            .withColumn("outcome", outcome)
            .withColumns(outcome_columns)
            .selectExpr(
                *messages_df.columns,
                "outcome",
                "missing_parent",
                "attempts",
                "settled_at",
            )
        )

    def _with_parents(self, messages_df: DataFrame, dataset: Dataset) -> DataFrame:
        """Add the first ``missing_parent`` and the number of ``attempts`` needed to find the order.

        ``attempts`` is null until the order is stored, and may exceed ``MAX_ATTEMPTS``.
        """
        parent_keys = {
            parent: bloom_prefilter(
                self.master_data(parent).select(*parent.key), messages_df, *parent.key
            )
            for parent in dataset.parents
            if parent is not ORDERS
        }
        df = flag_orphans(messages_df, parent_keys)
        attempts = F.lit(1)
        if ORDERS in dataset.parents:
            orders_df = self.warehouse.constrained(ORDERS).selectExpr(
                "order_id", "true AS order_is_stored", "logged_at AS order_logged_at"
            )
            df = lookup_join(
                df,
                bloom_prefilter(orders_df, messages_df, "order_id"),
                "order_id",
                like=messages_df,
            )
            delay_sql = "order_logged_at - logged_at"
            retries_sql = f"({delay_sql} + {_RETRY_INTERVAL} - INTERVAL 1 MICROSECOND) div {_RETRY_INTERVAL}"
            attempts = F.expr(
                f"if(order_is_stored, 1 + greatest({retries_sql}, 0), NULL)"
            )
        is_order_missing = F.coalesce(attempts > MAX_ATTEMPTS, F.lit(True))
        orphan_flags = {
            parent_name(parent): (
                is_order_missing
                if parent is ORDERS
                else F.col(orphan_flag_name(parent))
            )
            for parent in dataset.parents
        }
        return df.withColumns(
            {
                "attempts": attempts,
                "missing_parent": first_matching_reason(orphan_flags),
            }
        )

    def _key_holders(
        self, df: DataFrame, messages_df: DataFrame, dataset: Dataset, load_id: str
    ) -> DataFrame:
        """Return the deduplication priority of each key's stored row, or its first eligible message."""
        key = dataset.key
        stored_df = self.warehouse.read_except(CONSTRAINED[dataset], load_id)
        stored_keys_df = stored_df.selectExpr(
            *key, f"{_dedup_priority(is_new=False)} AS claim"
        )
        is_eligible = f"{REJECT_REASON} IS NULL AND missing_parent IS NULL"
        incoming_keys_df = df.selectExpr(
            *key, f"if({is_eligible}, {_dedup_priority(is_new=True)}, NULL) AS claim"
        )
        candidates_df = incoming_keys_df.unionByName(
            bloom_prefilter(stored_keys_df, messages_df, *key)
        )
        return candidates_df.groupBy(*key).agg(F.expr("min(claim) AS holder"))

    def _record(self, outcomes_df: DataFrame, load_id: str) -> None:
        """Write every message's outcome. Pending messages are written last and complete the load."""
        dead_letters_df = _filter_by_outcome(outcomes_df, DEAD).withColumnRenamed(
            "settled_at", "given_up_at"
        )
        outputs = {
            OUTCOMES: outcomes_df.where(f"outcome <> '{WAITING}'"),
            DEAD_LETTERS: dead_letters_df,
            INVALID_MESSAGES: _filter_by_outcome(outcomes_df, INVALID),
        }
        self.warehouse.append_all(outputs, load_id)
        self.warehouse.append(
            WAITING_MESSAGES, _filter_by_outcome(outcomes_df, WAITING), load_id
        )


def _is_after_watermark(horizon: LogPosition) -> Column:
    timestamp = time_literal(horizon[0])
    message_id = F.lit(horizon[1]).cast("long")
    watermark = F.struct(timestamp.alias("logged_at"), message_id.alias("message_id"))
    return F.struct("logged_at", "message_id") > watermark


def _dedup_priority(is_new: bool) -> str:
    """Build the SQL sort key for deduplication. The lowest wins: stored rows, then log order."""
    return f"struct({is_new} AS is_new, logged_at, message_id)"


def _attempt_timestamp(attempt: str | int) -> Column:
    return F.expr(f"logged_at + {_RETRY_INTERVAL} * ({attempt} - 1)")


def _filter_by_outcome(outcomes_df: DataFrame, outcome: str) -> DataFrame:
    return outcomes_df.where(f"outcome = '{outcome}'")


def parent_name(parent: Dataset) -> str:
    """Return the name used for this parent in a dead letter's ``missing_parent`` column."""
    return parent.id_column.removesuffix("_id")


def read_dead_letter_messages(warehouse: Warehouse) -> DataFrame:
    """Reconstruct the original messages from the dead letters, with null partitions and offsets."""
    return warehouse.read(DEAD_LETTERS).selectExpr(
        "message_id",
        "topic",
        "int(NULL) AS partition_no",
        "bigint(NULL) AS offset_no",
        f"given_up_at - {_RETRY_INTERVAL} * (attempts - 1) AS logged_at",
        "payload",
    )


def released_orphans(warehouse: Warehouse) -> DataFrame:
    """Return child records stored on a retry once their order arrived, with their attempt counts."""
    retried_df = _filter_by_outcome(warehouse.read(OUTCOMES), STORED).where(
        "attempts > 1"
    )
    return retried_df.drop("outcome").withColumnRenamed("settled_at", "stored_at")
