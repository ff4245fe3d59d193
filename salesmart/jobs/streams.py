"""Streaming jobs. Each processes the available data, or runs until interrupted with --follow."""

from __future__ import annotations

from argparse import Namespace
from datetime import timedelta
from itertools import product

from pyspark.sql import DataFrame

from salesmart.dashboards.reports import revenue_by_month_and_state
from salesmart.dashboards.star import StoredStar
from salesmart.datasets import ORDERS, PAYMENTS, Dataset
from salesmart.jobs.options import (
    KAFKA_OPTION,
    MESSAGE_LOG_OPTION,
    job,
    option,
    flag_option,
)
from salesmart.sources.messages import (
    ORDER_TOPICS,
    read_kafka_topics,
    read_message_log,
    read_parquet_stream,
    read_stored_log,
)
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming import monitoring, repair, totals
from salesmart.streaming.alerts import PaymentAlertConsumer
from salesmart.streaming.bronze import BronzeConsumer
from salesmart.streaming.clocks import IDLE_BATCHES, LogOrdering
from salesmart.streaming.constrained import OUTCOMES, ConstrainedConsumer
from salesmart.streaming.consumer import FLUSH_SECONDS, Consumer, run_consumers
from salesmart.streaming.drift import SchemaDriftConsumer
from salesmart.streaming.gold import REFRESH_SECONDS, FactConsumer, RefreshingConsumer

TRIGGER_OPTIONS = (
    option(
        "--follow",
        f"keep running, writing every SECONDS ({FLUSH_SECONDS} by default) and when told to stop",
        type=int,
        nargs="?",
        const=FLUSH_SECONDS,
        metavar="SECONDS",
    ),
    option(
        "--batch-size",
        "at most so many files, or Kafka messages, in one batch",
        type=int,
    ),
)
MESSAGE_SOURCE_OPTIONS = (
    option("--messages", "Parquet file or folder holding the message log"),
    KAFKA_OPTION,
    *TRIGGER_OPTIONS,
)
CONSTRAINT_OPTIONS = (
    option(
        "--partitions",
        "how many each topic has; unknown ones delay the first rows",
        type=int,
    ),
    option(
        "--idle-batches",
        "batches after which a silent partition is no longer waited for; 0 for a log in order",
        type=int,
        default=IDLE_BATCHES,
    ),
    option(
        "--lateness", "seconds of disorder within a partition", type=float, default=0
    ),
    flag_option(
        "--end-of-log", "no more messages will come: give up on those still waiting"
    ),
)
ORDER_FILES_OPTION = option(
    "--orders", "Parquet file or folder of arriving orders", required=True
)


def _read_message_stream(warehouse: Warehouse, args: Namespace) -> DataFrame:
    if bool(args.messages) == bool(args.kafka):
        raise ValueError(
            "Name the source of messages with either --messages or --kafka"
        )
    if args.kafka:
        return read_kafka_topics(warehouse.spark, args.kafka, args.batch_size)
    return read_message_log(warehouse.spark, args.messages, args.batch_size)


def _read_dataset_stream(
    warehouse: Warehouse, args: Namespace, path: str, dataset: Dataset
) -> DataFrame:
    return read_parquet_stream(warehouse.spark, path, dataset.ddl, args.batch_size)


def _run_constrained(
    warehouse: Warehouse, args: Namespace, *extra_consumers: Consumer
) -> None:
    partitions = frozenset(product(ORDER_TOPICS, range(args.partitions or 0))) or None
    ordering = LogOrdering(
        partitions, args.idle_batches, timedelta(seconds=args.lateness)
    )
    consumer = ConstrainedConsumer(warehouse, warehouse.history, order=ordering)
    run_consumers(
        [consumer, *extra_consumers], _read_message_stream(warehouse, args), args.follow
    )
    if args.end_of_log:
        consumer.end_stream()


@job(*MESSAGE_SOURCE_OPTIONS)
def stream_to_bronze(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Append order messages to the four bronze order tables."""
    run_consumers(
        [BronzeConsumer(warehouse)], _read_message_stream(warehouse, args), args.follow
    )
    return monitoring.ingest_summary(warehouse)


@job(*MESSAGE_SOURCE_OPTIONS, *CONSTRAINT_OPTIONS)
def stream_to_constrained(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Insert order messages into the constrained tables, parents first, recording each outcome."""
    _run_constrained(warehouse, args)
    return warehouse.read(OUTCOMES).groupBy("topic", "outcome").count()


@job(*MESSAGE_SOURCE_OPTIONS, *CONSTRAINT_OPTIONS)
def dual_sink(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Stream to bronze and the constrained tables concurrently, using independent consumers."""
    _run_constrained(warehouse, args, BronzeConsumer(warehouse))
    return monitoring.store_counts(warehouse)


@job()
def replay_dead_letters(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Replay dead letters whose parent records now exist, and count all dead letters by outcome."""
    outcomes = repair.replay_dead_letters(warehouse, warehouse.history)
    return outcomes.groupBy("topic", "outcome", "missing_parent").count()


@job(*MESSAGE_SOURCE_OPTIONS)
def schema_drift(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Track counts of new, absent, missing and unparseable fields on the order topics."""
    consumer = SchemaDriftConsumer(warehouse)
    run_consumers([consumer], _read_message_stream(warehouse, args), args.follow)
    return consumer.current()


@job(MESSAGE_LOG_OPTION)
def consumer_lag(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Show the bronze consumer's lag behind the message log for each topic partition."""
    return monitoring.consumer_lag(
        warehouse, read_stored_log(warehouse.spark, args.messages)
    )


@job(*MESSAGE_SOURCE_OPTIONS)
def stream_to_fact(warehouse: Warehouse, args: Namespace) -> None:
    """Append order messages to bronze and update the fact rows of the affected orders."""
    run_consumers(
        [FactConsumer(warehouse)], _read_message_stream(warehouse, args), args.follow
    )


@job(
    *MESSAGE_SOURCE_OPTIONS,
    option(
        "--refresh-seconds",
        "pause between refreshes",
        type=float,
        default=REFRESH_SECONDS,
    ),
)
def events_to_dashboard(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Append order messages to bronze, refreshing silver and gold periodically and at the end."""
    consumer = RefreshingConsumer(warehouse, refresh_seconds=args.refresh_seconds)
    run_consumers([consumer], _read_message_stream(warehouse, args), args.follow)
    consumer.refresh()
    return revenue_by_month_and_state(StoredStar(warehouse))


@job(
    *MESSAGE_SOURCE_OPTIONS,
    flag_option("--renew-norms", "take the payment types' norms from bronze again"),
)
def stream_payment_alerts(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Write an alert for each payment that is an outlier against its payment type's baseline."""
    consumer = PaymentAlertConsumer(warehouse, warehouse.bronze(PAYMENTS))
    if args.renew_norms:
        consumer.renew_norms()
    run_consumers([consumer], _read_message_stream(warehouse, args), args.follow)
    return consumer.current()


@job(ORDER_FILES_OPTION, *TRIGGER_OPTIONS)
def stream_hourly_orders(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Incrementally update hourly order counts."""
    consumer = totals.HourlyOrdersConsumer(warehouse)
    run_consumers(
        [consumer],
        _read_dataset_stream(warehouse, args, args.orders, ORDERS),
        args.follow,
    )
    return consumer.current()


@job(
    ORDER_FILES_OPTION,
    option("--payments", "Parquet file or folder of arriving payments", required=True),
    *TRIGGER_OPTIONS,
)
def stream_daily_revenue(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Incrementally update daily revenue from delivered, paid orders."""
    consumer = totals.DailyRevenueConsumer(warehouse)
    events = totals.sale_events(
        _read_dataset_stream(warehouse, args, args.orders, ORDERS),
        _read_dataset_stream(warehouse, args, args.payments, PAYMENTS),
    )
    run_consumers([consumer], events, args.follow)
    return consumer.current()


@job(ORDER_FILES_OPTION, *TRIGGER_OPTIONS)
def stream_rfm_features(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Incrementally update customer RFM features, using payments and customers from bronze."""
    consumer = totals.RfmConsumer(warehouse, warehouse.bronze)
    run_consumers(
        [consumer],
        _read_dataset_stream(warehouse, args, args.orders, ORDERS),
        args.follow,
    )
    return consumer.current()
