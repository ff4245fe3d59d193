"""Export orders incrementally by purchase time, as messages or extracts, from a saved watermark.

Rows are written under the next checkpoint number, and their watermark is saved last. If a run fails
in between, the watermark doesn't advance, so the next run reuses the number and overwrites the
partial output.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import astuple, dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from salesmart.datasets import (
    ORDER_CHILDREN,
    ORDER_DATASETS,
    ORDERS,
    PURCHASE_TIME,
    Dataset,
)
from salesmart.functions.dates import time_literal
from salesmart.functions.payloads import encode_payload
from salesmart.operators.joins import lookup_join, semi_join, bloom_prefilter
from salesmart.operators.ordering import range_sorted, with_row_index
from salesmart.operators.sets import row_counts, union_with_label
from salesmart.session import create_small_dataframe, stored
from salesmart.sources.history import Reader
from salesmart.sources.warehouse import LOAD_COLUMN, Warehouse
from salesmart.tables import Table

BATCH_SIZE = 100
CHECKPOINTS_PER_RUN = 10

MessageSink = Callable[[DataFrame], None]

TOPICS = {
    dataset: Table(
        dataset.topic,
        "order_id string, child_key string, payload string, batch_no bigint",
        optional=("batch_no",),
    )
    for dataset in ORDER_DATASETS
}
PUBLISHED_ORDERS = Table(
    "published_orders",
    "order_id string, order_time timestamp_ntz, batch_no bigint",
    optional=("batch_no",),
)
PUBLISH_WATERMARKS = Table(
    "publish_marks",
    """run_no int, order_count bigint, mark_time timestamp_ntz, mark_order_id string,
    undated_order_id string, save_no int, batch_count bigint""",
)

EXTRACTS = {
    dataset: Table(f"extract_{dataset.stem}", dataset.ddl) for dataset in ORDER_DATASETS
}
EXTRACT_WATERMARKS = Table("extract_marks", "run_no int, mark_time timestamp_ntz")


@dataclass(frozen=True)
class PublishWatermark:
    """Publishing progress as of the last checkpoint.

    Attributes:
        order_count: The number of orders published by this run.
        mark_time: The latest order time published so far.
        mark_order_id: The highest id published at that time. Without this tiebreaker, stopping
            between orders with the same timestamp would skip or duplicate some.
        undated_order_id: The highest id published among orders with a null timestamp. These sort
            last but have their own watermark, so they don't block dated orders that arrive later.
        save_no: The number of watermarks saved, including this one.
        batch_count: The number of numbered batches published so far.
    """

    run_no: int = 0
    order_count: int = 0
    mark_time: datetime | None = None
    mark_order_id: str | None = None
    undated_order_id: str | None = None
    save_no: int = 0
    batch_count: int = 0


@dataclass(frozen=True)
class ExtractWatermark:
    """The latest purchase time extracted as of the end of a run."""

    run_no: int = 0
    mark_time: datetime | None = None

    @property
    def save_no(self) -> int:
        return self.run_no


def run_load_id(run_no: int) -> str:
    return f"run-{run_no:09d}"


def save_watermark(
    outbox: Warehouse, table: Table, watermark: PublishWatermark | ExtractWatermark
) -> None:
    watermark_df = create_small_dataframe(outbox.spark, [astuple(watermark)], table.ddl)
    outbox.append(table, watermark_df, run_load_id(watermark.save_no))


def _read_latest_watermark(outbox: Warehouse, table: Table) -> Row | tuple[()]:
    return (
        outbox.read_with_load(table)
        .orderBy(F.desc(LOAD_COLUMN))
        .drop(LOAD_COLUMN)
        .first()
        or ()
    )


def _order_cursor(order_time: datetime, order_id: str) -> Column:
    return F.struct(
        time_literal(order_time).alias("order_time"), F.lit(order_id).alias("order_id")
    )


def get_pending_orders(
    orders: DataFrame,
    watermark: PublishWatermark,
    stop_before: tuple[datetime, str] | None = None,
) -> DataFrame:
    """Return order ids past the watermark, with their earliest purchase time as ``order_time``.

    The watermark filter is pushed down to the scan to avoid aggregating the full history. Older
    rows are only searched for the recent ids, in case an already published order was redelivered.
    """
    orders = orders.select("order_id", PURCHASE_TIME)
    if watermark.mark_time is not None:
        is_earlier = F.col(PURCHASE_TIME) < time_literal(watermark.mark_time)
        recent = orders.where(~is_earlier | F.isnull(PURCHASE_TIME))
        orders = recent.union(
            bloom_prefilter(orders.where(is_earlier), recent, "order_id")
        )
    sort_key = F.struct("order_time", "order_id")
    dated_filter = F.lit(True)
    undated_filter = F.lit(stop_before is None)
    if watermark.mark_time is not None:
        dated_filter &= sort_key > _order_cursor(
            watermark.mark_time, watermark.mark_order_id
        )
    if stop_before is not None:
        dated_filter &= sort_key < _order_cursor(*stop_before)
    if watermark.undated_order_id is not None:
        undated_filter &= F.col("order_id") > watermark.undated_order_id
    return (
        orders.groupBy("order_id")
        .agg(F.min(PURCHASE_TIME).alias("order_time"))
        .where(
            F.when(F.col("order_time").isNull(), undated_filter).otherwise(dated_filter)
        )
    )


def _advance_watermark(
    watermark: PublishWatermark, orders: DataFrame
) -> PublishWatermark:
    count, last_dated, last_undated = orders.selectExpr(
        "count(*)",
        "max(struct(order_time, order_id)) FILTER (WHERE order_time IS NOT NULL)",
        "max(order_id) FILTER (WHERE order_time IS NULL)",
    ).first()
    watermark = replace(
        watermark,
        save_no=watermark.save_no + 1,
        order_count=watermark.order_count + count,
    )
    if last_dated is not None:
        watermark = replace(
            watermark,
            mark_time=last_dated.order_time,
            mark_order_id=last_dated.order_id,
        )
    if last_undated is not None:
        watermark = replace(watermark, undated_order_id=last_undated)
    return watermark


def _build_messages(
    df: DataFrame, dataset: Dataset, pending: DataFrame, few: bool = False
) -> DataFrame:
    """Build the messages for the pending orders, sorted by purchase time.

    Payloads are encoded last because they are larger than their source rows.

    Args:
        few: Whether only a subset of the orders is pending, making it worthwhile to apply a Bloom
            filter before any shuffle.
    """
    candidates = bloom_prefilter(df, pending, "order_id") if few else df
    matched = lookup_join(candidates, pending, "order_id", how="inner", like=df)
    return range_sorted(matched, [F.asc_nulls_last("order_time"), "order_id"]).select(
        "order_id",
        F.expr(f"string({dataset.child_key or 'NULL'})").alias("child_key"),
        encode_payload(dataset).alias("payload"),
        *(name for name in pending.columns if name == "batch_no"),
    )


def _start_run(outbox: Warehouse) -> PublishWatermark:
    previous = PublishWatermark(*_read_latest_watermark(outbox, PUBLISH_WATERMARKS))
    return replace(previous, run_no=previous.run_no + 1, order_count=0)


def _send_messages(
    outbox: Warehouse,
    messages: Mapping[Table, DataFrame],
    load_id: str,
    forward: MessageSink | None,
) -> None:
    outbox.append_all(messages, load_id)
    if forward:
        for table in messages:
            forward(outbox.read(table, load_id).withColumn("topic", F.lit(table.name)))


def publish_events(
    outbox: Warehouse,
    read: Reader,
    stop_before: tuple[datetime, str] | None = None,
    forward: MessageSink | None = None,
) -> PublishWatermark:
    """Publish all rows and child rows of the orders past the saved watermark to four topics.

    Args:
        stop_before: An exclusive upper bound of order time and id. The rest is left to later runs.
        forward: An additional sink, such as Kafka, for each topic's new messages. Orders are sent
            first.
    """
    watermark = _start_run(outbox)
    load_id = run_load_id(watermark.save_no + 1)
    pending = outbox.stored(
        PUBLISHED_ORDERS,
        get_pending_orders(read(ORDERS), watermark, stop_before),
        load_id,
    )
    watermark = _advance_watermark(watermark, pending)
    if watermark.order_count:
        messages = {
            TOPICS[dataset]: _build_messages(read(dataset), dataset, pending)
            for dataset in TOPICS
        }
        _send_messages(outbox, messages, load_id, forward)
    save_watermark(outbox, PUBLISH_WATERMARKS, watermark)
    return watermark


def publish_in_batches(
    outbox: Warehouse,
    read: Reader,
    batch_size: int = BATCH_SIZE,
    max_checkpoints: int = CHECKPOINTS_PER_RUN,
    forward: MessageSink | None = None,
) -> Iterator[PublishWatermark]:
    """Publish like ``publish_events`` but in numbered batches, yielding each saved watermark.

    Only the order ids are numbered up front. Each step scans the source for its own orders, and
    sorts, encodes and writes just those, so only the interrupted step is redone after a failure.

    Args:
        batch_size: The number of orders per batch. Only the last batch of a run may be smaller.
        max_checkpoints: The maximum number of steps to split the backlog into.
    """
    watermark = _start_run(outbox)
    order_by = [F.asc_nulls_last("order_time"), "order_id"]
    indexed = with_row_index(
        get_pending_orders(read(ORDERS), watermark), order_by, "batch_no"
    )
    batch_no = F.expr(f"batch_no div {batch_size} + {watermark.batch_count}")
    pending = stored(indexed.withColumn("batch_no", batch_no), "due-orders")
    batches = range(
        watermark.batch_count,
        watermark.batch_count + math.ceil(pending.count() / batch_size),
    )
    if not batches:
        return
    sources = {dataset: read(dataset) for dataset in TOPICS}
    step_size = math.ceil(len(batches) / max_checkpoints)
    for start in batches[::step_size]:
        end = min(start + step_size, batches.stop)
        load_id = run_load_id(watermark.save_no + 1)
        batch_filter = F.col("batch_no").between(start, end - 1)
        orders = outbox.stored(PUBLISHED_ORDERS, pending.where(batch_filter), load_id)
        messages = {
            TOPICS[dataset]: _build_messages(df, dataset, orders, few=True)
            for dataset, df in sources.items()
        }
        _send_messages(outbox, messages, load_id, forward)
        watermark = replace(_advance_watermark(watermark, orders), batch_count=end)
        save_watermark(outbox, PUBLISH_WATERMARKS, watermark)
        yield watermark


def _read_topic_rows(outbox: Warehouse) -> DataFrame:
    return union_with_label(
        {table.name: outbox.read_with_load(table) for table in TOPICS.values()}, "topic"
    )


def read_published_messages(outbox: Warehouse) -> DataFrame:
    """Return all messages published to the four topics."""
    return _read_topic_rows(outbox).drop("batch_no", LOAD_COLUMN)


def publish_report(outbox: Warehouse) -> DataFrame:
    """Return the message count, order count and final watermark for each run and topic."""
    written = _read_topic_rows(outbox).groupBy(LOAD_COLUMN, "topic")
    written = written.agg(F.count("*").alias("message_count"), _order_count())
    topics = F.explode(F.lit([table.name for table in TOPICS.values()])).alias("topic")
    watermarks = outbox.read_with_load(PUBLISH_WATERMARKS).select(
        LOAD_COLUMN, "run_no", "mark_time", topics
    )
    counts = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("message_count", "order_count")
    )
    return (
        watermarks.join(written, [LOAD_COLUMN, "topic"], "left")
        .groupBy("run_no", "topic")
        .agg(*counts, F.max("mark_time").alias("mark_time"))
    )


def batch_report(outbox: Warehouse) -> DataFrame:
    """Return each numbered batch's order count, per-topic row counts, last order and run number."""
    count_columns = ("order_rows", "item_rows", "payment_rows", "review_rows")
    topic_counts = (
        F.count_if(F.col("topic") == dataset.topic).alias(name)
        for dataset, name in zip(ORDER_DATASETS, count_columns, strict=True)
    )
    written = (
        _read_topic_rows(outbox)
        .groupBy(LOAD_COLUMN, "batch_no")
        .agg(_order_count(), *topic_counts)
    )
    last = F.max(F.struct(F.isnull("order_time"), "order_time", "order_id"))
    bounds = outbox.read_with_load(PUBLISHED_ORDERS).groupBy(LOAD_COLUMN, "batch_no")
    bounds = bounds.agg(
        last["order_time"].alias("mark_time"), last["order_id"].alias("mark_order_id")
    )
    runs = outbox.read_with_load(PUBLISH_WATERMARKS).select(LOAD_COLUMN, "run_no")
    return (
        written.join(bounds, [LOAD_COLUMN, "batch_no"])
        .join(runs, LOAD_COLUMN)
        .drop(LOAD_COLUMN)
    )


def _order_count() -> Column:
    return F.count_distinct("order_id").alias("order_count")


def incremental_extract(outbox: Warehouse, read: Reader) -> ExtractWatermark:
    """Extract orders purchased after the watermark (all if none is saved) and their child rows."""
    previous = ExtractWatermark(*_read_latest_watermark(outbox, EXTRACT_WATERMARKS))
    run_no = previous.run_no + 1
    orders = read(ORDERS)
    if previous.mark_time is not None:
        orders = orders.where(F.col(PURCHASE_TIME) > time_literal(previous.mark_time))
    extracted = outbox.stored(EXTRACTS[ORDERS], orders, run_load_id(run_no))
    outbox.append_all(
        {
            EXTRACTS[child]: semi_join(read(child), extracted, "order_id")
            for child in ORDER_CHILDREN
        },
        run_load_id(run_no),
    )
    (max_purchase_time,) = extracted.agg(F.max(PURCHASE_TIME)).first()
    watermark = ExtractWatermark(run_no, max_purchase_time or previous.mark_time)
    save_watermark(outbox, EXTRACT_WATERMARKS, watermark)
    return watermark


def extract_report(outbox: Warehouse, watermark: ExtractWatermark) -> DataFrame:
    """Return per-table row and order counts for the run that produced the watermark."""
    load_id = run_load_id(watermark.run_no)
    extracts = {
        dataset.name: outbox.read(table, load_id) for dataset, table in EXTRACTS.items()
    }
    return row_counts(extracts, _order_count()).withColumn(
        "new_mark", time_literal(watermark.mark_time)
    )


def assign_order_batches(orders: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Number order rows by purchase time, nulls last, and assign them to batches.

    ``batch_mark`` is the latest purchase time in the row's batch.
    """
    order_by = [F.asc_nulls_last(PURCHASE_TIME), "order_id"]
    return (
        with_row_index(orders.select("order_id", PURCHASE_TIME), order_by, "position")
        .selectExpr(
            "position", "order_id", PURCHASE_TIME, f"position div {size} AS batch_no"
        )
        .withColumn(
            "batch_mark", F.max(PURCHASE_TIME).over(Window.partitionBy("batch_no"))
        )
    )
