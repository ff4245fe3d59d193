import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from salesmart.datasets import DOUBLE, INT, ITEMS, ORDERS, PURCHASE_TIME, TEXT, TIME
from salesmart.plans import export
from salesmart.session import get_checkpoint_dir
from salesmart.sources.history import create_history_reader
from tests.support import (
    NO_BROADCAST,
    assert_rows_equal,
    create_dataset_df,
    create_reader,
    settings,
)

NOON = datetime(2024, 7, 1, 12)
LATER = datetime(2024, 7, 2)
ORDER_ROWS = [
    {"order_id": order_id, PURCHASE_TIME: timestamp}
    for order_id, timestamp in [
        ("b", NOON),
        ("a", NOON),
        ("a", LATER),
        ("c", NOON),
        ("undated", None),
    ]
]


@pytest.fixture
def shop(spark):
    items = [
        {"order_id": order_id, "order_item_id": 1}
        for order_id in ("a", "a", "c", "no order")
    ]
    return create_reader(spark, shop_orders=ORDER_ROWS, order_items=items)


def read_published_order_ids(outbox, dataset, run_no=None):
    messages = outbox.read(
        export.TOPICS[dataset], run_no and export.run_load_id(run_no)
    )
    return sorted(row.order_id for row in messages.collect())


def test_publishes_source_rows_sorted_by_purchase_time(spark, data_dir, warehouse):
    history = create_history_reader(spark, data_dir)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export.publish_events(warehouse, history)
    earliest_times = {}
    for order in history(ORDERS).collect():
        timestamp = order[PURCHASE_TIME] or datetime.max
        earliest_times[order.order_id] = min(
            timestamp, earliest_times.get(order.order_id, timestamp)
        )
    parsers = {TEXT: str, INT: int, DOUBLE: float, TIME: datetime.fromisoformat}

    def parse_field(text, data_type):
        return None if text in ("nan", "NaT") else parsers[data_type](text)

    def truncate_to_seconds(value):
        return value.replace(microsecond=0) if isinstance(value, datetime) else value

    for dataset, topic in export.TOPICS.items():
        part_files = sorted(Path(warehouse.path(topic)).glob("*/*.parquet"))
        payloads = [
            json.loads(text)
            for p in part_files
            for text in pq.read_table(p)["payload"].to_pylist()
        ]
        sort_keys = [
            (earliest_times[payload["order_id"]], payload["order_id"])
            for payload in payloads
        ]
        assert sort_keys == sorted(sort_keys)
        assert_rows_equal(
            [
                [parse_field(payload[f.name], f.kind) for f in dataset.fields]
                for payload in payloads
            ],
            [
                map(truncate_to_seconds, row)
                for row in history(dataset).collect()
                if row.order_id in earliest_times
            ],
        )


def test_resuming_within_tied_timestamps_publishes_exactly_once(shop, warehouse):
    cutoffs = [(NOON, "b"), None, None]
    watermarks = [
        export.publish_events(warehouse, shop, stop_before) for stop_before in cutoffs
    ]
    assert [watermark.order_count for watermark in watermarks] == [1, 3, 0]
    assert {watermark.mark_time for watermark in watermarks} == {NOON}
    order_ids_by_run = [
        read_published_order_ids(warehouse, ORDERS, run_no) for run_no in (1, 2, 3)
    ]
    assert order_ids_by_run == [["a", "a"], ["b", "c", "undated"], []]
    assert read_published_order_ids(warehouse, ITEMS) == ["a", "a", "c"]
    report = (
        export.publish_report(warehouse)
        .where("topic = 'topic_order_items'")
        .drop("topic")
    )
    assert_rows_equal(report, [(1, 2, 1, NOON), (2, 1, 1, NOON), (3, 0, 0, NOON)])


def test_undated_orders_do_not_block_later_orders(spark, shop, warehouse):
    export.publish_events(warehouse, shop)
    updated_reader = create_reader(
        spark, shop_orders=[*ORDER_ROWS, {"order_id": "0", PURCHASE_TIME: LATER}]
    )
    assert export.publish_events(warehouse, updated_reader).mark_time == LATER
    assert read_published_order_ids(warehouse, ORDERS, 2) == ["0"]


def test_run_that_fails_before_watermark_commit_is_retried(shop, warehouse):
    def raise_connection_error(messages):
        raise ConnectionError

    with pytest.raises(ConnectionError):
        export.publish_events(warehouse, shop, forward=raise_connection_error)
    forwarded = []
    watermark = export.publish_events(
        warehouse, shop, forward=lambda df: forwarded.extend(df.collect())
    )
    assert watermark.run_no == 1
    assert [message.topic for message in forwarded] == [ORDERS.topic] * 5 + [
        ITEMS.topic
    ] * 3
    assert export.read_published_messages(warehouse).count() == 8


def test_late_duplicate_order_is_not_republished(spark, shop, warehouse):
    export.publish_events(warehouse, shop)
    rows = [*ORDER_ROWS, {"order_id": "new", PURCHASE_TIME: LATER}]
    export.publish_events(warehouse, create_reader(spark, shop_orders=rows))
    rows += [{"order_id": "b", PURCHASE_TIME: datetime(2024, 8, 1)}]
    with settings(spark, NO_BROADCAST):
        assert (
            export.publish_events(
                warehouse, create_reader(spark, shop_orders=rows)
            ).order_count
            == 0
        )


def test_batched_export_retries_only_the_failed_batch(shop, warehouse):
    forwarded = []

    def fail_on_second_batch(messages):
        if len(forwarded) == 5:
            raise ConnectionError
        forwarded.append(messages)

    with pytest.raises(ConnectionError):
        list(export.publish_in_batches(warehouse, shop, 1, 4, fail_on_second_batch))
    watermarks = list(export.publish_in_batches(warehouse, shop, batch_size=2))
    assert [
        (watermark.mark_order_id, watermark.undated_order_id)
        for watermark in watermarks
    ] == [
        ("c", None),
        ("c", "undated"),
    ]
    assert list(export.publish_in_batches(warehouse, shop)) == []
    assert read_published_order_ids(warehouse, ORDERS) == [
        "a",
        "a",
        "b",
        "c",
        "undated",
    ]
    assert_rows_equal(
        export.batch_report(warehouse),
        [
            (0, 1, 2, 2, 0, 0, NOON, "a", 1),
            (1, 2, 2, 1, 0, 0, NOON, "c", 2),
            (2, 1, 1, 0, 0, 0, None, "undated", 2),
        ],
    )
    report = (
        export.publish_report(warehouse)
        .where(f"topic = '{ORDERS.topic}'")
        .drop("topic")
    )
    assert_rows_equal(report, [(1, 2, 1, NOON), (2, 3, 3, NOON)])


def test_batch_materializes_only_its_own_messages(spark, shop, warehouse):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_paths = set(checkpoint_dir.iterdir())
    with settings(spark, NO_BROADCAST):
        next(export.publish_in_batches(warehouse, shop, batch_size=1))
    folders = [Path(warehouse.root), *set(checkpoint_dir.iterdir()) - existing_paths]
    file_metadata = [
        pq.read_metadata(path)
        for folder in folders
        for path in folder.rglob("*.parquet")
    ]
    assert (
        sum(meta.num_rows for meta in file_metadata if "payload" in meta.schema.names)
        == 4
    )
    assert (
        read_published_order_ids(warehouse, ORDERS)
        == read_published_order_ids(warehouse, ITEMS)
        == ["a", "a"]
    )


def test_extract_starts_with_full_load_then_resumes_from_watermark(
    spark, shop, warehouse
):
    def extract_and_count_rows(reader):
        report = export.extract_report(
            warehouse, export.incremental_extract(warehouse, reader)
        )
        return {
            row.table_name: row.row_count for row in report.collect() if row.row_count
        }

    assert extract_and_count_rows(shop) == {"shop_orders": 5, "order_items": 3}
    assert extract_and_count_rows(shop) == {}
    new_orders = [
        {"order_id": "d", PURCHASE_TIME: timestamp}
        for timestamp in (LATER, datetime(2024, 7, 3))
    ]
    assert extract_and_count_rows(
        create_reader(spark, shop_orders=ORDER_ROWS + new_orders)
    ) == {"shop_orders": 1}


def test_batch_boundaries_can_split_tied_timestamps(spark):
    batches = export.assign_order_batches(
        create_dataset_df(spark, ORDERS, ORDER_ROWS), size=2
    ).drop(PURCHASE_TIME)
    expected = [
        (0, "a", 0, NOON),
        (1, "b", 0, NOON),
        (2, "c", 1, LATER),
        (3, "a", 1, LATER),
    ]
    assert_rows_equal(batches, [*expected, (4, "undated", 2, None)])
