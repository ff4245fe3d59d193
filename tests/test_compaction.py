import math
import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from salesmart.datasets import ITEMS, ORDERS, PAYMENTS, PURCHASE_TIME
from salesmart.operators.keys import split_duplicate_candidates
from salesmart.plans import compaction, gold, silver
from salesmart.session import create_small_dataframe
from salesmart.sources import releases
from salesmart.streaming import totals
from salesmart.streaming.bronze import INGEST_AUDIT, BronzeConsumer
from salesmart.streaming.consumer import get_progress_dir
from salesmart.tables import BRONZE, FACT, FACT_REVISIONS, SILVER
from tests.support import (
    NO_BROADCAST,
    NO_BROADCAST_OR_COALESCE,
    assert_rows_equal,
    create_dataset_df,
    create_reader,
    settings,
)
from tests.test_streaming import StreamInputDir, crash_after_writing, make_message

TABLE = BRONZE[ITEMS]


def append(warehouse, load_name, indices):
    rows = [{"order_id": f"{i * 7919 % 1000:03d}", "order_item_id": 1} for i in indices]
    warehouse.append(TABLE, create_dataset_df(warehouse.spark, ITEMS, rows), load_name)


def test_compaction_merges_loads_into_one_globally_sorted_load(spark, warehouse):
    for i in range(3):
        append(warehouse, f"part{i}", range(200 * i, 200 * i + 300))
    pre_compaction_df = warehouse.bronze(ITEMS)
    expected = pre_compaction_df.collect()
    with settings(spark, NO_BROADCAST_OR_COALESCE):
        compaction.compact(warehouse)
    (compacted_load,) = warehouse.loads(TABLE)
    part_files = sorted(Path(warehouse.path(TABLE, compacted_load)).glob("*.parquet"))
    keys = [
        key
        for part_file in part_files
        for key in pq.read_table(part_file)["order_id"].to_pylist()
    ]
    assert len(part_files) > 1 and keys == sorted(keys)
    assert_rows_equal(pre_compaction_df, expected)
    for path in warehouse.superseded_paths():
        shutil.rmtree(path)
    assert [path.name for path in Path(warehouse.path(TABLE)).iterdir()] == [
        f"load={compacted_load}"
    ]
    assert_rows_equal(warehouse.bronze(ITEMS), expected)
    with pytest.raises(ValueError, match="compaction"):
        append(warehouse, "part1", [1])


def test_silver_preserves_compacted_bronze_order_without_sorting(
    spark, warehouse, monkeypatch
):
    def record_sort_call(df, order_by):
        sort_calls.append(order_by)
        return df

    sort_calls = []
    append(warehouse, "first", range(1200))
    assert warehouse.sorted_bronze(ITEMS) is None
    with settings(spark, NO_BROADCAST_OR_COALESCE):
        compaction.compact(warehouse, [TABLE])
        monkeypatch.setattr(
            "salesmart.sources.warehouse.range_sorted", record_sort_call
        )
        silver.rebuild_silver(warehouse)
    assert sort_calls and ITEMS.sort_key not in sort_calls
    part_files = sorted(Path(warehouse.path(SILVER[ITEMS])).glob("*.parquet"))
    keys = [
        key
        for part_file in part_files
        for key in pq.read_table(part_file)["order_id"].to_pylist()
    ]
    assert len(part_files) > 1 and keys == sorted(keys)
    assert pq.read_metadata(part_files[-1]).row_group(0).column(0).compression == "ZSTD"
    assert_rows_equal(warehouse.silver(ITEMS), warehouse.bronze(ITEMS))
    append(warehouse, "second", [1])
    assert warehouse.sorted_bronze(ITEMS) is None


def test_only_rows_with_repeated_keys_are_duplicate_candidates(spark):
    unique_key_rows = [(str(i), 1) for i in range(100)]
    duplicate_key_rows = [("a", 1), ("a", 1), ("a", 2), (None, 1), (None, None)]
    with settings(spark, NO_BROADCAST):
        df = create_small_dataframe(
            spark, unique_key_rows + duplicate_key_rows, "id string, count int"
        )
        unique_df, candidates_df = split_duplicate_candidates(df, ["id"])
        assert_rows_equal(unique_df, unique_key_rows)
        assert_rows_equal(candidates_df, duplicate_key_rows)


def test_large_compacted_load_is_rewritten_only_on_demand(warehouse):
    append(warehouse, "large", range(20_000))
    compaction.compact(warehouse, small_bytes=0)
    (large_load,) = warehouse.loads(TABLE)
    compaction.compact(warehouse)
    append(warehouse, "small", [1])
    compaction.compact(warehouse, small_bytes=0)
    assert warehouse.loads(TABLE)[:-1] == [large_load]
    compaction.compact(warehouse, small_bytes=math.inf)
    assert (
        len(warehouse.loads(TABLE)) == 1 and warehouse.bronze(ITEMS).count() == 20_001
    )


def test_interrupted_compaction_does_not_duplicate_rows(spark, warehouse, monkeypatch):
    def fail_publish(*args):
        raise InterruptedError

    def get_row_counts():
        spark.catalog.refreshTable("compacted.bronze_order_items_files")
        return (
            warehouse.bronze(ITEMS).count(),
            spark.table("compacted.bronze_order_items").count(),
        )

    append(warehouse, "first", range(5))
    warehouse.list_in_catalog("compacted")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(releases, "publish", fail_publish)
        compaction.compact(warehouse)
    assert get_row_counts() == (5, 5)
    compaction.compact(warehouse)
    append(warehouse, "second", range(2))
    assert get_row_counts() == (7, 7)


def test_compaction_skips_uncommitted_batch(spark, tmp_path, warehouse):
    input_dir = StreamInputDir(spark, tmp_path / "inbox")
    consumer = BronzeConsumer(warehouse, [PAYMENTS])
    consumer.catch_up(
        input_dir.receive([make_message(1, 0, PAYMENTS, order_id="done")])
    )
    crash_after_writing(
        consumer, input_dir.receive([make_message(2, 1, PAYMENTS, order_id="crashed")])
    )
    compaction.compact(warehouse)
    assert consumer.own_loads(BRONZE[PAYMENTS]) == [consumer.load_name(1)]
    consumer.catch_up(
        input_dir.receive([make_message(3, 2, PAYMENTS, order_id="later")])
    )
    consumer.catch_up(input_dir.receive([]))
    compaction.compact(warehouse)
    assert len(warehouse.loads(BRONZE[PAYMENTS])) == 1
    order_ids_df = warehouse.bronze(PAYMENTS).select("order_id")
    assert_rows_equal(order_ids_df, [("done",), ("crashed",), ("later",)])
    assert len(warehouse.loads(INGEST_AUDIT)) == 1
    assert_rows_equal(
        warehouse.read(INGEST_AUDIT).groupBy().sum("rows_written"), [(3,)]
    )
    shutil.rmtree(get_progress_dir(warehouse, consumer.name))
    with pytest.raises(FileNotFoundError, match="No progress"):
        consumer.catch_up(input_dir.receive([]))


def compact_and_free_space(warehouse, **options):
    compaction.compact(warehouse, **options)
    for path in map(Path, warehouse.superseded_paths()):
        if path.is_dir():
            shutil.rmtree(path)


def run_with_compaction(consumer, input_dir, batches):
    """Process the batches, compacting after each one and after a simulated crash in the second."""
    for batch_index, rows in enumerate(batches):
        stream = input_dir.receive(rows)
        if batch_index == 1:
            crash_after_writing(consumer, stream)
            compact_and_free_space(consumer.warehouse)
        consumer.catch_up(stream)
        compact_and_free_space(consumer.warehouse)


def order(order_id, customer_id, day, status="delivered"):
    fields = {"order_id": order_id, "customer_id": customer_id, "order_status": status}
    fields[PURCHASE_TIME] = datetime(2024, 1, day)
    return [fields.get(name) for name in ORDERS.columns]


ORDER_BATCHES = [
    [order("a", "c", 1), order("b", "c", 1, "shipped"), order("x", None, 9)],
    [order("b", "c", 1), order("y", None, 3)],
    [order("a", "c", 1), order("d", "c", 3)],
]


def test_hourly_counts_resume_from_compacted_totals(spark, tmp_path, warehouse):
    consumer = totals.HourlyOrdersConsumer(warehouse)
    run_with_compaction(
        consumer, StreamInputDir(spark, tmp_path / "in", ORDERS.ddl), ORDER_BATCHES
    )
    hourly_counts = [(datetime(2024, 1, 1), 4, 2, 2), (datetime(2024, 1, 3), 2, 2, 2)]
    assert_rows_equal(
        consumer.current(), [*hourly_counts, (datetime(2024, 1, 9), 1, 1, 1)]
    )
    assert warehouse.row_count(totals.HOURLY_ORDERS) == 3
    assert len(warehouse.loads(totals.HOURLY_LEDGER)) == 1


def test_sale_with_null_customer_still_affects_recency_after_compaction(
    spark, tmp_path, warehouse
):
    reader = create_reader(
        spark,
        order_payments=[
            {"order_id": order_id, "payment_value": 5.0} for order_id in "abdxy"
        ],
        customers=[{"customer_id": "c", "customer_unique_id": "p"}],
    )
    consumer = totals.RfmConsumer(warehouse, reader)
    run_with_compaction(
        consumer, StreamInputDir(spark, tmp_path / "in", ORDERS.ddl), ORDER_BATCHES
    )
    assert_rows_equal(
        consumer.current()["recency", "frequency", "monetary"], [(7, 3, 20.0)]
    )


def test_reads_latest_total_across_compacted_and_uncompacted_loads(spark, warehouse):
    table = totals.DAILY_REVENUE
    days = [date.fromordinal(738_000 + n) for n in range(5000)]

    def append_revision(load_name, num_days, revenue):
        rows = [(day, 1, revenue) for day in days[:num_days]]
        warehouse.append(
            table, create_small_dataframe(spark, rows, table.ddl).coalesce(1), load_name
        )

    for load_name, num_days, revenue in (("a", 5000, 1.0), ("b", 3, 2.0)):
        append_revision(load_name, num_days, revenue)
        compact_and_free_space(warehouse, small_bytes=0)
    append_revision("c", 1, 3.0)
    assert len(warehouse.loads(table)) == 3
    expected = [(1.0, 4997), (2.0, 2), (3.0, 1)]
    assert_rows_equal(warehouse.read_latest(table).groupBy("revenue").count(), expected)
    compact_and_free_space(warehouse)
    assert_rows_equal(warehouse.read(table).groupBy("revenue").count(), expected)


def test_full_refresh_supersedes_compacted_fact_revisions(spark, warehouse):
    def create_fact_df(*line_items):
        rows = (
            {"order_id": order_id, "price": price} for order_id, price in line_items
        )
        return create_small_dataframe(
            spark, (map(row.get, FACT.columns) for row in rows), FACT.ddl
        )

    def read_current_prices():
        return gold.read_fact(warehouse)["order_id", "price"]

    gold.store_fact(warehouse, create_fact_df(("a", 1.0), ("b", 1.0), ("c", 1.0)))
    warehouse.append(FACT_REVISIONS, create_fact_df(("a", 2.0), ("b", 2.0)), "batch1")
    warehouse.append(FACT_REVISIONS, create_fact_df(("a", 3.0), ("a", 3.0)), "batch2")
    compact_and_free_space(warehouse)
    assert warehouse.row_count(FACT_REVISIONS) == 3
    assert len(list(Path(warehouse.path(FACT_REVISIONS)).iterdir())) == 1
    warehouse.append(FACT_REVISIONS, create_fact_df(("b", 4.0)), "batch3")
    assert_rows_equal(
        read_current_prices(), [("a", 3.0), ("a", 3.0), ("b", 4.0), ("c", 1.0)]
    )
    gold.store_fact(warehouse, create_fact_df(("a", 5.0)))
    assert_rows_equal(read_current_prices(), [("a", 5.0)])
