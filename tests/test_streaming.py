"""Tests for streaming consumers across batch splits, crashes and restarts. Invalid payloads are synthetic."""

import json
import random
import signal
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from itertools import accumulate, pairwise

import pytest
from pyspark.errors import StreamingQueryException

from salesmart.dashboards import reports
from salesmart.dashboards.star import LiveStar, StoredStar
from salesmart.datasets import (
    CUSTOMERS,
    ITEMS,
    ORDER_CHILDREN,
    ORDER_DATASETS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PURCHASE_TIME,
    SELLERS,
)
from salesmart.plans import gold
from salesmart.plans.refresh import (
    PLACEHOLDER_IDS,
    refresh_dimensions,
    refresh_warehouse,
)
from salesmart.session import create_small_dataframe
from salesmart.sources.history import create_history_reader
from salesmart.sources.messages import (
    MESSAGE_DDL,
    from_kafka_records,
    read_parquet_stream,
    read_stored_log,
)
from salesmart.sql_checks import get_query_sql
from salesmart.streaming import (
    constrained,
    monitoring,
    queries,
    repair,
    totals,
    validation,
)
from salesmart.streaming.alerts import PaymentAlertConsumer
from salesmart.streaming.bronze import INGEST_AUDIT, REJECTED_MESSAGES, BronzeConsumer
from salesmart.streaming.clocks import IN_ORDER, LogOrdering
from salesmart.streaming.consumer import FLUSH_SECONDS, run_consumers
from salesmart.streaming.drift import SchemaDriftConsumer
from salesmart.streaming.gold import FactConsumer, RefreshingConsumer
from salesmart.tables import BRONZE, FACT, FACT_REVISIONS
from tests.support import assert_rows_equal, create_dataset_df, create_reader, run_sql

START = datetime(2025, 8, 4, 21)
CHILD_KEYS = [dataset.child_key for dataset in ORDER_CHILDREN]
MASTER_IDS = {dataset.id_column: dataset for dataset in (CUSTOMERS, PRODUCTS, SELLERS)}


class StreamInputDir:
    """A streaming source directory that receives rows one Parquet file at a time."""

    def __init__(self, spark, input_dir, ddl=MESSAGE_DDL):
        self.spark = spark
        self.folder = str(input_dir)
        self.ddl = ddl

    def receive(self, rows):
        create_small_dataframe(self.spark, rows, self.ddl).coalesce(1).write.parquet(
            self.folder, "append"
        )
        return read_parquet_stream(self.spark, self.folder, self.ddl)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "inbox")


@pytest.fixture(scope="module")
def history(spark, data_dir):
    return create_history_reader(spark, data_dir)


@pytest.fixture(scope="module")
def log(spark, data_dir):
    messages_df = read_stored_log(spark, f"{data_dir}/order_messages.parquet")
    return messages_df.orderBy("logged_at", "message_id").collect()


def make_message(message_id, elapsed_seconds, dataset, **fields):
    logged_at = START + timedelta(seconds=elapsed_seconds)
    return message_id, dataset.topic, 0, message_id, logged_at, json.dumps(fields)


def split_into_thirds(rows):
    return [
        rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3] for part in range(3)
    ]


def crash_after_writing(consumer, stream_df):
    write_batch = consumer.write_batch

    def write_and_crash(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise RuntimeError("crashed on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(consumer, "write_batch", write_and_crash)
        with pytest.raises(StreamingQueryException, match="crashed on purpose"):
            consumer.catch_up(stream_df)


def run_with_restarts(consumer, streams):
    """Restart the consumer for each input, crashing on the second, then run it again with no new data."""
    for index, stream_df in enumerate(streams):
        if index == 1:
            crash_after_writing(consumer, stream_df)
        else:
            consumer.catch_up(stream_df)
    consumer.catch_up(stream_df)


def get_expected_rows(query, data_dir):
    return run_sql(get_query_sql(query), data_dir)[1]


def test_bronze_ingests_each_message_exactly_once(warehouse, inbox, log, data_dir):
    run_with_restarts(
        BronzeConsumer(warehouse), (inbox.receive(log[part::3]) for part in range(3))
    )
    assert_rows_equal(
        monitoring.ingest_summary(warehouse),
        get_expected_rows(queries.stream_to_bronze, data_dir),
    )
    assert_rows_equal(
        monitoring.ingest_audit(warehouse),
        get_expected_rows(queries.ingest_audit, data_dir),
    )
    expected_items = get_expected_rows(queries.stream_bronze_items, data_dir)
    assert_rows_equal(warehouse.bronze(ITEMS), [row[1:] for row in expected_items])
    rejected_rows = warehouse.read(REJECTED_MESSAGES).collect()
    assert {row.reject_reason for row in rejected_rows} == {"bad_json", "missing_time"}
    assert {row[:-1] for row in rejected_rows} <= set(log)
    topics = {dataset.topic for dataset in ORDER_DATASETS}
    end_offsets = {
        (m.topic, m.partition_no): m.offset_no + 1 for m in log if m.topic in topics
    }
    progress = monitoring.partition_progress(warehouse).collect()
    assert {
        (row.topic, row.partition_no): row.next_offset for row in progress
    } == end_offsets


def test_missing_checkpoint_fails_without_overwriting_batches(spark, warehouse, inbox):
    consumer = BronzeConsumer(warehouse)
    audit_rows = [("bronze_orders", START, 5, 0)]
    warehouse.append(
        INGEST_AUDIT,
        create_small_dataframe(spark, audit_rows, INGEST_AUDIT.ddl),
        "bronze-0",
    )
    stream_df = inbox.receive([make_message(1, 0, PAYMENTS, order_id="o")])
    with pytest.raises(FileNotFoundError, match="No progress"):
        consumer.catch_up(stream_df)
    assert_rows_equal(warehouse.read(INGEST_AUDIT), audit_rows)
    BronzeConsumer(warehouse, [PAYMENTS]).catch_up(stream_df)
    assert warehouse.bronze(PAYMENTS).count() == 1


def test_constrained_tables_are_unaffected_by_batching_or_crashes(
    warehouse, inbox, log, history, data_dir
):
    expected_released = get_expected_rows(queries.retry_orphans, data_dir)
    orphan_positions = [
        pos
        for pos, m in enumerate(log, 1)
        if m[0] in {row[0] for row in expected_released}
    ]
    mid_start = orphan_positions[0]
    mid_end = orphan_positions[len(orphan_positions) // 2]
    consumer = constrained.ConstrainedConsumer(warehouse, history)
    run_with_restarts(
        consumer,
        map(inbox.receive, [log[:mid_start], log[mid_start:mid_end], log[mid_end:]]),
    )
    consumer.end_stream()
    expected_outcomes = get_expected_rows(queries.parent_first_load, data_dir)
    assert_rows_equal(
        warehouse.read(constrained.OUTCOMES)["message_id", "topic", "outcome"],
        expected_outcomes,
    )
    assert_rows_equal(constrained.released_orphans(warehouse), expected_released)
    assert_rows_equal(
        warehouse.read(constrained.DEAD_LETTERS),
        get_expected_rows(queries.dead_letters, data_dir),
    )
    for dataset in ORDER_DATASETS:
        expected_ids = [
            row[:1] for row in expected_outcomes if row[1:] == (dataset.topic, "stored")
        ]
        assert_rows_equal(
            warehouse.constrained(dataset).select("message_id"), expected_ids
        )


def generate_key_collision_log(seed):
    """Generate messages with frequent key collisions, tied timestamps and out-of-order IDs."""
    rng = random.Random(seed)
    seconds = accumulate(rng.choices([0, 0, 0.5, 1, 2], k=600))
    messages = [
        make_message(
            message_id,
            second,
            rng.choices(ORDER_DATASETS, weights=[1, 6, 3, 3])[0],
            order_id=str((second + rng.uniform(-30, 30)) // 25),
            **{key: rng.choice(["1", "01", "2", "nan"]) for key in CHILD_KEYS},
            **{
                key: rng.choice(["known", "known", "unknown", "nan"])
                for key in MASTER_IDS
            },
        )
        for message_id, second in zip(rng.sample(range(600), 600), seconds, strict=True)
    ]
    return sorted(messages, key=lambda row: (row[4], row[0]))


@pytest.mark.parametrize("seed", [0])
def test_key_collision_outcomes_are_unaffected_by_batching(
    spark, tmp_path, warehouse, seed
):
    for dataset in MASTER_IDS.values():
        master_df = create_dataset_df(spark, dataset, [{dataset.id_column: "known"}])
        master_df.write.parquet(str(tmp_path / f"{dataset.name}.parquet"))
    for dataset in ORDER_DATASETS:
        create_dataset_df(spark, dataset, []).write.parquet(
            str(tmp_path / f"{dataset.name}.parquet")
        )
    log = generate_key_collision_log(seed)
    inbox = StreamInputDir(spark, tmp_path / "order_messages.parquet")
    consumer = constrained.ConstrainedConsumer(
        warehouse, create_history_reader(spark, str(tmp_path))
    )
    for start, end in pairwise([0, 200 + seed, 207 + seed, len(log)]):
        consumer.catch_up(inbox.receive(log[start:end]))
    consumer.end_stream()
    outcomes_df = warehouse.read(constrained.OUTCOMES)["message_id", "topic", "outcome"]
    assert_rows_equal(
        outcomes_df, get_expected_rows(queries.parent_first_load, tmp_path)
    )
    assert_rows_equal(
        constrained.released_orphans(warehouse),
        get_expected_rows(queries.retry_orphans, tmp_path),
    )
    assert_rows_equal(
        warehouse.read(constrained.DEAD_LETTERS),
        get_expected_rows(queries.dead_letters, tmp_path),
    )


LAG_SCENARIOS = {
    "odd partitions": lambda message: message.partition_no % 2 == 1,
    "all but the first partition": lambda message: message.partition_no > 0,
    "the orders": lambda message: message.topic == ORDERS.topic,
}


@pytest.mark.parametrize("laggards", LAG_SCENARIOS)
def test_partition_lag_does_not_change_outcomes(
    warehouse, inbox, log, history, data_dir, laggards
):
    lagging = list(filter(LAG_SCENARIOS[laggards], log))
    on_time = [message for message in log if not LAG_SCENARIOS[laggards](message)]
    consumer = constrained.ConstrainedConsumer(warehouse, history)
    midpoint = len(lagging) // 2
    run_with_restarts(
        consumer, map(inbox.receive, [on_time, lagging[:midpoint], lagging[midpoint:]])
    )
    expected_outcomes = get_expected_rows(queries.parent_first_load, data_dir)
    assert (
        0.8 * len(expected_outcomes)
        < warehouse.read(constrained.OUTCOMES).count()
        < len(expected_outcomes)
    )
    consumer.end_stream()
    assert_rows_equal(
        warehouse.read(constrained.OUTCOMES)["message_id", "topic", "outcome"],
        expected_outcomes,
    )
    assert_rows_equal(
        constrained.released_orphans(warehouse),
        get_expected_rows(queries.retry_orphans, data_dir),
    )
    assert_rows_equal(
        warehouse.read(constrained.DEAD_LETTERS),
        get_expected_rows(queries.dead_letters, data_dir),
    )
    assert warehouse.read(constrained.LATE_MESSAGES).isEmpty()


def test_message_behind_watermark_is_recorded_as_late(warehouse, inbox):
    consumer = constrained.ConstrainedConsumer(
        warehouse, datasets=[ORDERS], order=IN_ORDER
    )
    consumer.catch_up(inbox.receive([make_message(2, 5, ORDERS, order_id="o")]))
    consumer.catch_up(
        inbox.receive([make_message(n, 5, ORDERS, order_id="o") for n in (1, 3)])
    )
    assert_rows_equal(
        warehouse.read(constrained.LATE_MESSAGES).select("message_id"), [(1,)]
    )
    assert_rows_equal(warehouse.constrained(ORDERS).select("message_id"), [(2,)])


def test_allowed_lateness_handles_out_of_order_messages(
    warehouse, inbox, log, history, data_dir
):
    ordering = LogOrdering(lateness=timedelta(days=1))
    consumer = constrained.ConstrainedConsumer(warehouse, history, order=ordering)
    for batch in (log[1::2], log[::2]):
        consumer.catch_up(inbox.receive(batch))
    consumer.end_stream()
    outcomes_df = warehouse.read(constrained.OUTCOMES)["message_id", "topic", "outcome"]
    assert_rows_equal(
        outcomes_df, get_expected_rows(queries.parent_first_load, data_dir)
    )


def test_orphans_are_dead_lettered_after_ten_attempts(spark, warehouse, inbox):
    def make_payment(message_id, second, sequence_no, order_id="o"):
        return make_message(
            message_id,
            second,
            PAYMENTS,
            order_id=order_id,
            payment_sequential=sequence_no,
        )

    batches = [
        [
            make_payment(1, 1.999, "1"),
            make_payment(2, 2, "1"),
            make_payment(3, 3, "01"),
            make_message(
                4, 19, ITEMS, order_id="o", order_item_id="1", product_id="unknown"
            ),
            make_message(
                5, 19.5, ITEMS, order_id="o", order_item_id=1, seller_id="null"
            ),
            make_message(6, 20, ORDERS, order_id="o", customer_id="unknown"),
        ],
        [
            make_message(7, 20, ORDERS, order_id="o", order_status="x" * 21),
            make_message(8, 20, ORDERS, order_id="o", customer_id="c"),
            make_message(9, 21, ORDERS, order_id="o", customer_id="unknown"),
            make_payment(10, 22, "2.0"),
            make_payment(11, 23, "1", order_id="too late"),
        ],
    ]
    master_reader = create_reader(spark, customers=[{"customer_id": "c"}])
    consumer = constrained.ConstrainedConsumer(warehouse, master_reader, order=IN_ORDER)
    for batch in batches:
        consumer.catch_up(inbox.receive(batch))
    assert warehouse.read(constrained.OUTCOMES).count() == 10
    consumer.end_stream()
    consumer.end_stream()
    consumer.catch_up(
        inbox.receive([make_message(12, 24, ORDERS, order_id="too late")])
    )
    outcomes = warehouse.read(constrained.OUTCOMES).orderBy("message_id").collect()
    assert " ".join(row.outcome for row in outcomes) == (
        "dead stored duplicate dead stored dead invalid stored duplicate invalid dead stored"
    )
    assert_rows_equal(
        constrained.released_orphans(warehouse)["message_id", "attempts", "stored_at"],
        [
            (2, 10, START + timedelta(seconds=20)),
            (5, 2, START + timedelta(seconds=21.5)),
        ],
    )
    assert_rows_equal(
        warehouse.read(constrained.DEAD_LETTERS)["message_id", "missing_parent"],
        [(1, "order"), (4, "product"), (6, "customer"), (11, "order")],
    )


def test_dead_letter_replay_loads_order_and_children_of_late_customer(
    spark, warehouse, inbox
):
    def make_payment(message_id, second, sequence_no, order_id="o"):
        return make_message(
            message_id,
            second,
            PAYMENTS,
            order_id=order_id,
            payment_sequential=sequence_no,
        )

    log = [
        make_message(1, 0, ORDERS, order_id="o", customer_id="late"),
        make_payment(3, 1, "1"),
        make_payment(2, 2, "01"),
        make_message(4, 3, ITEMS, order_id="o", order_item_id="1", seller_id="unknown"),
        make_message(5, 4, ORDERS, order_id="resent", customer_id="late"),
        make_message(6, 5, ORDERS, order_id="resent"),
        make_payment(7, 6, "1", order_id="never"),
    ]
    consumer = constrained.ConstrainedConsumer(warehouse)
    consumer.catch_up(inbox.receive(log))
    consumer.end_stream()
    master_reader = create_reader(spark, customers=[{"customer_id": "late"}])
    for _ in range(2):
        outcomes_df = repair.replay_dead_letters(warehouse, master_reader)
        assert_rows_equal(
            outcomes_df["message_id", "outcome", "missing_parent"],
            [
                (1, "stored", None),
                (2, "duplicate", None),
                (3, "stored", None),
                (4, "dead", "seller"),
                (5, "duplicate", None),
                (7, "dead", "order"),
            ],
        )
        assert_rows_equal(
            warehouse.constrained(ORDERS).select("message_id"), [(1,), (6,)]
        )
        payments_df = warehouse.constrained(PAYMENTS)["message_id", "logged_at"]
        assert_rows_equal(payments_df, [(3, START + timedelta(seconds=1))])


def test_consumer_lag_counts_messages_past_committed_offsets(spark, warehouse, inbox):
    consumed = [
        make_message(1, 0, PAYMENTS, order_id="o"),
        make_message(2, 1, ORDERS, order_id="undated"),
    ]
    unread = [
        make_message(5, 2, PAYMENTS),
        make_message(9, 3, PAYMENTS),
        make_message(7, 4, ITEMS),
    ]
    BronzeConsumer(warehouse).catch_up(inbox.receive(consumed))
    assert_rows_equal(
        monitoring.consumer_lag(
            warehouse, create_small_dataframe(spark, consumed + unread, MESSAGE_DDL)
        ),
        [
            (ORDERS.topic, 0, 3, 3, 0, None),
            (PAYMENTS.topic, 0, 2, 10, 2, START + timedelta(seconds=2)),
            (ITEMS.topic, 0, None, 8, 1, START + timedelta(seconds=4)),
        ],
    )


def test_log_validation_casts_valid_rows_and_quarantines_invalid_payloads(
    spark, warehouse
):
    valid = make_message(
        1, 0, PAYMENTS, order_id="o", payment_sequential=1, payment_value="1e2"
    )
    invalid = make_message(
        2, 0, PAYMENTS, order_id="NULL", payment_sequential="x", payment_type="x" * 21
    )
    validation.check_message_log(
        warehouse, create_small_dataframe(spark, [valid, invalid], MESSAGE_DDL)
    )
    validated_df = warehouse.read(validation.VALIDATION_TABLES[PAYMENTS])
    passed_df = validated_df.where("verdict = 'passed'")
    assert_rows_equal(passed_df[PAYMENTS.columns], [("o", 1, None, None, 100.0)])
    quarantined_df = validated_df.where("verdict = 'quarantined'")
    assert_rows_equal(
        quarantined_df["payload", "null_fields", "reject_reason"],
        [(invalid[-1], 3, "null_key")],
    )


def test_fact_updates_incrementally_without_rebuild(warehouse, inbox, log, history):
    warehouse = replace(warehouse, history=history)
    refresh_warehouse(warehouse)
    initial_files = set(warehouse.read(FACT).inputFiles())
    run_with_restarts(
        FactConsumer(warehouse), (inbox.receive(log[part::3]) for part in range(3))
    )
    expected_rows = gold.build_fact_order_items(
        warehouse.bronze, PLACEHOLDER_IDS
    ).collect()
    assert_rows_equal(gold.read_fact(warehouse), expected_rows)
    assert set(warehouse.read(FACT).inputFiles()) == initial_files
    refresh_warehouse(warehouse)
    assert warehouse.read(FACT_REVISIONS).isEmpty()
    assert_rows_equal(gold.read_fact(warehouse), expected_rows)


def test_dimension_refresh_resolves_late_arriving_customer(spark, warehouse, inbox):
    def make_sale_messages(order_no):
        timestamps = dict.fromkeys([PURCHASE_TIME, "shipping_limit_date"], "2025-1-1")
        fields = {
            "order_id": str(order_no),
            "customer_id": "c",
            "price": "5",
            **timestamps,
        }
        return [
            make_message(order_no, 0, ORDERS, **fields),
            make_message(-order_no, 0, ITEMS, **fields),
        ]

    def get_revenue_by_state():
        return reports.revenue_by_state(StoredStar(warehouse))[
            "customer_state", "revenue"
        ]

    refresh_warehouse(warehouse)
    FactConsumer(warehouse).catch_up(inbox.receive(make_sale_messages(1)))
    assert_rows_equal(get_revenue_by_state(), [("Unknown", 5.0)])
    fact_path = warehouse.path(FACT)
    customer = {"customer_id": "c", "customer_state": "AA"}
    warehouse.append(
        BRONZE[CUSTOMERS], create_dataset_df(spark, CUSTOMERS, [customer]), "delivery"
    )
    changes_df = refresh_dimensions(warehouse)
    assert_rows_equal(
        changes_df["member_id", "change", "line_count"], [("c", "added", 1)]
    )
    FactConsumer(warehouse).catch_up(inbox.receive(make_sale_messages(2)))
    assert_rows_equal(get_revenue_by_state(), [("AA", 10.0)])
    assert warehouse.path(FACT) == fact_path


def test_schema_drift_report_is_unaffected_by_batching_or_crashes(
    warehouse, inbox, log, data_dir
):
    consumer = SchemaDriftConsumer(warehouse)
    run_with_restarts(consumer, (inbox.receive(log[part::3]) for part in range(3)))
    assert_rows_equal(
        consumer.current(), get_expected_rows(queries.schema_drift, data_dir)
    )


def test_schema_drift_unescapes_json_keys_and_uses_last_duplicate(warehouse, inbox):
    payloads = [
        '{"payment_value": "1", "payment_value": "x", "\\u006eew": {"a": [1]}, "": NaN}',
        '{"payment_value": 1e999, "payment_sequential": "3e9", "New": null}',
        '{"payment_value": 2.5} junk',
    ]
    rows = [
        (*make_message(i, i, PAYMENTS)[:-1], payload)
        for i, payload in enumerate(payloads)
    ]
    consumer = SchemaDriftConsumer(warehouse)
    consumer.catch_up(inbox.receive(rows))
    report = {row.field_name: row[2:7] for row in consumer.current().collect()}
    assert report["payment_value"] == (True, 0, 0, 2, 0)
    assert report["payment_sequential"] == (True, 1, 0, 1, 0)
    assert report["order_id"] == (True, 2, 0, 0, 0)
    assert report["new"] == (False, 1, 0, 0, 1)
    assert report["New"] == report[""] == (False, 1, 1, 0, 0)


def test_dashboards_are_refreshed_while_messages_arrive(warehouse, inbox, log):
    consumer = RefreshingConsumer(warehouse, refresh_seconds=0)
    for batch in split_into_thirds(log)[:2]:
        consumer.catch_up(inbox.receive(batch))
        star_schemas = StoredStar(warehouse), LiveStar(warehouse.bronze)
        stored_df, live_df = (
            star.orders("month_date").where("order_id <> ''") for star in star_schemas
        )
        assert_rows_equal(stored_df, live_df)
    assert not reports.revenue_by_month_and_state(StoredStar(warehouse)).isEmpty()


def split_with_replays(rows):
    """Split rows into three batches, replaying some rows from the first batch in the last."""
    return [rows[0::3], rows[1::3], rows[2::3] + rows[0::30]]


def test_hourly_counts_detect_late_duplicates(spark, tmp_path, warehouse, history):
    inbox = StreamInputDir(spark, tmp_path / "shop_orders.parquet", ORDERS.ddl)
    consumer = totals.HourlyOrdersConsumer(warehouse)
    run_with_restarts(
        consumer, map(inbox.receive, split_with_replays(history(ORDERS).collect()))
    )
    assert_rows_equal(
        consumer.current(), get_expected_rows(queries.stream_hourly_orders, tmp_path)
    )


def test_daily_revenue_corrects_earlier_days(spark, tmp_path, warehouse, history):
    order_source = StreamInputDir(spark, tmp_path / "shop_orders.parquet", ORDERS.ddl)
    payment_source = StreamInputDir(
        spark, tmp_path / "order_payments.parquet", PAYMENTS.ddl
    )
    consumer = totals.DailyRevenueConsumer(warehouse)
    order_streams = map(
        order_source.receive, split_with_replays(history(ORDERS).collect())
    )
    payment_streams = map(
        payment_source.receive, split_with_replays(history(PAYMENTS).collect())
    )
    run_with_restarts(consumer, map(totals.sale_events, order_streams, payment_streams))
    history(CUSTOMERS).write.parquet(str(tmp_path / "customers.parquet"))
    assert_rows_equal(
        consumer.current(), get_expected_rows(queries.stream_daily_revenue, tmp_path)
    )


def test_rfm_deduplicates_replayed_orders(spark, tmp_path, warehouse, history):
    inbox = StreamInputDir(spark, tmp_path / "shop_orders.parquet", ORDERS.ddl)
    consumer = totals.RfmConsumer(warehouse, history)
    run_with_restarts(
        consumer, map(inbox.receive, split_with_replays(history(ORDERS).collect()))
    )
    for dataset in (PAYMENTS, CUSTOMERS):
        history(dataset).write.parquet(str(tmp_path / f"{dataset.name}.parquet"))
    assert_rows_equal(
        consumer.current(), get_expected_rows(queries.stream_rfm_features, tmp_path)
    )


def test_recency_is_relative_to_latest_sale_even_without_customer(
    spark, tmp_path, warehouse
):
    def make_order(order_id, customer_id, purchased_at):
        fields = {
            "order_id": order_id,
            "customer_id": customer_id,
            PURCHASE_TIME: purchased_at,
        }
        return [
            {"order_status": "delivered", **fields}.get(name) for name in ORDERS.columns
        ]

    reader = create_reader(
        spark,
        order_payments=[
            {"order_id": order_id, "payment_value": 5.0} for order_id in "abcd"
        ],
        customers=[{"customer_id": "c", "customer_unique_id": "p"}],
    )
    inbox = StreamInputDir(spark, tmp_path / "in", ORDERS.ddl)
    consumer = totals.RfmConsumer(warehouse, reader)
    consumer.catch_up(inbox.receive([make_order("a", None, datetime(2024, 1, 10, 8))]))
    earlier_time = datetime(2024, 1, 8, 20)
    late_batch = [
        make_order("b", "c", earlier_time),
        make_order("c", "c", None),
        make_order("d", None, earlier_time),
    ]
    consumer.catch_up(inbox.receive(late_batch))
    assert_rows_equal(consumer.current(), [("p", 2, 2, 10.0, 5.0)])


def test_each_anomalous_payment_alerts_once(warehouse, inbox, log, history, data_dir):
    first_batch, *remaining_batches = split_into_thirds(log)
    PaymentAlertConsumer(warehouse, history(PAYMENTS)).catch_up(
        inbox.receive(first_batch)
    )
    consumer_with_new_history = PaymentAlertConsumer(
        warehouse, history(PAYMENTS).limit(9)
    )
    run_with_restarts(consumer_with_new_history, map(inbox.receive, remaining_batches))
    expected_alerts = get_expected_rows(queries.stream_payment_alerts, data_dir)
    assert_rows_equal(consumer_with_new_history.current(), expected_alerts)


def test_failing_consumer_does_not_block_other_consumers(warehouse, inbox):
    def raise_connection_error(dataset):
        raise ConnectionError("master data is down")

    stream_df = inbox.receive(
        [make_message(1, 0, ORDERS, order_id="o", **{PURCHASE_TIME: "2025-1-1"})]
    )
    failing_consumer = constrained.ConstrainedConsumer(
        warehouse, raise_connection_error, order=IN_ORDER
    )
    with pytest.raises(StreamingQueryException, match="master data is down"):
        run_consumers([failing_consumer, BronzeConsumer(warehouse)], stream_df)
    expected_counts = [("bronze", 1, 0, 0, 0), ("constrained", 0, 0, 0, 0)]
    assert_rows_equal(monitoring.store_counts(warehouse), expected_counts)
    recovered_consumer = constrained.ConstrainedConsumer(warehouse, order=IN_ORDER)
    run_consumers([recovered_consumer, BronzeConsumer(warehouse)], stream_df)
    assert_rows_equal(
        monitoring.store_counts(warehouse),
        [expected_counts[0], ("constrained", 1, 0, 0, 0)],
    )


def test_consumer_flushes_pending_messages_on_sigterm(warehouse, inbox):
    class InterruptedConsumer(BronzeConsumer):
        interrupted = False

        def write_batch(self, batch_df, batch_id):
            super().write_batch(batch_df, batch_id)
            if not self.interrupted:
                self.interrupted = True
                inbox.receive([make_message(2, 1, PAYMENTS, order_id="second")])
                signal.raise_signal(signal.SIGTERM)

    stream_df = inbox.receive([make_message(1, 0, PAYMENTS, order_id="first")])
    run_consumers([InterruptedConsumer(warehouse)], stream_df, follow=FLUSH_SECONDS)
    assert_rows_equal(
        warehouse.bronze(PAYMENTS).select("order_id"), [("first",), ("second",)]
    )


def test_kafka_records_convert_to_messages_with_unique_ids(spark):
    logged_at = datetime(2024, 3, 10, 2, 30, 0, 5)
    records = [
        (dataset.topic, partition, offset, logged_at.replace(tzinfo=UTC), "é".encode())
        for dataset in ORDER_DATASETS
        for partition in range(3)
        for offset in (0, 1, 10**12)
    ]
    ddl = (
        "topic string, partition int, offset bigint, timestamp timestamp, value binary"
    )
    messages_df = from_kafka_records(create_small_dataframe(spark, records, ddl))
    assert messages_df.dtypes == create_small_dataframe(spark, [], MESSAGE_DDL).dtypes
    assert messages_df.select("message_id").distinct().count() == len(records)
    assert_rows_equal(
        messages_df.drop("message_id"),
        [(*record[:3], logged_at, "é") for record in records],
    )
