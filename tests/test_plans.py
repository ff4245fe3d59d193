"""Tests for the query plan properties that determine how jobs scale to large tables."""

import re
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from salesmart.dashboards import queries as dashboards
from salesmart.dashboards import reports
from salesmart.dashboards.star import StoredStar
from salesmart.datasets import ORDER_DATASETS, ORDERS
from salesmart.ml import queries as ml
from salesmart.operators.joins import lookup_join, bloom_prefilter
from salesmart.plans import export, gold
from salesmart.plans import queries as plans
from salesmart.plans.refresh import refresh_warehouse
from salesmart.session import checkpoint_dataframe, run_in_parallel, get_checkpoint_dir
from salesmart.sources.history import create_history_reader
from salesmart.sources.messages import read_stored_log
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.decoding import check_messages, parse_messages, type_for_bronze
from tests.support import NO_BROADCAST, discover_queries, settings

JIT_LIMIT_BYTES = 8000


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return sorted(re.findall(r"(\w+):", schema) for schema in schemas)


@pytest.mark.parametrize("query", discover_queries(dashboards))
def test_dashboards_avoid_python_udfs_and_cross_joins(
    spark, small_data_dir, plan_of, query
):
    plan = plan_of(query(spark, small_data_dir))
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop", plan)


def test_report_prunes_unused_columns(spark, small_data_dir, plan_of):
    plan = plan_of(dashboards.monthly_trend(spark, small_data_dir), "formatted")
    expected = [
        ["order_id", "order_purchase_timestamp"],
        ["order_id", "price", "freight_value"],
    ]
    assert get_scanned_columns(plan) == expected


def test_status_filter_is_pushed_down(spark, small_data_dir, plan_of):
    plan = plan_of(ml.daily_revenue(spark, small_data_dir), "formatted")
    assert re.search(r"PushedFilters: .*EqualTo\(order_status,delivered\)", plan)


def test_fact_build_shuffles_each_input_once(spark, small_data_dir, plan_of):
    with settings(spark, NO_BROADCAST):
        plan = plan_of(
            gold.build_fact_order_items(create_history_reader(spark, small_data_dir))
        )
    assert re.findall(r"Exchange (\w+\(\w+)", plan) == ["hashpartitioning(order_id"] * 4


def test_small_batch_prefilters_large_table_before_shuffle(spark, plan_of):
    batch = spark.range(10).selectExpr("id * 3 AS k")
    large_df = spark.range(10**9).selectExpr("id + 1 AS k", "id AS v")
    lines = plan_of(
        lookup_join(batch, bloom_prefilter(large_df, batch, "k"), "k")
    ).splitlines()
    scan_idx = next(i for i, line in enumerate(lines) if "1000000000" in line)
    above_scan = next(
        line for line in reversed(lines[:scan_idx]) if re.search("Join|Exchange", line)
    )
    assert "BroadcastHashJoin" in above_scan


def test_large_batch_prefilters_history_without_shuffling_it(spark, plan_of):
    batch = spark.range(300_000).selectExpr("string(id * 3) AS k")
    history = spark.range(1_000_000).selectExpr("string(id) AS k", "id AS v")
    with settings(spark, NO_BROADCAST):
        filtered = bloom_prefilter(history, batch, "k")
        assert "Exchange" not in plan_of(filtered).split("1000000")[0]
        matched, total = filtered.selectExpr(
            "count_if(v % 3 = 0 AND v < 900000)", "count(*)"
        ).first()
    assert matched == 300_000 and total - matched < 700


def test_top_categories_shuffles_items_once(spark, small_data_dir, plan_of):
    with settings(spark, NO_BROADCAST):
        lines = plan_of(dashboards.top_categories(spark, small_data_dir)).splitlines()
    scan_idx = next(
        i for i, line in enumerate(lines) if re.search("FileScan.*freight_value", line)
    )
    steps = re.findall(r"Exchange \w+\(\w+|partial_sum", "\n".join(lines[:scan_idx]))
    assert steps[-2:] == ["partial_sum", "Exchange hashpartitioning(order_id"]


def test_stored_line_items_are_aggregated_by_order_before_customer_join(
    spark, small_data_dir, plan_of
):
    warehouse = Warehouse.scratch(spark, create_history_reader(spark, small_data_dir))
    refresh_warehouse(warehouse)
    with settings(spark, NO_BROADCAST):
        plan = plan_of(reports.revenue_by_state(StoredStar(warehouse)))
    below_join = plan.partition("Join [customer_id")[2]
    assert re.search(
        r"HashAggregate\(keys=\[order_id#\d+, customer_id#\d+\]", below_join
    )


def test_export_watermark_filter_is_pushed_down(spark, small_data_dir, plan_of):
    watermark = export.PublishWatermark(
        mark_time=datetime(2024, 7, 1), mark_order_id="8"
    )
    with settings(spark, NO_BROADCAST):
        pending = export.get_pending_orders(
            create_history_reader(spark, small_data_dir)(ORDERS), watermark
        )
        pushed = re.findall("PushedFilters: .*", plan_of(pending, "formatted"))
    assert pushed and all(
        "(order_purchase_timestamp,2024-07-01T00:00)" in line for line in pushed
    )


@pytest.mark.parametrize("typed", [type_for_bronze, check_messages])
@pytest.mark.parametrize("dataset", ORDER_DATASETS, ids=str)
def test_type_casting_codegen_stays_under_jit_limit(
    spark, small_data_dir, plan_of, dataset, typed
):
    log = read_stored_log(spark, f"{small_data_dir}/order_messages.parquet")
    code = plan_of(typed(parse_messages(log, ORDER_DATASETS), dataset), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < JIT_LIMIT_BYTES


def test_checkpoints_are_written_to_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("*/rdd-*"))
    df = checkpoint_dataframe(spark.range(5))
    assert set(checkpoint_dir.glob("*/rdd-*")) - before
    assert df.count() == 5


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_env_var_overrides_default_checkpoint_dir_in_local_mode(monkeypatch):
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda path: None,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "/tables"}
    )
    monkeypatch.delenv("SALESMART_SCRATCH", raising=False)
    assert get_checkpoint_dir(session) == "/tables/salesmart-scratch"
    monkeypatch.setenv("SALESMART_SCRATCH", "/supplied")
    assert get_checkpoint_dir(session) == "/supplied"


def test_run_in_parallel_waits_for_all_tasks_before_raising(spark):
    results = []

    def run_task(num_rows):
        results.append(1 / spark.range(num_rows).count())

    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, run_task, [0, 1, 2])
    assert sorted(results) == [0.5, 1.0]
