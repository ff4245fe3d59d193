import shutil
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from salesmart.dashboards import reports
from salesmart.dashboards.star import StoredStar
from salesmart.datasets import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDER_DATASETS,
    ORDERS,
    PRODUCTS,
    TRANSLATION,
)
from salesmart.operators.keys import deduplicate
from salesmart.plans import dimensions, gold, quality, refresh, setup, silver
from salesmart.sources import files
from salesmart.sources.history import create_history_reader
from salesmart.sources.warehouse import Warehouse
from salesmart.tables import ALL_TABLES, BRONZE, DIM_DATE, DIMENSIONS, FACT, SILVER
from tests.support import (
    NO_BROADCAST_OR_COALESCE,
    assert_rows_equal,
    folder_delivery,
    create_dataset_df,
    create_reader,
    settings,
)

SUMMARY_COLUMNS = (
    "payment_value_total",
    "payment_installments_max",
    "payment_type_main",
    "review_score",
)


def test_init_creates_all_tables_and_is_idempotent(spark, warehouse):
    setup.init_warehouse(warehouse)
    for table in ALL_TABLES:
        assert (
            spark.read.parquet(warehouse.path(table)).dtypes
            == warehouse.read(table).dtypes
        )
    orders_df = create_dataset_df(spark, ORDERS, [{"order_id": "o"}])
    warehouse.append(BRONZE[ORDERS], orders_df, "first")
    warehouse.replace(SILVER[ORDERS], orders_df)
    setup.init_warehouse(warehouse)
    counts = [
        warehouse.read(table).count()
        for table in (BRONZE[ORDERS], SILVER[ORDERS], DIM_DATE)
    ]
    assert counts == [1, 1, 3650]


def test_missing_upstream_layer_raises_clear_error(warehouse):
    with pytest.raises(FileNotFoundError, match="No table silver_"):
        gold.rebuild_gold(warehouse)
    with pytest.raises(FileNotFoundError, match="No table fact_order_items"):
        gold.read_fact(warehouse)


def test_failed_overwrite_preserves_previous_version_if_any(spark, warehouse):
    def run_failing_overwrite():
        failing_df = orders_df.withColumn(
            "order_status", F.raise_error(F.col("order_id")).cast("string")
        )
        with pytest.raises(SparkRuntimeException, match="lost"):
            warehouse.replace(SILVER[ORDERS], failing_df)

    orders_df = create_dataset_df(spark, ORDERS, [{"order_id": "lost"}]).repartition(2)
    run_failing_overwrite()
    with pytest.raises(FileNotFoundError, match="unfinished"):
        warehouse.silver(ORDERS)
    warehouse.replace(SILVER[ORDERS], orders_df)
    run_failing_overwrite()
    assert warehouse.silver(ORDERS).count() == 1


def test_write_is_complete_without_success_marker_unless_temporary_dir_exists(
    spark, tmp_path
):
    spark.range(1).write.parquet(table_path := str(tmp_path / "table"))
    Path(table_path, "_SUCCESS").unlink()
    assert files.is_write_complete(spark, table_path)
    Path(table_path, "_temporary").mkdir()
    assert not files.is_write_complete(spark, table_path)


def test_dashboards_read_consistent_snapshot_throughout_refresh(
    spark, warehouse, monkeypatch
):
    def make_warehouse_with_sale(state, price):
        rows = [
            {
                "order_id": "o",
                "customer_id": state,
                "customer_state": state,
                "price": price,
            }
        ]
        history = create_reader(
            spark, shop_orders=rows, order_items=rows, customers=rows
        )
        return replace(warehouse, history=history)

    def get_revenue_by_state(star):
        return reports.revenue_by_state(star)["customer_state", "revenue"].collect()

    def fail_before_gold_publish(self, staged_tables):
        if FACT in staged_tables:
            raise InterruptedError
        original_publish(self, staged_tables)

    refresh.refresh_warehouse(make_warehouse_with_sale("AA", 1.0))
    initial_snapshot = StoredStar(warehouse)
    original_publish = Warehouse.publish
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "publish", fail_before_gold_publish)
        refresh.refresh_warehouse(make_warehouse_with_sale("BB", 2.0))
    assert get_revenue_by_state(StoredStar(warehouse)) == [("AA", 1.0)]
    gold.rebuild_gold(warehouse)
    assert get_revenue_by_state(initial_snapshot) == [("AA", 1.0)]
    for path in map(Path, warehouse.superseded_paths()):
        shutil.rmtree(path) if path.is_dir() else path.unlink()
    assert len(list(Path(warehouse.root, FACT.name).iterdir())) == 1
    assert get_revenue_by_state(StoredStar(warehouse)) == [("BB", 2.0)]


def test_gold_is_built_only_from_silver(spark, warehouse):
    def append_bronze_product(load_id, category):
        row = {"product_id": "p", "product_category_name": category}
        warehouse.append(
            BRONZE[PRODUCTS], create_dataset_df(spark, PRODUCTS, [row]), load_id
        )

    append_bronze_product("first", "tools")
    silver.rebuild_silver(warehouse)
    append_bronze_product("second", "art")
    gold.rebuild_gold(warehouse)
    assert_rows_equal(warehouse.read(DIMENSIONS[PRODUCTS]), [("p", "tools")])


def test_silver_is_written_in_sort_key_order(spark, small_data_dir, warehouse):
    with settings(spark, NO_BROADCAST_OR_COALESCE):
        silver.rebuild_silver(warehouse, create_history_reader(spark, small_data_dir))
    assert SILVER[ORDERS].sort_by == ("order_purchase_timestamp",)
    for table in SILVER.values():
        part_files = sorted(Path(warehouse.path(table)).glob("*.parquet"))
        keys = pa.concat_tables(
            pq.read_table(path, columns=list(table.sort_by)) for path in part_files
        )
        sort_order = [(name, "ascending") for name in table.sort_by]
        assert len(part_files) > 1 and keys == keys.sort_by(
            sort_order, null_placement="at_start"
        )


def test_dim_date_uses_iso_weeks(spark):
    days = dimensions.build_dim_date(spark).collect()
    assert days[0] == (
        20160101,
        date(2016, 1, 1),
        2016,
        1,
        1,
        "January",
        53,
        1,
        5,
        "Friday",
        0,
    )
    assert days[2][-3:] == (7, "Sunday", 1)
    assert days[-1].full_date == date(2025, 12, 28)


def test_customers_get_one_complete_coordinate_pair_per_zip(spark):
    points = [
        ("01", -2.0, -40.0),
        ("01", -3.0, -39.0),
        ("01", -9.0, None),
        (None, 1.0, 1.0),
    ]
    geolocation = [
        dict(zip(GEOLOCATION.columns, point, strict=False)) for point in points
    ]
    customers = [
        {"customer_zip_code_prefix": zip_code} for zip_code in ("01", "01", "1", None)
    ]
    geocoded_df = silver.build_silver_customers(
        create_dataset_df(spark, CUSTOMERS, customers),
        create_dataset_df(spark, GEOLOCATION, geolocation),
    )
    assert_rows_equal(
        geocoded_df.select("customer_zip_code_prefix", "customer_lat", "customer_lng"),
        [("01", -3.0, -39.0), ("1", 0.0, 0.0), (None, 0.0, 0.0)],
    )


def test_untranslated_category_falls_back_to_original_name(spark):
    original_col, english_col = TRANSLATION.columns
    products_df = create_dataset_df(
        spark,
        PRODUCTS,
        [{original_col: name} for name in ("casa", "CASA", "sol", None)],
    )
    translation_rows = [
        {original_col: "casa", english_col: "home"},
        {original_col: "sol"},
    ]
    translation_df = create_dataset_df(spark, TRANSLATION, translation_rows)
    categories_df = silver.build_silver_products(products_df, translation_df).select(
        english_col
    )
    assert_rows_equal(categories_df, [("home",), ("CASA",), ("sol",), (None,)])


@pytest.fixture
def shop(spark):
    payments = [(2, "boleto", 3, 40.0), (1, None, None, 60.0), (3, "voucher", 1, None)]
    fields = (
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    )
    return create_reader(
        spark,
        shop_orders=[
            {"order_id": order_id} for order_id in ("paid", "bare", "no items", "")
        ],
        order_items=[
            {"order_id": order_id}
            for order_id in ("paid", "paid", "bare", "no order", "")
        ],
        order_payments=[
            dict(zip(fields, row, strict=True), order_id="paid") for row in payments
        ],
        order_reviews=[
            {"order_id": "paid", "review_score": score} for score in (3, 4, None)
        ],
    )


def test_fact_adds_order_aggregates_to_each_line_item(shop):
    fact_df = gold.build_fact_order_items(shop, placeholder_ids=[""])
    paid = ("paid", 0, 100.0, 3, "boleto", 4)
    unpaid = ("bare", 0, 0.0, 1, "unknown", 0)
    assert_rows_equal(
        fact_df.select("order_id", "approved_date_key", *SUMMARY_COLUMNS),
        [paid, paid, unpaid],
    )
    assert gold.build_fact_order_items(shop).count() == 4


def test_first_load_uses_simplified_aggregates(shop):
    fact_df = (
        gold.build_fact_order_items(shop, [""], first_load=True)
        .select(*SUMMARY_COLUMNS)
        .distinct()
    )
    assert_rows_equal(
        fact_df, [(100.0, 3, "credit_card", 3), (0.0, 0, "credit_card", 0)]
    )


def test_stored_fact_is_sorted_across_files(spark, data_dir, warehouse):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        gold.store_fact(
            warehouse,
            gold.build_fact_order_items(create_history_reader(spark, data_dir)),
        )
    part_files = sorted(Path(warehouse.path(FACT)).glob("*.parquet"))
    rows = [row for path in part_files for row in pq.read_table(path).to_pylist()]
    keys = [tuple(row[name] for name in FACT.sort_by) for row in rows]
    assert len(part_files) > 1
    assert keys == sorted(keys)


def test_refresh_overwrites_tables_and_recovers_from_interruption(
    spark, shop, warehouse, monkeypatch
):
    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    refresh.refresh_warehouse(replace(warehouse, history=shop))
    assert gold.read_fact(warehouse).count() == 3
    for dataset in (ORDERS, ITEMS):
        warehouse.append(
            BRONZE[dataset],
            create_dataset_df(spark, dataset, [{"order_id": "new"}]),
            "later",
        )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "rebuild_gold", raise_interrupted)
        refresh.refresh_warehouse(warehouse)
    assert gold.read_fact(warehouse).count() == 3
    refresh.refresh_warehouse(warehouse)
    for df in (gold.read_fact(warehouse), warehouse.silver(ORDERS)):
        assert_rows_equal(df.select("order_id"), [("new",)])


def test_refresh_with_quality_gate_and_dedup_excludes_invalid_and_duplicate_rows(
    spark, warehouse
):
    day = datetime(2024, 1, 1)
    orders = [{"order_id": "a", "order_purchase_timestamp": day}] * 2 + [
        {"order_id": "undated"}
    ]
    items = [
        {"order_id": order_id, "shipping_limit_date": day}
        for order_id in ("a", "a", "undated")
    ]
    warehouse = replace(
        warehouse, history=create_reader(spark, shop_orders=orders, order_items=items)
    )
    refresh.refresh_warehouse(warehouse, gated=True, deduplicated=True)
    assert_rows_equal(gold.read_fact(warehouse).select("order_id"), [("a",)])
    assert_rows_equal(
        warehouse.read(quality.GATED[ORDERS]).select(
            "order_id", "verdict", "reject_reason"
        ),
        [("a", "passed", None)] * 2 + [("undated", "quarantined", "missing_required")],
    )


def test_bootstrap_is_idempotent(spark, tmp_path, warehouse):
    records = {
        ORDERS: ["o,c,delivered,2024-01-02,,,,", ",c,delivered,,,,,"],
        ITEMS: ["o,1,p,s,,10,1", "nan,1,p,s,,10,1"],
        CUSTOMERS: ["c,person,01,town,AA"],
    }
    for _ in range(2):
        refresh.bootstrap_warehouse(
            warehouse, folder_delivery(spark, tmp_path, records)
        )
    assert_rows_equal(
        gold.read_fact(warehouse)["order_id", "purchase_date_key"], [("o", 20240102)]
    )
    assert_rows_equal(
        warehouse.read(DIMENSIONS[CUSTOMERS]), [("c", "person", "town", "AA")]
    )


def test_quality_checks_classify_each_row_exactly_once(spark, data_dir, warehouse):
    warehouse = replace(warehouse, history=create_history_reader(spark, data_dir))
    quality.split_orphans(warehouse)
    quality.run_quality_gate(warehouse)
    for tables in (quality.KEY_CHECKED, quality.GATED):
        for dataset, table in tables.items():
            assert_rows_equal(
                warehouse.read(table).select(dataset.columns), warehouse.bronze(dataset)
            )
    valid_items_df = warehouse.read(quality.KEY_CHECKED[ITEMS]).where(
        "verdict = 'passed'"
    )
    assert valid_items_df.join(
        warehouse.bronze(ORDERS), "order_id", "left_anti"
    ).isEmpty()


def test_deduplication_yields_unique_keys_and_is_idempotent(spark, data_dir, warehouse):
    history = create_history_reader(spark, data_dir)
    warehouse.replace_all(silver.deduplicate_order_tables(history))
    for dataset in ORDER_DATASETS:
        deduplicated_df = warehouse.silver(dataset)
        assert_rows_equal(
            deduplicated_df.select(*dataset.key),
            history(dataset).select(*dataset.key).distinct(),
        )
        assert_rows_equal(
            deduplicate(deduplicated_df, dataset.key),
            [(*row, 1, 1) for row in deduplicated_df.collect()],
        )
