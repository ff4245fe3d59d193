"""Tests for CSV ingestion and export. All malformed records and text are synthetic."""

import random
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from salesmart.datasets import (
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TRANSLATION,
)
from salesmart.operators.constraints import filter_accepted, filter_rejected
from salesmart.plans import bronze
from salesmart.session import create_small_dataframe
from salesmart.sources import csv_files
from salesmart.sources.csv_files import FolderDelivery
from salesmart.sources.csv_lines import join_multiline_records
from tests.support import assert_rows_equal, folder_delivery, settings, table_delivery

DELIVERIES = pytest.mark.parametrize("deliver", [folder_delivery, table_delivery])


def generate_special_char_texts(count, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("a ,\"'\\\n\r\t#\0📦", k=rng.randrange(6)))
        for _ in range(count)
    ]


def quoted(text):
    return '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text


@DELIVERIES
def test_preserves_special_characters_and_long_fields(spark, tmp_path, deliver):
    rows = list(
        zip(
            *(generate_special_char_texts(1000, seed) for seed in range(4)), strict=True
        )
    )
    rows.append(("long", 'say "no",\n' * 20_000, "01002", " x "))
    delivery = deliver(
        spark, tmp_path, {SELLERS: [",".join(map(quoted, row)) for row in rows]}
    )
    assert_rows_equal(
        filter_accepted(delivery.records(SELLERS)).select(SELLERS.columns).fillna(""),
        rows,
    )


@DELIVERIES
def test_quarantines_records_with_wrong_field_count(
    spark, tmp_path, warehouse, deliver
):
    malformed = ["one", "a,b,c", '"a,b"', "a,b,"]
    delivery = deliver(spark, tmp_path, {TRANSLATION: ["a,b", *malformed, ","]})
    bronze.load_bronze(warehouse, delivery, [TRANSLATION])
    assert_rows_equal(
        warehouse.bronze(TRANSLATION), [("a", "b"), ("Unknown", "Unknown")]
    )
    assert_rows_equal(
        warehouse.read(bronze.REJECTED_RECORDS).drop("file_name"),
        [("bronze_category_translation", text, "malformed_csv") for text in malformed],
    )
    assert filter_accepted(delivery.records(TRANSLATION)).count() == 2


@DELIVERIES
def test_rejects_records_with_invalid_quoting(spark, tmp_path, deliver):
    malformed = ['"open,b', '"a"x,b', 'a"b,c', "", 'a,"x"y', "a\rb,c"]
    delivery = deliver(spark, tmp_path, {TRANSLATION: [*malformed, '"two\nlines",b']})
    records = delivery.records(TRANSLATION)
    assert_rows_equal(
        filter_rejected(records).select("record_text"), [(text,) for text in malformed]
    )
    assert_rows_equal(
        filter_accepted(records).select(TRANSLATION.columns), [("two\nlines", "b")]
    )


def test_rejects_record_with_unquoted_newline(spark, tmp_path):
    records = table_delivery(spark, tmp_path, {TRANSLATION: ["a\nb,c"]}).records(
        TRANSLATION
    )
    assert filter_rejected(records).count() == 1


@DELIVERIES
@pytest.mark.parametrize("broken", ['s,1,town,"AA', 's,1,"town,AA'])
@pytest.mark.parametrize("last", ["end,1,town,AA", 'end,1,"old\n\ntown",AA'])
def test_unclosed_quote_does_not_affect_later_records(
    spark, tmp_path, deliver, broken, last
):
    valid = [f"{i},1,town,AA" for i in range(1000)] + [last]
    records = deliver(spark, tmp_path, {SELLERS: [broken, *valid]}).records(SELLERS)
    actual = records.orderBy("arrival").select("record_text", "reject_reason").collect()
    assert actual == [(broken, "malformed_csv"), *((text, None) for text in valid)]


@given(st.lists(st.text('a,"', max_size=5), max_size=8))
def test_every_line_is_in_exactly_one_record(lines):
    assert "\n".join(join_multiline_records(lines)) == "\n".join(lines)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (folder := tmp_path / "sellers").mkdir()
    (folder / "a.csv").write_text(f"{','.join(SELLERS.columns)}\ns1,01,town,AA\n")
    reversed_header = ",".join(SELLERS.columns[::-1])
    (folder / "b.csv").write_text(f"{reversed_header},x\nBB,city,02,s2,\nBB,a,b,c\n")
    (folder / "empty.csv").touch()
    records = FolderDelivery(spark, str(tmp_path)).records(SELLERS)
    expected = [("s1", "01", "town", "AA"), ("s2", "02", "city", "BB")]
    assert_rows_equal(bronze.parse_records(records, SELLERS), expected)
    assert_rows_equal(filter_rejected(records).select("record_text"), [("BB,a,b,c",)])


@DELIVERIES
def test_bronze_fills_defaults(spark, tmp_path, warehouse, deliver):
    records = {
        PRODUCTS: ['"nan",None,46.0,-2.9,abc,1.25e2,"12,5",,1e999'],
        REVIEWS: ["r,,10,null, ,2024-1-2,2024-02-30"],
        CUSTOMERS: ["c,p,01037,,sp"] * 2,
    }
    bronze.load_bronze(warehouse, deliver(spark, tmp_path, records))
    expected_product = ("Unknown", "Unknown", 46, -2, 0, 125.0, 0.0, 0.0, 0.0)
    assert_rows_equal(warehouse.bronze(PRODUCTS), [expected_product])
    assert_rows_equal(
        warehouse.bronze(REVIEWS),
        [("r", "Unknown", 10, "null", " ", datetime(2024, 1, 2), None)],
    )
    assert_rows_equal(
        warehouse.bronze(CUSTOMERS), [("c", "p", "01037", "Unknown", "sp")] * 2
    )
    assert warehouse.bronze(ORDERS).isEmpty()


def test_handles_crlf_line_endings_and_bom(spark, tmp_path):
    content = "\N{BYTE ORDER MARK}name,english\r\na,b\r\n"
    (tmp_path / "category_translation.csv").write_bytes(content.encode())
    records = FolderDelivery(spark, str(tmp_path)).records(TRANSLATION)
    assert_rows_equal(bronze.parse_records(records, TRANSLATION), [("a", "b")])


def test_maps_columns_by_header_after_correcting_typos(spark, tmp_path):
    column_names = [
        name.replace("name_length", "name_lenght")
        for name in reversed(PRODUCTS.columns)
    ]
    header = "\N{BYTE ORDER MARK}" + ",".join([*column_names, "shelf"])
    (tmp_path / "stock.csv").write_bytes(
        f"{header}\n7,6,5,4,3,2,1,toys,p,top\n".encode()
    )
    records = FolderDelivery(spark, str(tmp_path), {"products": "stock.csv"}).records(
        PRODUCTS
    )
    assert_rows_equal(
        bronze.parse_records(records, PRODUCTS),
        [("p", "toys", 1, 2, 3, 4.0, 5.0, 6.0, 7.0)],
    )


def test_loads_append_and_named_loads_are_idempotent(spark, tmp_path, warehouse):
    delivery = folder_delivery(spark, tmp_path, {TRANSLATION: ["a,b"]})
    for load_id, expected_count in ((None, 1), (None, 2), ("monday", 3), ("monday", 3)):
        assert bronze.load_bronze(warehouse, delivery, load=load_id) == [TRANSLATION]
        assert warehouse.bronze(TRANSLATION).count() == expected_count


def test_read_csv_dataset_preserves_nulls(spark, tmp_path, warehouse):
    records = {
        ORDERS: [
            "nan,c, Delivered,2024-01-25T1:2:3.5,25/01/2024,,None,2024-1-26",
            "short",
        ]
    }
    folder = folder_delivery(spark, tmp_path, records).folder
    orders = bronze.read_csv_dataset(warehouse, f"{folder}/shop_orders.csv", ORDERS)
    purchase_time = datetime(2024, 1, 25, 1, 2, 3, 500000)
    estimated_delivery = datetime(2024, 1, 26)
    assert_rows_equal(
        orders,
        [
            (
                None,
                "c",
                " Delivered",
                purchase_time,
                None,
                None,
                None,
                estimated_delivery,
            )
        ],
    )
    assert orders.count() == 1
    assert_rows_equal(orders.select("customer_id"), [("c",)])
    assert_rows_equal(
        warehouse.read(bronze.REJECTED_RECORDS).select("record_text"), [("short",)]
    )


def test_missing_input_raises_file_not_found(spark, tmp_path, warehouse):
    missing_path = str(tmp_path / "absent")
    with pytest.raises(FileNotFoundError, match="shop_orders"):
        bronze.read_csv_dataset(warehouse, missing_path, ORDERS)
    with pytest.raises(FileNotFoundError, match="delivery"):
        bronze.load_bronze(warehouse, FolderDelivery(spark, missing_path))


def test_csv_export_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(0)
    ddl = "text string, x double"
    path = str(tmp_path / "out")
    texts = [
        *generate_special_char_texts(2000, seed=9),
        "",
        "null",
        "nan",
        "text",
        "\N{BYTE ORDER MARK}a",
        None,
    ]
    rows = [(text, rng.random() * 10 ** rng.randint(-20, 20)) for text in texts] + [
        ("", None)
    ]
    csv_files.export_csv(
        create_small_dataframe(spark, rows, ddl).selectExpr("1 AS extra", "*"), path
    )
    actual = csv_files.read_exported_csv(spark, path, ddl).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(rows, key=repr)


def test_empty_export_has_header_and_missing_columns_raise(spark, tmp_path):
    path = str(tmp_path / "out")
    csv_files.export_csv(create_small_dataframe(spark, [], "a int"), path)
    assert csv_files.read_exported_csv(spark, path, "a int").isEmpty()
    with pytest.raises(ValueError, match="lacks the columns b"):
        csv_files.read_exported_csv(spark, path, "a int, b int")


def test_splittable_file_preserves_record_order_across_partitions(spark, tmp_path):
    lines = [f'{i},"a, ""b""",,,,,,' if i % 50 else "short" for i in range(1, 900)]
    unsplit_delivery = folder_delivery(spark, tmp_path / "delivery", {ORDERS: lines})
    split_delivery = FolderDelivery(
        spark, unsplit_delivery.folder, splittable=[ORDERS.name]
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert (
            split_delivery.records(ORDERS)
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 5
        )
        expected, actual = (
            delivery.records(ORDERS).orderBy("arrival").drop("arrival").collect()
            for delivery in (unsplit_delivery, split_delivery)
        )
    assert len(expected) == len(lines)
    assert actual == expected
