"""Tests for column expressions. All malformed values are synthetic."""

import json
import math
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.datasets import ORDERS, PAYMENTS, REVIEWS
from salesmart.functions import dates, parsing
from salesmart.functions.measures import money_sum, round_score
from salesmart.functions.payloads import decode_payload, encode_payload
from salesmart.session import create_small_dataframe
from tests.support import create_dataset_df


def evaluate_expression(spark, data_type, expression, inputs):
    """Evaluate the expression with the inputs as column ``x`` and map each input to its result."""
    result_df = create_small_dataframe(
        spark, [(value,) for value in inputs], f"x {data_type}"
    ).select(expression)
    return dict(zip(inputs, (row[0] for row in result_df.collect()), strict=True))


def test_parse_double_accepts_only_finite_decimals(spark):
    valid = {
        "46": 46.0,
        "-2.9": -2.9,
        "+.5": 0.5,
        "7.": 7.0,
        "1.25e2": 125.0,
        "1E-2": 0.01,
    }
    invalid = [
        "12,5",
        "abc",
        "",
        " 1",
        "1\n",
        "1d",
        "0x1F",
        "NaN",
        "Infinity",
        "1e999",
        "٣",
    ]
    expected = valid | dict.fromkeys([*invalid, None])
    assert (
        evaluate_expression(spark, "string", parsing.parse_double("x"), expected)
        == expected
    )


def test_parse_truncated_int_rounds_toward_zero_within_int32_range(spark):
    expected = {
        "46.0": 46,
        "-2.9": -2,
        "1.25e2": 125,
        "2147483647.9": 2**31 - 1,
        "-0.5": 0,
    }
    expected |= dict.fromkeys(["2147483648", "-2147483649", "1e999", "abc"])
    assert (
        evaluate_expression(spark, "string", parsing.parse_truncated_int("x"), expected)
        == expected
    )


def test_parse_exact_int_accepts_only_int32_literals(spark):
    expected = {"+7": 7, "-007": -7, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(["2.0", "1e2", "2147483648", " 1"])
    assert (
        evaluate_expression(spark, "string", parsing.parse_exact_int("x"), expected)
        == expected
    )


@pytest.mark.parametrize("fractions", [True, False])
def test_parse_time_accepts_only_supported_formats(spark, fractions):
    expected = {
        "2018-01-02 03:04:05": datetime(2018, 1, 2, 3, 4, 5),
        "2018-01-02T3:4:5": datetime(2018, 1, 2, 3, 4, 5),
        "2018-1-2": datetime(2018, 1, 2),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2018-01-02 03:04:05.25": (
            datetime(2018, 1, 2, 3, 4, 5, 250000) if fractions else None
        ),
    }
    invalid = ["02/01/2018", "2018-02-30", "2018-01", "18-01-02", "0000-01-01"]
    invalid += ["2018-01-02 03:04", "2018-01-02 24:00:00", "2018-01-02 03:04:05Z"]
    expected |= dict.fromkeys(invalid)
    assert (
        evaluate_expression(
            spark, "string", parsing.parse_time("x", fractions), expected
        )
        == expected
    )


def test_null_tokens_match_exactly(spark):
    expected = {"nan": None, "": None, None: None, "NaN": "NaN", " nan": " nan"}
    assert (
        evaluate_expression(
            spark, "string", parsing.null_if_token("x", ["nan", ""]), expected
        )
        == expected
    )


def test_date_keys_round_trip(spark):
    expected_keys = {
        datetime(2024, 2, 29, 23, 59, 59): 20240229,
        datetime(1970, 1, 1): 19700101,
        None: 0,
    }
    assert (
        evaluate_expression(spark, "timestamp_ntz", dates.date_key("x"), expected_keys)
        == expected_keys
    )
    expected_dates = {20240229: date(2024, 2, 29), 0: None}
    assert (
        evaluate_expression(spark, "int", dates.date_from_key("x"), expected_dates)
        == expected_dates
    )


def test_floor_to_interval_ignores_dst_and_handles_pre_epoch_timestamps(spark):
    expected = {
        datetime(2024, 3, 10, 2, 59, 59, 999999): datetime(2024, 3, 10, 2),
        datetime(2024, 3, 10, 3): datetime(2024, 3, 10, 3),
        datetime(1969, 12, 31, 23, 59, 59, 500000): datetime(1969, 12, 31, 23),
        datetime(9999, 12, 31, 23, 59): datetime(9999, 12, 31, 23),
    }
    assert (
        evaluate_expression(
            spark, "timestamp_ntz", dates.floor_to_interval("x", 3600), expected
        )
        == expected
    )


def test_elapsed_days_counts_full_24_hour_periods(spark):
    elapsed = dates.elapsed_days(
        F.col("x"), dates.time_literal(datetime(2024, 1, 11, 8))
    )
    expected = {
        datetime(2024, 1, 8, 20): 2,
        datetime(2024, 1, 8, 8): 3,
        datetime(2023, 1, 11): 365,
    }
    assert evaluate_expression(spark, "timestamp_ntz", elapsed, expected) == expected


def test_scores_round_half_to_even(spark):
    expected = {2.5: 2, 3.5: 4, 4.5: 4, 4.51: 5, None: None}
    assert (
        evaluate_expression(spark, "double", round_score(F.col("x")), expected)
        == expected
    )


def test_money_sum_is_exact_under_any_partitioning(spark):
    cents = random.Random(1).choices(range(-(10**5), 10**7), k=5000)
    amounts = create_small_dataframe(
        spark, [(cent / 100,) for cent in cents], "x double"
    )
    totals = {amounts.repartition(n).agg(money_sum("x")).first()[0] for n in (1, 3, 7)}
    assert totals == {float(Decimal(sum(cents)) / 100)}


@pytest.mark.parametrize("amounts", [[0.001, 0.0004], [1e308, None, 5.0], [None], []])
def test_money_sum_handles_edge_case_amounts(spark, amounts):
    total = (
        create_small_dataframe(spark, [(x,) for x in amounts], "x double")
        .agg(money_sum("x"))
        .first()[0]
    )
    assert total == pytest.approx(math.fsum(filter(None, amounts)), rel=1e-12)


def test_decode_payload_requires_single_complete_json_object(spark):
    malformed = [
        None,
        "",
        "[]",
        "null",
        '"text"',
        "timed out",
        '{"order_id": "a"',
        "{'a': 'b'}",
    ]
    malformed += [
        '[{"order_id": "a"}]',
        '{"order_id": "a"} x',
        "{} {}",
        "{},{}",
        "{}]",
        "{},null",
    ]
    malformed += ['{"order_id":"a"},null] junk', '{},{"order_id":"0"}] junk']
    is_valid = decode_payload(F.col("x"), PAYMENTS.fields).isNotNull()
    expected = dict.fromkeys(malformed, False) | {
        "{}": True,
        ' {"other": [1, {"a": NaN}]}\n': True,
    }
    assert evaluate_expression(spark, "string", is_valid, expected) == expected


def test_decode_payload_returns_fields_as_strings(spark):
    expected = {
        '{"payment_type": NaN}': None,
        '{"a": NaN, "b": "\\\\", "payment_type": NaN}': None,
        '{"payment_type": null}': None,
        '{"PAYMENT_TYPE": "x"}': None,
        '{"payment_type": "NaN"}': "NaN",
        '{"payment_type": "\\"NaN\\": NaN", "b": NaN}': '"NaN": NaN',
        '{"payment_type": 2.0}': "2.0",
        '{"payment_type": "\\ud83d\\udce6\\n"}': "📦\n",
    }
    field = decode_payload(F.col("x"), PAYMENTS.fields)["payment_type"]
    assert evaluate_expression(spark, "string", field, expected) == expected


def test_encode_payload_serializes_all_columns_as_strings(spark):
    message = 'a "b",\\\n📦' * 10_000
    review = {
        "review_id": "r",
        "order_id": "",
        "review_score": 5,
        "review_comment_message": message,
        "review_creation_date": datetime(2024, 3, 10, 2, 30, 0, 999),
    }
    (payload,) = (
        create_dataset_df(spark, REVIEWS, [review])
        .select(encode_payload(REVIEWS))
        .first()
    )
    assert json.loads(payload) == review | {
        "review_score": "5",
        "review_comment_title": "nan",
        "review_creation_date": "2024-03-10 02:30:00",
        "review_answer_timestamp": "nan",
    }
    (payload,) = (
        create_dataset_df(spark, ORDERS, [{}]).select(encode_payload(ORDERS)).first()
    )
    encoded_nulls = dict.fromkeys(ORDERS.columns, "nan")
    assert json.loads(payload) == encoded_nulls | {"order_purchase_timestamp": "NaT"}
