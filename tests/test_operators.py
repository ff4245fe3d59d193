import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.operators import joins, keys, ordering, sets, statistics
from salesmart.session import create_small_dataframe
from tests.support import (
    NO_BROADCAST,
    NO_BROADCAST_OR_COALESCE,
    assert_rows_equal,
    settings,
)


def create_skewed_df(spark, hot_key, value_col, num_rows=60_000):
    """Create a DataFrame in which a third of the rows are identical and share the hot key."""
    return spark.range(num_rows, numPartitions=24).selectExpr(
        f"if(id % 3 = 0, {hot_key}, string(id)) AS k",
        f"if(id % 3 = 0, 0, id) AS {value_col}",
    )


def largest_partition_share(df):
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id()).collect())
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("hot", ["'7'", "'absent'", "NULL"])
def test_lookup_join_balances_hot_key_and_matches_plain_join(spark, hot):
    df = create_skewed_df(spark, hot, "a")
    lookup_df = spark.range(50_000).selectExpr("string(id) AS k", "id AS b")
    with settings(spark, NO_BROADCAST_OR_COALESCE):
        plain = df.join(lookup_df, "k", "left")
        balanced = joins.lookup_join(df, lookup_df, "k")
        assert largest_partition_share(plain) > 0.33
        assert largest_partition_share(balanced) < 0.2
        assert_rows_equal(balanced, plain)


@pytest.mark.parametrize("right_hot", ["'8'", "'absent'"])
def test_skew_join_balances_hot_keys_on_both_sides(spark, right_hot):
    left = create_skewed_df(spark, "'7'", "a")
    right = create_skewed_df(spark, right_hot, "b")
    with settings(spark, NO_BROADCAST_OR_COALESCE):
        balanced = joins.skew_join(left, right, ["k"], left_like=left, right_like=right)
        assert largest_partition_share(balanced) < 0.2
        assert_rows_equal(balanced, left.join(right, "k"))


def test_skew_join_with_shared_hot_key_matches_plain_join(spark):
    profile = create_skewed_df(spark, "'7'", "a")
    left = create_skewed_df(spark, "'7'", "a", 90)
    right = create_skewed_df(spark, "'7'", "b", 60)
    with settings(spark, NO_BROADCAST):
        balanced = joins.skew_join(
            left, right, ["k"], left_like=profile, right_like=profile
        )
        assert_rows_equal(balanced, left.join(right, "k"))


def test_skew_join_salts_shared_hot_key_on_both_sides(spark):
    profile = create_skewed_df(spark, "'7'", "a")
    left, right = (
        spark.range(300).selectExpr("'7' AS k", f"id AS {name}") for name in "ab"
    )
    with settings(
        spark, {**NO_BROADCAST_OR_COALESCE, "spark.sql.shuffle.partitions": "64"}
    ):
        joined = joins.skew_join(
            left, right, ["k"], left_like=profile, right_like=profile
        )
        by_task = joined.withColumn("task", F.spark_partition_id()).groupBy("task")
        counts = by_task.agg(
            F.count_distinct("a"), F.count_distinct("b"), F.count("*")
        ).collect()
    assert sum(row[3] for row in counts) == 300 * 300
    assert max(max(row[1], row[2]) for row in counts) < 220


def test_salt_count_scales_with_key_frequency(spark):
    key = "CASE WHEN id % 2 = 0 THEN -1 WHEN id % 11 = 1 THEN -2 ELSE id END AS k"
    with settings(spark, {**NO_BROADCAST, "spark.sql.shuffle.partitions": "20"}):
        salts = joins.detect_hot_keys(spark.range(200_000).selectExpr(key), ["k"])
    assert sorted(salts.values()) == [8, 128]


@pytest.mark.parametrize("splits", [1, 4, 10, 16])
def test_salt_counts_for_small_input_are_independent_of_partitioning(spark, splits):
    key = "CASE WHEN id % 2 = 0 THEN -1 WHEN id % 11 = 1 THEN NULL ELSE id END AS k"
    with settings(spark, {**NO_BROADCAST, "spark.sql.shuffle.partitions": "20"}):
        salts = joins.detect_hot_keys(
            spark.range(200_000, numPartitions=splits).selectExpr(key), ["k"]
        )
    assert sorted(salts.values()) == [8, 128]


def test_detect_hot_keys_does_not_cap_key_count(spark):
    df = spark.range(12_000_000).selectExpr("id % 1500 AS k")
    with settings(spark, {**NO_BROADCAST, "spark.sql.shuffle.partitions": "3000"}):
        assert len(joins.detect_hot_keys(df, ["k"])) == 1500


def test_salting_preserves_conflicting_dotted_and_map_columns(spark):
    edge_case_cols = ("1 AS _left_salt", "2 AS `dotted.name`", "map(1, 2) AS tags")
    df = create_skewed_df(spark, "'7'", "a").selectExpr("*", *edge_case_cols)
    lookup_df = spark.range(50_000).selectExpr("string(id) AS k", "id AS b")
    with settings(spark, NO_BROADCAST):
        joined = joins.lookup_join(df, lookup_df, "k")
        assert joined.columns == [*df.columns, "b"]
        assert joined.where("b = 7 AND _left_salt = 1").count() == 20_001


def test_skew_join_rejects_salting_right_side_of_left_join(spark):
    df = spark.range(1)
    with pytest.raises(ValueError, match="left side"):
        joins.skew_join(df, df, ["id"], "left", right_like=df)


def test_semi_join_and_flag_matches_do_not_fan_out(spark):
    left = create_small_dataframe(
        spark, [(1, "a"), (1, "a"), (2, "b"), (3, None)], "n int, k string"
    )
    right = create_small_dataframe(spark, [("a",), ("a",), ("B",), (None,)], "k string")
    assert_rows_equal(joins.semi_join(left, right, "k"), [(1, "a"), (1, "a")])
    flagged = joins.flag_matches(left, right, "k", flag="found").select("n", "found")
    assert_rows_equal(flagged, [(1, True), (1, True), (2, False), (3, False)])


def test_first_per_key_selects_whole_row_with_nulls_last(spark):
    rows = [
        ("k", "b", 1),
        ("k", None, 0),
        ("k", "a", None),
        ("k", "a", 9),
        ("j", None, None),
    ]
    df = create_small_dataframe(spark, rows * 2, "k string, s string, n int")
    assert_rows_equal(keys.first_per_key(df, ["k"]), [("k", "a", 9), ("j", None, None)])
    assert_rows_equal(
        keys.first_per_key(df, ["k"], ["n"]), [("k", None, 0), ("j", None, None)]
    )
    assert_rows_equal(
        keys.deduplicate(df, ["k"]), [("k", "a", 9, 8, 4), ("j", None, None, 2, 1)]
    )
    assert_rows_equal(
        keys.filter_new_rows(df, df.where("k = 'j'"), ["k"]), [("k", "a", 9)]
    )


def test_row_index_is_contiguous_and_spreads_duplicates_across_partitions(spark):
    df = create_skewed_df(spark, "'5'", "a", 9000)
    with settings(spark, NO_BROADCAST_OR_COALESCE):
        indexed = ordering.with_row_index(df, ["k", "a"], "position")
        assert largest_partition_share(indexed) < 0.2
        expected = [
            (*row, position) for position, row in enumerate(sorted(df.collect()))
        ]
        assert_rows_equal(indexed, expected)


def test_ranks_restart_in_each_group(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 2 = 0, 'large', string(id % 7)) AS g", "id"
    )
    with settings(spark, NO_BROADCAST_OR_COALESCE):
        ranked = ordering.with_rank(df, "g", [F.desc("id")], "rank")
    expected = df.selectExpr("*", "row_number() OVER (PARTITION BY g ORDER BY id DESC)")
    assert_rows_equal(ranked, expected)


def test_running_totals_carry_across_days(spark):
    times = [datetime(2024, 1, 1) + timedelta(hours=7 * step) for step in range(20)]
    rows = [(group, time, n) for group in "ab" for n, time in enumerate(times)]
    df = create_small_dataframe(spark, rows, "g string, t timestamp_ntz, n bigint")
    expected = [(group, time, n, sum(range(n + 1))) for group, time, n in rows]
    assert_rows_equal(ordering.with_running_total(df, "g", "t", "n", "total"), expected)


@pytest.mark.parametrize(
    "values",
    [
        [0.4],
        [0.0, 1.0],
        [0.5] * 99 + [0.75],
        [step / 50 for step in range(51)],
        [0.5 + step * 1e-15 for step in range(500)] + [0.0, 1.0],
        [random.Random(seed).random() ** 4 for seed in range(20_000)],
    ],
    ids=len,
)
def test_exact_quantile_matches_numpy(spark, values):
    df = create_small_dataframe(spark, [(value,) for value in values], "x double")
    actual = statistics.exact_quantile(df, "x", 0.98, low=0.0, high=1.0)
    assert actual == pytest.approx(np.quantile(values, 0.98), abs=2e-16)


def test_exact_quantile_returns_none_for_empty_input(spark):
    assert (
        statistics.exact_quantile(
            create_small_dataframe(spark, [], "x double"), "x", 0.5, 0, 1
        )
        is None
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_size(spark):
    value_expr = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 260 = 1 THEN 'out' ELSE string(id) END"
    df = spark.range(600_000).selectExpr("'g' AS g", f"{value_expr} AS v")
    (result,) = statistics.find_frequent_values(df, "g", "v", 0.0045).collect()
    assert (result.v, result.total_rows) == ("in", 600_000)
    assert result.estimated_rows == pytest.approx(
        3000, abs=600_000 * 3.5 / statistics.SKETCH_SIZE
    )


def test_row_counts_include_empty_tables(spark):
    tables = {"some": spark.range(3), "none": spark.range(0)}
    assert_rows_equal(sets.row_counts(tables), [("some", 3), ("none", 0)])
    assert sets.row_counts_wide(tables).first().asDict() == {"some": 3, "none": 0}
