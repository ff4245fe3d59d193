import math
from datetime import date, timedelta

import numpy as np
import pytest

from salesmart.datasets import PAYMENTS
from salesmart.ml import anomalies, isolation_forest, queries
from salesmart.ml.isolation_forest import fit_isolation_forest
from salesmart.session import create_small_dataframe
from salesmart.sources.csv_files import read_exported_csv
from salesmart.sources.history import create_history_reader
from tests.support import assert_rows_equal, create_dataset_df


def create_daily_revenue_df(spark, revenues):
    rows = [
        (date(2024, 1, 1) + timedelta(n), float(value))
        for n, value in enumerate(revenues)
    ]
    return create_small_dataframe(spark, rows, "date date, revenue double")


def reference_isolation_scores(points, num_trees=400):
    """Compute isolation forest scores from the recursive definition, using an independent RNG."""
    rng = np.random.default_rng(5)
    sample_size = min(256, len(points))

    def average_path_length(n):
        return (
            2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else n - 1
        )

    def compute_path_lengths(sample, query_points, depth):
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not len(splittable_features):
            return np.full(len(query_points), depth + average_path_length(len(sample)))
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        result = np.empty(len(query_points))
        for compare in (np.less, np.greater_equal):
            mask = compare(query_points[:, feature], threshold)
            result[mask] = compute_path_lengths(
                sample[compare(sample[:, feature], threshold)],
                query_points[mask],
                depth + 1,
            )
        return result

    path_lengths = [
        compute_path_lengths(rng.choice(points, sample_size, replace=False), points, 0)
        for _ in range(num_trees)
    ]
    return 2 ** (-np.mean(path_lengths, axis=0) / average_path_length(sample_size))


@pytest.mark.parametrize(
    ("revenues", "last"),
    [
        ([100] * 19 + [0], (pytest.approx(-4.2485, abs=1e-4), 1)),
        ([100] * 19 + [200], (pytest.approx(4.2485, abs=1e-4), 0)),
        ([0.1] * 20, (0.0, 0)),
        ([5], (0.0, 0)),
    ],
)
def test_flags_only_revenue_drops(spark, revenues, last):
    assert (
        max(
            anomalies.flag_revenue_drops(
                create_daily_revenue_df(spark, revenues)
            ).collect()
        )[2:]
        == last
    )


@pytest.mark.parametrize("values", [[], [5.0], [0.1] * 30])
def test_zero_variance_totals_have_no_outliers(spark, values):
    payments = [
        {"order_id": str(n), "payment_value": value} for n, value in enumerate(values)
    ]
    assert anomalies.find_order_value_outliers(
        create_dataset_df(spark, PAYMENTS, payments)
    ).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize(
    "query", [queries.isolation_forest_days, queries.isolation_forest_orders]
)
def test_scores_match_reference_isolation_forest(spark, data_root, query, scale):
    rows = np.array([row[1:] for row in query(spark, str(data_root / scale)).collect()])
    points = rows[:, :-2]
    scores = rows[:, -2]
    flags = rows[:, -1]
    assert np.abs(scores - reference_isolation_scores(points)).max() < 0.04
    assert list(flags) == list(scores > np.quantile(scores, 0.98))
    assert len(np.unique(points, axis=0)) == len(np.unique(rows, axis=0))


def test_detects_injected_anomalies_regardless_of_partitioning(spark):
    revenue_df = create_daily_revenue_df(
        spark, [1, 5000, *np.random.default_rng(1).normal(1000, 50, 609)]
    )
    first_fit, second_fit = (
        fit_isolation_forest(revenue_df.repartition(n), "date", ["revenue"])
        for n in (1, 7)
    )
    assert sorted(first_fit[1].collect()) == sorted(second_fit[1].collect())
    flagged_revenues = {
        row.revenue for row in first_fit[1].where("is_anomaly = 1").collect()
    }
    assert len(flagged_revenues) == 13
    assert flagged_revenues >= {1, 5000}


@pytest.mark.parametrize("rows", [300, 1500, 400_000])
def test_candidate_count_per_tree_is_within_bounds(spark, rows):
    candidates_df = isolation_forest.sample_tree_candidates(
        spark.range(rows), "id", seed=42
    )
    sizes = [size for _, size in candidates_df.groupBy("tree").count().collect()]
    assert len(sizes) == isolation_forest.TREES
    assert 256 <= min(sizes) <= max(sizes) <= 1024


@pytest.mark.parametrize("count", [0, 1, 2, 40])
def test_constant_revenue_scores_one_half(spark, count):
    _, scored_df = fit_isolation_forest(
        create_daily_revenue_df(spark, [7] * count), "date", ["revenue"]
    )
    assert_rows_equal(scored_df["anomaly_score", "is_anomaly"], [(0.5, 0)] * count)


def test_saved_forest_preserves_trees_and_threshold(spark, store):
    revenues = list(np.random.default_rng(2).lognormal(7, 0.5, 300))
    comparison = anomalies.train_detector(
        store, create_daily_revenue_df(spark, revenues)
    )
    assert_rows_equal(
        comparison,
        [("z_score", 300, 0, 0.0, False), ("isolation_forest", 300, 6, 0.02, True)],
    )
    ddl = "date date, revenue double, is_anomaly int, model_name string, z_score double"
    exported_rows = read_exported_csv(
        spark, store.output_path("detector_days"), ddl
    ).collect()
    training_predictions = [row[:-1] for row in exported_rows if row.z_score is None]
    predictions = sorted(
        anomalies.score_anomalies(
            store, create_daily_revenue_df(spark, revenues + [1e6] * 50)
        ).collect()
    )
    assert_rows_equal(predictions[:300], training_predictions)
    assert all(row.is_anomaly for row in predictions[300:])


def test_saved_z_score_detector_recomputes_statistics(spark, store):
    comparison = anomalies.train_detector(
        store, create_daily_revenue_df(spark, [0, 1] + [100] * 98)
    )
    assert_rows_equal(comparison.where("is_best"), [("z_score", 100, 2, 0.02, True)])
    high_variance_df = create_daily_revenue_df(spark, [0, 1] + [100] * 98 + [0] * 50)
    assert (
        anomalies.score_anomalies(store, high_variance_df)
        .where("is_anomaly = 1")
        .isEmpty()
    )


def test_detectors_handle_empty_input(spark, store):
    comparison = anomalies.train_detector(store, create_daily_revenue_df(spark, []))
    assert_rows_equal(
        comparison,
        [("z_score", 0, 0, 0.0, True), ("isolation_forest", 0, 0, 0.0, False)],
    )


def test_unknown_detector_raises(spark, store):
    store.save(anomalies.TASK, {"best_model_name": "tea leaves"})
    with pytest.raises(ValueError, match="tea leaves"):
        anomalies.score_anomalies(store, create_daily_revenue_df(spark, [1]))


def test_reloaded_order_forest_reproduces_scores(spark, store, small_data_dir):
    payments_df = create_history_reader(spark, small_data_dir)(PAYMENTS)
    scored_df = anomalies.flag_suspicious_orders(store, payments_df)
    forest = anomalies.load_forest(store.load(anomalies.ORDERS_TASK))
    assert_rows_equal(
        forest.score(scored_df.drop("anomaly_score", "is_anomaly")), scored_df
    )
