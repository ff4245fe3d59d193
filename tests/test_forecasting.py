from datetime import date

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor

from salesmart.ml import backtest, forecasting, queries, regressors
from salesmart.ml.forecasting import BOOSTING, FEATURES, FITTERS, FOREST, LINEAR
from salesmart.ml.metrics import regression_metrics
from salesmart.plans.sales import delivered_sales
from salesmart.session import create_small_dataframe
from salesmart.sources.csv_files import read_exported_csv
from salesmart.sources.history import create_history_reader
from tests.support import assert_rows_equal


def month(number):
    return date(2020 + number // 12, number % 12 + 1, 1)


def series(spark, revenues, month_offsets=None):
    month_offsets = month_offsets or range(len(revenues))
    rows = [
        ("all", month(offset), value)
        for offset, value in zip(month_offsets, revenues, strict=True)
    ]
    return create_small_dataframe(
        spark, rows, "series string, month_date date, revenue double"
    )


def reference_forecast(history):
    """Return the training row count, fitted values and forecast for one (month, revenue) series."""
    months, revenues = map(list, zip(*sorted(history), strict=True))

    def build_features(index):
        return np.array(
            [index, months[index].month, *reversed(revenues[index - 3 : index])]
        )

    features = np.array([build_features(index) for index in range(3, len(months))])
    train_rows = len(features) * 4 // 5
    x = features[:train_rows]
    y = np.array(revenues[3 : 3 + train_rows])
    coefficients = np.linalg.pinv(x - x.mean(axis=0), rcond=1e-12) @ (y - y.mean())
    fitted = (features - x.mean(axis=0)) @ coefficients + y.mean()
    for _ in range(3):
        months.append(month((months[-1].year - 2020) * 12 + months[-1].month))
        revenues.append(
            (build_features(len(revenues)) - x.mean(axis=0)) @ coefficients + y.mean()
        )
    return train_rows, fitted, dict(zip(months[-3:], revenues[-3:], strict=True))


def collect_predictions(monthly, model_name):
    features = forecasting.build_lag_features(monthly)
    models = forecasting.fit_models(features, [model_name])
    return forecasting.predict(models, features).orderBy("month_date").collect()


@pytest.fixture(scope="module")
def monthly(spark, data_dir):
    return forecasting.monthly_series(
        delivered_sales(create_history_reader(spark, data_dir))
    )


def test_lag_features_skip_missing_months(spark):
    features = forecasting.build_lag_features(
        series(spark, [10.0, 20.0, 30.0, 40.0], [0, 2, 3, 4])
    )
    assert_rows_equal(
        features.select(*FEATURES, "split"), [(3, 5, 30.0, 20.0, 10.0, "test")]
    )


@pytest.mark.parametrize(("rows", "train_rows"), [(5, 4), (15, 12), (19, 15)])
def test_train_split_is_earliest_80_percent(spark, rows, train_rows):
    features = forecasting.build_lag_features(
        series(spark, [1.0] * (rows + 3))
    ).orderBy("time_idx")
    expected = ["train"] * train_rows + ["test"] * (rows - train_rows)
    assert [row.split for row in features.collect()] == expected


def test_linear_queries_match_numpy_reference(spark, data_dir, monthly):
    history = sorted(monthly["month_date", "revenue"].collect())
    train_rows, fitted, forecast = reference_forecast(history)
    predictions = queries.fit_linear(spark, data_dir).orderBy("month_date").collect()
    assert [row.predicted_revenue for row in predictions] == pytest.approx(
        fitted, rel=1e-9
    )
    expected = [(f"{day:%Y-%m}", day, value) for day, value in forecast.items()]
    assert_rows_equal(queries.linear_forecast(spark, data_dir), expected)
    errors = [row.revenue - row.predicted_revenue for row in predictions[train_rows:]]
    margin = 1.96 * np.sqrt(np.mean(np.square(errors)))
    assert_rows_equal(
        queries.forecast_curve(spark, data_dir),
        [(day, "actual", value, None, None) for day, value in history]
        + [
            (day, "forecast", value, value - margin, value + margin)
            for day, value in forecast.items()
        ],
    )


def test_each_state_is_forecast_independently(spark, data_dir):
    history_by_state = {}
    for row in queries.monthly_revenue(spark, data_dir).collect():
        history_by_state.setdefault(row.customer_state, []).append(
            (row.month_date, row.revenue)
        )
    fits = {
        state: reference_forecast(history)
        for state, history in history_by_state.items()
        if len(history) >= 18
    }
    assert 0 < len(fits) < len(history_by_state)
    assert_rows_equal(
        queries.forecast_by_state(spark, data_dir),
        [
            (state, day, train_rows, value)
            for state, (train_rows, _, forecast) in fits.items()
            for day, value in forecast.items()
        ],
    )


@pytest.mark.parametrize(
    "revenues",
    [
        [5100.25, 4800.5, 5300.75, 5050.1, 5600.3, 5400.9],
        [
            5100.25,
            4800.5,
            5300.75,
            5050.1,
            5600.3,
            5400.9,
            4900.0,
            6100.2,
            5900.0,
            6400.4,
            6000.0,
        ],
        [100.1 * step for step in range(1, 25)],
        [0.1] * 20,
    ],
    ids=["fewer rows than slopes", "trend equals month", "straight line", "constant"],
)
def test_rank_deficient_fits_use_minimum_norm_solution(spark, store, revenues):
    _, _, expected = reference_forecast(
        (month(offset), value) for offset, value in enumerate(revenues)
    )
    forecast = forecasting.run_linear_forecast(store, series(spark, revenues))
    actual = dict(forecast["forecast_month_date", "predicted_revenue"].collect())
    assert actual == pytest.approx(expected)


def test_linear_predictions_scale_with_revenue(monthly):
    original = collect_predictions(monthly, LINEAR)
    scaled = collect_predictions(
        monthly.withColumn("revenue", monthly.revenue * 1e10), LINEAR
    )
    assert [row.predicted_revenue / 1e10 for row in scaled] == pytest.approx(
        [row.predicted_revenue for row in original]
    )


@pytest.mark.parametrize("seed", range(5))
def test_tree_selects_optimal_split_and_respects_size_limits(seed):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 12, (30, 3)).astype(float)
    y = rng.normal(size=30)
    splits = [
        x[:, column] <= threshold for column in range(3) for threshold in range(12)
    ]
    min_sse = min(
        y[left].var() * left.sum() + y[~left].var() * (~left).sum()
        for left in splits
        if 2 <= left.sum() <= 28
    )
    stump = regressors.grow_tree(x, y, depth=1, min_split=5, min_leaf=2)
    assert sum(
        ((y[indices] - leaf.value) ** 2).sum() for leaf, indices in stump
    ) == pytest.approx(min_sse)
    leaves = list(regressors.grow_tree(x, y, depth=3, min_split=5, min_leaf=2))
    assert len(leaves) <= 8
    for leaf, indices in leaves:
        assert len(indices) >= 2
        leaf_mask = ((x > leaf.above) & (x <= leaf.up_to)).all(axis=1)
        assert list(np.flatnonzero(leaf_mask)) == list(indices)
    assert (
        len(list(regressors.grow_tree(x[:4], y[:4], depth=3, min_split=5, min_leaf=2)))
        == 1
    )


@pytest.fixture(scope="module")
def seasonal(spark):
    noise = np.random.default_rng(0).normal(0, 5, 96)
    return series(
        spark, [1000 + 600 * (n % 12 in (5, 6)) + noise[n] for n in range(96)]
    )


def holdout_mae(rows):
    return np.mean(
        [abs(r.revenue - r.predicted_revenue) for r in rows if r.split == "test"]
    )


def test_boosting_outperforms_linear_model_on_seasonal_data(seasonal):
    boosting_mae, linear_mae = (
        holdout_mae(collect_predictions(seasonal, name)) for name in (BOOSTING, LINEAR)
    )
    assert boosting_mae < linear_mae / 2


def test_random_forest_matches_mllib_predictions_and_accuracy(seasonal):
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    vectors = assembler.transform(forecasting.build_lag_features(seasonal))
    mllib_forest = RandomForestRegressor(
        labelCol="revenue",
        predictionCol="predicted_revenue",
        numTrees=300,
        maxDepth=8,
        maxBins=128,
        minInstancesPerNode=2,
        featureSubsetStrategy="all",
        seed=1,
    ).fit(vectors.where("split = 'train'"))
    mllib_preds = mllib_forest.transform(vectors).orderBy("month_date").collect()
    forest_preds = collect_predictions(seasonal, FOREST)
    ratios = np.divide(
        *(
            [row.predicted_revenue for row in rows]
            for rows in (forest_preds, mllib_preds)
        )
    )
    assert np.abs(ratios - 1).mean() < 0.02
    linear_preds = collect_predictions(seasonal, LINEAR)
    assert (
        holdout_mae(forest_preds)
        <= holdout_mae(mllib_preds)
        < holdout_mae(linear_preds)
    )


@pytest.mark.parametrize("name", FITTERS)
def test_model_is_independent_of_holdout_data_and_partitioning(spark, monthly, name):
    revenues = [row.revenue for row in monthly.orderBy("month_date").collect()]
    original = collect_predictions(series(spark, revenues), name)
    altered = collect_predictions(
        series(spark, [*revenues[:-1], 1e9]).repartition(5), name
    )
    assert [row.predicted_revenue for row in altered] == [
        row.predicted_revenue for row in original
    ]


def test_ensembles_fit_training_data(spark, data_dir):
    for query in (queries.fit_boosting, queries.fit_random_forest):
        rows = query(spark, data_dir).collect()
        actual, fitted = np.array([row[2:] for row in rows if row.split == "train"]).T
        assert np.sqrt(np.mean((actual - fitted) ** 2)) < actual.std() / 2
    assert all(actual.min() <= row.predicted_revenue <= actual.max() for row in rows)


def test_r2_is_null_for_constant_revenue(spark):
    rows = [
        ("flat", 0.1, 0.3),
        ("flat", 0.1, -0.1),
        ("varied", 1.0, 1.0),
        ("varied", 3.0, 2.0),
    ]
    predictions = create_small_dataframe(
        spark, rows, "g string, revenue double, predicted_revenue double"
    )
    expected = [("flat", 2, 0.2, 0.2, None), ("varied", 2, 0.5, 0.5**0.5, 0.5)]
    assert_rows_equal(regression_metrics(predictions, "g"), expected)


def test_best_model_forecast_is_unchanged_after_save_and_load(spark, store, monthly):
    comparison = (
        forecasting.train_forecaster(store, monthly).orderBy("model_rank").collect()
    )
    assert [row.is_best for row in comparison] == [True, False, False]
    assert [row.rmse for row in comparison] == sorted(row.rmse for row in comparison)
    exported_rows = read_exported_csv(
        spark,
        store.output_path("forecaster_test_predictions"),
        "model_name string, revenue double, predicted_revenue double",
    ).collect()
    for row in comparison:
        errors = [
            abs(y_true - y_pred)
            for name, y_true, y_pred in exported_rows
            if name == row.model_name
        ]
        assert (row.test_rows, row.mae) == (len(errors), pytest.approx(np.mean(errors)))
    saved_model = store.load(forecasting.TASK)
    assert saved_model.model_name == comparison[0].model_name
    assert saved_model.metadata["rmse"] == comparison[0].rmse
    features = forecasting.build_lag_features(monthly)
    expected = forecasting.forecast(
        forecasting.fit_models(features, [saved_model.model_name]), features
    )
    actual = forecasting.forecast_with_saved_model(store, monthly)
    assert_rows_equal(actual, expected.select(actual.columns))
    first, second, third = actual.orderBy("time_idx").collect()
    expected_lags = (second.predicted_revenue, first.predicted_revenue, first.lag_1)
    assert (third.lag_1, third.lag_2, third.lag_3) == expected_lags


def test_model_ranking_breaks_ties_by_candidate_order(spark, store):
    comparison = forecasting.train_forecaster(store, series(spark, [8.0] * 12))
    assert_rows_equal(
        comparison["model_name", "model_rank"],
        [(LINEAR, 1), (FOREST, 2), (BOOSTING, 3)],
    )


@pytest.mark.parametrize(
    ("months", "models", "ahead"), [(0, 0, 0), (4, 0, 0), (5, 3, 0), (6, 3, 3)]
)
def test_training_and_forecasting_require_minimum_history(
    spark, store, months, models, ahead
):
    monthly = series(spark, [float(offset**2) for offset in range(months)])
    assert forecasting.train_forecaster(store, monthly).count() == models
    assert forecasting.forecast_with_saved_model(store, monthly).count() == ahead


def test_forecasting_without_saved_model_raises_file_not_found(store, monthly):
    with pytest.raises(FileNotFoundError, match="trained forecasting model"):
        forecasting.forecast_with_saved_model(store, monthly)


def test_backtest_matches_forecasts_on_truncated_history(spark):
    month_offsets = [*range(20), 21, 22]
    revenues = np.random.default_rng(1).uniform(50, 150, len(month_offsets)).tolist()
    history = dict(zip(map(month, month_offsets), revenues, strict=True))
    expected = [
        ("a:b", day, months_ahead, float(predicted), history[day])
        for holdout_months in (1, 2, 3, 4)
        for months_ahead, (day, predicted) in enumerate(
            reference_forecast(list(history.items())[:-holdout_months])[2].items(), 1
        )
        if day in history
    ]
    short_series = series(spark, revenues[:6])
    monthly = (
        series(spark, revenues, month_offsets).replace("all", "a:b").union(short_series)
    )
    actual = backtest.backtest_forecasts(monthly, [LINEAR], trials=4)
    assert_rows_equal(actual.drop("model_name"), expected)


def test_backtest_evaluates_all_models_on_same_months(monthly):
    errors = backtest.compute_forecast_errors(monthly, trials=2).collect()
    forecast_counts = {
        (row.model_name, row.months_ahead): row.forecasts for row in errors
    }
    assert forecast_counts == {
        (name, horizon): 3 - horizon for name in FITTERS for horizon in (1, 2)
    }
    assert all(0 < row.mae <= row.rmse * (1 + 1e-12) for row in errors)
