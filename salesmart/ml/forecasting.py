"""Monthly revenue forecasting from trend, calendar month and three lag features.

Inputs are keyed by a ``series`` column, such as a customer state. Spark fits and scores all series
in parallel, and overall revenue is treated as a single series.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmart.functions.dates import month_label
from salesmart.ml import regressors
from salesmart.ml.arrays import as_matrix
from salesmart.ml.metrics import REGRESSION_METRICS, regression_metrics
from salesmart.ml.store import SEED, ModelStore
from salesmart.operators.sets import union_all
from salesmart.plans.sales import delivered_sales, monthly_revenue
from salesmart.session import checkpoint_dataframe
from salesmart.sources.history import Reader

TASK = "forecasting"
SELECTION_METRIC = "rmse"
FORECAST_OUTPUT = "forecast"
LINEAR_FORECAST_OUTPUT = "linear_forecast"

LAGS = ("lag_1", "lag_2", "lag_3")
FEATURES = ("time_idx", "month_num", *LAGS)
TEST_FRACTION = 0.2
HORIZON = 3
MIN_MONTHS = 6
MIN_MONTHS_PER_STATE = 18
INTERVAL_RMSE_MULTIPLIER = 1.96

LINEAR = "linear_regression"
FOREST = "random_forest"
BOOSTING = "gradient_boosting"

# Candidate models, in tie-break order.
FITTERS = {
    LINEAR: regressors.fit_linear,
    FOREST: regressors.fit_random_forest,
    BOOSTING: regressors.fit_boosting,
}

MODEL_DDL = """series string, model_name string, train_rows int, intercept double,
    slopes array<double>,
    leaves array<struct<above: array<double>, up_to: array<double>, value: double>>"""


def monthly_series(sales: DataFrame, key: str | None = None) -> DataFrame:
    """Aggregate monthly revenue, overall or per ``key``. This is the only full scan of sales."""
    if key:
        monthly = monthly_revenue(sales, key).withColumnRenamed(key, "series")
    else:
        monthly = monthly_revenue(sales).withColumn("series", F.lit("all"))
    return checkpoint_dataframe(
        monthly.selectExpr("series", "month_date", "month_label", "revenue")
    )


def build_lag_features(
    monthly: DataFrame, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Build features from each series' fourth month onward, marking the latest months ``test``.

    Lags are row-based, so they skip months without sales.
    """
    series_window = Window.partitionBy("series")
    time_window = series_window.orderBy("month_date")
    lags = {
        name: F.lag("revenue", offset).over(time_window)
        for offset, name in enumerate(LAGS, 1)
    }
    usable_rows = f"(month_count - {len(LAGS)})"
    is_train = (
        f"time_idx - {len(LAGS)} < floor({usable_rows} * (1 - {test_fraction}BD))"
    )
    return (
        monthly.withColumns(
            {
                "time_idx": F.row_number().over(time_window) - 1,
                "month_num": F.month("month_date"),
                **lags,
                "month_count": F.count("*").over(series_window),
            }
        )
        .where(F.col("time_idx") >= len(LAGS))
        .withColumn("split", F.expr(f"if({is_train}, 'train', 'test')"))
        .drop("month_count")
    )


def fit_models(
    features: DataFrame, model_names: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Fit the given models on each series' ``train`` split. Return one row per series and model."""
    schema = StructType.fromDDL(MODEL_DDL)
    arrow_schema = to_arrow_schema(schema)

    def fit_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        series, name = (part.as_py() for part in key)
        values = as_matrix(
            group.sort_by("time_idx").select([*FEATURES, "revenue"]).columns
        )
        model = FITTERS[name](values[:, :-1], values[:, -1], seed)
        row = {
            "series": series,
            "model_name": name,
            "train_rows": len(group),
            **model._asdict(),
        }
        return pa.Table.from_pylist([row], arrow_schema)

    train_df = (
        features.where("split = 'train'")
        .selectExpr("series", "revenue", *FEATURES)
        .withColumn("model_name", F.explode(F.lit(list(model_names))))
    )
    if set(model_names) != {LINEAR}:
        # Tree fitting is CPU-heavy, but Spark would coalesce this small input into one partition.
        parallelism = features.sparkSession.sparkContext.defaultParallelism
        train_df = train_df.repartition(parallelism, "series", "model_name")
    return train_df.groupBy("series", "model_name").applyInArrow(fit_group, schema)


def _prediction() -> Column:
    """Build an expression that predicts revenue from a row's model and feature columns."""
    linear = " + ".join(
        f"slopes[{index}] * {name}" for index, name in enumerate(FEATURES)
    )
    in_leaf = " AND ".join(
        f"{name} > leaf.above[{index}] AND {name} <= leaf.up_to[{index}]"
        for index, name in enumerate(FEATURES)
    )
    trees = f"aggregate(leaves, 0D, (total, leaf) -> if({in_leaf}, total + leaf.value, total))"
    return F.expr(f"intercept + ({linear}) + {trees}")


def predict(models: DataFrame, features: DataFrame) -> DataFrame:
    """Score each feature row with every model for its series, adding ``predicted_revenue``."""
    return (
        features.join(models, "series")
        .withColumn("predicted_revenue", _prediction())
        .selectExpr(*features.columns, "model_name", "train_rows", "predicted_revenue")
    )


def forecast(
    models: DataFrame,
    features: DataFrame,
    horizon: int = HORIZON,
    min_months: int = MIN_MONTHS,
) -> DataFrame:
    """Forecast each series recursively, using each prediction as the next month's first lag.

    Series with sales in fewer than ``min_months`` months are skipped.
    """
    last_months = (
        features.groupBy("series")
        .agg(F.max(F.struct("month_date", "time_idx", "revenue", *LAGS)).alias("last"))
        .selectExpr("series", "last.*")
        .where(F.col("time_idx") + 1 >= min_months)
    )
    next_month = F.add_months("month_date", 1)
    next_month_features = {
        "month_date": next_month,
        "month_num": F.month(next_month),
        "time_idx": F.col("time_idx") + 1,
        **dict(zip(LAGS, map(F.col, ("revenue", *LAGS[:-1])), strict=True)),
    }
    steps = [f"step_{index}" for index in range(horizon)]
    state = last_months.join(models, "series")
    for step in steps:
        state = (
            state.withColumns(next_month_features)
            .withColumn("revenue", _prediction())
            .withColumn(step, F.struct("month_date", "time_idx", *LAGS, "revenue"))
        )
    forecast_df = state.select(
        "series", "model_name", "train_rows", F.inline(F.array(*steps))
    )
    return forecast_df.withColumn(
        "forecast_month", month_label("month_date")
    ).selectExpr(
        "series",
        "train_rows",
        "forecast_month",
        "month_date AS forecast_month_date",
        "time_idx",
        *LAGS,
        "revenue AS predicted_revenue",
        "model_name AS best_model_name",
    )


def forecast_by_state(read: Reader, model_name: str = LINEAR) -> DataFrame:
    """Forecast revenue with a separate model for each customer state that has enough history."""
    key = "customer_state"
    features = build_lag_features(monthly_series(delivered_sales(read, key), key))
    forecast_df = forecast(
        fit_models(features, [model_name]), features, min_months=MIN_MONTHS_PER_STATE
    )
    return forecast_df.selectExpr(
        f"series AS {key}", "forecast_month_date", "train_rows", "predicted_revenue"
    )


def _predict_test_split(models: DataFrame, features: DataFrame) -> DataFrame:
    return predict(models, features.where("split = 'test'")).drop("split", *LAGS)


def build_forecast_curve(monthly: DataFrame, models: DataFrame) -> DataFrame:
    """Return monthly actuals and the forecast with its prediction interval.

    The bounds are the forecast plus or minus ``INTERVAL_RMSE_MULTIPLIER`` times the test RMSE.
    """
    features = build_lag_features(monthly)
    test_metrics = regression_metrics(_predict_test_split(models, features), "series")
    forecast_df = (
        forecast(models, features)
        .join(test_metrics, "series")
        .selectExpr(
            "forecast_month_date AS month_date",
            "'forecast' AS kind",
            "predicted_revenue AS revenue",
            f"predicted_revenue - {INTERVAL_RMSE_MULTIPLIER} * rmse AS lower_bound",
            f"predicted_revenue + {INTERVAL_RMSE_MULTIPLIER} * rmse AS upper_bound",
        )
    )
    return union_all(
        [monthly.selectExpr("month_date", "'actual' AS kind", "revenue"), forecast_df]
    )


def train_forecaster(store: ModelStore, monthly: DataFrame) -> DataFrame:
    """Fit all candidates to the overall series, save the best and return their comparison.

    The best model has the lowest RMSE on the held-out latest months, and isn't refitted on them.
    """
    features = build_lag_features(monthly)
    models = checkpoint_dataframe(fit_models(features, list(FITTERS)))
    test_predictions = checkpoint_dataframe(_predict_test_split(models, features))
    tie_breaker = F.array_position(F.lit(list(FITTERS)), F.col("model_name"))
    rank_window = Window.partitionBy("series").orderBy(SELECTION_METRIC, tie_breaker)
    comparison = checkpoint_dataframe(
        regression_metrics(test_predictions, "series", "model_name", "train_rows")
        .withColumn("model_rank", F.row_number().over(rank_window))
        .withColumn("is_best", F.col("model_rank") == 1)
        .drop("series")
    )
    best_row = comparison.where("is_best").first()
    best = best_row.asDict() if best_row else {}
    is_best_model = F.col("model_name") == F.lit(best.get("model_name"))
    metadata = {
        "best_model_name": best.get("model_name"),
        "selection_metric": SELECTION_METRIC,
        **{name: best.get(name) for name in REGRESSION_METRICS},
        "features": FEATURES,
        "target": "revenue",
        "test_size": TEST_FRACTION,
    }
    store.save(TASK, metadata, model=models.where(is_best_model))
    test_predictions = test_predictions.drop("series", "train_rows")
    store.export(
        {
            "forecaster_comparison": comparison,
            "forecaster_test_predictions": test_predictions,
            "forecaster_test_predictions_best": test_predictions.where(is_best_model),
        }
    )
    return comparison


def load_best_model(store: ModelStore) -> DataFrame:
    """Load the model saved by ``train_forecaster``; empty if there were too few months to train."""
    return store.load(TASK).table("model", MODEL_DDL)


def forecast_with_saved_model(store: ModelStore, monthly: DataFrame) -> DataFrame:
    """Forecast with the saved model, without refitting it, and export the forecast."""
    forecast_df = forecast(load_best_model(store), build_lag_features(monthly))
    output_df = checkpoint_dataframe(forecast_df.drop("series", "train_rows"))
    store.export({FORECAST_OUTPUT: output_df})
    return output_df


def run_linear_forecast(store: ModelStore, monthly: DataFrame) -> DataFrame:
    """Fit, evaluate, save and apply the linear model in one job, and return its forecast."""
    features = build_lag_features(monthly)
    model = checkpoint_dataframe(fit_models(features, [LINEAR]))
    store.save(
        "linear_forecast",
        {"best_model_name": LINEAR, "features": FEATURES},
        model=model,
    )
    test_predictions = _predict_test_split(model, features).drop("series", "train_rows")
    forecast_df = checkpoint_dataframe(
        forecast(model, features).drop("series", "train_rows", "time_idx", *LAGS)
    )
    store.export(
        {
            "linear_test_predictions": test_predictions,
            "linear_test_metrics": regression_metrics(test_predictions, "model_name"),
            LINEAR_FORECAST_OUTPUT: forecast_df,
        }
    )
    return forecast_df
