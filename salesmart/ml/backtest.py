"""Rolling-origin backtesting of the revenue models on recent months.

Model selection predicts every test month from its actual lags. A published forecast is recursive:
it uses its own predictions as lags, so errors grow with the horizon. The backtest measures this.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.ml.forecasting import FITTERS, fit_models, forecast, build_lag_features
from salesmart.ml.metrics import regression_metrics

BACKTEST_FOLDS = 6


def backtest_forecasts(
    monthly: DataFrame,
    model_names: Sequence[str] = tuple(FITTERS),
    trials: int = BACKTEST_FOLDS,
) -> DataFrame:
    """Fit and forecast each series with its last 1, 2, ..., ``trials`` months held out.

    Each truncated series is fitted as a separate series, so all folds run in parallel. Only
    forecast months that had sales are returned, each with its actual ``revenue``.
    """
    recency_window = Window.partitionBy("series").orderBy(F.desc("month_date"))
    training_folds = (
        monthly.withColumn("age", F.row_number().over(recency_window))
        .withColumn("withheld", F.explode(F.sequence(F.lit(1), F.lit(trials))))
        .where("age > withheld")
        .selectExpr("concat(withheld, ':', series) AS series", "month_date", "revenue")
    )
    features = build_lag_features(training_folds)
    horizon_window = Window.partitionBy("series", "best_model_name").orderBy(
        "forecast_month_date"
    )
    predictions = forecast(fit_models(features, model_names), features).select(
        F.expr("substring(series, instr(series, ':') + 1) AS series"),
        F.col("forecast_month_date").alias("month_date"),
        F.col("best_model_name").alias("model_name"),
        F.row_number().over(horizon_window).alias("months_ahead"),
        "predicted_revenue",
    )
    actuals = monthly.select("series", "month_date", "revenue")
    return predictions.join(actuals, ["series", "month_date"])


def compute_forecast_errors(
    monthly: DataFrame, trials: int = BACKTEST_FOLDS
) -> DataFrame:
    """Compute the backtest MAE and RMSE for each model and forecast horizon."""
    forecasts = backtest_forecasts(monthly, trials=trials)
    errors = regression_metrics(forecasts, "model_name", "months_ahead")
    return errors.withColumnRenamed("test_rows", "forecasts").drop("r2")
