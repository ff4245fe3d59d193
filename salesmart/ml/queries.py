"""Query entry points that run the models and build their inputs from a data directory.

Queries that save models or result files use a new store in the session's shared directory.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from salesmart.datasets import CUSTOMERS, ORDERS, PAYMENTS
from salesmart.functions.dates import utc_now
from salesmart.ml import anomalies, backtest, forecasting, retraining, rfm, segmentation
from salesmart.ml.isolation_forest import fit_isolation_forest
from salesmart.ml.store import ModelStore
from salesmart.plans import sales
from salesmart.plans.silver import rebuild_silver
from salesmart.session import checkpoint_dataframe
from salesmart.sources.history import create_history_reader
from salesmart.sources.warehouse import Warehouse

STATE = "customer_state"


def _read_sales(
    spark: SparkSession, data_dir: str, *buyer_attributes: str
) -> DataFrame:
    return sales.delivered_sales(
        create_history_reader(spark, data_dir), *buyer_attributes
    )


def _read_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.monthly_series(_read_sales(spark, data_dir))


def _read_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.daily_series(_read_sales(spark, data_dir))


def _fit_predict_monthly(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    features = forecasting.build_lag_features(_read_monthly_series(spark, data_dir))
    predictions = forecasting.predict(
        forecasting.fit_models(features, [model_name]), features
    )
    return predictions.selectExpr("month_date", "split", "revenue", "predicted_revenue")


def delivered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders with their total payment and customer key."""
    return _read_sales(spark, data_dir, rfm.CUSTOMER_KEY)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue from paid, delivered orders per customer state."""
    return sales.monthly_revenue(_read_sales(spark, data_dir, STATE), STATE)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue from paid, delivered orders."""
    return sales.daily_revenue(_read_sales(spark, data_dir))


def revenue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of daily revenue per customer state."""
    return sales.revenue_stats(
        sales.daily_revenue(_read_sales(spark, data_dir, STATE), STATE), STATE
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly forecasting features with a chronological train/test split."""
    return forecasting.build_lag_features(_read_monthly_series(spark, data_dir)).drop(
        "series"
    )


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression and return actual and predicted monthly revenue."""
    return _fit_predict_monthly(spark, data_dir, forecasting.LINEAR)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest and return actual and predicted monthly revenue."""
    return _fit_predict_monthly(spark, data_dir, forecasting.FOREST)


def fit_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees and return actual and predicted monthly revenue."""
    return _fit_predict_monthly(spark, data_dir, forecasting.BOOSTING)


def select_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three revenue models on the latest months and save the best."""
    return forecasting.train_forecaster(
        ModelStore.scratch(spark), _read_monthly_series(spark, data_dir)
    )


def forecast_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the best revenue model, then load it and forecast three months."""
    store = ModelStore.scratch(spark)
    monthly = _read_monthly_series(spark, data_dir)
    forecasting.train_forecaster(store, monthly)
    return forecasting.forecast_with_saved_model(store, monthly)


def linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next three months of revenue with the linear model."""
    forecast_df = forecasting.run_linear_forecast(
        ModelStore.scratch(spark), _read_monthly_series(spark, data_dir)
    )
    return forecast_df.drop("best_model_name")


def forecast_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months with one linear model per customer state that has enough history."""
    return forecasting.forecast_by_state(create_history_reader(spark, data_dir))


def forecast_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual monthly revenue and the linear forecast with its prediction interval."""
    monthly = _read_monthly_series(spark, data_dir)
    model = forecasting.fit_models(
        forecasting.build_lag_features(monthly), [forecasting.LINEAR]
    )
    return forecasting.build_forecast_curve(monthly, checkpoint_dataframe(model))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each revenue model's backtest errors on recent months, one to three months ahead."""
    return backtest.compute_forecast_errors(_read_monthly_series(spark, data_dir))


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency, total spend and average order value."""
    return rfm.rfm_features(create_history_reader(spark, data_dir))


def standardize_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each customer's features and save the means and standard deviations for reuse."""
    customers = rfm_features(spark, data_dir)
    scaler = rfm.Scaler.fit(customers)
    ModelStore.scratch(spark).save(
        "rfm_scaling", {"features": rfm.FEATURES}, scaler=asdict(scaler)
    )
    return scaler.transform(customers).selectExpr(
        rfm.CUSTOMER_KEY, *rfm.SCALED_FEATURES
    )


def fit_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means for three to six clusters and return the centres, sizes and inertia."""
    return segmentation.segment_centres(rfm_features(spark, data_dir))


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of four segments."""
    store = ModelStore.scratch(spark)
    customers = rfm_features(spark, data_dir)
    return segmentation.segment_customers(store, customers).drop("best_model_name")


def named_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of four segments and add the segment's marketing name."""
    customers = rfm_features(spark, data_dir)
    return segmentation.assign_segment_names(
        segmentation.fit_segment_model(customers), customers
    )


def select_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three to six segments by silhouette score and save the best model."""
    return segmentation.train_segmentation(
        ModelStore.scratch(spark), rfm_features(spark, data_dir)
    )


def zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all days, flagging unusually low revenue by z-score."""
    return anomalies.run_zscore_detection(
        ModelStore.scratch(spark), _read_daily_series(spark, data_dir)
    )


def zscore_anomalies_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per customer state, flagging days far below that state's mean."""
    daily = sales.daily_revenue(_read_sales(spark, data_dir, STATE), STATE)
    return anomalies.flag_revenue_drops(daily, STATE)


def isolation_forest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all days, flagging the top 2% by anomaly score, whether revenue is high or low."""
    _, scored_df = fit_isolation_forest(
        _read_daily_series(spark, data_dir), "date", ["revenue"]
    )
    return scored_df


def select_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both daily anomaly detectors and save the one whose anomaly rate is closest to 2%."""
    return anomalies.train_detector(
        ModelStore.scratch(spark), _read_daily_series(spark, data_dir)
    )


def isolation_forest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all paid orders, flagging the top 2% by anomaly score as suspicious."""
    payments = create_history_reader(spark, data_dir)(PAYMENTS)
    return anomalies.flag_suspicious_orders(ModelStore.scratch(spark), payments)


def order_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose total payment is over three standard deviations from the mean."""
    return anomalies.find_order_value_outliers(
        create_history_reader(spark, data_dir)(PAYMENTS)
    )


def retrain_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver layer, then retrain, score, publish and report on all three models."""
    history_reader = create_history_reader(
        spark, data_dir, [ORDERS, PAYMENTS, CUSTOMERS]
    )
    warehouse = Warehouse.scratch(spark, history_reader)
    rebuild_silver(warehouse)
    return retraining.retrain_models(
        warehouse, ModelStore(spark, warehouse.root), utc_now()
    )
