from datetime import date, datetime

from salesmart.ml import publishing, queries, retraining
from salesmart.plans.silver import rebuild_silver
from salesmart.session import create_small_dataframe
from salesmart.tables import CUSTOMER_SEGMENTS, SALES_FORECAST
from tests.support import assert_rows_equal, create_reader

MONDAY = datetime(2025, 9, 1, 6)
NEXT_MONDAY = datetime(2025, 9, 8, 6)


def test_publish_forecast_appends_each_run_once(tmp_path, warehouse):
    path = tmp_path / "forecast.csv"
    path.write_text(
        "best_model_name,lag_1,forecast_month,forecast_month_date,predicted_revenue\n"
        "random_forest,1.0,2025-02,2025-02-01,0.30000000000000004\n"
    )
    for run_time in (MONDAY, NEXT_MONDAY, NEXT_MONDAY):
        publishing.publish_forecast(warehouse, str(path), run_time)
    row = (date(2025, 2, 1), date(2025, 2, 1), 0.1 + 0.2, "random_forest")
    assert sorted(warehouse.read(SALES_FORECAST).collect()) == [
        (*row, MONDAY),
        (*row, NEXT_MONDAY),
    ]


def test_segment_profile_uses_only_latest_run(spark, store, warehouse):
    assert publishing.segment_profile(warehouse).isEmpty()
    recencies = {"": 1, ' a,"b"\r\n\\': 3}
    for run_time, spend in ((NEXT_MONDAY, 8.0), (MONDAY, 1.0)):
        rows = [
            (*customer, 2, spend, spend / 2, 0, "kmeans_4")
            for customer in recencies.items()
        ]
        store.export(
            {
                "segments": create_small_dataframe(
                    spark, rows, publishing.SEGMENT_FILE_DDL
                )
            }
        )
        publishing.publish_segments(warehouse, store.output_path("segments"), run_time)
    stored = warehouse.read(CUSTOMER_SEGMENTS)["customer_unique_id", "recency"]
    assert_rows_equal(stored, [*recencies.items()] * 2)
    assert_rows_equal(
        publishing.segment_profile(warehouse), [(0, NEXT_MONDAY, 2, 2.0, 2.0, 8.0, 4.0)]
    )


def test_retraining_publishes_all_three_results(spark, small_data_dir):
    report = {
        row.task: row for row in queries.retrain_models(spark, small_data_dir).collect()
    }
    assert {task: row.published_rows for task, row in report.items()} == {
        "forecasting": 3,
        "segmentation": queries.rfm_features(spark, small_data_dir).count(),
        "anomalies": queries.daily_revenue(spark, small_data_dir).count(),
    }
    selectors = (
        queries.select_forecaster,
        queries.select_segmentation,
        queries.select_detector,
    )
    best_models = [
        query(spark, small_data_dir).where("is_best").first()[0] for query in selectors
    ]
    assert [row.best_model_name for row in report.values()] == best_models


def test_retraining_on_single_sale_publishes_only_one_anomaly_row(
    spark, warehouse, store
):
    sale = {
        "order_id": "o",
        "order_status": "delivered",
        "order_purchase_timestamp": MONDAY,
    }
    rebuild_silver(
        warehouse, create_reader(spark, shop_orders=[sale], order_payments=[sale])
    )
    assert_rows_equal(
        retraining.retrain_models(warehouse, store, MONDAY),
        [
            ("forecasting", "rmse", None, 0),
            ("segmentation", "silhouette_score", None, 0),
            ("anomalies", "anomaly_ratio_closest_to_2_percent", "z_score", 1),
        ],
    )
