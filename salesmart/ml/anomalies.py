"""Anomaly detection for daily revenue and orders, using z-scores and isolation forests."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from salesmart.ml.isolation_forest import (
    TREE_DDL,
    IsolationForest,
    fit_isolation_forest,
)
from salesmart.ml.metrics import anomaly_metrics
from salesmart.ml.store import ModelStore, SavedRun
from salesmart.operators.sets import union_with_label, union_all
from salesmart.operators.statistics import z_score
from salesmart.plans.gold import PAYMENT_DEFAULTS, payments_by_order
from salesmart.plans.sales import daily_revenue
from salesmart.session import checkpoint_dataframe, create_small_dataframe

TASK = "anomalies"
ORDERS_TASK = "suspicious_orders"
SELECTION_METRIC = "anomaly_ratio_closest_to_2_percent"
ANOMALIES_OUTPUT = "anomalies"
ZSCORE_OUTPUT = "zscore_anomalies"

Z_SCORE, FOREST = "z_score", "isolation_forest"

# Z-score thresholds for daily revenue drops and order totals, and the target share of days to flag.
DROP_ZSCORE_THRESHOLD = 2.5
OUTLIER_ZSCORE_THRESHOLD = 3.0
TARGET_RATIO = Fraction(2, 100)

ORDER_FEATURES = ("payment_value_total", "payment_count", "payment_installments_max")

_COMPARISON_DDL = """model_name string, total_points bigint, num_anomalies bigint,
    anomaly_ratio double, is_best boolean"""


def daily_series(sales: DataFrame) -> DataFrame:
    """Aggregate revenue by ``date``. This is the only full sales scan the daily detectors need."""
    return checkpoint_dataframe(daily_revenue(sales).drop("sale_count"))


def flag_revenue_drops(
    daily: DataFrame, *keys: str, threshold: float = DROP_ZSCORE_THRESHOLD
) -> DataFrame:
    """Add each day's ``z_score`` within its series, and flag the days below ``-threshold``.

    Revenue spikes are not flagged. A series has at most one row per calendar day.
    """
    series_window = Window.partitionBy(*keys)
    mean = F.avg("revenue").over(series_window)
    stddev = F.stddev_samp("revenue").over(series_window)
    score = F.coalesce(z_score(F.col("revenue"), mean, stddev), F.lit(0.0))
    scored = daily.select(*keys, "date", "revenue", score.alias("z_score"))
    return scored.withColumn("is_anomaly", (F.col("z_score") < -threshold).cast("int"))


def _with_model_name(df: DataFrame, model_name: str) -> DataFrame:
    return df.withColumn("model_name", F.lit(model_name))


def _build_daily_outputs(name: str, scored: DataFrame) -> dict[str, DataFrame]:
    return {name: scored, f"{name}_flagged": scored.where("is_anomaly = 1")}


def run_zscore_detection(store: ModelStore, daily: DataFrame) -> DataFrame:
    """Flag revenue drops, and export both the full results and the flagged subset."""
    scored = flag_revenue_drops(daily)
    store.export(_build_daily_outputs(ZSCORE_OUTPUT, _with_model_name(scored, Z_SCORE)))
    return scored


def save_forest(
    store: ModelStore, task: str, forest: IsolationForest, **metadata: str
) -> None:
    model_metadata = {
        "features": forest.columns,
        "threshold": forest.threshold,
        **metadata,
    }
    store.save(task, {"best_model_name": FOREST, **model_metadata}, forest=forest.trees)


def load_forest(run: SavedRun) -> IsolationForest:
    trees = run.table("forest", TREE_DDL)
    return IsolationForest(run.metadata["features"], trees, run.metadata["threshold"])


def train_detector(store: ModelStore, daily: DataFrame) -> DataFrame:
    """Run both detectors, save the one closest to the target anomaly ratio, and compare them.

    Ties go to the z-score detector because it is simpler.
    """

    def selection_key(row: Row) -> tuple[Fraction, bool]:
        return (
            abs(row.num_anomalies - TARGET_RATIO * row.total_points),
            row.model_name != Z_SCORE,
        )

    forest, forest_scored = fit_isolation_forest(daily, "date", ["revenue"])
    scored_by_model = {Z_SCORE: flag_revenue_drops(daily), FOREST: forest_scored}
    metrics = union_with_label(
        {name: anomaly_metrics(df) for name, df in scored_by_model.items()},
        "model_name",
    )
    ranked = sorted(metrics.collect(), key=selection_key)
    best_model = ranked[0].model_name
    if best_model == FOREST:
        save_forest(store, TASK, forest, selection_metric=SELECTION_METRIC)
    else:
        store.save(
            TASK, {"best_model_name": best_model, "selection_metric": SELECTION_METRIC}
        )
    comparison_rows = [(*row, row.model_name == best_model) for row in ranked]
    comparison = create_small_dataframe(store.spark, comparison_rows, _COMPARISON_DDL)
    store.export(
        {
            "detector_comparison": comparison.repartition(1),
            "detector_days": union_all(
                _with_model_name(df, name) for name, df in scored_by_model.items()
            ),
            **_build_daily_outputs(
                "detector_days_best",
                _with_model_name(scored_by_model[best_model], best_model),
            ),
        }
    )
    return comparison


def score_anomalies(store: ModelStore, daily: DataFrame) -> DataFrame:
    """Score daily revenue with the detector saved by ``train_detector``, and export the results.

    The z-score detector recomputes its statistics from ``daily``. The isolation forest reuses its
    saved trees and threshold.

    Raises:
        ValueError: If the saved detector type is unknown.
    """
    run = store.load(TASK)
    if run.model_name == Z_SCORE:
        scored = flag_revenue_drops(daily)
    elif run.model_name == FOREST:
        scored = load_forest(run).score(daily)
    else:
        raise ValueError(f"Unknown anomaly detector {run.model_name!r}")
    results = checkpoint_dataframe(
        _with_model_name(scored.select("date", "revenue", "is_anomaly"), run.model_name)
    )
    store.export(_build_daily_outputs(ANOMALIES_OUTPUT, results))
    return results


def flag_suspicious_orders(store: ModelStore, payments: DataFrame) -> DataFrame:
    """Score every paid order by its total, payment count and instalments, and save the forest."""
    orders = payments_by_order(payments).fillna(PAYMENT_DEFAULTS)
    features = checkpoint_dataframe(orders.selectExpr("order_id", *ORDER_FEATURES))
    forest, scored = fit_isolation_forest(features, "order_id", ORDER_FEATURES)
    save_forest(store, ORDERS_TASK, forest)
    return scored


def find_order_value_outliers(
    payments: DataFrame, threshold: float = OUTLIER_ZSCORE_THRESHOLD
) -> DataFrame:
    """Return the orders whose payment total has an absolute z-score above ``threshold``."""
    total = F.col("payment_value_total")
    totals = checkpoint_dataframe(payments_by_order(payments).select("order_id", total))
    mean, stddev = totals.agg(F.avg(total), F.stddev_samp(total)).first()
    score = z_score(total, F.lit(mean).cast("double"), F.lit(stddev).cast("double"))
    return totals.withColumn("z_score", score).where(F.abs("z_score") > threshold)
