"""Reporting jobs that query the warehouse tables."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from salesmart.dashboards import board, estimates, reconciliation, reports, summaries
from salesmart.dashboards.star import Star, StoredStar
from salesmart.datasets import CUSTOMERS, ITEMS, ORDERS, PAYMENTS
from salesmart.jobs.options import job, option, flag_option
from salesmart.ml import anomalies, backtest, forecasting, publishing, segmentation
from salesmart.ml.retraining import FORECASTING, SEGMENTATION
from salesmart.ml.store import ModelStore
from salesmart.plans import compaction, export, quality, refresh, setup, silver
from salesmart.plans.bronze import REJECTED_RECORDS
from salesmart.plans.sales import (
    daily_revenue,
    delivered_sales,
    monthly_revenue,
    revenue_stats,
)
from salesmart.session import create_small_dataframe
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming import constrained, monitoring
from salesmart.streaming.alerts import PAYMENT_ALERTS
from salesmart.streaming.bronze import REJECTED_MESSAGES

STATE = "customer_state"

OPERATIONAL_TABLES = (
    REJECTED_RECORDS,
    REJECTED_MESSAGES,
    constrained.OUTCOMES,
    constrained.INVALID_MESSAGES,
    constrained.LATE_MESSAGES,
    constrained.DEAD_LETTERS,
    PAYMENT_ALERTS,
    quality.QUALITY_REPORT,
    reconciliation.GOLD_CHECKS,
    summaries.SALES_SUMMARY,
    summaries.ORDER_TOTALS,
)


def _daily_revenue_by_state(warehouse: Warehouse) -> DataFrame:
    return daily_revenue(delivered_sales(warehouse.silver, STATE), STATE)


def _forecast_curve(warehouse: Warehouse) -> DataFrame:
    model = forecasting.load_best_model(ModelStore(warehouse.spark, warehouse.root))
    return forecasting.build_forecast_curve(
        FORECASTING.prepare(warehouse.silver), model
    )


def _named_segments(warehouse: Warehouse) -> DataFrame:
    model = segmentation.SegmentModel.load(ModelStore(warehouse.spark, warehouse.root))
    return segmentation.assign_segment_names(
        model, SEGMENTATION.prepare(warehouse.silver)
    )


DASHBOARDS: dict[str, Callable[[Star], DataFrame]] = {
    "all-dashboards": board.all_figures,
    "sales-kpis": reports.sales_kpis,
    "monthly-trend": reports.monthly_trend,
    "mom-growth": reports.mom_growth,
    "yoy-comparison": reports.yoy_comparison,
    "revenue-by-state": reports.revenue_by_state,
    "revenue-by-month-and-state": reports.revenue_by_month_and_state,
    "top-categories": reports.top_categories,
    "payment-mix": reports.payment_mix,
    "service-quality": reports.service_quality,
    "weekday-profile": reports.weekday_profile,
    "seller-scorecard": reports.seller_scorecard,
    "star-lookup": reports.star_lookup,
    "date-lookup": reports.date_lookup,
    "revenue-measures": reconciliation.reconcile_revenue_measures,
}

OTHER_REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "reconcile-gold": reconciliation.check_stored_gold,
    "buyers": lambda wh: estimates.approx_buyers(
        wh.silver(ORDERS), wh.silver(CUSTOMERS)
    ),
    "order-values": lambda wh: estimates.approx_order_value_quantiles(
        delivered_sales(wh.silver)
    ),
    "top-sellers": lambda wh: estimates.approx_top_sellers(wh.silver(ITEMS)),
    "monthly-revenue": lambda wh: monthly_revenue(
        delivered_sales(wh.silver, STATE), STATE
    ),
    "revenue-stats": lambda wh: revenue_stats(_daily_revenue_by_state(wh), STATE),
    "revenue-drops-by-state": lambda wh: anomalies.flag_revenue_drops(
        _daily_revenue_by_state(wh), STATE
    ),
    "order-value-outliers": lambda wh: anomalies.find_order_value_outliers(
        wh.silver(PAYMENTS)
    ),
    "forecast-by-state": lambda wh: forecasting.forecast_by_state(wh.silver),
    "forecast-curve": _forecast_curve,
    "forecast-backtest": lambda wh: backtest.compute_forecast_errors(
        FORECASTING.prepare(wh.silver)
    ),
    "segment-profile": publishing.segment_profile,
    "named-segments": _named_segments,
    "table-counts": lambda wh: reconciliation.table_counts(wh.bronze),
    "store-counts": monitoring.store_counts,
    "ingest-audit": monitoring.ingest_audit,
    "partition-progress": monitoring.partition_progress,
    "released-orphans": constrained.released_orphans,
    "dead-letters": lambda wh: wh.read(constrained.DEAD_LETTERS),
    "order-batches": lambda wh: export.assign_order_batches(wh.bronze(ORDERS)),
    "publish-runs": export.publish_report,
    "silver-summary": silver.silver_summary,
    "fact-summary": refresh.refresh_report,
    "layer-contents": compaction.layer_contents,
    "superseded-paths": lambda wh: create_small_dataframe(
        wh.spark, zip(wh.superseded_paths()), "path string"
    ),
}

REPORTS = [*DASHBOARDS, *OTHER_REPORTS]


def _build_report(warehouse: Warehouse, args: Namespace) -> DataFrame:
    has_date_filter = args.since or args.until
    if args.name in OTHER_REPORTS:
        if has_date_filter or args.from_summary:
            raise ValueError(f"{args.name} takes neither a period nor --from-summary")
        return OTHER_REPORTS[args.name](warehouse)
    if not args.from_summary:
        return DASHBOARDS[args.name](StoredStar(warehouse, args.since, args.until))
    if has_date_filter:
        raise ValueError(
            "The summaries hold whole months, so they can't be cut to a period"
        )
    return DASHBOARDS[args.name](summaries.SummarizedStar(warehouse))


@job(
    option("name", "which report", choices=REPORTS),
    option(
        "--since", "a sales dashboard's first purchase day", type=date.fromisoformat
    ),
    option("--until", "a sales dashboard's last purchase day", type=date.fromisoformat),
    flag_option("--from-summary", "answer from what summarize-sales last stored"),
)
def report(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Show a dashboard or monitoring report."""
    df = _build_report(warehouse, args)
    return df if args.output else df.orderBy(*df.columns)


@job()
def summarize_sales(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the order-level and month/state/category aggregates that speed up dashboards."""
    summaries.store_summaries(warehouse)


@job(option("statement", "a Spark SQL query"))
def sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run Spark SQL over the warehouse's tables."""
    setup.register_views(warehouse, *OPERATIONAL_TABLES)
    return warehouse.spark.sql(args.statement)
