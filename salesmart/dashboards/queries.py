"""Entry points for running dashboard queries on a data directory, via raw or stored gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.dashboards import board, estimates, reconciliation, reports
from salesmart.dashboards.star import LiveStar
from salesmart.dashboards.summaries import (
    SALES_SUMMARY,
    SummarizedStar,
    store_summaries,
)
from salesmart.datasets import CUSTOMERS, ITEMS, ORDER_DATASETS, ORDERS
from salesmart.operators.sets import row_counts_wide
from salesmart.plans.refresh import refresh_warehouse
from salesmart.plans.sales import delivered_sales
from salesmart.sources.history import create_history_reader
from salesmart.sources.warehouse import Warehouse


def _build_live_star(spark: SparkSession, data_dir: str) -> LiveStar:
    return LiveStar(create_history_reader(spark, data_dir))


def _build_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build a new warehouse from ``data_dir``. The result no longer depends on that directory."""
    scratch_warehouse = Warehouse.scratch(spark, create_history_reader(spark, data_dir))
    refresh_warehouse(scratch_warehouse, placeholder_ids=())
    return Warehouse(spark, scratch_warehouse.root)


def stored_gold_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and reconcile the star schema, write its summaries, then query all nine dashboards."""
    warehouse = _build_warehouse(spark, data_dir)
    reconciliation.check_stored_gold(warehouse)
    store_summaries(warehouse)
    return board.all_figures(SummarizedStar(warehouse))


def reconcile_stored_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize silver and gold, then reconcile the fact table's row counts and date keys."""
    return reconciliation.check_stored_gold(_build_warehouse(spark, data_dir))


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count, average order value and average review score."""
    return reports.sales_kpis(_build_live_star(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order count by purchase month."""
    return reports.monthly_trend(_build_live_star(spark, data_dir))


def mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month revenue growth."""
    return reports.mom_growth(_build_live_star(spark, data_dir))


def yoy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month with the same month of the prior year."""
    return reports.yoy_comparison(_build_live_star(spark, data_dir))


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order count by customer state."""
    return reports.revenue_by_state(_build_live_star(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product categories by revenue."""
    return reports.top_categories(_build_live_star(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, payment value and their shares by main payment type."""
    return reports.payment_mix(_build_live_star(spark, data_dir))


def service_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery rate, on-time rate and average review score."""
    return reports.service_quality(_build_live_star(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count by day of week, with weekday and weekend shares."""
    return reports.weekday_profile(_build_live_star(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's KPIs and rank within its state."""
    return reports.seller_scorecard(_build_live_star(spark, data_dir))


def dashboard_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the sales summary by month, state and category."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        SALES_SUMMARY, reports.sales_summary(_build_live_star(spark, data_dir))
    )
    return warehouse.read(SALES_SUMMARY)


def star_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line with its customer, seller and product attributes."""
    return reports.star_lookup(_build_live_star(spark, data_dir))


def date_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily line count and revenue for each of the five date roles."""
    return reports.date_lookup(_build_live_star(spark, data_dir))


def reconcile_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the fact table has one row per item and its date keys are in the date dimension."""
    star = _build_live_star(spark, data_dir)
    return reconciliation.reconcile_gold(star, star.read)


def reconcile_revenue_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue computed from prices, prices plus freight, and payments."""
    return reconciliation.reconcile_revenue_measures(_build_live_star(spark, data_dir))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct orders in each order table."""
    return reconciliation.table_counts(create_history_reader(spark, data_dir))


def table_counts_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the four order tables as a single wide row for monitoring."""
    read = create_history_reader(spark, data_dir)
    return row_counts_wide({dataset.name: read(dataset) for dataset in ORDER_DATASETS})


def approx_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by month and state, with subtotals and a grand total."""
    read = create_history_reader(spark, data_dir)
    return estimates.approx_buyers(read(ORDERS), read(CUSTOMERS))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value by month."""
    return estimates.approx_order_value_quantiles(
        delivered_sales(create_history_reader(spark, data_dir))
    )


def approx_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sellers and products with a large share of all items sold."""
    return estimates.approx_top_sellers(create_history_reader(spark, data_dir)(ITEMS))
