"""Reconciliation checks for the star schema."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.dashboards.reports import date_lookup
from salesmart.dashboards.star import Star, StoredStar
from salesmart.datasets import ITEMS, ORDER_DATASETS, ORDERS
from salesmart.functions.dates import NO_DATE_KEY
from salesmart.functions.measures import money_sum
from salesmart.operators.sets import row_counts, union_with_label, union_all
from salesmart.plans.gold import DATE_KEYS
from salesmart.sources.history import Reader
from salesmart.sources.warehouse import Warehouse
from salesmart.tables import SILVER_RELEASE, Table

log = logging.getLogger(__name__)

AMOUNT_TOLERANCE = 0.005

GOLD_CHECKS = Table(
    "gold_checks",
    "check_name string, expected bigint, actual bigint, passed boolean",
    release="gold_checks",
)


def table_counts(read: Reader) -> DataFrame:
    """Count rows and distinct orders in each of the four order tables."""
    tables = {dataset.name: read(dataset) for dataset in ORDER_DATASETS}
    return row_counts(tables, F.count_distinct("order_id").alias("order_count"))


def reconcile_gold(star: Star, read_silver: Reader) -> DataFrame:
    """Reconcile the fact table with its source items, and its date keys with the date dimension.

    Orphaned items reduce the row count and duplicate orders inflate it. The two can cancel out, so
    each is checked separately. Failures are reported in the result rather than raised.
    """
    order_ids = {
        "item": read_silver(ITEMS).select("order_id"),
        "order": read_silver(ORDERS).select("order_id"),
    }
    counts_by_order = (
        union_with_label(order_ids, "kind")
        .groupBy("order_id")
        .agg(
            F.expr("count_if(kind = 'item') AS items"),
            F.expr("count_if(kind = 'order') AS sent"),
        )
    )
    # Maps each check name to the expressions summed for its (expected, actual) values.
    checks = {
        "row_count": ("items", "if(date_role = 'purchase', line_count, 0)"),
        "items_with_order": ("items", "if(sent >= 1, items, 0)"),
        "items_with_single_order": ("items", "if(sent = 1, items, 0)"),
    }
    for role, key in DATE_KEYS.items():
        checks[key] = (
            f"if(date_role = '{role}' AND date_key <> {NO_DATE_KEY}, line_count, 0)",
            f"if(date_role = '{role}' AND full_date IS NOT NULL, line_count, 0)",
        )
    results_sql = ", ".join(
        f"""struct('{name}' AS check_name, coalesce(sum({expected}), 0) AS expected,
        coalesce(sum({actual}), 0) AS actual)"""
        for name, (expected, actual) in checks.items()
    )
    return (
        union_all([counts_by_order, date_lookup(star)])
        .selectExpr(f"array({results_sql}) AS results")
        .select(F.inline("results"))
        .withColumn("passed", F.col("expected") == F.col("actual"))
    )


def check_stored_gold(warehouse: Warehouse) -> DataFrame:
    """Reconcile stored gold against stored silver, write the results and log any failures."""
    read_silver = warehouse.pinned(SILVER_RELEASE).silver
    warehouse.replace(GOLD_CHECKS, reconcile_gold(StoredStar(warehouse), read_silver))
    checks = warehouse.read(GOLD_CHECKS)
    for name, expected, actual, _ in checks.where("NOT passed").collect():
        log.info(
            "The stored fact fails the check %s: %d instead of %d",
            name,
            actual,
            expected,
        )
    return checks


def reconcile_revenue_measures(star: Star) -> DataFrame:
    """Compare monthly revenue computed from prices, prices plus freight, and payments.

    ``payment_per_line`` shows the double counting caused by summing the fact table's payment
    column, which repeats the order total on every line.
    """
    orders = (
        star.orders("month_date", "payment_value_total")
        .where("month_date IS NOT NULL")
        .withColumn("gap", F.expr("abs(payment_value_total - revenue)"))
    )
    return orders.groupBy("month_date").agg(
        F.count("*").alias("order_count"),
        money_sum("price_total").alias("price_revenue"),
        money_sum("revenue").alias("gross_revenue"),
        money_sum("payment_value_total").alias("payment_revenue"),
        money_sum("payment_value_total", times="line_count").alias("payment_per_line"),
        F.count_if(F.col("gap") > AMOUNT_TOLERANCE).alias("mismatched_orders"),
    )
