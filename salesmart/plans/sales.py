"""Sales (delivered and paid orders) and their revenue time series, the input to every model.

Sales are derived from the order tables because the fact table omits orders with no items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.datasets import CUSTOMERS, ORDERS, PAYMENTS, PURCHASE_TIME
from salesmart.functions.dates import month_label, month_start
from salesmart.functions.measures import money_sum
from salesmart.operators.joins import lookup_join
from salesmart.plans.dimensions import UNKNOWN
from salesmart.sources.history import Reader


def filter_delivered_orders(orders_df: DataFrame) -> DataFrame:
    """Return the order ID, customer ID and purchase time where status is exactly ``delivered``."""
    delivered_df = orders_df.where("order_status = 'delivered'")
    return delivered_df.selectExpr("order_id", "customer_id", PURCHASE_TIME)


def with_customer_attributes(
    df: DataFrame,
    customers_df: DataFrame,
    *attributes: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join customer attributes, taking the minimum non-null value of each per ``customer_id``.

    ``customer_unique_id``, which identifies the person, may remain null. A missing state defaults
    to ``UNKNOWN``.
    """
    min_exprs = (F.min(name).alias(name) for name in attributes)
    lookup_df = customers_df.groupBy("customer_id").agg(*min_exprs)
    enriched_df = lookup_join(df, lookup_df, "customer_id", like=like)
    if "customer_state" in attributes:
        enriched_df = enriched_df.fillna({"customer_state": UNKNOWN})
    return enriched_df.selectExpr(*df.columns, *attributes)


def delivered_sales(read: Reader, *customer_attributes: str) -> DataFrame:
    """Return delivered order rows that have payments, with the total as ``payment_value``."""
    delivered_df = filter_delivered_orders(read(ORDERS))
    totals_df = (
        read(PAYMENTS)
        .groupBy("order_id")
        .agg(money_sum("payment_value").alias("payment_value"))
    )
    sales_df = lookup_join(delivered_df, totals_df, "order_id", how="inner")
    if not customer_attributes:
        return sales_df
    return with_customer_attributes(
        sales_df, read(CUSTOMERS), *customer_attributes, like=delivered_df
    )


def _aggregate_revenue(sales_df: DataFrame, *keys: Column | str) -> DataFrame:
    return (
        sales_df.where(f"{PURCHASE_TIME} IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("sale_count"),
            money_sum("payment_value").alias("revenue"),
        )
    )


def monthly_revenue(sales_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate sale count and revenue by purchase month and ``keys``, omitting empty months."""
    monthly_df = _aggregate_revenue(
        sales_df, *keys, month_start(PURCHASE_TIME).alias("month_date")
    )
    label = month_label("month_date").alias("month_label")
    return monthly_df.select(*keys, "month_date", label, "sale_count", "revenue")


def daily_revenue(sales_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate sale count and revenue by purchase date and ``keys``, omitting empty days."""
    return _aggregate_revenue(sales_df, *keys, F.to_date(PURCHASE_TIME).alias("date"))


def revenue_stats(daily_df: DataFrame, *keys: str) -> DataFrame:
    """Compute each revenue series' day count, date range, mean and sample standard deviation."""
    return daily_df.groupBy(*keys).agg(
        F.count("*").alias("day_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.avg("revenue").alias("mean_revenue"),
        F.stddev_samp("revenue").alias("stddev_revenue"),
    )
