"""Sketch-based dashboard metrics, for cases where exact results would shuffle every id or value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.datasets import PURCHASE_TIME
from salesmart.functions.dates import month_start
from salesmart.operators.statistics import find_frequent_values
from salesmart.plans.sales import with_customer_attributes

# 2^14 registers give a standard error of 0.8%, and near-exact counts below a thousand.
HLL_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}
QUANTILE_ACCURACY = 2000

# Midpoint between a 0.5% share (always reported) and a 0.4% share (never reported).
HEAVY_HITTER_MIN_SHARE = 0.0045


def approx_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count order rows and estimate distinct buyers by month and state. Null keys mark totals.

    HyperLogLog sketches are built once at the finest grain, then merged to compute the totals.
    """
    dated_orders = orders.select(
        "customer_id", month_start(PURCHASE_TIME).alias("month_date")
    ).dropna()
    group_keys = ("month_date", "customer_state")
    sketches = (
        with_customer_attributes(
            dated_orders, customers, "customer_unique_id", "customer_state"
        )
        .where("customer_unique_id IS NOT NULL")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("order_rows"),
            F.hll_sketch_agg(F.xxhash64("customer_unique_id"), HLL_BITS).alias(
                "people"
            ),
        )
    )
    return sketches.cube(*group_keys).agg(
        F.sum("order_rows").alias("order_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("people")).alias("buyers"),
    )


def approx_order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Return monthly sale counts with approximate median and upper percentiles of order value."""
    percentiles = F.percentile_approx(
        "payment_value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        sales.where(F.col(PURCHASE_TIME).isNotNull())
        .groupBy(month_start(PURCHASE_TIME).alias("month_date"))
        .agg(
            F.count("*").alias("sale_count"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_top_sellers(items: DataFrame) -> DataFrame:
    """Find the sellers and products that each account for about 0.5% or more of items sold."""
    id_columns = [
        F.col("seller_id").alias("seller"),
        F.col("product_id").alias("product"),
    ]
    members = items.unpivot([], id_columns, "dimension", "member_id")
    return find_frequent_values(
        members, "dimension", "member_id", HEAVY_HITTER_MIN_SHARE
    )
