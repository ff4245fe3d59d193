"""Gold layer: the fact table at order item grain, and its dimensions."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.datasets import ITEMS, ORDERS, PAYMENTS, PRODUCTS, REVIEWS, Dataset
from salesmart.functions.dates import date_key
from salesmart.functions.measures import money_sum, round_score
from salesmart.operators.joins import skew_join, flag_matches, lookup_join
from salesmart.operators.keys import split_duplicate_candidates
from salesmart.plans.dimensions import dimension, store_calendar
from salesmart.session import run_in_parallel
from salesmart.sources.history import Reader
from salesmart.sources.warehouse import Warehouse
from salesmart.tables import (
    DIMENSIONS,
    FACT,
    FACT_REVISIONS,
    GOLD_RELEASE,
    PRODUCT_CATEGORIES,
    SILVER_RELEASE,
    Table,
)

# The source timestamp column for each role of the role-playing date dimension.
DATE_ROLES = {
    "purchase": "order_purchase_timestamp",
    "approved": "order_approved_at",
    "delivered_carrier": "order_delivered_carrier_date",
    "delivered_customer": "order_delivered_customer_date",
    "estimated_delivery": "order_estimated_delivery_date",
}
DATE_KEYS = {role: f"{role}_date_key" for role in DATE_ROLES}

# Defaults for orders without payments or reviews, and the payment type the initial load assumes.
PAYMENT_DEFAULTS = {
    "payment_value_total": 0.0,
    "payment_installments_max": 1,
    "payment_type_main": "unknown",
}
REVIEW_DEFAULTS = {"review_score": 0}
FIRST_LOAD_PAYMENT_TYPE = "credit_card"


def payments_by_order(payments: DataFrame) -> DataFrame:
    """Aggregate payments per order. The main type is the first non-null type in sequence order."""
    sequence_and_type = F.when(
        F.col("payment_type").isNotNull(),
        F.struct("payment_sequential", "payment_type"),
    )
    return payments.groupBy("order_id").agg(
        F.count("*").alias("payment_count"),
        money_sum("payment_value").alias("payment_value_total"),
        F.max("payment_installments").alias("payment_installments_max"),
        F.min(sequence_and_type)["payment_type"].alias("payment_type_main"),
    )


def reviews_by_order(reviews: DataFrame) -> DataFrame:
    """Aggregate reviews per order, with both the exact and the rounded mean score."""
    mean_score = F.avg("review_score")
    return reviews.groupBy("order_id").agg(
        F.count("*").alias("review_count"),
        mean_score.alias("mean_review_score"),
        round_score(mean_score).alias("review_score"),
    )


def build_order_summary(read: Reader) -> DataFrame:
    """Return payment and review aggregates for each order id, including orders without items."""
    return (
        read(ORDERS)
        .select("order_id")
        .distinct()
        .join(payments_by_order(read(PAYMENTS)), "order_id", "left")
        .join(reviews_by_order(read(REVIEWS)), "order_id", "left")
        .fillna(
            {
                "payment_count": 0,
                "review_count": 0,
                **PAYMENT_DEFAULTS,
                **REVIEW_DEFAULTS,
            }
        )
        .drop("payment_type_main")
    )


def orders_with_date_keys(orders: DataFrame) -> DataFrame:
    """Select the order columns for the fact table, converting the five timestamps to date keys."""
    date_keys = (
        date_key(column).alias(DATE_KEYS[role]) for role, column in DATE_ROLES.items()
    )
    return orders.select("order_id", "customer_id", "order_status", *date_keys)


def build_fact_order_items(
    read: Reader, placeholder_ids: Sequence[str] = (), first_load: bool = False
) -> DataFrame:
    """Join each item to its order's dates, status, payment summary and review score.

    Payments and reviews are aggregated before the join to avoid fan-out. Their measures repeat on
    every row of an order, so deduplicate to one row per order before summing them.

    Args:
        placeholder_ids: Placeholders for a missing order id, which are excluded from the join.
        first_load: Use the simplified initial-load rules: the payment type is always credit card,
            the mean score is truncated instead of rounded, and unpaid orders have 0 installments.
    """
    orders, items = read(ORDERS), read(ITEMS)
    if placeholder_ids:
        has_valid_id = ~F.col("order_id").isin(*placeholder_ids)
        orders = orders.where(has_valid_id)
        items = items.where(has_valid_id)
    enriched_orders = orders_with_date_keys(orders)
    for summary in (payments_by_order(read(PAYMENTS)), reviews_by_order(read(REVIEWS))):
        enriched_orders = lookup_join(enriched_orders, summary, "order_id", like=orders)
    if first_load:
        enriched_orders = enriched_orders.withColumns(
            {
                "payment_type_main": F.lit(FIRST_LOAD_PAYMENT_TYPE),
                "review_score": F.col("mean_review_score").cast("int"),
                "payment_installments_max": F.coalesce(
                    "payment_installments_max", F.lit(0)
                ),
            }
        )
    enriched_orders = enriched_orders.fillna({**PAYMENT_DEFAULTS, **REVIEW_DEFAULTS})
    order_items = skew_join(
        _select_fact_columns(items),
        _select_fact_columns(enriched_orders),
        ["order_id"],
        left_like=items,
        right_like=orders,
    )
    return _select_fact_columns(order_items)


def _select_fact_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(*(name for name in FACT.columns if name in df.columns))


def store_fact(
    warehouse: Warehouse,
    fact: DataFrame,
    dimensions: Mapping[Table, DataFrame] | None = None,
) -> None:
    """Atomically replace the fact table and any dimensions, and invalidate streaming revisions."""
    staged = warehouse.draft({FACT: fact, **(dimensions or {})})
    warehouse.publish({**staged, FACT_REVISIONS: staged[FACT]})


def read_fact(warehouse: Warehouse) -> DataFrame:
    """Read the current fact table: the last full build merged with any later order revisions."""
    warehouse = warehouse.pinned(GOLD_RELEASE)
    base_df = warehouse.read_built(FACT)
    if not warehouse.loads(FACT_REVISIONS):
        return base_df
    flagged = flag_matches(
        base_df, warehouse.read(FACT_REVISIONS), "order_id", flag="is_revised"
    )
    unchanged = _select_fact_columns(flagged.where("NOT is_revised"))
    return unchanged.unionByName(warehouse.read_latest(FACT_REVISIONS))


def build_dimensions_from_silver(
    warehouse: Warehouse, placeholder_ids: Sequence[str] = ()
) -> dict[Table, DataFrame]:
    """Build the customer, seller and product dimensions, excluding placeholder ids."""
    warehouse = warehouse.pinned(SILVER_RELEASE)

    def build_dimension(dataset: Dataset) -> DataFrame:
        if dataset is PRODUCTS:
            return warehouse.read_built(PRODUCT_CATEGORIES)
        unique_df, candidates = split_duplicate_candidates(
            warehouse.silver(dataset), dataset.key
        )
        deduplicated = dimension(lambda _: candidates, dataset)
        return unique_df.select(*deduplicated.columns).union(deduplicated)

    return {
        table: build_dimension(dataset).where(
            ~F.col(dataset.id_column).isin(list(placeholder_ids))
        )
        for dataset, table in DIMENSIONS.items()
    }


def rebuild_gold(
    warehouse: Warehouse, placeholder_ids: Sequence[str] = (), first_load: bool = False
) -> None:
    """Rebuild the fact and dimension tables from one silver snapshot and publish atomically."""
    snapshot = warehouse.pinned(SILVER_RELEASE)
    fact = build_fact_order_items(snapshot.silver, placeholder_ids, first_load)
    dimensions = build_dimensions_from_silver(snapshot, placeholder_ids)
    store_gold = partial(store_fact, warehouse, fact, dimensions)
    run_in_parallel(
        warehouse.spark, operator.call, [store_gold, partial(store_calendar, warehouse)]
    )
