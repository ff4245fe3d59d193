"""Sales reports. Revenue is price plus freight over all order lines, regardless of order status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.dashboards.star import Star
from salesmart.datasets import SELLERS
from salesmart.functions import dates
from salesmart.functions.measures import money_sum
from salesmart.operators.ordering import with_rank
from salesmart.plans.dimensions import UNKNOWN
from salesmart.plans.gold import DATE_KEYS

CATEGORY = "product_category_name_english"
TOP_CATEGORIES = 10


def _revenue() -> Column:
    return money_sum("revenue").alias("revenue")


def _line_count() -> Column:
    return F.expr("sum(line_count) AS line_count")


def _order_count() -> Column:
    return F.expr("count(*) AS order_count")


def _mean_score() -> Column:
    """Average the review scores, excluding 0, which marks an order with no review."""
    return F.expr(
        "avg(review_score) FILTER (WHERE review_score > 0) AS avg_review_score"
    )


def _share_of_total(column: str) -> Column:
    """Return each row's share of the total. The unpartitioned window suits only small results."""
    return F.expr(f"try_divide({column}, sum({column}) OVER ())")


def _lag_months(column: str, months: int) -> Column:
    """Return the value exactly ``months`` calendar months earlier, or null if that month is absent."""
    month_index = F.year("month_date") * 12 + F.month("month_date")
    return F.max(column).over(
        Window.orderBy(month_index).rangeBetween(-months, -months)
    )


def _growth_rate(baseline_column: str) -> Column:
    return F.expr(f"try_divide(revenue - {baseline_column}, {baseline_column})")


def sales_kpis(star: Star) -> DataFrame:
    """Return one row: revenue, order count, average order value and mean score of reviewed orders."""
    totals = star.orders("review_score").agg(_revenue(), _order_count(), _mean_score())
    return totals.selectExpr(
        "revenue",
        "order_count",
        "try_divide(revenue, order_count) AS avg_order_value",
        "avg_review_score",
    )


def monthly_trend(star: Star) -> DataFrame:
    """Return revenue, order count and average order value for each purchase month with sales."""
    return star.months().selectExpr(
        "year(month_date) AS year",
        "month(month_date) AS month",
        "revenue",
        "order_count",
        "revenue / order_count AS avg_order_value",
    )


def mom_growth(star: Star) -> DataFrame:
    """Return monthly revenue and its growth over the previous calendar month, as a fraction."""
    return (
        star.months()
        .select(
            "month_date", "revenue", _lag_months("revenue", 1).alias("previous_revenue")
        )
        .withColumn("growth", _growth_rate("previous_revenue"))
    )


def yoy_comparison(star: Star) -> DataFrame:
    """Compare monthly revenue and order count with the same month of the prior year."""
    prior_year_columns = {
        "prior_year_revenue": _lag_months("revenue", 12),
        "prior_year_orders": _lag_months("order_count", 12),
    }
    comparison_df = star.months().drop("line_count").withColumns(prior_year_columns)
    return comparison_df.withColumn("growth", _growth_rate("prior_year_revenue"))


def revenue_by_state(star: Star) -> DataFrame:
    """Return revenue, order count and share of total revenue by customer state."""
    orders_by_state = star.orders("customer_state").groupBy("customer_state")
    return orders_by_state.agg(_revenue(), _order_count()).withColumn(
        "revenue_share", _share_of_total("revenue")
    )


def revenue_by_month_and_state(star: Star) -> DataFrame:
    """Return line count, order count and revenue by purchase month and customer state."""
    return star.months("customer_state").selectExpr(
        "month_date", "customer_state", "line_count", "order_count", "revenue"
    )


def top_categories(star: Star, count: int = TOP_CATEGORIES) -> DataFrame:
    """Return the top categories by revenue with their line counts, breaking ties by name."""
    sort_keys = [F.round("revenue", 2).desc(), "category"]
    top_df = (
        star.subtotals(CATEGORY)
        .groupBy(F.col(CATEGORY).alias("category"))
        .agg(_revenue(), _line_count())
        .orderBy(*sort_keys)
        .limit(count)
    )
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("category_rank"), "*"
    )


def payment_mix(star: Star) -> DataFrame:
    """Return order count and payment value by main payment type, counted per order, not per item."""
    return (
        star.orders("payment_type_main", "payment_value_total")
        .groupBy(F.col("payment_type_main").alias("payment_type"))
        .agg(_order_count(), money_sum("payment_value_total").alias("payment_value"))
        .withColumns(
            {
                "order_share": _share_of_total("order_count"),
                "value_share": _share_of_total("payment_value"),
            }
        )
    )


def service_quality(star: Star) -> DataFrame:
    """Return one row with the delivery rate, on-time delivery rate and average review score.

    An order with multiple versions counts as delivered or on time if any of its versions is.
    """
    orders = (
        star.orders("is_delivered", "is_on_time", "review_score")
        .groupBy("order_id", "review_score")
        .agg(
            F.max("is_delivered").alias("is_delivered"),
            F.max("is_on_time").alias("is_on_time"),
        )
    )
    return orders.agg(
        _order_count(),
        F.expr("avg(int(is_delivered)) AS delivered_rate"),
        F.expr("count(is_on_time) AS dated_orders"),
        F.expr("avg(int(is_on_time)) AS on_time_rate"),
        _mean_score(),
    )


def weekday_profile(star: Star) -> DataFrame:
    """Return order count and revenue by day of week, with weekday and weekend order shares."""
    # 2024-01-01 was a Monday, so days 1-7 of that month map directly to day_of_week.
    reference_date = F.expr("make_date(2024, 1, day_of_week)")
    return (
        star.orders("day_of_week")
        .where("day_of_week IS NOT NULL")
        .groupBy("day_of_week")
        .agg(_order_count(), _revenue())
        .select(
            "day_of_week",
            dates.day_name(reference_date).alias("day_name"),
            dates.is_weekend(reference_date).alias("is_weekend"),
            "order_count",
            "revenue",
            _share_of_total("order_count").alias("order_share"),
        )
        .withColumn(
            "day_type_share",
            F.sum("order_share").over(Window.partitionBy("is_weekend")),
        )
    )


def seller_scorecard(star: Star) -> DataFrame:
    """Rank sellers by revenue within each state, with line count, order count and average score."""
    seller_metrics = (
        star.orders("seller_id", "review_score")
        .where("seller_id IS NOT NULL")
        .groupBy("seller_id")
        .agg(_line_count(), _order_count(), _revenue(), _mean_score())
    )
    seller_states = star.dimension(SELLERS, "seller_state")
    joined_df = seller_states.join(seller_metrics, "seller_id", "right").fillna(
        {"seller_state": UNKNOWN}
    )
    sort_keys = [F.round("revenue", 2).desc(), "seller_id"]
    ranked_df = with_rank(joined_df, "seller_state", sort_keys, "state_rank")
    return ranked_df.withColumn("state_rank", F.col("state_rank").cast("int"))


def sales_summary(star: Star) -> DataFrame:
    """Build a cube of line count, revenue and exact order count by month, state and category.

    A null grouping column marks a total over all of its values. A distinct count over the cube
    would shuffle every order id eight times. Instead, orders with a single month and state are
    counted additively: they sum across both, and across categories when counted only in their first
    category. Only orders spanning multiple months or states keep their ids for a distinct count.
    """
    group_keys = ("month_date", "customer_state", "category")
    order_window = Window.partitionBy("order_id")
    month_state = F.struct("month_date", "customer_state")
    spans_groups = F.min(month_state).over(order_window) != F.max(month_state).over(
        order_window
    )
    partial_aggregates = (
        star.orders("month_date", "customer_state", CATEGORY)
        .where("month_date IS NOT NULL")
        .withColumnRenamed(CATEGORY, "category")
        .withColumns(
            {
                "scattered_id": F.when(spans_groups, F.col("order_id")),
                "is_first": F.col("category") == F.min("category").over(order_window),
            }
        )
        .groupBy(*group_keys, "scattered_id")
        .agg(
            _line_count(),
            _revenue(),
            F.expr("count_if(scattered_id IS NULL) AS orders"),
            F.expr("count_if(scattered_id IS NULL AND is_first) AS firsts"),
        )
    )
    additive_count = F.when(F.grouping("category") == 1, F.sum("firsts")).otherwise(
        F.sum("orders")
    )
    order_count = (additive_count + F.count_distinct("scattered_id")).alias(
        "order_count"
    )
    return partial_aggregates.cube(*group_keys).agg(
        _line_count(), _revenue(), order_count
    )


def star_lookup(star: Star) -> DataFrame:
    """Return every order line with its customer, seller and product attributes."""
    return star.lines(
        "order_item_id",
        "customer_id",
        "seller_id",
        "product_id",
        "price",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "seller_city",
        "seller_state",
        CATEGORY,
    )


def date_lookup(star: Star) -> DataFrame:
    """Return daily line count and revenue for each date role.

    Dates missing from the date dimension have null calendar attributes.
    """
    role_columns = [F.col(key).alias(role) for role, key in DATE_KEYS.items()]
    daily_totals = (
        star.subtotals(*DATE_KEYS.values())
        .unpivot(["line_count", "revenue"], role_columns, "date_role", "date_key")
        .groupBy("date_role", "date_key")
        .agg(_line_count(), _revenue())
    )
    dim_date = star.calendar().drop("month", "day_of_month", "day_name")
    return daily_totals.join(dim_date, "date_key", "left").selectExpr(
        *daily_totals.columns, *dim_date.columns[1:]
    )
