"""Pre-aggregated dashboard tables, so large shuffles run once instead of on every read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.dashboards.reports import CATEGORY, sales_summary
from salesmart.dashboards.star import StoredStar, rollup_measures
from salesmart.sources.warehouse import Warehouse
from salesmart.tables import Table, column_names

SUMMARY_RELEASE = "summaries"

SALES_SUMMARY = Table(
    "sales_summary",
    """month_date date, customer_state string, category string, line_count bigint, revenue double,
    order_count bigint""",
    SUMMARY_RELEASE,
)

# Maps the sales summary's grouping attributes (other than month) to its column names.
_SUMMARY_COLUMNS = {"customer_state": "customer_state", CATEGORY: "category"}

# These attributes have low cardinality within an order, so even the largest order has few rows.
_ORDER_ATTRIBUTES_DDL = """month_date date, day_of_week int, customer_state string,
    is_delivered boolean, is_on_time boolean, payment_type_main string, payment_value_total double,
    review_score int"""
_ORDER_ATTRIBUTES = column_names(_ORDER_ATTRIBUTES_DDL)

ORDER_TOTALS = Table(
    "order_totals",
    f"""order_id string, {_ORDER_ATTRIBUTES_DDL}, line_count bigint, price_total double,
    revenue double, is_only_row boolean""",
    SUMMARY_RELEASE,
    partition_by=("is_only_row",),
)


def store_summaries(warehouse: Warehouse) -> None:
    """Rebuild the sales summary and order totals from the stored gold tables."""
    star = StoredStar(warehouse)
    is_only_row = F.count("*").over(Window.partitionBy("order_id")) == 1
    order_totals = star.orders(*_ORDER_ATTRIBUTES).withColumn(
        "is_only_row", is_only_row
    )
    warehouse.replace_all(
        {SALES_SUMMARY: sales_summary(star), ORDER_TOTALS: order_totals}
    )


class SummarizedStar(StoredStar):
    """Star schema backed by the latest ``store_summaries`` output, falling back to the fact table.

    Monthly metrics come from the sales summary, whose size is independent of order volume. Other
    order counts scan the order totals and shuffle only orders with multiple versions.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.pinned(SUMMARY_RELEASE))

    def orders(self, *attributes: str) -> DataFrame:
        if not set(attributes).issubset(_ORDER_ATTRIBUTES):
            return super().orders(*attributes)
        order_totals = self.warehouse.read_built(ORDER_TOTALS)
        merged_totals = (
            order_totals.where("NOT is_only_row")
            .groupBy("order_id", *attributes)
            .agg(*rollup_measures())
        )
        return (
            order_totals.where("is_only_row")
            .selectExpr(*merged_totals.columns)
            .union(merged_totals)
        )

    def months(self, *attributes: str) -> DataFrame:
        if not set(attributes).issubset(_SUMMARY_COLUMNS):
            return super().months(*attributes)
        summary = self.warehouse.read_built(SALES_SUMMARY).where(
            "month_date IS NOT NULL"
        )
        for attribute, column in _SUMMARY_COLUMNS.items():
            summary = summary.where(F.isnotnull(column) == (attribute in attributes))
        alias_exprs = (
            f"{_SUMMARY_COLUMNS[attribute]} AS {attribute}" for attribute in attributes
        )
        return summary.selectExpr(
            "month_date", *alias_exprs, "line_count", "revenue", "order_count"
        )
