"""Star schema dimensions. Each has a unique key, so joins never fan out fact rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.datasets import CUSTOMERS, PRODUCTS, SELLERS, TRANSLATION, Dataset
from salesmart.functions import dates
from salesmart.operators.joins import lookup_join
from salesmart.operators.keys import first_per_key
from salesmart.sources.history import Reader
from salesmart.sources.warehouse import Warehouse
from salesmart.tables import DIM_DATE, DIMENSIONS

CALENDAR_START = date(2016, 1, 1)
CALENDAR_DAYS = 3650

# Report label for an unknown state or category.
UNKNOWN = "Unknown"

# Deduplication keeps the first row per id, in ascending order of these columns.
DEDUP_ORDER = {
    CUSTOMERS: ("customer_state", "customer_city", "customer_unique_id"),
    SELLERS: ("seller_state", "seller_city"),
    PRODUCTS: ("product_category_name",),
}


def with_english_category(
    products: DataFrame, translation: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add each product's English category name, falling back to the original name."""
    original_col, english_col = TRANSLATION.columns
    translated = lookup_join(
        products, first_per_key(translation, [original_col]), original_col, like=like
    )
    return translated.withColumn(english_col, F.coalesce(english_col, original_col))


def dimension(read: Reader, dataset: Dataset, *attributes: str) -> DataFrame:
    """Build the customer, seller or product dimension, with one row per id.

    Returns the key and the given attributes, or all attributes if none are given.
    """
    attributes = attributes or DIMENSIONS[dataset].columns[1:]
    order_by = DEDUP_ORDER[dataset]
    # Prune trailing tiebreaker columns that weren't requested, as they can't affect the result.
    while len(order_by) > 1 and order_by[-1] not in attributes:
        order_by = order_by[:-1]
    source_df = read(dataset).selectExpr(*dataset.key, *order_by)
    dim_df = first_per_key(source_df, dataset.key, order_by)
    if dataset is PRODUCTS:
        dim_df = with_english_category(dim_df, read(TRANSLATION), like=source_df)
    return dim_df.selectExpr(*dataset.key, *attributes)


def build_dim_date(
    spark: SparkSession, start: date = CALENDAR_START, days: int = CALENDAR_DAYS
) -> DataFrame:
    """Build the date dimension. Weeks are ISO weeks, which may belong to an adjacent year."""
    date_col = "full_date"
    return (
        spark.range(days, numPartitions=1)
        .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(date_col))
        .select(
            dates.date_key(date_col).alias("date_key"),
            date_col,
            F.year(date_col).alias("year"),
            F.quarter(date_col).alias("quarter"),
            F.month(date_col).alias("month"),
            dates.month_name(date_col).alias("month_name"),
            F.weekofyear(date_col).alias("week_of_year"),
            F.dayofmonth(date_col).alias("day_of_month"),
            dates.day_of_week(date_col).alias("day_of_week"),
            dates.day_name(date_col).alias("day_name"),
            dates.is_weekend(date_col).alias("is_weekend"),
        )
    )


def store_calendar(warehouse: Warehouse) -> None:
    """Populate the date dimension table if it is empty."""
    if warehouse.read(DIM_DATE).isEmpty():
        warehouse.replace(DIM_DATE, build_dim_date(warehouse.spark))
