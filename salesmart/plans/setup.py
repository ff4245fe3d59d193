"""Warehouse initialization and Spark SQL view registration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.datasets import PURCHASE_TIME
from salesmart.functions.dates import date_key
from salesmart.plans.dimensions import store_calendar
from salesmart.plans.gold import read_fact
from salesmart.session import run_in_parallel
from salesmart.sources.warehouse import Warehouse
from salesmart.tables import (
    ALL_TABLES,
    BRONZE,
    FACT,
    GOLD_RELEASE,
    SILVER_RELEASE,
    Table,
)


def init_warehouse(warehouse: Warehouse) -> None:
    """Create any missing tables and populate the calendar. Existing rows are preserved."""
    store_calendar(warehouse)
    run_in_parallel(warehouse.spark, warehouse.create, ALL_TABLES)


def calendar_coverage(calendar_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Return the calendar with each day's order row count as ``purchases``."""
    purchases_df = orders_df.groupBy(date_key(PURCHASE_TIME).alias("date_key")).agg(
        F.count("*").alias("purchases")
    )
    return calendar_df.join(purchases_df, "date_key", "left").fillna({"purchases": 0})


def register_views(warehouse: Warehouse, *extra_tables: Table) -> None:
    """Register each table's current snapshot as a temporary view with the same name."""
    warehouse = warehouse.pinned(SILVER_RELEASE).pinned(GOLD_RELEASE)
    views = {table: warehouse.read(table) for table in (*ALL_TABLES, *extra_tables)}
    views |= {table: warehouse.bronze(dataset) for dataset, table in BRONZE.items()}
    views[FACT] = read_fact(warehouse)
    for table, df in views.items():
        df.createOrReplaceTempView(table.name)
