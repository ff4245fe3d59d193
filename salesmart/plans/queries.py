"""Entry points that run each batch job as a query over a data directory.

Each takes a Spark session and a directory of Parquet tables. Jobs that write data use a new scratch
warehouse in the session's shared directory and read their result back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.datasets import (
    CUSTOMERS,
    GEOLOCATION,
    ORDER_DATASETS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    TRANSLATION,
)
from salesmart.operators.cleaning import CSV_PLACEHOLDER
from salesmart.plans import bronze, export, gold, quality, refresh, setup, silver
from salesmart.session import checkpoint_dataframe, create_small_dataframe
from salesmart.sources.csv_files import TableDelivery
from salesmart.sources.history import create_history_reader, table_path
from salesmart.sources.warehouse import LOAD_COLUMN, Warehouse, new_load_id
from salesmart.tables import CONSTRAINED, DIM_DATE


def csv_delivery(spark: SparkSession, data_dir: str) -> TableDelivery:
    """Return the CSV delivery backed by the data directory's ``csv_records`` table."""
    return TableDelivery(spark, table_path(data_dir, "csv_records"))


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty warehouse and report the purchases for each day in its date dimension."""
    warehouse = Warehouse.scratch(spark)
    setup.init_warehouse(warehouse)
    orders = create_history_reader(spark, data_dir)(ORDERS)
    return setup.calendar_coverage(warehouse.read(DIM_DATE), orders)


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all nine delivered datasets into bronze and profile each stored column."""
    warehouse = Warehouse.scratch(spark)
    bronze.load_bronze(warehouse, csv_delivery(spark, data_dir))
    return quality.profile_columns(warehouse.bronze)


def load_bronze_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered products into bronze and return that table."""
    warehouse = Warehouse.scratch(spark)
    bronze.load_bronze(warehouse, csv_delivery(spark, data_dir), [PRODUCTS])
    return warehouse.bronze(PRODUCTS)


def bootstrap_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full warehouse from the CSV delivery and return the initial fact table."""
    warehouse = Warehouse.scratch(spark)
    refresh.bootstrap_warehouse(warehouse, csv_delivery(spark, data_dir))
    return gold.read_fact(warehouse)


def bronze_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate on the historical data and return its report."""
    return quality.run_quality_gate(
        Warehouse.scratch(spark, create_history_reader(spark, data_dir))
    )


def split_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine orphan rows in the historical data and list their missing parent ids."""
    warehouse = Warehouse.scratch(spark, create_history_reader(spark, data_dir))
    quality.split_orphans(warehouse)
    return quality.orphan_report(warehouse)


def geo_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one representative location per zip prefix."""
    return silver.build_geo_by_zip(create_history_reader(spark, data_dir)(GEOLOCATION))


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers enriched with the coordinates of their zip prefix."""
    read = create_history_reader(spark, data_dir)
    return silver.build_silver_customers(read(CUSTOMERS), read(GEOLOCATION))


def silver_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers enriched with the coordinates of their zip prefix."""
    read = create_history_reader(spark, data_dir)
    return silver.build_silver_sellers(read(SELLERS), read(GEOLOCATION))


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products enriched with their English category name."""
    read = create_history_reader(spark, data_dir)
    return silver.build_silver_products(read(PRODUCTS), read(TRANSLATION))


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven silver tables and count the columns, rows and keys of each."""
    warehouse = Warehouse.scratch(spark, create_history_reader(spark, data_dir))
    silver.rebuild_silver(warehouse)
    return silver.silver_summary(warehouse)


def silver_orders_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the four order tables by key, store them and return the orders."""
    warehouse = Warehouse.scratch(spark, create_history_reader(spark, data_dir))
    warehouse.replace_all(silver.deduplicate_order_tables(warehouse.bronze))
    return warehouse.read(silver.DEDUPLICATED_ORDERS)


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment and review aggregates for each order."""
    return gold.build_order_summary(create_history_reader(spark, data_dir))


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and return the fact table."""
    warehouse = Warehouse.scratch(spark)
    gold.store_fact(
        warehouse, gold.build_fact_order_items(create_history_reader(spark, data_dir))
    )
    return gold.read_fact(warehouse)


def refresh_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema with the delivered orders, then apply the delivered master data."""
    warehouse = Warehouse.scratch(spark, create_history_reader(spark, data_dir))
    delivery = csv_delivery(spark, data_dir)
    bronze.load_bronze(warehouse, delivery, ORDER_DATASETS)
    refresh.refresh_warehouse(warehouse, [CSV_PLACEHOLDER])
    bronze.load_bronze(warehouse, delivery, [CUSTOMERS, SELLERS, PRODUCTS])
    return refresh.refresh_dimensions(warehouse, [CSV_PLACEHOLDER])


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all orders and their child rows as JSON messages and return the messages."""
    outbox = Warehouse.scratch(spark)
    export.publish_events(outbox, create_history_reader(spark, data_dir))
    return export.read_published_messages(outbox)


def order_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all order rows by purchase time and assign them to export batches."""
    return export.assign_order_batches(create_history_reader(spark, data_dir)(ORDERS))
