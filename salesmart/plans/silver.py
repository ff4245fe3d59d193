"""Silver layer: bronze enriched with coordinates and English categories, without review text."""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.datasets import (
    CUSTOMERS,
    GEOLOCATION,
    ORDER_CHILDREN,
    ORDER_DATASETS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    TRANSLATION,
    Dataset,
)
from salesmart.operators.joins import lookup_join
from salesmart.operators.keys import (
    deduplicate,
    first_per_key,
    split_duplicate_candidates,
)
from salesmart.operators.sets import union_with_label
from salesmart.plans.dimensions import dimension, with_english_category
from salesmart.session import run_in_parallel
from salesmart.sources.history import Reader
from salesmart.sources.warehouse import StagedTables, Warehouse
from salesmart.tables import PRODUCT_CATEGORIES, SILVER, Table

# The deduplicated silver orders table, with counts of each order's received copies and versions.
DEDUPLICATED_ORDERS = replace(
    SILVER[ORDERS], ddl=f"{ORDERS.ddl}, copies bigint, versions bigint"
)

ZIP_COORDINATES = Table(
    "zip_points", "zip string, lat double, lng double", release="zip_points"
)


def build_geo_by_zip(geolocation_df: DataFrame) -> DataFrame:
    """Return one non-null coordinate pair per zip prefix, taking the minimum for determinism."""
    coords_df = geolocation_df.selectExpr(
        "geolocation_zip_code_prefix AS zip",
        "geolocation_lat AS lat",
        "geolocation_lng AS lng",
    )
    return first_per_key(coords_df.dropna(), ["zip"])


def _with_coordinates(
    addresses_df: DataFrame, coords_df: DataFrame, prefix: str
) -> DataFrame:
    zip_col = f"{prefix}_zip_code_prefix"
    lat_col = f"{prefix}_lat"
    lng_col = f"{prefix}_lng"
    lookup_df = coords_df.toDF(zip_col, lat_col, lng_col)
    unique_df, candidates_df = split_duplicate_candidates(
        addresses_df, addresses_df.columns
    )
    geocoded_df = lookup_join(
        unique_df.union(candidates_df.distinct()), lookup_df, zip_col, like=addresses_df
    )
    return geocoded_df.fillna(0.0, [lat_col, lng_col]).selectExpr(
        *addresses_df.columns, lat_col, lng_col
    )


def build_silver_customers(
    customers_df: DataFrame, geolocation_df: DataFrame
) -> DataFrame:
    """Return distinct customer rows with zip prefix coordinates, defaulting to 0.0."""
    return _with_coordinates(customers_df, build_geo_by_zip(geolocation_df), "customer")


def build_silver_sellers(sellers_df: DataFrame, geolocation_df: DataFrame) -> DataFrame:
    """Return distinct seller rows with zip prefix coordinates, defaulting to 0.0."""
    return _with_coordinates(sellers_df, build_geo_by_zip(geolocation_df), "seller")


def build_silver_products(
    products_df: DataFrame, translation_df: DataFrame
) -> DataFrame:
    """Return every product row with its English category, weight and size columns."""
    return with_english_category(products_df, translation_df).selectExpr(
        *SILVER[PRODUCTS].columns
    )


def deduplicate_order_tables(bronze: Reader) -> dict[Table, DataFrame]:
    """Build the four silver order tables, keeping one whole row per primary key."""
    child_tables = {
        SILVER[child]: first_per_key(
            bronze(child).selectExpr(*SILVER[child].columns), child.key
        )
        for child in ORDER_CHILDREN
    }
    return {
        DEDUPLICATED_ORDERS: deduplicate(bronze(ORDERS), ORDERS.key),
        **child_tables,
    }


def _stage_address_tables(warehouse: Warehouse, bronze: Reader) -> StagedTables:
    """Stage the next versions of the silver customer and seller tables.

    The zip coordinate lookup is materialized first, so geolocation is scanned once for both tables
    and Spark sees how small the lookup is. Otherwise, Spark would estimate its size from
    geolocation and shuffle the addresses by zip.
    """
    warehouse.replace(ZIP_COORDINATES, build_geo_by_zip(bronze(GEOLOCATION)))
    coords_df = warehouse.read(ZIP_COORDINATES)
    return warehouse.draft(
        {
            SILVER[CUSTOMERS]: _with_coordinates(
                bronze(CUSTOMERS), coords_df, "customer"
            ),
            SILVER[SELLERS]: _with_coordinates(bronze(SELLERS), coords_df, "seller"),
        }
    )


def replace_master_data(
    warehouse: Warehouse,
    bronze: Reader,
    extra_tables: Mapping[Table, DataFrame] | None = None,
    presorted: Collection[Table] = (),
) -> None:
    """Replace the silver customers, sellers, products and any extra tables in one release.

    Args:
        presorted: The tables in ``extra_tables`` that are already ordered by their sort key.
    """
    tables = {
        SILVER[PRODUCTS]: build_silver_products(bronze(PRODUCTS), bronze(TRANSLATION)),
        PRODUCT_CATEGORIES: dimension(bronze, PRODUCTS),
        **(extra_tables or {}),
    }
    write_jobs = [
        partial(_stage_address_tables, warehouse, bronze),
        partial(warehouse.draft, tables, presorted),
    ]
    staged_addresses, staged_others = run_in_parallel(
        warehouse.spark, operator.call, write_jobs
    )
    warehouse.publish(staged_addresses | staged_others)


def rebuild_silver(
    warehouse: Warehouse, source: Reader | None = None, deduplicated: bool = False
) -> None:
    """Atomically replace all seven silver tables, each ordered by its sort key.

    Args:
        source: Reader to use instead of bronze, such as one for rows that passed the quality gate.
        deduplicated: Keep one row per primary key in the order tables, dropping replayed rows.
    """
    bronze, presorted = source or warehouse.bronze, {}
    if deduplicated:
        order_tables = deduplicate_order_tables(bronze)
    else:
        order_tables = {SILVER[dataset]: bronze(dataset) for dataset in ORDER_DATASETS}
        presorted = {} if source else _read_compacted_order_tables(warehouse)
    replace_master_data(warehouse, bronze, order_tables | presorted, presorted)


def _read_compacted_order_tables(warehouse: Warehouse) -> dict[Table, DataFrame]:
    """Return the order data already sorted by bronze compaction, keyed by silver table."""
    tables = {
        SILVER[dataset]: warehouse.sorted_bronze(dataset) for dataset in ORDER_DATASETS
    }
    return {table: df for table, df in tables.items() if df is not None}


def silver_summary(
    warehouse: Warehouse, datasets: Sequence[Dataset] = tuple(SILVER)
) -> DataFrame:
    """Return the column, row and distinct key counts of each stored silver table."""

    def summarize(dataset: Dataset) -> DataFrame:
        df = warehouse.silver(dataset)
        return df.agg(
            F.lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
            F.count_distinct(*dataset.key).alias("key_count"),
        )

    return union_with_label(
        {SILVER[dataset].name: summarize(dataset) for dataset in datasets}, "table_name"
    )
