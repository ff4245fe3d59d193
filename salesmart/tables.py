"""Schema definitions for the warehouse layers and model result tables."""

from __future__ import annotations

from dataclasses import dataclass

from salesmart.datasets import (
    ALL_DATASETS,
    CUSTOMERS,
    ITEMS,
    ORDER_DATASETS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    Dataset,
)

SILVER_RELEASE = "silver"
GOLD_RELEASE = "gold"


@dataclass(frozen=True)
class Table:
    """Schema and storage settings of a warehouse table.

    Attributes:
        ddl: Column definitions as comma-separated ``name type`` pairs.
        release: For a fully overwritten table, the group of tables whose new versions are
            published together. None for a table that loads are appended to.
        sort_by: Columns used to sort data across files on overwrite or compaction.
        partition_by: Columns used to partition a full overwrite into directories.
        optional: Columns that a load may omit. They are read back as null.
        sparse: Whether a load selects only a few rows from a large input. These are consolidated
            into full-size files, since every task would otherwise write a small file.
        revises: Whether a load's rows supersede all earlier rows with the same ``sort_by``
            key. Rows with a null key are never replaced.
    """

    name: str
    ddl: str
    release: str | None = None
    sort_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    sparse: bool = False
    revises: bool = False

    @property
    def columns(self) -> list[str]:
        return column_names(self.ddl)

    @property
    def is_mergeable(self) -> bool:
        """Whether the table's loads can be compacted, which requires a sort key."""
        return bool(self.sort_by) and (self.revises or not self.release)


def column_names(ddl: str) -> list[str]:
    return [column_def.split()[0] for column_def in ddl.split(",")]


def define_validation_table(prefix: str, dataset: Dataset, result_ddl: str) -> Table:
    """Define a table for a dataset's rows and their validation results.

    Passed and quarantined rows are two partitions of one write, so each row is in exactly one.
    """
    ddl = f"{dataset.ddl}, {result_ddl}, verdict string"
    return Table(
        f"{prefix}_{dataset.stem}", ddl, release=prefix, partition_by=("verdict",)
    )


def _define_landing_table(layer: str, dataset: Dataset, metadata_ddl: str) -> Table:
    """Define a landing table. Order tables add message metadata, null for rows from files."""
    name = f"{layer}_{dataset.stem}"
    if dataset not in ORDER_DATASETS:
        return Table(name, dataset.ddl, sort_by=dataset.sort_key)
    metadata_columns = tuple(column_names(metadata_ddl))
    return Table(
        name,
        f"{dataset.ddl}, {metadata_ddl}",
        sort_by=dataset.sort_key,
        optional=metadata_columns,
    )


BRONZE = {
    dataset: _define_landing_table(
        "bronze", dataset, "message_id bigint, partition_no int, offset_no bigint"
    )
    for dataset in ALL_DATASETS
}

CONSTRAINED = {
    dataset: _define_landing_table(
        "constrained", dataset, "message_id bigint, logged_at timestamp_ntz"
    )
    for dataset in ALL_DATASETS
}

_SILVER_DDL = {
    CUSTOMERS: f"{CUSTOMERS.ddl}, customer_lat double, customer_lng double",
    SELLERS: f"{SELLERS.ddl}, seller_lat double, seller_lng double",
    PRODUCTS: """product_id string, product_category_name_english string, product_weight_g double,
        product_length_cm double, product_height_cm double, product_width_cm double""",
    ORDERS: ORDERS.ddl,
    ITEMS: ITEMS.ddl,
    PAYMENTS: PAYMENTS.ddl,
    REVIEWS: """review_id string, order_id string, review_score int,
        review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz""",
}
SILVER = {
    dataset: Table(f"silver_{dataset.stem}", ddl, SILVER_RELEASE, dataset.sort_key)
    for dataset, ddl in _SILVER_DDL.items()
}

_PRODUCT_CATEGORY_DDL = "product_id string, product_category_name_english string"

# One category per product, selected by the original category name, which silver products omit.
PRODUCT_CATEGORIES = Table("product_categories", _PRODUCT_CATEGORY_DDL, SILVER_RELEASE)

FACT = Table(
    "fact_order_items",
    """order_id string, order_item_id int, customer_id string, product_id string, seller_id string,
    purchase_date_key int, approved_date_key int, delivered_carrier_date_key int,
    delivered_customer_date_key int, estimated_delivery_date_key int, order_status string,
    price double, freight_value double, payment_value_total double, payment_installments_max int,
    payment_type_main string, review_score int""",
    GOLD_RELEASE,
    sort_by=("purchase_date_key", "order_id", "order_item_id"),
)

# Revision loads are stored in a version directory that changes with the fact table's version.
FACT_REVISIONS = Table(
    "fact_order_items_revisions",
    FACT.ddl,
    GOLD_RELEASE,
    sort_by=("order_id",),
    revises=True,
)

_DIMENSION_DDL = {
    CUSTOMERS: """customer_id string, customer_unique_id string, customer_city string,
        customer_state string""",
    SELLERS: "seller_id string, seller_city string, seller_state string",
    PRODUCTS: _PRODUCT_CATEGORY_DDL,
}
DIMENSIONS = {
    dataset: Table(f"dim_{dataset.id_column.removesuffix('_id')}", ddl, GOLD_RELEASE)
    for dataset, ddl in _DIMENSION_DDL.items()
}

DIM_DATE = Table(
    "dim_date",
    """date_key int, full_date date, year int, quarter int, month int, month_name string,
    week_of_year int, day_of_month int, day_of_week int, day_name string, is_weekend int""",
    release="calendar",
)

SALES_FORECAST = Table(
    "sales_forecast",
    """forecast_month date, forecast_month_date date, predicted_revenue double,
    best_model_name string, created_at timestamp_ntz""",
)

CUSTOMER_SEGMENTS = Table(
    "customer_segments",
    """customer_unique_id string, recency int, frequency int, monetary double,
    avg_order_value double, cluster_id int, best_model_name string, created_at timestamp_ntz""",
)

SALES_ANOMALIES = Table(
    "sales_anomalies",
    "date date, revenue double, is_anomaly int, model_name string, created_at timestamp_ntz",
)

ALL_TABLES = (
    *BRONZE.values(),
    *CONSTRAINED.values(),
    *SILVER.values(),
    *DIMENSIONS.values(),
    DIM_DATE,
    FACT,
    SALES_FORECAST,
    CUSTOMER_SEGMENTS,
    SALES_ANOMALIES,
)
