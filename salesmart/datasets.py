"""Definitions of the nine marketplace datasets: schemas, keys, length limits and foreign keys.

Every reader, cleaner and constraint check is derived from these declarations.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

TEXT = "string"
INT = "int"
DOUBLE = "double"
TIME = "timestamp_ntz"

PURCHASE_TIME = "order_purchase_timestamp"

# Maximum string lengths, in code points, enforced by the keyed stores.
ID_LENGTH = 32
ZIP_LENGTH = 10
CITY_LENGTH = 50
STATE_LENGTH = 2
CATEGORY_LENGTH = 60
CODE_LENGTH = 20
TITLE_LENGTH = 255


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    max_length: int | None = None


@dataclass(frozen=True)
class Dataset:
    """Schema and constraints of a dataset, independent of its source format.

    Attributes:
        name: Dataset name used in source deliveries and historical tables.
        stem: Base name of its topic and warehouse tables.
        key: The intended primary key. Only the constrained store enforces it.
        not_null: Non-key columns that must not be null in the constrained store.
        event_time: Event-time column. Bronze rejects messages that lack it.
        parents: Datasets referenced by foreign keys, each named after the parent's primary key.
    """

    name: str
    stem: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    event_time: str | None = None
    parents: tuple[Dataset, ...] = ()

    def __repr__(self) -> str:
        return f"Dataset({self.name})"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.kind}" for field in self.fields)

    @property
    def topic(self) -> str:
        return f"topic_{self.stem}"

    @property
    def sort_key(self) -> tuple[str, ...]:
        """Sort columns for bronze and silver. Orders are queried by time, the rest by key."""
        return (
            (PURCHASE_TIME,)
            if PURCHASE_TIME in self.columns
            else self.key or (self.columns[0],)
        )

    @property
    def id_column(self) -> str:
        """The single primary key column that other datasets reference."""
        (column,) = self.key
        return column

    @property
    def child_key(self) -> str | None:
        """The key column that identifies a row within an order, if an order can have several."""
        return next((column for column in self.key if column != "order_id"), None)


def get_distinct_fields(datasets: Iterable[Dataset]) -> list[Field]:
    """Return the deduplicated fields of the given datasets."""
    return list(
        dict.fromkeys(field for dataset in datasets for field in dataset.fields)
    )


def text_ddl(fields: Iterable[Field]) -> str:
    """Return an all-string DDL schema, so that our own parsers control type conversion."""
    return ", ".join(f"{field.name} string" for field in fields)


GEOLOCATION = Dataset(
    name="geolocation",
    stem="geolocation",
    fields=(
        Field("geolocation_zip_code_prefix", TEXT, ZIP_LENGTH),
        Field("geolocation_lat", DOUBLE),
        Field("geolocation_lng", DOUBLE),
        Field("geolocation_city", TEXT, CITY_LENGTH),
        Field("geolocation_state", TEXT, STATE_LENGTH),
    ),
)

CUSTOMERS = Dataset(
    name="customers",
    stem="customers",
    fields=(
        Field("customer_id", TEXT, ID_LENGTH),
        Field("customer_unique_id", TEXT, ID_LENGTH),
        Field("customer_zip_code_prefix", TEXT, ZIP_LENGTH),
        Field("customer_city", TEXT, CITY_LENGTH),
        Field("customer_state", TEXT, STATE_LENGTH),
    ),
    key=("customer_id",),
    not_null=("customer_unique_id",),
)

SELLERS = Dataset(
    name="sellers",
    stem="sellers",
    fields=(
        Field("seller_id", TEXT, ID_LENGTH),
        Field("seller_zip_code_prefix", TEXT, ZIP_LENGTH),
        Field("seller_city", TEXT, CITY_LENGTH),
        Field("seller_state", TEXT, STATE_LENGTH),
    ),
    key=("seller_id",),
)

PRODUCTS = Dataset(
    name="products",
    stem="products",
    fields=(
        Field("product_id", TEXT, ID_LENGTH),
        Field("product_category_name", TEXT, CATEGORY_LENGTH),
        Field("product_name_length", INT),
        Field("product_description_length", INT),
        Field("product_photos_qty", INT),
        Field("product_weight_g", DOUBLE),
        Field("product_length_cm", DOUBLE),
        Field("product_height_cm", DOUBLE),
        Field("product_width_cm", DOUBLE),
    ),
    key=("product_id",),
)

TRANSLATION = Dataset(
    name="category_translation",
    stem="category_translation",
    fields=(
        Field("product_category_name", TEXT, CATEGORY_LENGTH),
        Field("product_category_name_english", TEXT, CATEGORY_LENGTH),
    ),
    key=("product_category_name",),
)

ORDERS = Dataset(
    name="shop_orders",
    stem="orders",
    fields=(
        Field("order_id", TEXT, ID_LENGTH),
        Field("customer_id", TEXT, ID_LENGTH),
        Field("order_status", TEXT, CODE_LENGTH),
        Field("order_purchase_timestamp", TIME),
        Field("order_approved_at", TIME),
        Field("order_delivered_carrier_date", TIME),
        Field("order_delivered_customer_date", TIME),
        Field("order_estimated_delivery_date", TIME),
    ),
    key=("order_id",),
    event_time=PURCHASE_TIME,
    parents=(CUSTOMERS,),
)

ITEMS = Dataset(
    name="order_items",
    stem="order_items",
    fields=(
        Field("order_id", TEXT, ID_LENGTH),
        Field("order_item_id", INT),
        Field("product_id", TEXT, ID_LENGTH),
        Field("seller_id", TEXT, ID_LENGTH),
        Field("shipping_limit_date", TIME),
        Field("price", DOUBLE),
        Field("freight_value", DOUBLE),
    ),
    key=("order_id", "order_item_id"),
    event_time="shipping_limit_date",
    parents=(ORDERS, PRODUCTS, SELLERS),
)

PAYMENTS = Dataset(
    name="order_payments",
    stem="order_payments",
    fields=(
        Field("order_id", TEXT, ID_LENGTH),
        Field("payment_sequential", INT),
        Field("payment_type", TEXT, CODE_LENGTH),
        Field("payment_installments", INT),
        Field("payment_value", DOUBLE),
    ),
    key=("order_id", "payment_sequential"),
    parents=(ORDERS,),
)

REVIEWS = Dataset(
    name="order_reviews",
    stem="order_reviews",
    fields=(
        Field("review_id", TEXT, ID_LENGTH),
        Field("order_id", TEXT, ID_LENGTH),
        Field("review_score", INT),
        Field("review_comment_title", TEXT, TITLE_LENGTH),
        Field("review_comment_message", TEXT),
        Field("review_creation_date", TIME),
        Field("review_answer_timestamp", TIME),
    ),
    key=("review_id", "order_id"),
    event_time="review_creation_date",
    parents=(ORDERS,),
)

MASTER_DATASETS = (CUSTOMERS, SELLERS, PRODUCTS, GEOLOCATION, TRANSLATION)
ORDER_CHILDREN = (ITEMS, PAYMENTS, REVIEWS)
ORDER_DATASETS = (ORDERS, *ORDER_CHILDREN)
ALL_DATASETS = (*MASTER_DATASETS, *ORDER_DATASETS)
