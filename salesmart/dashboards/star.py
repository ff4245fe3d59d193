"""Star schema interface for reports, backed by stored gold tables or computed from raw tables.

Reports request only the attributes they need, so only the relevant dimensions and summaries are
joined. Any fact or dimension column can be requested, as well as these derived attributes:

- ``month_date``: the first day of the purchase month
- ``day_of_week``: the day of week of the purchase, where Monday is 1
- ``is_delivered``: whether the order status is exactly ``delivered``
- ``is_on_time``: whether the order arrived by the estimated date; null if either date is unknown
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.datasets import (
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    Dataset,
)
from salesmart.functions.dates import (
    NO_DATE_KEY,
    day_key,
    day_of_week,
    date_from_key,
    month_start,
)
from salesmart.functions.measures import money_sum
from salesmart.operators.joins import skew_join, fits_broadcast, lookup_join
from salesmart.plans import dimensions, gold
from salesmart.sources.history import Reader
from salesmart.sources.warehouse import Warehouse
from salesmart.tables import DIM_DATE, DIMENSIONS, GOLD_RELEASE

_DERIVED_ATTRIBUTES: dict[str, Callable[[], Column]] = {
    "month_date": lambda: month_start(date_from_key("purchase_date_key")),
    "day_of_week": lambda: day_of_week(date_from_key("purchase_date_key")),
    "is_delivered": lambda: F.expr("order_status <=> 'delivered'"),
    "is_on_time": lambda: F.expr(f"""nullif(delivered_customer_date_key, {NO_DATE_KEY})
        <= nullif(estimated_delivery_date_key, {NO_DATE_KEY})"""),
}
_DIMENSION_ATTRIBUTES = {
    dataset: table.columns[1:] for dataset, table in DIMENSIONS.items()
}
_AMOUNT_COLUMNS = ("price", "freight_value")
_ADDITIVE_MEASURES = ("line_count", "price_total", "revenue")
_ITEM_LEVEL_COLUMNS = {
    *ITEMS.columns,
    *_DIMENSION_ATTRIBUTES[SELLERS],
    *_DIMENSION_ATTRIBUTES[PRODUCTS],
}

# Grouping by only these leaves few rows even for the largest order, so no salting is needed.
_LOW_CARDINALITY_ATTRIBUTES = {
    *_DERIVED_ATTRIBUTES,
    *gold.PAYMENT_DEFAULTS,
    *gold.REVIEW_DEFAULTS,
    "customer_state",
    "product_category_name_english",
}


def _group_attributes_by_dimension(
    attributes: Sequence[str],
) -> dict[Dataset, list[str]]:
    """Group the attributes that require a lookup by the dimension that provides them."""
    return {
        dataset: requested
        for dataset, names in _DIMENSION_ATTRIBUTES.items()
        if (requested := [name for name in names if name in attributes])
    }


def _select_pre_join_columns(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Select the attributes present in or derived from ``df``, plus join keys for the rest."""
    dimension_attrs = _group_attributes_by_dimension(attributes)
    local_attrs = (
        name
        for name in attributes
        if not any(name in names for names in dimension_attrs.values())
    )
    columns = dict.fromkeys(
        [*local_attrs, *(dataset.id_column for dataset in dimension_attrs)]
    )
    if derived := {
        name: _DERIVED_ATTRIBUTES[name]()
        for name in columns
        if name in _DERIVED_ATTRIBUTES
    }:
        df = df.withColumns(derived)
    return df.selectExpr(*columns)


def _fill_unknown_labels(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    label_columns = [
        name
        for names in _group_attributes_by_dimension(attributes).values()
        for name in names
    ]
    return df.fillna(dimensions.UNKNOWN, label_columns) if label_columns else df


def _aggregate_by(
    df: DataFrame, group_keys: Sequence[str], *measures: Column
) -> DataFrame:
    return _fill_unknown_labels(df, group_keys).groupBy(*group_keys).agg(*measures)


def _aggregate_line_totals(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return _aggregate_by(
        df,
        group_keys,
        F.count("*").alias("line_count"),
        money_sum("price").alias("price_total"),
        money_sum(*_AMOUNT_COLUMNS).alias("revenue"),
    )


def rollup_measures() -> list[Column]:
    """Return aggregate expressions that roll up pre-aggregated line totals."""
    amounts = (money_sum(name).alias(name) for name in _ADDITIVE_MEASURES[1:])
    return [F.expr("sum(line_count) AS line_count"), *amounts]


class Star(ABC):
    """Query interface for the order line fact table and its dimensions."""

    @abstractmethod
    def dimension(self, dataset: Dataset, *attributes: str) -> DataFrame:
        """Return each customer, seller or product id with the requested attributes."""

    @abstractmethod
    def calendar(self) -> DataFrame:
        """Return the date dimension."""

    @abstractmethod
    def lines(self, *attributes: str) -> DataFrame:
        """Return ``order_id`` and the attributes per line. Unmatched dimension lookups yield null."""

    def orders(self, *attributes: str) -> DataFrame:
        """Aggregate order lines by ``order_id`` and the requested attributes.

        The row count of each attribute group therefore equals its distinct order count. The
        measures are ``line_count``, ``price_total`` and ``revenue``, which includes freight. Null
        dimension attributes are replaced with ``Unknown``.
        """
        return _aggregate_line_totals(
            self.lines(*attributes, *_AMOUNT_COLUMNS), ["order_id", *attributes]
        )

    def subtotals(self, *attributes: str) -> DataFrame:
        """Return the attributes with partial sums of ``line_count`` and ``revenue`` over all lines.

        An attribute combination may span many rows. Sufficient for reports without order counts.
        """
        return self.orders(*attributes).selectExpr(*attributes, "line_count", "revenue")

    def months(self, *attributes: str) -> DataFrame:
        """Return ``line_count``, ``revenue`` and ``order_count`` by purchase month and attributes."""
        group_keys = ("month_date", *attributes)
        dated_orders = self.orders(*group_keys).where("month_date IS NOT NULL")
        return dated_orders.groupBy(*group_keys).agg(
            F.expr("sum(line_count) AS line_count"),
            money_sum("revenue").alias("revenue"),
            F.expr("count(*) AS order_count"),
        )

    def _described(self, df: DataFrame, attributes: Sequence[str]) -> DataFrame:
        """Select only the requested attributes, deriving them or joining dimensions as needed."""
        return self._looked_up(
            _select_pre_join_columns(df, attributes), attributes, like=df
        )

    def _looked_up(
        self, df: DataFrame, attributes: Sequence[str], like: DataFrame | None
    ) -> DataFrame:
        for dataset, names in _group_attributes_by_dimension(attributes).items():
            df = skew_join(
                df, self.dimension(dataset, *names), dataset.key, "left", like
            )
        return df.selectExpr(*attributes)


class StoredStar(Star):
    """Star schema backed by gold tables, pinned to the latest release at construction time.

    The fact table and dimensions form a consistent snapshot, even during concurrent refreshes.

    Args:
        since: Earliest purchase date, inclusive. The fact table is sorted by purchase date, so a
            date range scans only the relevant data.
        until: Latest purchase date, inclusive.
    """

    def __init__(
        self, warehouse: Warehouse, since: date | None = None, until: date | None = None
    ) -> None:
        self.warehouse = warehouse.pinned(GOLD_RELEASE)
        self.since = since
        self.until = until
        self._built = cache(self.warehouse.read_built)

    def dimension(self, dataset: Dataset, *attributes: str) -> DataFrame:
        return self._built(DIMENSIONS[dataset]).selectExpr(*dataset.key, *attributes)

    def calendar(self) -> DataFrame:
        return self._built(DIM_DATE)

    def lines(self, *attributes: str) -> DataFrame:
        return self._described(self._fact(), ["order_id", *attributes])

    def orders(self, *attributes: str) -> DataFrame:
        """Pre-aggregate lines by order and customer when the dimension join requires a shuffle.

        This is skipped for seller and product attributes. They vary within an order, so
        pre-aggregating by them would add another shuffle of nearly every line.
        """
        dimension_attrs = _group_attributes_by_dimension(attributes)
        broadcastable = (
            fits_broadcast(self.dimension(dataset, *names))
            for dataset, names in dimension_attrs.items()
        )
        if (
            SELLERS in dimension_attrs
            or PRODUCTS in dimension_attrs
            or all(broadcastable)
        ):
            return super().orders(*attributes)
        group_keys = ["order_id", *attributes]
        return _aggregate_by(
            self._totals_by_member(group_keys), group_keys, *rollup_measures()
        )

    def subtotals(self, *attributes: str) -> DataFrame:
        """Pre-aggregate by dimension key before joining, to avoid shuffling lines or orders."""
        return _fill_unknown_labels(
            self._totals_by_member(attributes), attributes
        ).drop("price_total")

    def _totals_by_member(self, attributes: Sequence[str]) -> DataFrame:
        fact = self._fact()
        lines = _select_pre_join_columns(fact, [*attributes, *_AMOUNT_COLUMNS])
        group_keys = [name for name in lines.columns if name not in _AMOUNT_COLUMNS]
        # Grouping by a single key leaves one row per value, so the join has no hot keys.
        like = fact if len(group_keys) > 1 else None
        return self._looked_up(
            _aggregate_line_totals(lines, group_keys),
            [*attributes, *_ADDITIVE_MEASURES],
            like,
        )

    def _fact(self) -> DataFrame:
        fact = gold.read_fact(self.warehouse)
        if not (self.since or self.until):
            return fact
        start_key = day_key(self.since or date.min)
        end_key = day_key(self.until or date.max)
        return fact.where(F.col("purchase_date_key").between(start_key, end_key))


class LiveStar(Star):
    """Equivalent star schema computed from the nine source datasets, for when gold is not built."""

    def __init__(self, read: Reader) -> None:
        self.read = read
        self._orders = read(ORDERS)
        self._items = read(ITEMS)

    def dimension(self, dataset: Dataset, *attributes: str) -> DataFrame:
        return dimensions.dimension(self.read, dataset, *attributes)

    def calendar(self) -> DataFrame:
        return dimensions.build_dim_date(self._orders.sparkSession)

    def lines(self, *attributes: str) -> DataFrame:
        item_attrs, order_attrs = self._by_side(attributes)
        joined_df = skew_join(
            self._described(self._items, ["order_id", *item_attrs]),
            self._with_summaries(
                self._order_rows(order_attrs), attributes, self._orders
            ),
            ["order_id"],
            left_like=self._items,
            right_like=self._orders,
        )
        return joined_df.selectExpr("order_id", *attributes)

    def orders(self, *attributes: str) -> DataFrame:
        """Aggregate items and orders separately, then join the totals to avoid a line-level join."""
        item_attrs, order_attrs = self._by_side(attributes)
        items = self._described(
            self._items, ["order_id", *item_attrs, *_AMOUNT_COLUMNS]
        )
        row_count = F.count("*").alias("copies")
        order_versions = _aggregate_by(
            self._order_rows(order_attrs), ["order_id", *order_attrs], row_count
        )
        items_like = (
            None if _LOW_CARDINALITY_ATTRIBUTES.issuperset(item_attrs) else self._items
        )
        orders_like = (
            None
            if _LOW_CARDINALITY_ATTRIBUTES.issuperset(order_attrs)
            else self._orders
        )
        joined_df = skew_join(
            _aggregate_line_totals(items, ["order_id", *item_attrs]),
            self._with_summaries(order_versions, attributes, orders_like),
            ["order_id"],
            left_like=items_like,
            right_like=orders_like,
        )
        return joined_df.selectExpr(
            "order_id",
            *attributes,
            *(f"{measure} * copies AS {measure}" for measure in _ADDITIVE_MEASURES),
        )

    def subtotals(self, *attributes: str) -> DataFrame:
        """Shuffle items once to join each order's row count, then aggregate by dimension key."""
        if not _ITEM_LEVEL_COLUMNS.issuperset(attributes):
            return super().subtotals(*attributes)
        items = _select_pre_join_columns(
            self._items, ["order_id", *attributes, *_AMOUNT_COLUMNS]
        )
        group_keys = _select_pre_join_columns(self._items, attributes).columns
        order_row_counts = self._orders.groupBy("order_id").agg(
            F.count("*").alias("copies")
        )
        totals = (
            lookup_join(
                items, order_row_counts, "order_id", how="inner", like=self._items
            )
            .groupBy(*group_keys)
            .agg(
                F.sum("copies").alias("line_count"),
                money_sum(*_AMOUNT_COLUMNS, times="copies").alias("revenue"),
            )
        )
        like = self._items if len(group_keys) > 1 else None
        output_columns = [*attributes, "line_count", "revenue"]
        return _fill_unknown_labels(
            self._looked_up(totals, output_columns, like), attributes
        )

    @staticmethod
    def _by_side(attributes: Sequence[str]) -> tuple[list[str], list[str]]:
        """Split attributes into item-level and order-level, excluding payment and review columns."""
        non_order_columns = {
            *_ITEM_LEVEL_COLUMNS,
            *gold.PAYMENT_DEFAULTS,
            *gold.REVIEW_DEFAULTS,
        }
        return (
            [name for name in attributes if name in _ITEM_LEVEL_COLUMNS],
            [name for name in attributes if name not in non_order_columns],
        )

    def _order_rows(self, attributes: Sequence[str]) -> DataFrame:
        return self._described(
            gold.orders_with_date_keys(self._orders), ["order_id", *attributes]
        )

    def _with_summaries(
        self, orders: DataFrame, attributes: Sequence[str], like: DataFrame | None
    ) -> DataFrame:
        for dataset, summarize, defaults in (
            (PAYMENTS, gold.payments_by_order, gold.PAYMENT_DEFAULTS),
            (REVIEWS, gold.reviews_by_order, gold.REVIEW_DEFAULTS),
        ):
            if requested_defaults := {
                name: defaults[name] for name in attributes if name in defaults
            }:
                summary = summarize(self.read(dataset)).selectExpr(
                    "order_id", *requested_defaults
                )
                orders = skew_join(orders, summary, ["order_id"], "left", like).fillna(
                    requested_defaults
                )
        return orders
