"""Running totals over streams of typed orders and payments.

Late data is always counted, so no watermarks are used. Each batch writes updated totals for the
keys it changed, and the latest load containing a key holds its current row. Compaction removes
superseded rows, so batches and reads don't slow down as the number of batches grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.datasets import CUSTOMERS, ORDERS, PAYMENTS, PURCHASE_TIME
from salesmart.functions.dates import floor_to_interval
from salesmart.functions.measures import money_sum
from salesmart.ml.rfm import CUSTOMER_KEY, features_from_totals
from salesmart.operators.joins import (
    flag_matches,
    lookup_join,
    semi_join_batch,
    bloom_prefilter,
)
from salesmart.operators.sets import union_with_label, union_all
from salesmart.plans.sales import filter_delivered_orders, delivered_sales
from salesmart.session import cached
from salesmart.sources.history import Reader
from salesmart.sources.warehouse import LOAD_COLUMN, Warehouse, load_recency
from salesmart.streaming.consumer import Consumer
from salesmart.tables import Table

HOURLY_ORDERS = Table(
    "hourly_orders",
    "hour_start timestamp_ntz, row_count bigint, order_count bigint, delivered_orders bigint",
    sort_by=("hour_start",),
    revises=True,
)
HOURLY_LEDGER = Table(
    "hourly_orders_ledger",
    "hour_start timestamp_ntz, order_id string, is_delivered boolean",
    sort_by=("hour_start", "order_id"),
)

DAILY_REVENUE = Table(
    "daily_revenue",
    "date date, sale_count bigint, revenue double",
    sort_by=("date",),
    revises=True,
)

# Aggregates per batch and order: delivered row counts by date, and payment totals with a null date.
ORDER_LEDGER = Table(
    "daily_revenue_ledger",
    "order_id string, date date, row_count bigint, paid double",
    sort_by=("order_id",),
)

CUSTOMER_RFM = Table(
    "people",
    f"{CUSTOMER_KEY} string, last_purchase timestamp_ntz, frequency bigint, monetary double",
    sort_by=(CUSTOMER_KEY,),
    revises=True,
)
CUSTOMER_ORDER_LEDGER = Table(
    "people_orders",
    f"{CUSTOMER_KEY} string, order_id string, last_purchase timestamp_ntz, monetary double",
    sort_by=(CUSTOMER_KEY, "order_id"),
)

RUNNING_TOTAL_TABLES = (
    HOURLY_ORDERS,
    HOURLY_LEDGER,
    DAILY_REVENUE,
    ORDER_LEDGER,
    CUSTOMER_RFM,
    CUSTOMER_ORDER_LEDGER,
)


def _merge_totals(
    warehouse: Warehouse, table: Table, deltas: DataFrame, load: str, *agg_exprs: Column
) -> None:
    """Merge each key's delta with its latest stored row via ``agg_exprs`` and append the result."""
    if not warehouse.exists(table):
        warehouse.append(table, deltas, load)
        return
    (key,) = table.sort_by
    deltas = warehouse.stored(Table(f"{table.name}_changes", table.ddl), deltas, load)
    previous_rows = warehouse.read_with_load(table).where(F.col(LOAD_COLUMN) != load)
    previous_totals = (
        semi_join_batch(previous_rows, deltas, key)
        .groupBy(key)
        .agg(
            *(F.max_by(name, load_recency()).alias(name) for name in table.columns[1:])
        )
    )
    warehouse.append(
        table, previous_totals.unionByName(deltas).groupBy(key).agg(*agg_exprs), load
    )


class HourlyOrdersConsumer(Consumer):
    """Counts order rows, distinct orders and distinct delivered orders per purchase hour.

    A ledger deduplicates orders across batches. It holds one row per hour and order, plus a second
    row if the order is later seen as delivered for the first time.
    """

    name = "hourly_orders"
    batch_table = HOURLY_LEDGER

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(F.isnotnull(PURCHASE_TIME)).select(
            floor_to_interval(PURCHASE_TIME, 3600).alias("hour_start"),
            "order_id",
            F.expr("order_status <=> 'delivered' AS is_delivered"),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        warehouse = self.warehouse
        load = self.load_name(batch_id)
        keys = ("hour_start", "order_id")
        batch_orders = batch.groupBy(*keys).agg(
            F.count("*").alias("row_count"), F.max("is_delivered").alias("is_delivered")
        )
        previous_entries = bloom_prefilter(
            warehouse.read_except(HOURLY_LEDGER, load), batch, *keys
        )
        previous_status = previous_entries.groupBy(*keys).agg(
            F.max("is_delivered").alias("was_delivered")
        )
        increments = {
            "order_count": F.expr("bigint(was_delivered IS NULL)"),
            "delivered_orders": F.expr(
                "bigint(is_delivered AND was_delivered IS NOT TRUE)"
            ),
        }
        sums = [F.sum(name).alias(name) for name in HOURLY_ORDERS.columns[1:]]
        with cached(
            batch_orders.join(previous_status, list(keys), "left").withColumns(
                increments
            )
        ) as orders:
            new_entries = orders.where("order_count + delivered_orders > 0")
            warehouse.append(HOURLY_LEDGER, new_entries, load)
            deltas = orders.groupBy("hour_start").agg(*sums)
            _merge_totals(warehouse, HOURLY_ORDERS, deltas, load, *sums)

    def current(self) -> DataFrame:
        return self.warehouse.read_latest(HOURLY_ORDERS)


def sale_events(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Union delivered orders and payments for ``DailyRevenueConsumer``. Only orders have a date."""
    order_dates = filter_delivered_orders(orders).select(
        "order_id", F.to_date(PURCHASE_TIME).alias("date")
    )
    return union_all(
        [order_dates.dropna(), payments.select("order_id", "payment_value")]
    )


class DailyRevenueConsumer(Consumer):
    """Maintains revenue of delivered, paid orders per purchase date, whenever payments arrive.

    A stream-stream join would keep unbounded state and match every duplicate of an order with each
    of its payments. The ledger stores sums instead, and each batch adds its deltas to daily totals.
    """

    name = "daily_revenue"
    batch_table = ORDER_LEDGER

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        warehouse = self.warehouse
        load = self.load_name(batch_id)
        batch_totals = batch.groupBy("order_id", "date").agg(
            F.count("*").alias("row_count"), money_sum("payment_value").alias("paid")
        )
        new_entries = warehouse.stored(ORDER_LEDGER, batch_totals, load)
        previous_entries = semi_join_batch(
            warehouse.read_except(ORDER_LEDGER, load), new_entries, "order_id"
        )
        _merge_totals(
            warehouse,
            DAILY_REVENUE,
            self._daily_changes(
                union_with_label({"new": new_entries, "old": previous_entries}, "age"),
                like=new_entries,
            ),
            load,
            F.sum("sale_count").alias("sale_count"),
            money_sum("revenue").alias("revenue"),
        )

    @staticmethod
    def _daily_changes(entries: DataFrame, like: DataFrame) -> DataFrame:
        """Compute daily deltas: new payments for already counted sales, all payments otherwise."""
        payments = (
            entries.where("date IS NULL")
            .withColumn("paid_now", F.expr("if(age = 'new', paid, 0)"))
            .groupBy("order_id")
            .agg(
                money_sum("paid").alias("paid_ever"),
                money_sum("paid_now").alias("paid_now"),
                F.expr("any(age = 'old') AS was_paid"),
            )
        )
        return (
            lookup_join(
                entries.where("date IS NOT NULL"),
                payments,
                "order_id",
                how="inner",
                like=like,
            )
            .withColumn("was_sale", F.expr("age = 'old' AND was_paid"))
            .withColumn("gain", F.expr("if(was_sale, paid_now, paid_ever)"))
            .groupBy("date")
            .agg(
                F.expr("sum(if(was_sale, 0, row_count)) AS sale_count"),
                money_sum("gain", times="row_count").alias("revenue"),
            )
        )

    def current(self) -> DataFrame:
        return self.warehouse.read_latest(DAILY_REVENUE)


class RfmConsumer(Consumer):
    """Maintains RFM features per unique customer from an order stream.

    Args:
        stored: Reader used to look up the payments and customers of incoming orders.
    """

    name = "rfm_features"
    batch_table = CUSTOMER_ORDER_LEDGER

    def __init__(self, warehouse: Warehouse, stored: Reader) -> None:
        super().__init__(warehouse)
        self.stored = stored

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.selectExpr(
            "order_id", "customer_id", "order_status", PURCHASE_TIME
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        warehouse = self.warehouse
        load = self.load_name(batch_id)
        with cached(batch):
            new_entries = warehouse.stored(
                CUSTOMER_ORDER_LEDGER, self._sales_per_order(batch), load
            )
        keys = (CUSTOMER_KEY, "order_id")
        existing_keys = bloom_prefilter(
            warehouse.read_except(CUSTOMER_ORDER_LEDGER, load).select(*keys),
            new_entries,
            *keys,
        )
        last_purchase = F.max("last_purchase").alias("last_purchase")
        monetary = money_sum("monetary").alias("monetary")
        deltas = (
            flag_matches(new_entries, existing_keys, *keys, flag="was_counted")
            .groupBy(CUSTOMER_KEY)
            .agg(
                last_purchase,
                F.expr("count_if(NOT was_counted) AS frequency"),
                monetary,
            )
        )
        frequency = F.sum("frequency").alias("frequency")
        _merge_totals(
            warehouse, CUSTOMER_RFM, deltas, load, last_purchase, frequency, monetary
        )

    def _sales_per_order(self, orders: DataFrame) -> DataFrame:
        payments = self.stored(PAYMENTS).select("order_id", "payment_value")
        customers = self.stored(CUSTOMERS).select("customer_id", CUSTOMER_KEY)
        tables = {
            ORDERS: orders,
            PAYMENTS: bloom_prefilter(payments, orders, "order_id"),
            CUSTOMERS: bloom_prefilter(customers, orders, "customer_id"),
        }
        return (
            delivered_sales(tables.__getitem__, CUSTOMER_KEY)
            .groupBy(CUSTOMER_KEY, "order_id")
            .agg(
                F.max(PURCHASE_TIME).alias("last_purchase"),
                money_sum("payment_value").alias("monetary"),
            )
        )

    def current(self) -> DataFrame:
        """Return RFM features. Recency is computed on read: newer sales change it for everyone."""
        (latest_sale,) = (
            self.warehouse.read(CUSTOMER_RFM).agg(F.max("last_purchase")).first()
        )
        return features_from_totals(
            self.warehouse.read_latest(CUSTOMER_RFM), latest_sale
        )
