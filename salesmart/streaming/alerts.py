"""Streaming alerts for payments whose value is an outlier for their payment type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.datasets import PAYMENTS
from salesmart.operators.constraints import filter_accepted
from salesmart.operators.joins import lookup_join
from salesmart.operators.statistics import z_score
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.consumer import Consumer
from salesmart.streaming.decoding import parse_messages, type_for_bronze
from salesmart.tables import Table

ALERT_STDDEV_THRESHOLD = 3.0

PAYMENT_BASELINES = Table(
    "payment_norms",
    "payment_type string, mean double, deviation double",
    release="payment_norms",
)
PAYMENT_ALERTS = Table(
    "payment_alerts",
    "message_id bigint, order_id string, payment_type string, payment_value double, z_score double",
    sort_by=("order_id",),
    sparse=True,
)


class PaymentAlertConsumer(Consumer):
    """Appends an alert for each payment whose absolute z-score exceeds ``ALERT_STDDEV_THRESHOLD``.

    Baselines per payment type are computed from past payments on the first start and persisted, so
    that a batch replayed after a restart raises the same alerts. ``renew_norms`` recomputes them.
    """

    name = "payment_alerts"
    batch_table = PAYMENT_ALERTS

    def __init__(self, warehouse: Warehouse, past_payments: DataFrame) -> None:
        super().__init__(warehouse)
        self.past_payments = past_payments

    def renew_norms(self) -> None:
        baselines_df = self.past_payments.groupBy("payment_type").agg(
            F.avg("payment_value").alias("mean"),
            F.stddev_samp("payment_value").alias("deviation"),
        )
        self.warehouse.replace(PAYMENT_BASELINES, baselines_df.dropna())

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if self.warehouse.read(PAYMENT_BASELINES).isEmpty():
            self.renew_norms()
        payments_df = filter_accepted(
            type_for_bronze(parse_messages(stream_df, [PAYMENTS]), PAYMENTS)
        )
        return payments_df.selectExpr(
            "message_id", "order_id", "payment_type", "payment_value"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        score = z_score(F.col("payment_value"), F.col("mean"), F.col("deviation"))
        alerts_df = (
            lookup_join(
                batch_df,
                self.warehouse.read(PAYMENT_BASELINES),
                "payment_type",
                how="inner",
            )
            .withColumn("z_score", score)
            .where(F.abs("z_score") > ALERT_STDDEV_THRESHOLD)
        )
        self.warehouse.append(PAYMENT_ALERTS, alerts_df, self.load_name(batch_id))

    def current(self) -> DataFrame:
        return self.warehouse.read(PAYMENT_ALERTS)
