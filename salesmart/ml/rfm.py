"""Per-customer recency, frequency and monetary (RFM) features and their standardization."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.datasets import PURCHASE_TIME
from salesmart.functions.dates import elapsed_days, time_literal
from salesmart.functions.measures import money_sum
from salesmart.operators.statistics import has_variance
from salesmart.plans.sales import delivered_sales
from salesmart.session import checkpoint_dataframe
from salesmart.sources.history import Reader

CUSTOMER_KEY = "customer_unique_id"
FEATURES = ("recency", "frequency", "monetary", "avg_order_value")
SCALED_FEATURES = tuple(f"{name}_scaled" for name in FEATURES)


def features_from_totals(
    totals_df: DataFrame, latest_sale: datetime | None
) -> DataFrame:
    """Derive RFM features for customers with a ``last_purchase``, as of the latest sale + 1 day."""
    recency = elapsed_days(F.col("last_purchase"), time_literal(latest_sale)) + 1
    return totals_df.dropna(subset=[CUSTOMER_KEY, "last_purchase"]).select(
        CUSTOMER_KEY,
        recency.alias("recency"),
        F.col("frequency").cast("int"),
        "monetary",
        F.expr("monetary / frequency AS avg_order_value"),
    )


def rfm_features(read: Reader) -> DataFrame:
    """Compute recency in whole days, distinct orders, spend and average order value per customer.

    The customer totals are checkpointed because every caller scans them several times. Sales with
    a null customer key produce no row, but still count when determining the latest sale.
    """
    totals_df = checkpoint_dataframe(
        delivered_sales(read, CUSTOMER_KEY)
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.max(PURCHASE_TIME).alias("last_purchase"),
            F.count_distinct("order_id").alias("frequency"),
            money_sum("payment_value").alias("monetary"),
        )
    )
    (latest_sale,) = totals_df.agg(F.max("last_purchase")).first()
    return features_from_totals(totals_df, latest_sale)


@dataclass(frozen=True)
class Scaler:
    """Standardizes features using the population standard deviation. Constant features become 0.

    MLlib's scaler uses the sample standard deviation and operates on vectors rather than columns.
    """

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, features_df: DataFrame) -> Scaler:
        mean_exprs, stddev_exprs = [], []
        for name in FEATURES:
            mean, stddev = F.avg(name), F.stddev_pop(name)
            mean_exprs.append(F.coalesce(mean, F.lit(0.0)).alias(name))
            stddev_exprs.append(
                F.when(has_variance(mean, stddev), stddev).otherwise(0.0).alias(name)
            )
        statistics = features_df.agg(
            F.struct(*mean_exprs), F.struct(*stddev_exprs)
        ).first()
        return cls(*(row.asDict() for row in statistics))

    def transform(self, features_df: DataFrame) -> DataFrame:
        """Add a standardized ``<feature>_scaled`` column for each feature."""
        scaled_cols = {}
        for name, output_col in zip(FEATURES, SCALED_FEATURES, strict=True):
            mean = self.means[name]
            stddev = self.deviations[name]
            scaled_cols[output_col] = (
                (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            )
        return features_df.withColumns(scaled_cols)
