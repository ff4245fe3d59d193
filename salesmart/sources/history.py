"""Historical data as it landed: a directory with one typed Parquet table per dataset."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from salesmart.datasets import ALL_DATASETS, Dataset
from salesmart.session import create_small_dataframe

Reader = Callable[[Dataset], DataFrame]
"""A callable that reads a dataset, e.g. from the historical data or a warehouse layer."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def create_history_reader(
    spark: SparkSession, base_dir: str, datasets: Collection[Dataset] = ALL_DATASETS
) -> Reader:
    """Return a reader that loads ``<base_dir>/<dataset>.parquet`` with the declared schema.

    Each path may be a single file or a directory.

    Args:
        datasets: Datasets to load from ``base_dir``. All others are read as empty DataFrames.
    """

    def read(dataset: Dataset) -> DataFrame:
        if dataset not in datasets:
            return create_small_dataframe(spark, [], dataset.ddl)
        return spark.read.schema(dataset.ddl).parquet(
            table_path(base_dir, dataset.name)
        )

    return read
