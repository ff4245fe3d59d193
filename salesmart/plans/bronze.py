"""Load a CSV delivery into bronze, applying only type casts and default values."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from salesmart.datasets import ALL_DATASETS, Dataset
from salesmart.operators.cleaning import (
    CSV_PLACEHOLDER,
    CSV_RULES,
    cast_fields,
    fill_defaults,
)
from salesmart.operators.constraints import (
    REJECT_REASON,
    filter_accepted,
    filter_rejected,
)
from salesmart.operators.sets import union_with_label
from salesmart.sources.csv_files import Delivery, read_csv_records
from salesmart.sources.warehouse import Warehouse, new_load_id
from salesmart.tables import BRONZE, Table

log = logging.getLogger(__name__)

REJECTED_RECORDS = Table(
    "rejected_records",
    f"target string, file_name string, record_text string, {REJECT_REASON} string",
    sparse=True,
)


def read_delivered_records(
    delivery: Delivery, datasets: Sequence[Dataset]
) -> dict[Dataset, DataFrame]:
    """Return the records for each dataset, skipping datasets missing from the delivery."""
    records_by_dataset = {}
    for dataset in datasets:
        records = delivery.records(dataset)
        if records is None:
            log.warning("The delivery has no %s; skipping it", dataset.name)
        else:
            records_by_dataset[dataset] = records
    return records_by_dataset


def parse_records(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast well-formed records to the dataset schema. Missing or unparsable values become null."""
    return cast_fields(
        filter_accepted(records).selectExpr(*dataset.columns), dataset.fields, CSV_RULES
    )


def to_bronze_rows(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Apply ``parse_records`` and fill null text and numeric values with the bronze defaults."""
    return fill_defaults(
        parse_records(records, dataset), dataset.fields, CSV_PLACEHOLDER
    )


def get_rejected_records(records_by_target: Mapping[str, DataFrame]) -> DataFrame:
    """Union the rejected records of all target tables, using the ``REJECTED_RECORDS`` schema."""
    rejected_by_target = {
        target: filter_rejected(records).selectExpr(
            "file_name", "record_text", REJECT_REASON
        )
        for target, records in records_by_target.items()
    }
    return union_with_label(rejected_by_target, "target")


def read_csv_dataset(warehouse: Warehouse, path: str, dataset: Dataset) -> DataFrame:
    """Read CSV files for analysis using ``parse_records``. Only malformed records are stored."""
    records = read_csv_records(warehouse.spark, path, dataset)
    warehouse.append(
        REJECTED_RECORDS,
        get_rejected_records({dataset.name: records}),
        new_load_id("read"),
    )
    return parse_records(records, dataset)


def load_bronze(
    warehouse: Warehouse,
    delivery: Delivery,
    datasets: Sequence[Dataset] = ALL_DATASETS,
    load: str | None = None,
) -> list[Dataset]:
    """Append a delivery to bronze, quarantine malformed records and return the loaded datasets.

    Args:
        load: The load id for this delivery. Reusing an id overwrites that load instead of
            duplicating its rows.
    """
    records = read_delivered_records(delivery, datasets)
    if records:
        outputs = {
            BRONZE[dataset]: to_bronze_rows(df, dataset)
            for dataset, df in records.items()
        }
        outputs[REJECTED_RECORDS] = get_rejected_records(
            {BRONZE[dataset].name: df for dataset, df in records.items()}
        )
        warehouse.append_all(outputs, load or new_load_id("csv"))
    return list(records)
