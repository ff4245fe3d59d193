"""Between the Arrow batches that tasks receive and NumPy."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# The sums of up to so many tasks are collected as they are; more are added up by a shuffle first.
FEW_TASKS = 64


def as_matrix(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Numeric columns side by side, one row per record."""
    return np.column_stack([np.asarray(column, dtype=float) for column in columns])


def sum_over_batches(
    rows: DataFrame, totals_of: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """The flattened sum of the small, equally shaped arrays made from each batch of cached rows."""

    def task_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = np.ravel(sum(map(totals_of, batches), 0.0))
        yield pa.record_batch({"slot": np.arange(len(flat)), "total": flat})

    slots = rows.mapInArrow(task_sum, "slot bigint, total double")
    if rows.rdd.getNumPartitions() > FEW_TASKS:
        slots = slots.groupBy("slot").sum("total")
    return np.bincount(*(column.to_numpy() for column in slots.toArrow().columns))
