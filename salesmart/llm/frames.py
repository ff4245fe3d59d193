"""DataFrame helpers shared by several operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.names import unique_column_name
from salesmart.llm.arrays import matrix_to_list_array
from salesmart.operators.joins import lookup_join

# Maximum number of 8-byte keys to broadcast to avoid shuffling the documents.
MAX_BROADCAST_KEYS = 2_000_000

# Partial sums are shuffled in chunks of this many elements.
SUM_CHUNK_SIZE = 1024


def row_key() -> Column:
    """Return a 64-bit hash of id and text that identifies a document even if ids are duplicated."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text", F.isnull("text"))


def salted_lookup_join(rows: DataFrame, key: Column, table: DataFrame) -> DataFrame:
    """Left join a lookup table on its unique ``key`` column and add its other columns.

    Hot keys are salted, and added columns replace existing columns of the same name.
    """
    key_col = unique_column_name("_key", rows)
    match_col = unique_column_name("_found", rows)
    value_cols = [name for name in table.columns if name != "key"]
    lookup = table.select(
        F.col("key").alias(key_col), F.struct(*value_cols).alias(match_col)
    )
    joined = lookup_join(rows.withColumn(key_col, key), lookup, key_col)
    return joined.withColumns({c: F.col(match_col)[c] for c in value_cols}).drop(
        key_col, match_col
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is at most ``MAX_BROADCAST_KEYS``.

    Triggers a count. Expects a materialized table with one or two numeric columns.
    """
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def filter_by_row_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join to a materialized ``row_key`` table."""
    key_col = unique_column_name("_row_key", docs)
    join_keys = broadcast_if_small(keys.select(F.col("row_key").alias(key_col)))
    return docs.join(join_keys, row_key() == F.col(key_col), how)


def hash_sample(rows: DataFrame, count: int, total: int | None = None) -> DataFrame:
    """Return a deterministic sample of at most ``count`` distinct rows.

    Rows are filtered by hash before sorting. Otherwise every task would send ``count`` rows to a
    single partition.

    Args:
        total: The approximate number of rows, if known. Avoids counting them.
    """
    row_hash = F.xxhash64(*rows.columns)
    modulus = max(1, (rows.count() if total is None else total) // max(2 * count, 1))
    return rows.where(row_hash % modulus == 0).distinct().orderBy(row_hash).limit(count)


def sum_arrays(
    rows: DataFrame,
    map_batch: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    shape: tuple[int, ...],
    dtype: type[np.floating] = np.float64,
) -> np.ndarray:
    """Sum the fixed-shape arrays that ``map_batch`` produces for each batch of rows.

    Each task computes a partial sum. These are merged chunk by chunk across the cluster, so only
    the final array is collected to the driver.
    """
    size = math.prod(shape)
    num_chunks = -(-size // SUM_CHUNK_SIZE)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((num_chunks, SUM_CHUNK_SIZE), dtype)
        for batch in batches:
            for array in map_batch(batch):
                total.reshape(-1)[:size] += array.reshape(-1)
        yield encode_nonzero_chunks(total)

    def encode_nonzero_chunks(total: np.ndarray) -> pa.RecordBatch:
        nonzero = np.flatnonzero(total.any(axis=1))
        return pa.record_batch(
            {"piece": nonzero, "values": matrix_to_list_array(total[nonzero])}
        )

    def sum_chunks(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((num_chunks, SUM_CHUNK_SIZE), dtype)
        for batch in batches:
            values = batch["values"].flatten().to_numpy().reshape(-1, SUM_CHUNK_SIZE)
            for chunk_index, chunk in zip(
                batch["piece"].to_numpy(), values, strict=True
            ):
                total[chunk_index] += chunk
        return total

    schema = f"piece long, values array<{'float' if dtype is np.float32 else 'double'}>"
    chunks = (
        rows.mapInArrow(sum_partition, schema)
        .repartition("piece")
        .mapInArrow(
            lambda batches: iter([encode_nonzero_chunks(sum_chunks(batches))]), schema
        )
    )
    return sum_chunks(chunks.toArrow().to_batches()).reshape(-1)[:size].reshape(shape)
