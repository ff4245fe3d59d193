"""Compact the small loads written by streaming jobs into larger loads ordered by sort key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.datasets import Dataset
from salesmart.operators.keys import split_duplicate_candidates
from salesmart.operators.sets import union_with_label
from salesmart.session import run_in_parallel
from salesmart.sources import files
from salesmart.sources.warehouse import MERGED, Warehouse
from salesmart.streaming.alerts import PAYMENT_ALERTS
from salesmart.streaming.bronze import INGEST_AUDIT, REJECTED_MESSAGES
from salesmart.streaming.constrained import (
    DEAD_LETTERS,
    INVALID_MESSAGES,
    LATE_MESSAGES,
    OUTCOMES,
)
from salesmart.streaming.consumer import get_uncommitted_loads
from salesmart.streaming.totals import RUNNING_TOTAL_TABLES
from salesmart.tables import (
    BRONZE,
    CONSTRAINED,
    FACT_REVISIONS,
    GOLD_RELEASE,
    SILVER,
    Table,
)

STREAMED_TABLES = (
    *BRONZE.values(),
    *CONSTRAINED.values(),
    *RUNNING_TOTAL_TABLES,
    FACT_REVISIONS,
    INGEST_AUDIT,
    REJECTED_MESSAGES,
    OUTCOMES,
    DEAD_LETTERS,
    INVALID_MESSAGES,
    LATE_MESSAGES,
    PAYMENT_ALERTS,
)

# A merged load up to this size is always eligible for compaction again.
SMALL_LOAD_BYTES = 256 << 20


def _select_loads_to_merge(
    warehouse: Warehouse, table: Table, small_bytes: float
) -> list[str]:
    """Select all new committed loads, plus recent merged loads that are small enough to rewrite.

    Merged loads are added newest first, until one exceeds both ``small_bytes`` and the total size
    selected so far. A large load is therefore rewritten only when it at least doubles, so the cost
    scales with the amount of new data.
    """
    spark = warehouse.spark
    loads = warehouse.loads(table)
    uncommitted_loads = get_uncommitted_loads(warehouse, loads)
    paths = {
        load: warehouse.path(table, load)
        for load in loads
        if load not in uncommitted_loads
    }
    sizes = {
        load: files.get_size_bytes(spark, path)
        for load, path in paths.items()
        if files.is_write_complete(spark, path)
    }
    merged_loads = sorted(
        (load for load in sizes if load.startswith(f"{MERGED}-")), reverse=True
    )
    selected_loads = [load for load in sizes if load not in merged_loads]
    for load in merged_loads:
        if sizes[load] > max(small_bytes, sum(map(sizes.get, selected_loads))):
            break
        selected_loads.append(load)
    return [] if selected_loads == merged_loads[:1] else selected_loads


def compact(
    warehouse: Warehouse,
    tables: Sequence[Table] = STREAMED_TABLES,
    small_bytes: float = SMALL_LOAD_BYTES,
) -> None:
    """Merge each table's small loads without modifying any rows.

    Safe to run alongside consumers and readers. Running totals and fact revisions retain only the
    current rows per key. Batches that a consumer might still replay are skipped. Compaction is
    atomic per table: after a failure, each table is either unchanged or fully compacted.

    Args:
        small_bytes: The size up to which a merged load is always merged again. Pass infinity to
            compact each table into a single, globally sorted load.
    """
    warehouse = warehouse.pinned(GOLD_RELEASE)

    def compact_table(table: Table) -> None:
        if loads := _select_loads_to_merge(warehouse, table, small_bytes):
            warehouse.merge(table, loads)

    run_in_parallel(warehouse.spark, compact_table, tables)


def layer_contents(warehouse: Warehouse) -> DataFrame:
    """Count the rows, distinct rows and distinct sort keys of each bronze and silver table.

    Compaction must preserve these counts. Only rows with a possibly duplicated sort key are
    compared.
    """

    def compute_counts(dataset: Dataset, df: DataFrame) -> DataFrame:
        _, duplicate_candidates = split_duplicate_candidates(df, dataset.sort_key)
        by_key = (
            duplicate_candidates.groupBy(*df.columns).count().groupBy(*dataset.sort_key)
        )
        dup_counts = by_key.agg(
            F.sum("count").alias("copies"), F.count("*").alias("versions")
        ).agg(
            F.expr("zeroifnull(sum(copies - versions)) AS repeated_rows"),
            F.expr("zeroifnull(sum(copies - 1)) AS repeated_keys"),
        )
        return dup_counts.crossJoin(df.selectExpr("count(*) AS row_count")).selectExpr(
            "row_count",
            "row_count - repeated_rows AS distinct_rows",
            "row_count - repeated_keys AS sort_key_count",
        )

    layers = {
        "bronze": (BRONZE, warehouse.bronze),
        "silver": (SILVER, warehouse.silver),
    }
    counts = {
        layer: union_with_label(
            {ds.name: compute_counts(ds, read(ds)) for ds in datasets}, "table_name"
        )
        for layer, (datasets, read) in layers.items()
    }
    return union_with_label(counts, "layer")
