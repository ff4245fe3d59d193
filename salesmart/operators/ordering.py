"""Sorting, row numbering and running totals without moving a whole table or group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup_join
from salesmart.session import checkpoint_dataframe

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
ROW_NUMBER_BITS = 33


def row_index_in_partition() -> Column:
    """Return each row's zero-based index within its partition."""
    return F.monotonically_increasing_id().bitwiseAND((1 << ROW_NUMBER_BITS) - 1)


def range_sorted(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort globally by range partitioning and then sorting within each partition.

    The source partition ID is used as a tiebreaker, so many rows with the same sort key can be
    split across partitions.
    """
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .drop("_origin")
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row index in the given sort order.

    Each range partition is indexed locally, then offset by the row count of preceding partitions.
    The sorted data is checkpointed because range boundaries are resampled on every evaluation.
    """
    sorted_df = checkpoint_dataframe(
        range_sorted(df, order_by).withColumns(
            {"_range": F.spark_partition_id(), output_col: row_index_in_partition()}
        )
    )
    offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    partition_counts_df = sorted_df.groupBy("_range").count()
    offsets_df = partition_counts_df.select("_range", offset.alias("_offset"))
    return (
        sorted_df.join(F.broadcast(offsets_df), "_range")
        .withColumn(output_col, F.col(output_col) + F.col("_offset"))
        .select(*df.columns, output_col)
    )


def with_rank(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a one-based row number within each non-null group. Scales to groups of any size."""
    indexed_df = with_row_index(df, [group_col, *order_by], output_col)
    group_offsets_df = indexed_df.groupBy(group_col).agg(
        F.min(output_col).alias("_start")
    )
    return (
        lookup_join(indexed_df, group_offsets_df, group_col)
        .withColumn(output_col, F.col(output_col) - F.col("_start") + 1)
        .select(*df.columns, output_col)
    )


def with_running_total(
    df: DataFrame, group_col: str, time_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add each group's sum of ``value_col`` up to and including the row's non-null timestamp.

    The window is partitioned by group and day. Totals for prior days come from a daily aggregate.
    """
    dated_df = df.withColumn("_day", F.to_date(time_col))
    cumulative_total = F.sum("_total").over(
        Window.partitionBy(group_col).orderBy("_day")
    )
    prior_totals_df = (
        dated_df.groupBy(group_col, "_day")
        .agg(F.sum(value_col).alias("_total"))
        .select(
            group_col, "_day", (cumulative_total - F.col("_total")).alias("_earlier")
        )
    )
    intraday_total = F.sum(value_col).over(
        Window.partitionBy(group_col, "_day").orderBy(time_col)
    )
    return dated_df.join(prior_totals_df, [group_col, "_day"]).select(
        *df.columns, (F.col("_earlier") + intraday_total).alias(output_col)
    )
