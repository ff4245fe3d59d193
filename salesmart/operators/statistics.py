"""Z-scores, exact quantiles and approximate frequent values."""

from __future__ import annotations

import math
from bisect import bisect_right
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A standard deviation this small relative to the mean is treated as floating-point noise.
RELATIVE_TOLERANCE = 1e-13

HISTOGRAM_BINS = 4096
SKETCH_SIZE = 10_000
SKETCH_MERGE_PARTITIONS = 256


def has_variance(mean: Column, stddev: Column) -> Column:
    return stddev > F.abs(mean) * RELATIVE_TOLERANCE


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score, or null if the standard deviation is null or effectively zero."""
    return F.when(has_variance(mean, stddev), (value - mean) / stddev)


def exact_quantile(
    df: DataFrame, column: str, quantile: float, low: float, high: float
) -> float | None:
    """Return the linearly interpolated quantile of a column with values in ``[low, high]``.

    Spark's ``percentile`` collects all values in one task. This instead narrows a fixed-size
    histogram to the bin containing the target rank, which takes two or three scans. Returns None
    if there are no values.
    """
    value = F.col(column)
    rank, rows_below = None, 0
    while True:
        bin_no = F.floor((value - low) / ((high - low) or 1.0) * HISTOGRAM_BINS)
        histogram = (
            df.where(value.between(low, high))
            .groupBy(bin_no.alias("bin_no"))
            .agg(
                F.min(value).alias("least"),
                F.max(value).alias("most"),
                F.count("*").alias("n"),
            )
        )
        bins = sorted(histogram.collect())
        if not bins:
            return None
        bin_offsets = list(accumulate((row.n for row in bins), initial=rows_below))
        if rank is None:
            rank = Fraction(str(quantile)) * (bin_offsets[-1] - 1)
        lower_idx = bisect_right(bin_offsets, math.floor(rank)) - 1
        upper_idx = bisect_right(bin_offsets, math.ceil(rank)) - 1
        if lower_idx != upper_idx or bins[lower_idx].least == bins[lower_idx].most:
            lower_value = bins[lower_idx].most
            upper_value = bins[upper_idx].least
            return lower_value + (upper_value - lower_value) * float(rank % 1)
        low = bins[lower_idx].least
        high = bins[lower_idx].most
        rows_below = bin_offsets[lower_idx]


def find_frequent_values(
    df: DataFrame, group_col: str, column: str, min_share: float
) -> DataFrame:
    """Return the non-null values with an estimated frequency of at least ``min_share`` per group.

    A single scan builds a frequent-items sketch per task. Only the sketches are shuffled, and they
    are merged in two stages. The error in ``estimated_rows`` is at most 3.5 / ``SKETCH_SIZE`` of
    ``total_rows``, which is exact.
    """
    partial_sketches = (
        df.where(F.col(column).isNotNull())
        .withColumn("merger", F.spark_partition_id() % SKETCH_MERGE_PARTITIONS)
        .groupBy(group_col, "merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(`{column}`, {SKETCH_SIZE})").alias(
                "sketch"
            ),
            F.count("*").alias("total_rows"),
        )
    )
    merged = partial_sketches.groupBy(group_col).agg(
        F.expr(f"approx_top_k_combine(sketch, {SKETCH_SIZE})").alias("sketch"),
        F.sum("total_rows").alias("total_rows"),
    )
    estimates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {SKETCH_SIZE})"))
    return merged.select(
        group_col, estimates.alias(column, "estimated_rows"), "total_rows"
    ).where(F.col("estimated_rows") >= F.col("total_rows") * min_share)
