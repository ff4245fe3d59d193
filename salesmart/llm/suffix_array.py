"""Suffix arrays and longest common prefixes (LCPs) of many symbol sequences, using DataFrames.

The input has one row per symbol: its ``position``, contiguous from 0 across all sequences, the
``symbol``, and ``stop``, the exclusive end position of its sequence. Each suffix ends at its stop
with a sentinel unique to that sequence, so no common prefix crosses a sequence boundary.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import skew_join
from salesmart.session import get_shuffle_partitions, stored

_SCANS = {
    "sum": (F.sum, lambda acc, x: F.zeroifnull(acc) + x),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


def with_running_aggregate(
    df: DataFrame,
    agg_name: str,
    value: Column,
    group_cols: Sequence[str],
    order_col: str,
    max_index: int,
) -> DataFrame:
    """Add ``running``: the cumulative ``sum``, ``min`` or ``max`` of a value within each group.

    Groups may be heavily skewed, so each is split into bands by ``order_col``. Rows are aggregated
    within their band, then combined with the totals of the preceding bands. No window partition
    holds more rows than a few times the square root of ``max_index``.

    Args:
        order_col: An integer sort column, unique in each group and within ±``max_index``.
    """
    aggregate, combine = _SCANS[agg_name]
    banded = df.withColumn(
        "band", F.floor(F.col(order_col) / (4 * math.isqrt(max_index) + 1))
    )
    band_window = Window.partitionBy(*group_cols, "band").orderBy(order_col)
    carry_window = (
        Window.partitionBy(*group_cols)
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = (
        banded.groupBy(*group_cols, "band")
        .agg(aggregate(value).alias("total"))
        .select(
            *group_cols, "band", aggregate("total").over(carry_window).alias("carried")
        )
    )
    return (
        banded.join(preceding_totals.dropna(), [*group_cols, "band"], "left")
        .withColumn(
            "running", combine(F.col("carried"), aggregate(value).over(band_window))
        )
        .drop("band", "carried")
    )


def _with_new_ranks(
    suffixes: DataFrame,
    split_col: str,
    order_col: str,
    num_symbols: int,
    may_be_skewed: bool = True,
) -> DataFrame:
    """Split each bucket of equal ``rank`` by ``split_col``, adding ``new_rank`` and ``ties``.

    A rank is the number of suffixes known to be smaller, so new ranks stay within their bucket's
    range and resolved ranks never change. Only distinct (rank, ``split_col``) pairs are ranked,
    regardless of how many suffixes share each pair.
    """
    pair_counts = suffixes.groupBy("rank", split_col).agg(
        F.count("*").alias("n"), F.min(order_col).alias("order")
    )
    ranked = with_running_aggregate(
        pair_counts, "sum", F.col("n"), ["rank"], "order", num_symbols + 1
    ).select(
        "rank",
        split_col,
        (F.col("rank") + F.col("running") - F.col("n")).alias("new_rank"),
        (F.col("n") - 1).alias("ties"),
    )
    return skew_join(
        suffixes,
        ranked,
        ["rank", split_col],
        left_like=suffixes if may_be_skewed else None,
    )


def _sentinel_rank(num_symbols: int) -> Column:
    """Return the end-of-sequence rank: below all suffix ranks and increasing with ``stop``."""
    return F.col("stop") - num_symbols - 1


def _sort_by_first_symbol(symbols: DataFrame, num_symbols: int) -> DataFrame:
    """Build the initial state at depth 1, ranking symbols in order of first appearance."""
    unranked = symbols.select(
        "position", "stop", "symbol", F.lit(0).cast("long").alias("rank")
    )
    sequence_window = Window.partitionBy("stop").orderBy("position")
    return _with_new_ranks(unranked, "symbol", "position", num_symbols).select(
        "position",
        "stop",
        F.lag("new_rank").over(sequence_window).alias("symbol_before"),
        F.lit(1).cast("long").alias("depth"),
        F.lit(1).cast("long").alias("split_depth"),
        F.col("new_rank").alias("rank"),
        F.coalesce(
            F.lead("new_rank").over(sequence_window), _sentinel_rank(num_symbols)
        ).alias("ahead"),
        "ties",
    )


def _prefix_doubling_step(
    tied_suffixes: DataFrame, num_symbols: int, may_be_skewed: bool
) -> DataFrame:
    """Re-rank the tied suffixes by a prefix twice as long.

    ``rank`` orders a suffix by its first ``depth`` symbols, and ``ahead`` is the rank of the suffix
    ``depth`` positions later. The next ``ahead`` is either computed in this round or was resolved
    earlier, in which case it is the ``ahead`` of the suffix halfway to the target. Resolved rows
    therefore never need to be read again.
    """
    position = F.col("position")
    depth = F.col("depth")
    stride_window = Window.partitionBy("stop").orderBy(position % depth, position)
    target = position + 2 * depth
    is_target_in_round = F.lead(position, 2).over(stride_window) == target
    lookahead_rank = (
        F.when(target == F.col("stop"), _sentinel_rank(num_symbols))
        .when(is_target_in_round, F.lead("new_rank", 2).over(stride_window))
        .otherwise(F.lead("ahead").over(stride_window))
    )
    rank_changed = F.col("new_rank") != F.col("rank")
    return _with_new_ranks(
        tied_suffixes.drop("ties"), "ahead", "ahead", num_symbols, may_be_skewed
    ).select(
        "position",
        "stop",
        "symbol_before",
        (2 * depth).alias("depth"),
        F.when(rank_changed, 2 * depth)
        .otherwise(F.col("split_depth"))
        .alias("split_depth"),
        F.col("new_rank").alias("rank"),
        lookahead_rank.alias("ahead"),
        "ties",
    )


def _sort_suffixes(symbols: DataFrame, num_symbols: int) -> DataFrame:
    rounds = [stored(_sort_by_first_symbol(symbols, num_symbols), "suffix-ranks")]
    while True:
        tied_suffixes = rounds[-1].where(F.col("ties") > 0)
        num_tied, max_ties = tied_suffixes.agg(F.count("*"), F.max("ties")).first()
        if not num_tied:
            return reduce(DataFrame.union, rounds).where(F.col("ties") == 0)
        may_be_skewed = (
            max_ties > num_tied / get_shuffle_partitions(symbols.sparkSession) / 2
        )
        rounds.append(
            stored(
                _prefix_doubling_step(tied_suffixes, num_symbols, may_be_skewed),
                "suffix-ranks",
            )
        )


def _compute_irreducible_lcps(neighbours: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute ``match_end`` for suffixes whose LCP can't be derived from the previous position's.

    An LCP is reducible when a suffix and its neighbour are preceded by the same symbol. Irreducible
    LCPs sum to O(n log n) (Kärkkäinen, Manzini and Puglisi, 2009), and the round that split a pair
    bounds its LCP within a factor of two, so the symbols in that range are compared directly.
    """
    position = F.col("position")
    neighbour = F.col("neighbour")
    offset = F.col("offset")
    is_reducible = F.coalesce(
        F.col("symbol_before") == F.col("neighbour_before"), F.lit(False)
    )
    max_lcp = F.least(
        F.col("split_depth") - 1,
        F.col("stop") - position,
        F.col("neighbour_stop") - neighbour,
    )
    last_known_match = F.shiftright("split_depth", 1) - 1
    probes = neighbours.where(~is_reducible & (F.col("split_depth") > 1)).select(
        "position",
        "neighbour",
        max_lcp.alias("at_most"),
        F.explode(F.sequence(last_known_match, max_lcp - 1)).alias("offset"),
    )
    symbol_lookup = symbols.select("position", "symbol")
    symbol_pairs = probes.join(
        symbol_lookup.toDF("here", "ours"), F.col("here") == position + offset
    ).join(symbol_lookup.toDF("there", "theirs"), F.col("there") == neighbour + offset)
    lcp_bound = F.when(F.col("ours") != F.col("theirs"), offset).otherwise(
        F.col("at_most")
    )
    return symbol_pairs.groupBy("position").agg(
        F.min(position + lcp_bound).alias("match_end")
    )


def suffix_array(symbols: DataFrame, num_symbols: int) -> DataFrame:
    """Build the suffix array by prefix doubling, in about log2(longest repeat length) rounds.

    Returns a materialized table with each suffix's ``position`` and ``rank``, the position of the
    ``neighbour`` one rank below, and the length ``lcp`` of their longest common prefix.

    Args:
        num_symbols: The number of rows in ``symbols``.
    """
    suffixes = _sort_suffixes(symbols, num_symbols)
    predecessors = suffixes.select(
        F.col("rank") + 1, "position", "stop", "symbol_before"
    ).toDF("rank", "neighbour", "neighbour_stop", "neighbour_before")
    neighbours = stored(
        suffixes.drop("depth", "ahead", "ties").join(predecessors, "rank", "left"),
        "suffix-neighbours",
    )
    max_match_end = F.max("match_end").over(
        Window.partitionBy("stop").orderBy("position")
    )
    lcp = F.greatest(max_match_end - F.col("position"), F.lit(0))
    with_match_ends = neighbours.join(
        _compute_irreducible_lcps(neighbours, symbols), "position", "left"
    )
    entries = with_match_ends.select("position", "rank", "neighbour", lcp.alias("lcp"))
    return stored(entries, "suffix-array")
