"""Find near-duplicate vectors with an epsilon grid order join (Böhm et al., 2001).

Unit vectors with a cosine similarity of at least ``t`` are at most ``epsilon = sqrt(2 - 2t)``
apart, and so are their projections on the leading principal axes. Vectors are sorted by their cells
in a grid of that width over those axes. The sorted sequence is then recursively self-joined: a pair
of intervals is split into pairs of shorter ones, and pruned once their bounding boxes are more than
epsilon apart. Spark runs the upper levels on the bounding boxes alone, down to pairs of blocks;
tasks finish the recursion and compute the remaining similarities. A float32 pass prunes intervals
that are too far apart for rounding error to matter, and the rest are compared in float64. No link
is missed.

Pruning effectiveness depends on the data. If vectors span less than epsilon along every axis, all
block pairs in a group are compared, and the cost, though distributed across tasks, is quadratic in
the group size. For such data ``max_axis_gap`` trades a little recall for a finer grid.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import (
    list_sums,
    matrix_to_list_array,
    owners,
    concat_ranges,
    unpack_list_array,
)
from salesmart.llm.components import (
    LINK_SUMMARY_DDL,
    Tile,
    group_nodes,
    row_sort_key,
    summarize_links,
)
from salesmart.llm.frames import sum_arrays, salted_lookup_join
from salesmart.operators.joins import lookup_join
from salesmart.operators.ordering import with_row_index
from salesmart.session import get_shuffle_partitions, stored

THRESHOLD = 0.98
GRID_AXES = 16

# Larger blocks are replicated to fewer tasks. The block size grows with the table, up to about
# MAX_BLOCK_NUMBERS vector elements per block.
MIN_BLOCK_VECTORS = 1024
MAX_BLOCK_NUMBERS = 1 << 20

# Principal axes use at most this many leading dimensions; truncation can only reduce distances.
MAX_AXIS_WIDTH = 1024

_BRANCHING_FACTOR = 16
_LEAF_VECTORS = 256

# Rounding error in the projections must never prune a pair that is exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True, eq=False)
class _Grid:
    """The principal axes as columns, and the Euclidean and per-axis distance limits for a link."""

    axes: np.ndarray
    epsilon: float
    cell_width: float

    @property
    def dimensions(self) -> int:
        return self.axes.shape[1]


def _is_valid_vector(vector: Column) -> Column:
    """Check that a vector is nonzero, finite and has no nulls. Spark orders NaN above infinity."""
    low = F.array_min(vector)
    high = F.array_max(vector)
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    return (
        has_no_nulls
        & (low > -math.inf)
        & (high < math.inf)
        & ((low != 0) | (high != 0))
    )


def _normalize_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to ``width``."""
    values, bounds = unpack_list_array(vectors)
    rows = owners(np.diff(bounds))
    columns = concat_ranges(0, np.diff(bounds))
    values = (
        values.astype(np.float64)
        / np.maximum.reduceat(np.abs(values), bounds[:-1])[rows]
    )
    values /= np.sqrt(list_sums(values**2, bounds))[rows]
    matrix = np.zeros((len(vectors), width))
    in_bounds = columns < width
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix


def _principal_axes(nodes: DataFrame, width: int, axis_count: int) -> np.ndarray:
    """Return the top ``axis_count`` principal axes of the normalized vectors, as columns."""

    def compute_moments(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        rows = np.hstack(
            [_normalize_vectors(batch["vector"], width), np.ones((len(batch), 1))]
        )
        yield rows.T @ rows

    sums = sum_arrays(nodes.select("vector"), compute_moments, (width + 1, width + 1))
    means = sums / max(sums[-1, -1], 1)
    covariance = means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
    return np.linalg.eigh(covariance).eigenvectors[:, ::-1][:, :axis_count].copy()


def _bounding_box(low: str, high: str, grid: _Grid) -> tuple[Column, Column]:
    """Build aggregate expressions for the low and high corners of the enclosing bounding box."""
    return (
        F.array(*(F.min(F.col(low)[axis]) for axis in range(grid.dimensions))).alias(
            "low"
        ),
        F.array(*(F.max(F.col(high)[axis]) for axis in range(grid.dimensions))).alias(
            "high"
        ),
    )


def _build_blocks(nodes: DataFrame, grid: _Grid, block_vectors: int) -> DataFrame:
    """Split each ``space``, in grid order, into numbered blocks with members and bounding boxes."""

    def project(vectors: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            _normalize_vectors(vectors, len(grid.axes)) @ grid.axes
        )

    point = F.arrow_udf(project, "array<double>")("vector").alias("point")
    cell = F.transform(
        "point", lambda coordinate: F.floor(coordinate / grid.cell_width)
    )
    member = F.struct("node", "copies", "vector").alias("member")
    with_cells = nodes.select("space", "node", member, point).withColumn("cell", cell)
    sorted_members = F.sort_array(F.collect_list(F.struct("position", "member")))[
        "member"
    ]
    blocks = (
        with_row_index(with_cells, ["space", "cell", "node"], "position")
        .groupBy("space", F.floor(F.col("position") / block_vectors).alias("number"))
        .agg(*_bounding_box("point", "point", grid), sorted_members.alias("members"))
    )
    return stored(blocks, "vector-blocks")


def _boxes_within_epsilon(first: Column, second: Column, grid: _Grid) -> Column:
    def axis_gaps(upper: Column, lower: Column) -> Column:
        return F.zip_with(
            upper.low, lower.high, lambda low, high: F.greatest(low - high, F.lit(0))
        )

    gaps = F.concat(axis_gaps(first, second), axis_gaps(second, first))
    squared_distance = F.aggregate(gaps, F.lit(0.0), lambda acc, gap: acc + gap * gap)
    return (F.array_max(gaps) <= grid.cell_width) & (
        squared_distance <= grid.epsilon**2
    )


def _find_candidate_block_pairs(
    blocks: DataFrame, block_count: int, grid: _Grid
) -> DataFrame:
    """Return the pairs of block numbers (``left <= right``) that remain after pruning.

    The recursion starts by pairing each space's whole sequence with itself. At every level, an
    interval consists of the blocks with the same ``number // span``.
    """
    pairs = (
        blocks.select("space")
        .distinct()
        .withColumns({"left": F.lit(0), "right": F.lit(0)})
    )
    span = 1
    while span < block_count:
        span *= _BRANCHING_FACTOR
    while span := span // _BRANCHING_FACTOR:
        intervals = blocks.groupBy(
            "space", F.floor(F.col("number") / span).alias("number")
        ).agg(*_bounding_box("low", "high", grid))
        children = intervals.groupBy(
            "space", F.floor(F.col("number") / _BRANCHING_FACTOR)
        ).agg(F.collect_list(F.struct("number", "low", "high")))
        first, second = F.col("first"), F.col("second")
        pairs = (
            pairs.join(children.toDF("space", "left", "firsts"), ["space", "left"])
            .join(children.toDF("space", "right", "seconds"), ["space", "right"])
            .select("space", F.explode("firsts").alias("first"), "seconds")
            .select("space", "first", F.explode("seconds").alias("second"))
            .where(
                (first.number <= second.number)
                & _boxes_within_epsilon(first, second, grid)
            )
            .select("space", first.number.alias("left"), second.number.alias("right"))
        )
    return stored(pairs, "close-blocks")


class _VectorBlock:
    """The members of one block, in grid order."""

    def __init__(self, members: pa.StructArray, grid: _Grid) -> None:
        self.nodes = members.field("node").to_numpy()
        self.copies = members.field("copies").to_numpy()
        vectors = (
            unpack_list_array(members.field("vector"))[0]
            .reshape(len(members), -1)
            .astype(np.float64)
        )
        # Scaling by a power of two loses no precision and prevents overflow when squaring.
        self.vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.rounded_units = (self.vectors / self.norms[:, None]).astype(np.float32)
        axes = grid.axes[: vectors.shape[1]]
        self.points = axes.T @ self.vectors[:, : len(axes)].T / self.norms


def _split_interval(interval: slice) -> tuple[slice, ...]:
    if interval.stop - interval.start <= _LEAF_VECTORS:
        return (interval,)
    middle = (interval.start + interval.stop) // 2
    return slice(interval.start, middle), slice(middle, interval.stop)


def _find_links(
    left: _VectorBlock, right: _VectorBlock, grid: _Grid, threshold: float
) -> Iterator[Tile]:
    """Yield the adjacency tiles for two blocks. Within a single block, each pair appears once."""
    is_same_block = left.nodes[0] == right.nodes[0]
    max_rounding_error = (left.vectors.shape[1] + 2) * float(np.finfo(np.float32).eps)

    def join_intervals(rows: slice, columns: slice) -> Iterator[Tile]:
        left_pts = left.points[:, rows]
        right_pts = right.points[:, columns]
        gaps = np.maximum(
            left_pts.min(1) - right_pts.max(1), right_pts.min(1) - left_pts.max(1)
        ).clip(min=0)
        if gaps.max() > grid.cell_width or gaps @ gaps > grid.epsilon**2:
            return
        pairs = [
            (sub_rows, sub_cols)
            for sub_rows in _split_interval(rows)
            for sub_cols in _split_interval(columns)
        ]
        if len(pairs) == 1:
            max_cosine = float(
                (left.rounded_units[rows] @ right.rounded_units[columns].T).max()
            )
            if max_cosine + max_rounding_error < threshold:
                return
            dot_products = left.vectors[rows] @ right.vectors[columns].T
            adjacency = (
                dot_products / np.outer(left.norms[rows], right.norms[columns])
                >= threshold
            )
            yield rows, columns, (
                np.triu(adjacency, 1)
                if is_same_block and rows == columns
                else adjacency
            )
            return
        for sub_rows, sub_cols in pairs:
            if not is_same_block or sub_rows.start < sub_cols.stop:
                yield from join_intervals(sub_rows, sub_cols)

    return join_intervals(slice(0, len(left.nodes)), slice(0, len(right.nodes)))


def _compare_blocks(
    batches: Iterator[pa.RecordBatch], grid: _Grid, threshold: float
) -> Iterator[pa.RecordBatch]:
    def iter_comparisons() -> (
        Iterator[tuple[_VectorBlock, _VectorBlock, Iterator[Tile]]]
    ):
        for batch in batches:
            for block_pair in zip(*batch.columns, strict=True):
                left, right = (
                    _VectorBlock(members.values, grid) for members in block_pair
                )
                yield left, right, _find_links(left, right, grid, threshold)

    return summarize_links(iter_comparisons())


def _compute_link_summaries(
    nodes: DataFrame,
    threshold: float,
    grid_axes: int,
    block_vectors: int | None,
    max_axis_gap: float | None,
) -> DataFrame:
    epsilon = math.sqrt(2 - 2 * threshold) + _ROUNDING_TOLERANCE
    count, width = nodes.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    axes = _principal_axes(nodes, min(width, MAX_AXIS_WIDTH), grid_axes)
    grid = _Grid(axes, epsilon, max_axis_gap or epsilon)
    vectors_per_task = max(
        MIN_BLOCK_VECTORS, count // get_shuffle_partitions(nodes.sparkSession)
    )
    block_vectors = block_vectors or min(
        vectors_per_task, MAX_BLOCK_NUMBERS // width + 1
    )
    blocks = _build_blocks(nodes, grid, block_vectors)
    joined = pairs = _find_candidate_block_pairs(
        blocks, math.ceil(count / block_vectors), grid
    )
    for side in ("left", "right"):
        members = blocks.select("space", "number", "members").toDF(
            "space", side, f"{side}_members"
        )
        joined = lookup_join(joined, members, "space", side, how="inner", like=pairs)
    compare = partial(_compare_blocks, grid=grid, threshold=threshold)
    return joined.select("left_members", "right_members").mapInArrow(
        compare, LINK_SUMMARY_DDL
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    within: str | None = None,
    grid_axes: int = GRID_AXES,
    block_vectors: int | None = None,
    max_axis_gap: float | None = None,
) -> DataFrame:
    """Group rows of ``vec_id`` and ``embedding`` into connected components of near duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row. Two rows are
    linked if their vectors have the same dimension and a cosine similarity of at least
    ``threshold``. ``n_links`` counts the other rows linked to a row, including exact duplicates.
    ``component_id`` is the smallest id in the row's component, and is null only if all its ids are
    null. A row is kept if that is its own id. A vector that is null, empty or zero, or that
    contains a null, NaN or infinity, has no links.

    Args:
        within: A blocking key column. Only rows with equal, non-null values in it are compared.
        grid_axes: The number of principal axes that span the grid. Affects only performance.
        block_vectors: The number of vectors per comparison block. Affects only performance.
        max_axis_gap: Also prune intervals further apart than this along any one axis, and use it
            as the cell width. Links can then be missed, though very few are at
            ``3 * epsilon / sqrt(dimension)``. By default the join is exact.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold must lie between -1 and 1")
    vector = F.col("embedding")
    group = F.col(within) if within else F.lit(0)
    space = F.xxhash64(group, F.size(vector))
    keyed_df = vectors.select(
        "vec_id",
        F.when(
            _is_valid_vector(vector) & group.isNotNull(), F.xxhash64(space, vector)
        ).alias("node"),
        space.alias("space"),
        vector.alias("vector"),
    )
    nodes = stored(
        keyed_df.where(F.isnotnull("node"))
        .groupBy("node", "space")
        .agg(
            F.count("*").alias("copies"),
            F.min(row_sort_key(F.col("vec_id"))).alias("first"),
            F.any_value("vector").alias("vector"),
        ),
        "distinct-vectors",
    )
    summaries = _compute_link_summaries(
        nodes, threshold, grid_axes, block_vectors, max_axis_gap
    )
    groups = group_nodes(nodes, summaries)
    component = F.coalesce("first.id", "vec_id")
    return salted_lookup_join(
        keyed_df.select("vec_id", "node"), F.col("node"), groups
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
