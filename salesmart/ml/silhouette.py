"""Approximate the mean Euclidean silhouette with bounded error, avoiding all-pairs distances.

MLlib's evaluator uses squared distances, a different metric that can favour a different k. This
module groups points into cells around anchors and scores each point against the cells. The mean
distance from a point to a cell's points is bounded below by the distance to the cell's centroid and
above by the root mean square distance. This bounds each silhouette coefficient, and therefore the
mean. Anchors are added until the bounds are tight enough, so the anchor count depends on the
tolerance and the data distribution rather than on the number of points.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.ml.anchors import (
    SAMPLES_PER_ROUND,
    sample_anchors,
    sample_weighted_points,
    iter_chunks,
    squared_distances,
    extend_anchors,
)
from salesmart.ml.arrays import as_matrix, sum_over_batches
from salesmart.ml.store import SEED
from salesmart.session import cached, create_small_dataframe

UNDEFINED_SCORE = -1.0
TOLERANCE = 0.01

_SCORE_DDL = "labelling string, people bigint, clusters int, silhouette_score double"


class _Cells:
    """Summary statistics for points grouped by nearest anchor and by cluster in every labelling."""

    def __init__(
        self,
        table: pa.Table,
        anchors: np.ndarray,
        columns: list[str],
        labels: list[str],
    ):
        self.columns, self.labels = columns, labels
        self.means = anchors[table["anchor"].to_numpy()] + as_matrix(
            table.select(columns).columns
        )
        self.spreads = table["spread"].to_numpy()
        self.clusters = [np.unique(table[label].to_numpy()) for label in labels]
        # One cluster-by-cell matrix of point counts per labelling.
        self.members = [
            (clusters[:, None] == table[label].to_numpy())
            * table["weight"].to_numpy()
            * 1.0
            for label, clusters in zip(labels, self.clusters, strict=True)
        ]

    def bounds(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the lower and upper silhouette bounds for each labelling and point."""
        chunks = iter_chunks([batch], len(self.means))
        return np.concatenate([self._bounds(chunk) for chunk in chunks], axis=2)

    def _bounds(self, batch: pa.RecordBatch) -> np.ndarray:
        sq_dists = squared_distances(
            as_matrix(batch.select(self.columns).columns), self.means
        )
        lower_dists = np.sqrt(sq_dists)
        upper_dists = np.sqrt(sq_dists + self.spreads[:, None])
        bounds = np.zeros((2, len(self.labels), len(batch)))
        for i, (label, counts) in enumerate(
            zip(self.labels, self.members, strict=True)
        ):
            if len(counts) > 1:
                is_member = self.clusters[i][:, None] == batch[label].to_numpy()
                lower = counts @ lower_dists
                upper = counts @ upper_dists
                sizes = counts.sum(axis=1)[:, None]
                bounds[0, i] = _silhouettes(upper, lower, sizes, is_member)
                bounds[1, i] = _silhouettes(lower, upper, sizes, is_member)
        return bounds


def _silhouettes(
    intra_sums: np.ndarray,
    inter_sums: np.ndarray,
    sizes: np.ndarray,
    is_member: np.ndarray,
) -> np.ndarray:
    """Compute each point's silhouette from distance sums of shape (clusters, points)."""
    num_peers = (sizes * is_member).sum(axis=0) - 1
    intra_dist = (intra_sums * is_member).sum(axis=0) / np.maximum(num_peers, 1)
    inter_dist = np.where(is_member, np.inf, inter_sums / sizes).min(axis=0)
    max_dist = np.maximum(intra_dist, inter_dist)
    is_defined = (num_peers > 0) & (max_dist > 0)
    return np.divide(
        inter_dist - intra_dist, max_dist, out=np.zeros_like(max_dist), where=is_defined
    )


def _build_cells(
    points_df: DataFrame, columns: list[str], labels: list[str], anchors: np.ndarray
) -> _Cells:
    def compute_anchor_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = iter_chunks([batch.select(columns)], len(anchors))
            distances = (
                squared_distances(as_matrix(chunk.columns), anchors) for chunk in chunks
            )
            nearest = np.hstack([sq_dists.argmin(axis=0) for sq_dists in distances])
            offsets = (
                as_matrix(batch.select(columns).columns) - anchors[nearest]
            ).T.copy()
            arrays = [*offsets, *batch.select(labels).columns, nearest]
            yield pa.record_batch(arrays, [*columns, *labels, "anchor"])

    table = (
        points_df.mapInArrow(
            compute_anchor_offsets, f"{points_df.schema.toDDL()}, anchor bigint"
        )
        .groupBy("anchor", *labels)
        .agg(
            F.count("*").alias("weight"),
            sum(map(F.var_pop, columns)).alias("spread"),
            *(F.avg(name).alias(name) for name in columns),
        )
        .toArrow()
    )
    sorted_table = table.sort_by([(name, "ascending") for name in ("anchor", *labels)])
    return _Cells(sorted_table, anchors, columns, labels)


def _sum_bounds(points_df: DataFrame, cells: _Cells) -> np.ndarray:
    return sum_over_batches(
        points_df, lambda batch: cells.bounds(batch).sum(axis=2)
    ).reshape(2, -1)


def _refine_anchors(
    points_df: DataFrame, anchors: np.ndarray, cells: _Cells
) -> np.ndarray:
    """Roughly double the anchors, favouring points with wide bounds or far from any anchor."""

    def compute_bound_widths(batch: pa.RecordBatch) -> np.ndarray:
        return np.ptp(cells.bounds(batch), axis=0).max(axis=0)

    count = len(anchors) // 2 + 1
    samples = sample_weighted_points(
        points_df, cells.columns, compute_bound_widths, count, SEED - len(anchors)
    )
    anchors = np.unique(np.vstack([anchors, samples]), axis=0)
    return extend_anchors(points_df, cells.columns, anchors, count, SEED)


def silhouette_scores(
    points_df: DataFrame,
    columns: Sequence[str],
    labellings: Mapping[str, Column],
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return the point count, cluster count and silhouette score for each named labelling.

    The score is ``UNDEFINED_SCORE`` if there are fewer than two clusters.

    Args:
        tolerance: Maximum absolute error compared with the exact mean over all points.
    """
    if tolerance <= 0:
        raise ValueError("The tolerance must be positive")
    spark = points_df.sparkSession
    columns = list(columns)
    labels = [f"cluster_{i}" for i in range(len(labellings))]
    label_exprs = (
        label.alias(name)
        for label, name in zip(labellings.values(), labels, strict=True)
    )
    with cached(points_df.select(*columns, *label_exprs)) as labelled_df:
        anchors = sample_anchors(labelled_df, columns, SAMPLES_PER_ROUND, SEED)
        if not len(anchors):
            return create_small_dataframe(
                spark,
                [(name, 0, 0, UNDEFINED_SCORE) for name in labellings],
                _SCORE_DDL,
            )
        while True:
            cells = _build_cells(labelled_df, columns, labels, anchors)
            num_points = int(cells.members[0].sum())
            lower, upper = _sum_bounds(labelled_df, cells) / num_points
            if (upper - lower).max() <= 2 * tolerance:
                break
            anchors = _refine_anchors(labelled_df, anchors, cells)
    rows = [
        (
            name,
            num_points,
            len(clusters),
            score if len(clusters) > 1 else UNDEFINED_SCORE,
        )
        for name, clusters, score in zip(
            labellings, cells.clusters, (lower + upper) / 2, strict=True
        )
    ]
    return create_small_dataframe(spark, rows, _SCORE_DDL)
