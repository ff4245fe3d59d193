"""Sampling of well-spread anchor points, as in k-means|| (Bahmani et al., 2012).

Each round samples a few hundred points at once, weighted by squared distance to the nearest
existing anchor. An outlier that could form its own cluster, such as a single high-spending
customer, is therefore almost certain to be sampled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.ml.arrays import as_matrix

SAMPLES_PER_ROUND = 256

_DISTANCES_PER_CHUNK = 1 << 16


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per centre and one column per point."""
    distances = np.zeros((len(centres), len(points)))
    for point_coords, centre_coords in zip(
        np.ascontiguousarray(points.T), centres.T, strict=True
    ):
        diffs = point_coords - centre_coords[:, None]
        distances += np.square(diffs, out=diffs)
    return distances


def iter_chunks(
    batches: Iterable[pa.RecordBatch], num_centres: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks whose distances to ``num_centres`` centres fit in the CPU cache."""
    chunk_size = max(16, _DISTANCES_PER_CHUNK // num_centres)
    return (
        batch[i : i + chunk_size]
        for batch in batches
        for i in range(0, len(batch), chunk_size)
    )


def sample_weighted_points(
    points: DataFrame,
    columns: Sequence[str],
    weight_fn: Callable[[pa.RecordBatch], np.ndarray],
    sample_size: int,
    seed: int,
) -> np.ndarray:
    """Sample up to ``sample_size`` distinct points by weight in one pass, skipping zero weights.

    Each point's random value is a hash of its coordinates, rounded to remove floating-point
    summation noise. The sample is therefore independent of partitioning and task retries.
    """

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reservoir = np.zeros((0, len(columns) + 1))
        for batch in batches:
            weights = weight_fn(batch)
            rows = as_matrix(batch.select(["wait", *columns]).columns)[weights > 0]
            rows[:, 0] /= weights[weights > 0]
            if len(reservoir) == sample_size:
                rows = rows[rows[:, 0] <= reservoir[-1, 0]]
            reservoir = np.vstack([reservoir, rows])
            reservoir = reservoir[np.lexsort(reservoir.T[::-1])]
            reservoir = reservoir[
                np.diff(reservoir, axis=0, prepend=-np.inf).any(axis=1)
            ][:sample_size]
        yield pa.record_batch(list(reservoir.T.copy()), ["wait", *columns])

    point_hash = F.xxhash64(
        F.lit(seed), *(F.rint(F.col(name) * 1e6) for name in columns)
    )
    keyed_points = points.withColumn(
        "wait", -F.log((F.shiftrightunsigned(point_hash, 12) + 0.5) / 2.0**52)
    )
    ddl = ", ".join(f"{name} double" for name in ("wait", *columns))
    candidates = keyed_points.mapInArrow(sample_partition, ddl).distinct()
    sampled_rows = candidates.orderBy("wait", *columns).take(sample_size)
    return np.unique(np.reshape(sampled_rows, (-1, len(columns) + 1))[:, 1:], axis=0)


def extend_anchors(
    points: DataFrame,
    columns: Sequence[str],
    anchors: np.ndarray,
    sample_size: int,
    seed: int,
) -> np.ndarray:
    """Return ``anchors`` plus one more round of samples, weighted uniformly if it is empty."""

    def compute_weights(batch: pa.RecordBatch) -> np.ndarray:
        if not len(anchors):
            return np.ones(len(batch))
        chunks = iter_chunks([batch.select(columns)], len(anchors))
        return np.hstack(
            [squared_distances(as_matrix(c.columns), anchors).min(0) for c in chunks]
        )

    return np.vstack(
        [
            anchors,
            sample_weighted_points(
                points, columns, compute_weights, sample_size, seed + len(anchors)
            ),
        ]
    )


def sample_anchors(
    points: DataFrame, columns: Sequence[str], sample_size: int, seed: int
) -> np.ndarray:
    """Sample two rounds of ``sample_size`` distinct points, or all points if there are too few."""
    anchors = np.zeros((0, len(columns)))
    for _ in range(2):
        anchors = extend_anchors(points, columns, anchors, sample_size, seed)
    return anchors
