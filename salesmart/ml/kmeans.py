"""K-means for multiple values of k and multiple initializations, sharing each pass over the data.

MLlib fits one initialization of one k at a time, so four values of k with ten runs each would scan
the points over a thousand times. Here all runs are initialized together with k-means|| and share
their Lloyd iterations: one pass over the points updates every run that hasn't converged. The run
with the lowest inertia for each k is selected only after all runs have finished.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.ml.anchors import (
    SAMPLES_PER_ROUND,
    sample_anchors,
    iter_chunks,
    squared_distances,
)
from salesmart.ml.arrays import as_matrix, sum_over_batches
from salesmart.ml.store import SEED
from salesmart.session import cached

NUM_INITS = 10
MAX_ITERATIONS = 300

# Centres often drift in one direction for dozens of iterations. Also trying larger step sizes
# halves the number of passes.
STEP_MULTIPLIERS = (1, 3, 9)

# A run has converged once the sum of its squared centre shifts is at most this value.
CONVERGENCE_TOLERANCE = 1e-4

# Relative inertia differences below this are floating-point noise from the summation order.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Clustering:
    """Cluster centres, with each cluster's size and inertia (sum of squared distances)."""

    centres: np.ndarray
    sizes: np.ndarray
    inertias: np.ndarray

    @property
    def inertia(self) -> float:
        return float(self.inertias.sum())

    def ordered_by(self, axis: int) -> Clustering:
        """Return the clusters sorted by their centres' coordinate on ``axis``."""
        order = np.lexsort([*self.centres.T, self.centres[:, axis]])
        return Clustering(self.centres[order], self.sizes[order], self.inertias[order])


def _nearest_centre_with_distance(
    columns: Sequence[str], centres: Sequence[Sequence[float]]
) -> Column:
    """Return a struct of the nearest centre's squared distance (``gap``) and index (``number``)."""

    def candidate_sql(index: int, centre: Sequence[float]) -> str:
        diffs = (
            f"({name} - {float(coord)!r}D)"
            for name, coord in zip(columns, centre, strict=True)
        )
        return f"struct({' + '.join(f'{diff} * {diff}' for diff in diffs)} AS gap, {index} AS number)"

    candidates = ", ".join(
        candidate_sql(index, centre) for index, centre in enumerate(centres)
    )
    return F.expr(f"array_min(array({candidates}))")


def nearest_centre(
    columns: Sequence[str], centres: Sequence[Sequence[float]]
) -> Column:
    """Return the index of each row's nearest centre, breaking ties by lowest index."""
    return _nearest_centre_with_distance(columns, centres)["number"]


def fit_kmeans(
    points: DataFrame,
    columns: Sequence[str],
    cluster_counts: Sequence[int],
    seed: int = SEED,
) -> dict[int, Clustering]:
    """Return the best of ``NUM_INITS`` runs for each k up to the number of distinct points."""
    with cached(points.selectExpr(*columns)) as coordinates:
        return refine_clusterings(
            coordinates, _init_centres(coordinates, cluster_counts, seed)
        )


def run_lloyd(
    points: DataFrame,
    initial_centres: list[np.ndarray],
    strides: Sequence[float] = STEP_MULTIPLIERS,
) -> list[Clustering]:
    """Run Lloyd's algorithm on all points until each run converges or reaches ``MAX_ITERATIONS``.

    Args:
        strides: Step multipliers to try in each pass. The run continues from the best result.
    """
    finished: dict[int, Clustering] = {}
    active = {run_id: [centres] for run_id, centres in enumerate(initial_centres)}
    for iteration in range(1, MAX_ITERATIONS + 1):
        if not active:
            break
        results = iter(
            _lloyd_step(
                points, [trial for trials in active.values() for trial in trials]
            )
        )
        for run_id, trials in list(active.items()):
            clustering, updated = min(
                islice(results, len(trials)), key=lambda pair: pair[0].inertia
            )
            shift, all_nonempty = updated - clustering.centres, clustering.sizes.all()
            if iteration == MAX_ITERATIONS or (
                (shift**2).sum() <= CONVERGENCE_TOLERANCE and all_nonempty
            ):
                finished[run_id] = clustering
                del active[run_id]
            else:
                active[run_id] = [
                    updated + (n - 1) * shift
                    for n in (strides if all_nonempty else [1])
                ]
    return [finished[run_id] for run_id in range(len(initial_centres))]


def refine_clusterings(
    points: DataFrame, initial_centres: list[np.ndarray]
) -> dict[int, Clustering]:
    """Refine every initialization and keep the lowest-inertia run per k, the first on a tie."""
    best: dict[int, Clustering] = {}
    for clustering in run_lloyd(points, initial_centres):
        k = len(clustering.centres)
        if k not in best or clustering.inertia < best[k].inertia * (
            1 - _ROUNDING_TOLERANCE
        ):
            best[k] = clustering
    return dict(sorted(best.items()))


def _init_centres(
    points: DataFrame, cluster_counts: Sequence[int], seed: int
) -> list[np.ndarray]:
    """Return distinct sets of initial centres by clustering anchors weighted by point count."""
    anchors = sample_anchors(
        points, points.columns, max(SAMPLES_PER_ROUND, *cluster_counts), seed
    )
    if not len(anchors):
        return []
    ((anchor_clustering, means),) = _lloyd_step(points, [anchors])
    distinct_inits = set()
    for k, init_index in product(cluster_counts, range(NUM_INITS)):
        if k <= len(anchors):
            rng = np.random.default_rng([seed, k, init_index])
            initial_centres = _kmeans_plus_plus(means, anchor_clustering.sizes, k, rng)
            centres = _weighted_lloyd(means, anchor_clustering.sizes, initial_centres)
            distinct_inits.add(tuple(sorted(map(tuple, centres.tolist()))))
    return [np.array(centres) for centres in sorted(distinct_inits)]


def _sum_by_cluster(
    labels: np.ndarray, columns: Sequence[np.ndarray], k: int
) -> np.ndarray:
    """Sum each column by cluster label, returning one row per cluster."""
    return np.column_stack([np.bincount(labels, column, k) for column in columns])


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each step samples candidates by weighted squared distance and keeps the one minimizing inertia.
    """
    centres = [points[rng.choice(len(points), p=weights / weights.sum())]]
    min_sq_dists = squared_distances(points, np.array(centres))[0]
    while len(centres) < k:
        costs = weights * min_sq_dists
        candidates = points[
            rng.choice(len(points), 2 + int(np.log(k)), p=costs / costs.sum())
        ]
        candidate_sq_dists = np.minimum(
            min_sq_dists, squared_distances(points, candidates)
        )
        best_index = (candidate_sq_dists * weights).sum(axis=1).argmin()
        centres.append(candidates[best_index])
        min_sq_dists = candidate_sq_dists[best_index]
    return np.array(centres)


def _weighted_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm on weighted points until the centres stop changing."""
    weighted = [weights, *(points.T * weights)]
    for _ in range(MAX_ITERATIONS):
        labels = squared_distances(points, centres).argmin(axis=0)
        sizes, sums = np.hsplit(_sum_by_cluster(labels, weighted, len(centres)), [1])
        updated = np.divide(sums, sizes, out=centres.copy(), where=sizes > 0)
        if np.array_equal(updated, centres):
            break
        centres = updated
    return centres


def _lloyd_step(
    points: DataFrame, centre_sets: list[np.ndarray]
) -> list[tuple[Clustering, np.ndarray]]:
    """Compute the exact clustering and updated centres for every set of centres in one pass."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        totals = [
            np.zeros((len(centres), centres.shape[1] + 2)) for centres in centre_sets
        ]
        for chunk in iter_chunks([batch], max(map(len, centre_sets))):
            point_stats = np.vstack(
                [np.ones((2, len(chunk))), as_matrix(chunk.columns).T]
            )
            for centres, total in zip(centre_sets, totals, strict=True):
                sq_dists = squared_distances(point_stats[2:].T, centres)
                is_nearest = sq_dists == sq_dists.min(axis=0, out=point_stats[1])
                if np.count_nonzero(is_nearest) > len(chunk):
                    is_nearest = (
                        sq_dists.argmin(axis=0) == np.arange(len(centres))[:, None]
                    )
                total += is_nearest.astype(float) @ point_stats.T
        return np.concatenate(totals)

    end_offsets = np.cumsum([len(centres) for centres in centre_sets])
    cluster_stats = sum_over_batches(points, aggregate_batch).reshape(
        end_offsets[-1], -1
    )
    results = []
    for centres, totals in zip(
        centre_sets, np.vsplit(cluster_stats, end_offsets[:-1]), strict=True
    ):
        sizes, inertias, sums = np.hsplit(totals, [1, 2])
        updated = np.divide(sums, sizes, out=centres.copy(), where=sizes > 0)
        if not sizes.all():
            updated[sizes.argmin()] = _find_farthest_point(points, centres)
        results.append(
            (Clustering(centres, sizes.ravel().astype(int), inertias.ravel()), updated)
        )
    return results


def _find_farthest_point(points: DataFrame, centres: np.ndarray) -> list[float]:
    """Return the point farthest from its nearest centre, used to reinitialize an empty cluster."""
    sq_dist = _nearest_centre_with_distance(points.columns, centres)["gap"]
    (farthest,) = points.agg(F.max(F.array(sq_dist, *points.columns))).first()
    return farthest[1:]
