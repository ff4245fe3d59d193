"""Isolation forest (Liu, Ting and Zhou, 2008), which MLlib does not provide.

Spark draws each tree's subsample from the full dataset and builds the trees in parallel. The model
size is bounded regardless of the input, so it is shipped to every task to score rows locally.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.ml.arrays import as_matrix
from salesmart.ml.store import SEED
from salesmart.operators.statistics import exact_quantile
from salesmart.session import checkpoint_dataframe

# Number of trees, rows sampled per tree, and the score quantile used as the anomaly threshold.
TREES = 200
SAMPLE_SIZE = 256
INLIER_FRACTION = 0.98

# Each tree is a complete binary tree in level order: node i has children 2i + 1 and 2i + 2. Nodes
# below a leaf have infinite split thresholds, so traversal goes left. ``path_lengths`` covers the
# last level and is normalized by the average path length for the tree's sample size.
TREE_DDL = (
    "tree int, features array<int>, cuts array<double>, path_lengths array<double>"
)


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest and its anomaly threshold, which is None if the training set was empty."""

    columns: Sequence[str]
    trees: DataFrame
    threshold: float | None

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``anomaly_score``, from 0 to 1, and ``is_anomaly``."""
        return self.flag(
            df.withColumn("anomaly_score", _anomaly_score(self.trees, self.columns))
        )

    def flag(self, scored_df: DataFrame) -> DataFrame:
        is_anomaly = F.col("anomaly_score") > F.lit(self.threshold)
        return scored_df.withColumn("is_anomaly", F.when(is_anomaly, 1).otherwise(0))


def fit_isolation_forest(
    df: DataFrame, key: str, columns: Sequence[str], seed: int = SEED
) -> tuple[IsolationForest, DataFrame]:
    """Fit a forest on non-null numeric columns, and return it with the scored training rows.

    Args:
        df: Training data. Must be unique on ``key`` and cheap to scan several times.
    """

    def fit_tree(group_key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        sample = group.sort_by("draw").slice(0, SAMPLE_SIZE).select(columns)
        rng = np.random.default_rng([seed, group_key[0].as_py()])
        arrays = _grow_tree(as_matrix(sample.columns), rng)
        return pa.table(
            {
                "tree": [group_key[0]],
                **{name: [values] for name, values in arrays.items()},
            }
        )

    candidates = sample_tree_candidates(df, key, seed).select("tree", "draw", *columns)
    trees = checkpoint_dataframe(
        candidates.groupBy("tree").applyInArrow(fit_tree, TREE_DDL)
    )
    scored_df = checkpoint_dataframe(
        df.withColumn("anomaly_score", _anomaly_score(trees, columns))
    )
    threshold = exact_quantile(
        scored_df, "anomaly_score", INLIER_FRACTION, low=0.0, high=1.0
    )
    forest = IsolationForest(columns, trees, threshold)
    return forest, forest.flag(scored_df)


def sample_tree_candidates(df: DataFrame, key: str, seed: int) -> DataFrame:
    """Sample candidate rows for each tree and add ``draw``, a random sort key.

    Each tree gets one hash bucket of about two to four times the sample size, or all rows if there
    are too few to split. Small inputs are hashed in several rounds to produce enough buckets; for
    large inputs, the surplus buckets are dropped.
    """
    num_buckets = max(1, df.count() // (2 * SAMPLE_SIZE))
    hash_rounds = F.sequence(F.lit(0), F.lit(math.ceil(TREES / num_buckets) - 1))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "deal", key), F.lit(num_buckets))
    return (
        df.withColumn("deal", F.explode(hash_rounds))
        .withColumn("tree", F.col("deal") * num_buckets + bucket)
        .where(F.col("tree") < TREES)
        .withColumn("tree", F.col("tree").cast("int"))
        .withColumn("draw", F.xxhash64(key, "tree", F.lit(seed)))
    )


def _average_path_length(size: int) -> float:
    """Return the average depth of an unsuccessful search in a binary search tree of this size."""
    if size <= 2:
        return max(size - 1.0, 0.0)
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


def _grow_tree(sample: np.ndarray, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Split the sample at random until each row is isolated or the depth limit is reached."""
    height = math.ceil(math.log2(len(sample)))
    num_internal = 2**height - 1
    features = np.zeros(num_internal, np.int32)
    thresholds = np.full(num_internal, np.inf)
    path_lengths = np.zeros(num_internal + 1)
    stack = [(0, 0, sample)]
    while stack:
        node, depth, subset = stack.pop()
        if depth < height and len(subset) > 1:
            low, high = subset.min(axis=0), subset.max(axis=0)
            if len(splittable := np.flatnonzero(low < high)):
                feature = features[node] = splittable[rng.integers(len(splittable))]
                thresholds[node] = rng.uniform(low[feature], high[feature])
                goes_right = subset[:, feature] > thresholds[node]
                stack.append((2 * node + 1, depth + 1, subset[~goes_right]))
                stack.append((2 * node + 2, depth + 1, subset[goes_right]))
                continue
        leftmost_descendant = ((node + 1) << (height - depth)) - 1
        path_lengths[leftmost_descendant - num_internal] = depth + _average_path_length(
            len(subset)
        )
    expected_length = _average_path_length(len(sample))
    normalized_lengths = (
        path_lengths / expected_length if expected_length else np.ones(1)
    )
    return {
        "features": features,
        "cuts": thresholds,
        "path_lengths": normalized_lengths,
    }


def _anomaly_score(trees: DataFrame, columns: Sequence[str]) -> Column:
    """Return the score ``2 ** -h``, where ``h`` is a row's mean normalized path length."""
    forest = [
        (
            np.array(tree.features, np.intp),
            np.array(tree.cuts),
            np.array(tree.path_lengths),
        )
        for tree in sorted(trees.collect())
    ]

    @F.arrow_udf("double")
    def mean_path_length(*arrays: pa.Array) -> pa.Array:
        values = as_matrix(arrays).ravel()
        row_offsets = np.arange(0, len(values), len(arrays))
        total = np.zeros(len(row_offsets))
        for features, thresholds, path_lengths in forest:
            nodes = np.zeros(len(row_offsets), np.intp)
            for _ in range(len(thresholds).bit_length()):
                goes_right = values.take(
                    row_offsets + features.take(nodes)
                ) > thresholds.take(nodes)
                nodes = 2 * nodes + 1 + goes_right
            total += path_lengths.take(nodes - len(thresholds))
        return pa.array(total / max(len(forest), 1))

    return F.pow(2.0, -mean_path_length(*columns))
