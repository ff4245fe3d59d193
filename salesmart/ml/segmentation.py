"""Customer segmentation using k-means on standardized RFM features and average order value."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.ml.kmeans import Clustering, fit_kmeans, nearest_centre
from salesmart.ml.rfm import FEATURES, CUSTOMER_KEY, SCALED_FEATURES, Scaler
from salesmart.ml.silhouette import silhouette_scores
from salesmart.ml.store import ModelStore
from salesmart.operators.sets import union_all
from salesmart.session import create_small_dataframe

TASK = "segmentation"
SELECTION_METRIC = "silhouette_score"
SEGMENTS_OUTPUT = "segments"
FIXED_SEGMENTS_OUTPUT = "fixed_segments"

CLUSTER_COUNTS = (3, 4, 5, 6)
FIXED_CLUSTER_COUNT = 4

# Weights for scaled recency, frequency, monetary value and average order value. Each name is
# assigned, in order, to the highest-scoring unnamed centroid. Higher recency means less recent.
SEGMENT_NAMES = {
    "Champions": (-1, 1, 1, 0),
    "At Risk": (1, 0, 0, 0),
    "Big Spenders": (0, 0, 0, 1),
    "New Customers": (-1, -1, 0, 0),
    "Loyal Customers": (0, 1, 0, 0),
}
OTHER_SEGMENT_NAME = "Needs Attention"

_COMPARISON_DDL = """model_name string, n_clusters int, people bigint, inertia double,
    silhouette_score double, model_rank int, is_best boolean"""


@dataclass(frozen=True)
class SegmentModel:
    """A fitted scaler and centroids in scaled feature space, ordered by ascending spend.

    If there were too few customers to train on, the model has no centroids and labels no rows.
    """

    scaler: Scaler
    centres: list[list[float]]

    @property
    def name(self) -> str | None:
        return f"kmeans_{len(self.centres)}" if self.centres else None

    def cluster_id(self) -> Column:
        """Return the cluster assignment expression. Requires the scaled feature columns."""
        return (
            nearest_centre(SCALED_FEATURES, self.centres)
            if self.centres
            else F.lit(None).cast("int")
        )

    def label(self, people: DataFrame) -> DataFrame:
        """Return customers with their unscaled features, ``cluster_id`` and ``best_model_name``."""
        return self.scaler.transform(people.where(F.lit(bool(self.centres)))).select(
            CUSTOMER_KEY,
            *FEATURES,
            self.cluster_id().alias("cluster_id"),
            F.lit(self.name).cast("string").alias("best_model_name"),
        )

    def segment_names(self) -> list[str]:
        """Return a marketing name for each cluster based on its centroid's relative position."""
        names = [OTHER_SEGMENT_NAME] * len(self.centres)
        unnamed_ids = list(range(len(self.centres)))
        for name, weights in list(SEGMENT_NAMES.items())[: len(self.centres)]:
            scores = np.array(self.centres)[unnamed_ids] @ weights
            names[unnamed_ids.pop(scores.argmax())] = name
        return names

    def save(
        self, store: ModelStore, task: str, **metadata: float | str | None
    ) -> None:
        run_metadata = {
            "best_model_name": self.name,
            "n_clusters": len(self.centres),
            "features": FEATURES,
            **metadata,
        }
        store.save(
            task,
            run_metadata,
            model={"centres": self.centres},
            scaler=asdict(self.scaler),
        )

    @classmethod
    def load(cls, store: ModelStore, task: str = TASK) -> SegmentModel:
        run = store.load(task)
        return cls(Scaler(**run.document("scaler")), run.document("model")["centres"])


def cluster_customers(
    people: DataFrame, cluster_counts: Sequence[int]
) -> tuple[Scaler, dict[int, Clustering]]:
    """Standardize the features and fit k-means for each k that has enough customers."""
    scaler = Scaler.fit(people)
    clusterings = fit_kmeans(scaler.transform(people), SCALED_FEATURES, cluster_counts)
    monetary_idx = FEATURES.index("monetary")
    return scaler, {
        k: clustering.ordered_by(monetary_idx) for k, clustering in clusterings.items()
    }


def segment_centres(
    people: DataFrame, cluster_counts: Sequence[int] = CLUSTER_COUNTS
) -> DataFrame:
    """Return one row per k and cluster with its scaled centroid, customer count and inertia."""
    _, clusterings = cluster_customers(people, cluster_counts)
    rows = [
        (
            k,
            cluster_id,
            *fit.centres[cluster_id],
            fit.sizes[cluster_id],
            fit.inertias[cluster_id],
        )
        for k, fit in clusterings.items()
        for cluster_id in range(k)
    ]
    centre_ddl = ", ".join(f"{name} double" for name in SCALED_FEATURES)
    ddl = f"k int, cluster_id int, {centre_ddl}, people bigint, inertia double"
    return create_small_dataframe(people.sparkSession, rows, ddl)


def fit_segment_model(people: DataFrame, k: int = FIXED_CLUSTER_COUNT) -> SegmentModel:
    scaler, clusterings = cluster_customers(people, [k])
    return SegmentModel(scaler, clusterings[k].centres.tolist() if clusterings else [])


def segment_summary(segments_df: DataFrame, *keys: str) -> DataFrame:
    """Return the customer count and unscaled feature means for each cluster."""
    mean_exprs = (
        F.avg(name).alias(f"avg_{name.removeprefix('avg_')}") for name in FEATURES
    )
    return segments_df.groupBy("cluster_id", *keys).agg(
        F.count("*").alias("people"), *mean_exprs
    )


def assign_segment_names(model: SegmentModel, people: DataFrame) -> DataFrame:
    """Assign customers to clusters and add each segment's marketing name."""
    names = F.lit(model.segment_names()).cast("array<string>")
    labelled_df = model.label(people).drop("best_model_name")
    return labelled_df.withColumn("segment_name", F.get(names, "cluster_id"))


def _export_segments(store: ModelStore, name: str, segments_df: DataFrame) -> DataFrame:
    store.export({name: segments_df, f"{name}_summary": segment_summary(segments_df)})
    return segments_df


def segment_customers(
    store: ModelStore, people: DataFrame, k: int = FIXED_CLUSTER_COUNT
) -> DataFrame:
    """Cluster customers into a fixed number of segments, save the model and export the labels."""
    model = fit_segment_model(people, k)
    model.save(store, "fixed_segmentation")
    return _export_segments(store, FIXED_SEGMENTS_OUTPUT, model.label(people))


def train_segmentation(
    store: ModelStore, people: DataFrame, cluster_counts: Sequence[int] = CLUSTER_COUNTS
) -> DataFrame:
    """Fit a model for each k, save the best by silhouette score and return the model comparison.

    Ties go to the smaller k. If any k has too few customers, an empty model is saved.
    """
    scaler, clusterings = cluster_customers(people, cluster_counts)
    if len(clusterings) < len(cluster_counts):
        clusterings = {}
    models = {
        k: SegmentModel(scaler, fit.centres.tolist()) for k, fit in clusterings.items()
    }
    scores = _silhouettes(scaler.transform(people), models) if models else {}
    best_k = min(scores, key=lambda k: (-scores[k], k), default=None)
    ranking = sorted(scores, key=lambda k: (-scores[k], clusterings[k].inertia, k))
    rows = [
        (
            models[k].name,
            k,
            clusterings[k].sizes.sum(),
            clusterings[k].inertia,
            scores[k],
            rank,
            k == best_k,
        )
        for rank, k in enumerate(ranking, 1)
    ]
    comparison_df = create_small_dataframe(store.spark, rows, _COMPARISON_DDL)
    best_model = models.get(best_k, SegmentModel(scaler, []))
    best_model.save(
        store,
        TASK,
        selection_metric=SELECTION_METRIC,
        silhouette_score=scores.get(best_k),
    )
    all_labels_df = union_all(
        model.label(people) for model in models.values() or [best_model]
    )
    store.export(
        {
            "segmentation_comparison": comparison_df.repartition(1),
            "segmentation_labels": all_labels_df.withColumnRenamed(
                "best_model_name", "model_name"
            ),
            "segmentation_labels_best": best_model.label(people),
            "segmentation_labels_best_summary": segment_summary(
                best_model.label(people)
            ),
        }
    )
    return comparison_df


def _silhouettes(
    scaled_df: DataFrame, models: dict[int, SegmentModel]
) -> dict[int, float]:
    labellings = {model.name: model.cluster_id() for model in models.values()}
    scores_df = silhouette_scores(scaled_df, SCALED_FEATURES, labellings)
    scores_by_name = dict(scores_df.select("labelling", "silhouette_score").collect())
    return {k: scores_by_name[model.name] for k, model in models.items()}


def assign_segments(store: ModelStore, people: DataFrame) -> DataFrame:
    """Label customers using the model saved by ``train_segmentation`` and export the results."""
    return _export_segments(
        store, SEGMENTS_OUTPUT, SegmentModel.load(store).label(people)
    )
