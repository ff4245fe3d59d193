import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.ml import arrays, kmeans, queries, segmentation
from salesmart.ml.rfm import FEATURES, CUSTOMER_KEY, SCALED_FEATURES, Scaler
from salesmart.ml.silhouette import silhouette_scores
from salesmart.session import create_small_dataframe
from salesmart.sources.csv_files import read_exported_csv
from tests.support import assert_rows_equal

RFM_DDL = f"{CUSTOMER_KEY} string, recency int, frequency int, monetary double, avg_order_value double"


def create_rfm_df(spark, rows):
    return create_small_dataframe(
        spark, [(str(n), *row) for n, row in enumerate(rows)], RFM_DDL
    )


def create_points_df(spark, values):
    ddl = ", ".join(f"x{axis} double" for axis in range(values.shape[1]))
    return create_small_dataframe(spark, values.tolist(), ddl)


def standardize(values):
    return (values - values.mean(axis=0)) / values.std(axis=0)


def to_feature_matrix(rows):
    return np.array([[row[name] for name in FEATURES] for row in rows], dtype=float)


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_kmeans_inertia(points, k):
    """Return the lowest inertia from ten runs of standard k-means++."""
    rng, inertias = np.random.default_rng(7), []
    for _ in range(10):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        for _ in range(40):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == c].mean(axis=0) for c in np.unique(labels)]
            )
        inertias.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(inertias)


def exact_silhouette(points, labels):
    membership = labels[:, None] == np.unique(labels)
    sizes, total = membership.sum(axis=0), 0.0
    for point, own_mask in zip(points, membership, strict=True):
        dist_sums = np.sqrt(((points - point) ** 2).sum(axis=1)) @ membership
        if sizes[own_mask][0] > 1:
            a = dist_sums[own_mask][0] / (sizes[own_mask][0] - 1)
            b = (dist_sums / sizes)[~own_mask].min()
            total += (b - a) / max(a, b)
    return total / len(points)


def compute_silhouette(spark, values, labels):
    labelled = create_points_df(spark, np.column_stack([values, labels]).astype(float))
    *feature_cols, label_col = labelled.columns
    return silhouette_scores(
        labelled, feature_cols, {"only": F.col(label_col)}
    ).first()[1:]


@pytest.fixture(scope="module")
def people(spark, data_dir):
    return queries.rfm_features(spark, data_dir)


def test_scaler_uses_population_stddev_and_zeroes_constant_features(spark):
    rfm_df = create_rfm_df(spark, [(1, 5, 1e-9, 0.1), (3, 5, 3e-9, 0.3 / 3)])
    scaled = Scaler.fit(rfm_df).transform(rfm_df).select(*SCALED_FEATURES)
    assert_rows_equal(scaled, [(-1.0, 0.0, -1.0, 0.0), (1.0, 0.0, 1.0, 0.0)])


def generate_heavy_tailed_clusters(num_points):
    """Generate distinct points in heavy-tailed clusters of widely varying size and scale."""
    rng = np.random.default_rng(0)
    labels = rng.choice(5, num_points, p=[0.6, 0.25, 0.1, 0.045, 0.005])
    scales = np.array([0.01, 0.3, 1, 3, 10])[labels, None]
    values = (
        rng.normal(0, 4, (5, 4))[labels] + rng.standard_t(4, (num_points, 4)) * scales
    )
    return standardize(values), labels


def test_run_lloyd_matches_reference_for_each_initialization(spark):
    points, _ = generate_heavy_tailed_clusters(20_000)
    inits = [points[offset : offset + k] for offset in (0, 50) for k in (2, 3)]
    results = kmeans.run_lloyd(
        create_points_df(spark, points).coalesce(2), inits, strides=[1]
    )
    for centroids, result in zip(inits, results, strict=True):
        while True:
            labels = squared_distances(points, centroids).argmin(axis=1)
            updated = np.array(
                [points[labels == c].mean(axis=0) for c in range(len(centroids))]
            )
            if ((updated - centroids) ** 2).sum() <= kmeans.CONVERGENCE_TOLERANCE:
                break
            centroids = updated
        assert result.centres == pytest.approx(centroids)


def test_run_lloyd_converges_to_cluster_means_with_larger_strides(spark, monkeypatch):
    monkeypatch.setattr(arrays, "FEW_TASKS", 1)
    points, _ = generate_heavy_tailed_clusters(5000)
    inits = [points[offset : offset + 4] for offset in (0, 50, 100)]
    for result in kmeans.run_lloyd(create_points_df(spark, points).coalesce(2), inits):
        labels = squared_distances(points, result.centres).argmin(axis=1)
        means = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in range(4)]
        )
        assert ((means - result.centres) ** 2).sum() <= kmeans.CONVERGENCE_TOLERANCE


def test_kmeans_inertia_is_comparable_to_reference_on_heavy_tailed_data(spark):
    points, _ = generate_heavy_tailed_clusters(20_000)
    df = create_points_df(spark, points).coalesce(2)
    (result,) = kmeans.fit_kmeans(df, df.columns, [5]).values()
    assert result.inertia == pytest.approx(
        squared_distances(points, result.centres).min(axis=1).sum()
    )
    assert result.inertia <= 1.02 * reference_kmeans_inertia(points, 5)


@pytest.mark.parametrize("tolerance", [0.02, 0.002])
def test_silhouette_is_within_tolerance_when_dense_cluster_is_split(spark, tolerance):
    points, cluster = generate_heavy_tailed_clusters(9000)
    labels = np.where(
        cluster == 0, points[:, 0] > np.median(points[cluster == 0, 0]), cluster + 1
    )
    df = create_points_df(spark, np.column_stack([points, labels]))
    scores = silhouette_scores(df, df.columns[:4], {"split": F.col("x4")}, tolerance)
    assert scores.first()[3] == pytest.approx(
        exact_silhouette(points, labels), abs=tolerance
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_centroids_converge_with_inertia_comparable_to_reference(
    spark, data_root, scale
):
    data_dir = str(data_root / scale)
    points = standardize(
        to_feature_matrix(queries.rfm_features(spark, data_dir).collect())
    )
    results = sorted(queries.fit_kmeans(spark, data_dir).collect())
    for k in segmentation.CLUSTER_COUNTS:
        clusters = [row for row in results if row.k == k]
        centroids = np.array(
            [[row[name] for name in SCALED_FEATURES] for row in clusters]
        )
        sq_distances = squared_distances(points, centroids)
        assert [row.cluster_id for row in clusters] == list(range(k))
        for row, centroid in zip(clusters, centroids, strict=True):
            in_cluster = sq_distances.argmin(axis=1) == row.cluster_id
            assert row.people == in_cluster.sum() > 0
            assert row.inertia == pytest.approx(
                sq_distances[in_cluster, row.cluster_id].sum()
            )
            assert np.linalg.norm(points[in_cluster].mean(axis=0) - centroid) <= 0.01
        assert sq_distances.min(axis=1).sum() <= 1.05 * reference_kmeans_inertia(
            points, k
        )


def test_clusters_do_not_depend_on_partitioning(people):
    assert_rows_equal(
        *(segmentation.segment_centres(people.repartition(n), [5]) for n in (1, 7))
    )


def test_cluster_count_does_not_exceed_distinct_points(spark):
    rfm_df = create_rfm_df(
        spark, [(1, 1, spend, 1.0) for spend in (0.01, 0.02, 0.03, 1e6)] * 3
    )
    actual = (
        segmentation.segment_centres(rfm_df)
        .groupBy("k")
        .agg(F.min("people"), F.sum("people"))
    )
    assert_rows_equal(actual, [(3, 3, 12), (4, 3, 12)])


def test_empty_cluster_is_reinitialized(spark):
    points = create_points_df(spark, np.array([[0.0], [0.2], [1.0], [5.0]]))
    (result,) = kmeans.refine_clusterings(
        points, [np.array([[0.0], [1.0], [99.0]])]
    ).values()
    assert sorted(result.centres.ravel()) == pytest.approx([0.1, 1.0, 5.0])


def test_nearest_centre_breaks_ties_by_lowest_index(spark):
    points = create_points_df(spark, np.array([[0.0], [-0.9]]))
    labels = points.select("x0", kmeans.nearest_centre(["x0"], [[7.0], [1.0], [-1.0]]))
    assert_rows_equal(labels, [(0.0, 1), (-0.9, 2)])


@pytest.mark.parametrize(
    ("values", "labels", "clusters", "score"),
    [
        ([0, 1, 4, 5], [0, 0, 1, 1], 2, 47 / 63),
        ([0, 0, 3], [7, 7, 9], 2, 2 / 3),
        ([1, 1, 1, 1], [0, 0, 1, 1], 2, 0.0),
        ([0, 1], [3, 3], 1, -1.0),
        ([], [], 0, -1.0),
    ],
)
def test_silhouette_is_exact_for_small_inputs(spark, values, labels, clusters, score):
    assert compute_silhouette(spark, values, labels) == (
        len(values),
        clusters,
        pytest.approx(score),
    )


@pytest.mark.parametrize("labelling", ["by position", "by size", "at random"])
def test_silhouette_approximates_exact_score_for_large_inputs(spark, labelling):
    rng = np.random.default_rng(3)
    points = standardize(rng.lognormal(0, [0.1, 0.5, 1.0, 1.5], (8000, 4)))
    labels = {
        "by position": np.digitize(points[:, 0], [-0.6, 0.1, 0.9]),
        "by size": np.linalg.norm(points, axis=1) > 3,
        "at random": rng.integers(3, size=len(points)),
    }[labelling]
    score = compute_silhouette(spark, points, labels)[2]
    assert score == pytest.approx(exact_silhouette(points, labels), abs=0.01)


def test_training_saves_best_model_by_silhouette_and_scoring_does_not_refit(
    spark, store, people
):
    comparison = (
        segmentation.train_segmentation(store, people).orderBy("model_rank").collect()
    )
    scores = [row.silhouette_score for row in comparison]
    assert scores == sorted(scores, reverse=True)
    assert [row.is_best for row in comparison] == [True, False, False, False]
    labels_ddl = f"{RFM_DDL}, cluster_id int, model_name string"
    path = store.output_path("segmentation_labels")
    exported = read_exported_csv(spark, path, labels_ddl).collect()
    for model in comparison:
        rows = [row for row in exported if row.model_name == model.model_name]
        points, labels = standardize(to_feature_matrix(rows)), np.array(
            [r.cluster_id for r in rows]
        )
        clusters = [
            points[labels == cluster_id] for cluster_id in range(model.n_clusters)
        ]
        assert model.people == len(rows) == people.count()
        inertia = sum(cluster.var(axis=0).sum() * len(cluster) for cluster in clusters)
        assert model.inertia == pytest.approx(inertia, rel=1e-3)
        assert model.silhouette_score == pytest.approx(
            exact_silhouette(points, labels), abs=0.005
        )

    best = comparison[0].model_name
    big_spenders = segmentation.assign_segments(store, people.where("monetary > 300"))
    assert_rows_equal(
        big_spenders, [r for r in exported if r.model_name == best and r.monetary > 300]
    )


def test_fixed_segments_are_exported_with_summary(spark, store, people):
    rows = segmentation.segment_customers(store, people).collect()
    points = standardize(to_feature_matrix(rows))
    labels = np.array([row.cluster_id for row in rows])
    means = np.array([points[labels == cluster].mean(axis=0) for cluster in range(4)])
    assert np.mean(squared_distances(points, means).argmin(axis=1) == labels) >= 0.99
    path = store.output_path(f"{segmentation.FIXED_SEGMENTS_OUTPUT}_summary")
    summary = read_exported_csv(
        spark, path, "cluster_id int, avg_monetary double"
    ).collect()
    avg_spends = [
        to_feature_matrix(rows)[labels == cluster, 2].mean() for cluster in range(4)
    ]
    assert [row.avg_monetary for row in sorted(summary)] == pytest.approx(
        sorted(avg_spends)
    )


def test_segment_names_match_rfm_profiles(spark):
    profiles = {
        "Champions": (5, 12, 2400.0, 200.0),
        "At Risk": (700, 1, 80.0, 80.0),
        "Big Spenders": (200, 1, 1500.0, 1500.0),
        "New Customers": (10, 1, 60.0, 60.0),
    }
    rfm_df = create_rfm_df(
        spark, [(r + n, *rest) for r, *rest in profiles.values() for n in range(9)]
    )
    named = segmentation.assign_segment_names(
        segmentation.fit_segment_model(rfm_df), rfm_df
    )
    expected = [(name, features[2]) for name, features in profiles.items()] * 9
    assert_rows_equal(named["segment_name", "monetary"], expected)


@pytest.mark.parametrize("count", [0, 3])
def test_no_model_is_trained_with_too_few_distinct_points(spark, store, count):
    rfm_df = create_rfm_df(spark, [(n, 1, 1.0, 1.0) for n in range(count)] * 3)
    assert segmentation.train_segmentation(store, rfm_df).isEmpty()
    assert store.load(segmentation.TASK).model_name is None
    assert segmentation.assign_segments(store, rfm_df).isEmpty()
    assert segmentation.segment_customers(store, rfm_df).isEmpty()
    assert segmentation.assign_segment_names(
        segmentation.SegmentModel.load(store), rfm_df
    ).isEmpty()
