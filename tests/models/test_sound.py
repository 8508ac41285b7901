import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.rows import collect_column, make_listing, create_df
from tracklore import schemas
from tracklore.models import sound
from tracklore.queries.inputs import Inputs
from tracklore.rules import AUDIO_FEATURES, AUDIO_MEASURES


def standardise_features(songs):
    features = songs.orderBy("track_id").select(*AUDIO_FEATURES).toPandas()
    return ((features - features.mean()) / features.std()).to_numpy()


def reference_kmeans_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 8, replace=False)
    for _ in range(100):
        squared_distances = (
            (points**2).sum(axis=1, keepdims=True)
            - 2 * points @ centroids.T
            + (centroids**2).sum(axis=1)
        )
        assignments = squared_distances.argmin(axis=1)
        centroids = np.array(
            [points[assignments == cluster_no].mean(axis=0) for cluster_no in range(8)]
        )
    return squared_distances.min(axis=1).sum()


def test_similar_songs_match_exact_nearest_neighbours(spark, tables):
    songs = Inputs(spark, tables("sf0.001")).songs()
    points = standardise_features(songs)
    expected = np.sort(np.linalg.norm(points[:, None] - points, axis=2))[:, 1:6].ravel()
    actual = sound.find_similar_songs(songs).orderBy("track_id", "place").toPandas()
    assert actual.distance.to_numpy() == pytest.approx(expected)


def test_clustering_converges_to_low_cost_and_saves_model(spark, tables, tmp_path):
    songs = Inputs(spark, tables("sf0.1")).songs()
    points = standardise_features(songs)
    clustered_df = sound.cluster_songs(songs, str(tmp_path))
    assert len(points) > 20_000
    pdf = clustered_df.orderBy("track_id").toPandas()
    centroids = np.array(
        [points[pdf.cluster_no == cluster_no].mean(axis=0) for cluster_no in range(8)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert pdf.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(pdf)), pdf.cluster_no]
    )
    assert (distances.argmin(axis=1) == pdf.cluster_no).mean() >= 0.99
    assert (pdf.distance**2).sum() <= 1.05 * min(
        reference_kmeans_cost(points, seed) for seed in range(10)
    )
    assert_same_rows(
        sound.SoundClusters.load(spark, str(tmp_path)).place(songs).collect(),
        clustered_df.collect(),
    )


@pytest.mark.parametrize("sounds, copies", [(0, 0), (1, 0), (3, 5), (8, 150_000)])
def test_rare_feature_vectors_get_their_own_clusters(spark, tmp_path, sounds, copies):
    constant_cols = [f"0.1D AS {name}" for name in AUDIO_FEATURES if name != "tempo"]
    songs = spark.range(sounds + copies).selectExpr(
        "string(id) AS track_id",
        f"double(if(id < {sounds}, id, 0)) AS tempo",
        *constant_cols,
    )
    clustered_df = sound.cluster_songs(songs, str(tmp_path))
    assert collect_column(
        clustered_df.select("cluster_no").distinct(), "cluster_no"
    ) == list(range(sounds))
    assert clustered_df.where("distance > 1e-9").isEmpty()


def test_principal_components_match_leading_eigenvectors(spark, tables):
    listings = Inputs(spark, tables("sf0.001")).analysis_listings()
    corr_matrix = listings.select(*AUDIO_MEASURES).toPandas().corr()
    actual = sound.compute_principal_components(listings).toPandas()
    assert len(actual) == 27
    for component, rows in actual.groupby("component"):
        eigenvector = rows.set_index("feature").loading[corr_matrix.index]
        eigenvalue = np.linalg.eigvalsh(corr_matrix)[-component]
        assert rows.explained_share.tolist() == pytest.approx([eigenvalue / 9] * 9)
        assert (corr_matrix @ eigenvector).tolist() == pytest.approx(
            (eigenvalue * eigenvector).tolist()
        )
        assert (
            np.linalg.norm(eigenvector) == pytest.approx(1)
            and eigenvector.max() == eigenvector.abs().max()
        )


def test_pca_returns_empty_for_too_few_rows_or_constant_feature(spark):
    varied_rows = [
        make_listing(track_row, **dict.fromkeys(AUDIO_MEASURES, track_row / 9))
        for track_row in range(4)
    ]
    assert (
        sound.compute_principal_components(
            create_df(spark, schemas.TRACKS, varied_rows)
        ).count()
        == 27
    )
    for rows in (varied_rows[:3], [{**row, "tempo": 0.1} for row in varied_rows]):
        assert sound.compute_principal_components(
            create_df(spark, schemas.TRACKS, rows)
        ).isEmpty()
