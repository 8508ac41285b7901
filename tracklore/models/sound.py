"""Audio feature models: nearest neighbours, k-means clustering and PCA."""

import json
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, desc, expr

from tracklore.models.store import save_model, get_model_location
from tracklore.operators.correlations import correlation_matrix
from tracklore.operators.literals import create_literal_df
from tracklore.operators.neighbours import nearest_neighbours
from tracklore.rules import AUDIO_FEATURES, AUDIO_MEASURES
from tracklore.storage.scratch import pin

log = logging.getLogger(__name__)

Point = list[float]

_NUM_RESTARTS = 3
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 0.01


@dataclass(frozen=True)
class Scaling:
    """Mean and sample standard deviation of each audio feature, fitted on ``songs`` rows."""

    songs: int
    means: Point
    spreads: Point

    @classmethod
    def fit(cls, songs: DataFrame) -> "Scaling":
        mean_exprs = ", ".join(f"nvl(avg({name}), 0)" for name in AUDIO_FEATURES)
        stddev_exprs = ", ".join(
            f"if(min({name}) < max({name}), stddev({name}), 0)"
            for name in AUDIO_FEATURES
        )
        return cls(
            *songs.selectExpr(
                "count(*)", f"array({mean_exprs})", f"array({stddev_exprs})"
            ).first()
        )

    def sounds(self, songs: DataFrame) -> DataFrame:
        """Return each song's ``track_id`` and standardised features. Constant features become 0."""
        scaled_exprs = [
            (
                f"({name} - {mean!r}D) / {stddev!r}D AS {name}"
                if stddev
                else f"0D AS {name}"
            )
            for name, mean, stddev in zip(AUDIO_FEATURES, self.means, self.spreads)
        ]
        return songs.selectExpr("track_id", *scaled_exprs)


def find_similar_songs(songs: DataFrame, k: int = 5) -> DataFrame:
    """Return each song's ``k`` nearest neighbours by standardised audio features, nearest first."""
    songs = pin(songs.select("track_id", *AUDIO_FEATURES))
    return nearest_neighbours(
        Scaling.fit(songs).sounds(songs), "track_id", AUDIO_FEATURES, k
    )


def _squared_distances_sql(points: list[Point]) -> str:
    """Build a SQL array of the squared distances from a row's feature vector to each point."""
    diffs = [
        [f"({name} - {value!r}D)" for name, value in zip(AUDIO_FEATURES, point)]
        for point in points
    ]
    distance_exprs = [
        " + ".join(f"{diff} * {diff}" for diff in point_diffs) for point_diffs in diffs
    ]
    return f"array({', '.join(distance_exprs)})"


def _assign_nearest_centroid(
    scaled_df: DataFrame, centroids: list[Point], output_col: str
) -> DataFrame:
    """Add the nearest centroid's index as ``output_col`` and all squared distances as ``squares``."""
    distances_df = scaled_df.withColumn(
        "squares", expr(_squared_distances_sql(centroids))
    )
    return distances_df.withColumn(
        output_col, expr("int(array_position(squares, array_min(squares))) - 1")
    )


def _find_farthest_point(scaled_df: DataFrame, centroids: list[Point]) -> list[Point]:
    """Find the point farthest from its nearest centroid, used to reseed an empty cluster.

    Returns a one-element list, or an empty list if every song coincides with a centroid.
    """
    candidates = scaled_df.withColumn(
        "square", array_min(expr(_squared_distances_sql(centroids)))
    ).filter("square > 1e-18")
    return [
        list(row)
        for row in candidates.orderBy(desc("square"), "track_id")
        .select(*AUDIO_FEATURES)
        .take(1)
    ]


def _init_centroids(scaled_df: DataFrame, k: int) -> list[Point]:
    """Run several k-means restarts concurrently on all songs and return the lowest-cost centroids."""
    vectors = scaled_df.select(
        array_to_vector(array(*AUDIO_FEATURES)).alias("features")
    )

    @inheritable_thread_target(scaled_df.sparkSession)
    def fit_kmeans(seed: int) -> tuple[float, list[Point]]:
        model = KMeans(k=k, seed=seed, tol=0.01).fit(vectors)
        return model.summary.trainingCost, [
            centroid.tolist() for centroid in model.clusterCenters()
        ]

    with ThreadPoolExecutor(_NUM_RESTARTS) as pool:
        return min(pool.map(fit_kmeans, range(_NUM_RESTARTS)))[1]


@dataclass(frozen=True)
class SoundClusters:
    """K-means model over standardised audio features.

    Songs are assigned to the nearest of ``centres``. ``means`` holds the mean feature vector of
    each resulting cluster.
    """

    scaling: Scaling
    centres: list[Point]
    means: list[Point]

    @classmethod
    def fit(cls, songs: DataFrame, k: int = 8) -> "SoundClusters":
        """Refine the initial centroids on all songs until the reassigned fraction is within tolerance."""
        scaling = Scaling.fit(songs)
        if not any(scaling.spreads):
            origin = [0.0] * len(AUDIO_FEATURES)
            return cls(scaling, [origin], [origin])
        scaled_df = scaling.sounds(songs)
        centroids = _init_centroids(scaled_df, k)
        for _ in range(_MAX_ITERATIONS):
            assigned_df = _assign_nearest_centroid(scaled_df, centroids, "cluster_no")
            clusters = sorted(
                assigned_df.groupBy("cluster_no").avg(*AUDIO_FEATURES).collect()
            )
            means = [mean for _, *mean in clusters]
            model = cls(
                scaling, [centroids[cluster_no] for cluster_no, *_ in clusters], means
            )
            centroids = means + (
                _find_farthest_point(scaled_df, means) if len(means) < k else []
            )
            if centroids == means:
                reassigned_df = _assign_nearest_centroid(
                    assigned_df, means, "next_no"
                ).filter("next_no != cluster_no")
                if reassigned_df.count() <= _CONVERGENCE_TOLERANCE * scaling.songs:
                    return model
        log.warning(
            "Sound clusters: songs were still moving after %d refinements",
            _MAX_ITERATIONS,
        )
        return model

    def place(self, songs: DataFrame) -> DataFrame:
        """Return each song's ``cluster_no`` and its ``distance`` from that cluster's mean."""
        return _assign_nearest_centroid(
            self.scaling.sounds(songs), self.centres, "cluster_no"
        ).selectExpr(
            "track_id",
            "cluster_no",
            f"sqrt({_squared_distances_sql(self.means)}[cluster_no]) AS distance",
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        payload = json.dumps(asdict(self))
        save_model(
            spark,
            model_dir,
            lambda location: (location / "clusters.json").create(payload),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SoundClusters":
        params = json.loads(
            (get_model_location(spark, model_dir) / "clusters.json").read_text()
        )
        return cls(Scaling(**params["scaling"]), params["centres"], params["means"])


def cluster_songs(songs: DataFrame, model_dir: str, k: int = 8) -> DataFrame:
    """Assign songs to ``k`` clusters by audio features and save the model for scoring new songs."""
    songs = pin(songs.select("track_id", *AUDIO_FEATURES))
    model = SoundClusters.fit(songs, k)
    model.save(songs.sparkSession, model_dir)
    return model.place(songs)


def compute_principal_components(
    listings: DataFrame, num_components: int = 3
) -> DataFrame:
    """Return the PCA loadings of the audio measures and each component's explained variance ratio.

    Spark reduces the listings to a 9x9 correlation matrix; only that is decomposed on the driver.
    The result is empty if there are too few listings or a measure is constant.
    """
    cells = correlation_matrix(listings, AUDIO_MEASURES).collect()
    rows = []
    if cells[0].row_count > num_components and all(
        cell.correlation is not None for cell in cells
    ):
        correlations = {
            (cell.feature_a, cell.feature_b): cell.correlation for cell in cells
        }
        eigenvalues, eigenvectors = np.linalg.eigh(
            [[correlations[a, b] for b in AUDIO_MEASURES] for a in AUDIO_MEASURES]
        )
        for component in range(1, num_components + 1):
            vector, variance_ratio = eigenvectors[:, -component], float(
                eigenvalues[-component]
            ) / len(eigenvalues)
            loadings = (vector * np.sign(vector[np.abs(vector).argmax()])).tolist()
            rows += [
                (component, name, loading, variance_ratio)
                for name, loading in zip(AUDIO_MEASURES, loadings)
            ]
    schema = "component int, feature string, loading double, explained_share double"
    return create_literal_df(listings.sparkSession, schema, rows)
