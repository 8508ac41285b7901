"""Queries that train, evaluate and apply a model in a single call."""

from pyspark.sql import DataFrame, SparkSession

from tracklore.models import award_wins, genres, popularity, sound
from tracklore.queries.inputs import Inputs
from tracklore.storage.scratch import create_scratch_folder


def predict_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each song's popularity from its audio features, genre and lead artist."""
    return popularity.train_and_test(
        Inputs(spark, folder).songs(), create_scratch_folder(spark, "model")
    )


def classify_genre_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each song's genre category from its audio features, including songs of unknown genre."""
    songs = Inputs(spark, folder).categorised_songs()
    return genres.train_and_test(songs, create_scratch_folder(spark, "model"))


def predict_award_win(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each recent nomination's win probability with a model trained on earlier years."""
    nominations = Inputs(spark, folder).analysis_nominations()
    return award_wins.train_and_test(nominations, create_scratch_folder(spark, "model"))


def similar_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Find each song's five nearest neighbours by audio features."""
    return sound.find_similar_songs(Inputs(spark, folder).songs())


def audio_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group songs into eight clusters by audio features."""
    return sound.cluster_songs(
        Inputs(spark, folder).songs(), create_scratch_folder(spark, "model")
    )


def audio_components(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the first three principal components of the audio features."""
    return sound.compute_principal_components(Inputs(spark, folder).analysis_listings())
