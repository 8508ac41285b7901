"""Queries that run each statistical operator in isolation, mostly on raw tables that contain nulls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tracklore import rules
from tracklore.operators import (
    correlations,
    distributions,
    frequencies,
    profiling,
    statistics,
)
from tracklore.queries.inputs import Inputs


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact distinct counts of categories, artists and nominees in the raw awards."""
    columns = ["category", "artist", "nominee"]
    return profiling.distinct_counts(Inputs(spark, folder)["awards_raw"], columns)


def value_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum and maximum award year."""
    return profiling.value_range(Inputs(spark, folder)["awards_raw"], "year")


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw listings per genre."""
    return frequencies.value_counts(Inputs(spark, folder)["tracks_raw"], "track_genre")


def value_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of songs in each genre category."""
    return frequencies.value_shares(
        Inputs(spark, folder).labelled_songs(), "genre_category"
    )


def top_k_frequent(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most frequent track titles."""
    return frequencies.top_k_frequent(
        Inputs(spark, folder)["tracks_raw"], "track_name", 20
    )


def fixed_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw listings in each of the twelve musical keys, in pitch order."""
    return frequencies.count_fixed_values(
        Inputs(spark, folder)["tracks_raw"], "key", range(12)
    )


def group_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of winning nominations per category."""
    return frequencies.group_rate(
        Inputs(spark, folder)["awards_raw"], "category", "winner"
    )


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for artist followers and popularity."""
    profiles = Inputs(spark, folder)["artists_raw"]
    return statistics.describe_numeric(profiles, ["followers", "popularity"])


def cohort_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean of each audio feature for explicit and non-explicit listings."""
    cohorts = {"explicit_mean": col("explicit"), "clean_mean": ~col("explicit")}
    catalog = Inputs(spark, folder)["tracks_raw"]
    return statistics.cohort_means(catalog, rules.AUDIO_FEATURES, cohorts)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise audio feature correlations over the raw listings that have both values."""
    return correlations.correlation_matrix(
        Inputs(spark, folder)["tracks_raw"], rules.AUDIO_FEATURES
    )


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics of tempo per genre."""
    return statistics.box_stats(
        Inputs(spark, folder)["tracks_raw"], ["track_genre"], "tempo"
    )


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of artist popularity."""
    return distributions.histogram(
        Inputs(spark, folder)["artists_raw"], "popularity", bins=50
    )


def multi_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute histograms of loudness, speechiness and liveness."""
    measures = ["loudness", "speechiness", "liveness"]
    return distributions.multi_histogram(
        Inputs(spark, folder)["tracks_raw"], measures, bins=30
    )


def kernel_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a kernel density estimate of artist popularity."""
    return distributions.kernel_density(
        Inputs(spark, folder)["artists_raw"], "popularity"
    )


def density_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 2D histogram of raw listings by valence and tempo."""
    catalog = Inputs(spark, folder)["tracks_raw"]
    return distributions.density_grid(catalog, "valence", "tempo", bins=20)
