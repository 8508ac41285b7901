"""Queries that apply a column function to a source table and return its input and output columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from tracklore.functions import credits, labels, text
from tracklore.operators.cleaning import nan_to_null
from tracklore.plans.tracks import with_genre_category
from tracklore.queries.inputs import Inputs


def _derive_column(
    spark: SparkSession,
    folder: str,
    table: str,
    column: str,
    column_func: Callable[[str], Column],
) -> DataFrame:
    """Return the table's row index, the input column, and a derived column named after ``column_func``."""
    source_df = Inputs(spark, folder)[table]
    input_df = nan_to_null(source_df.select(source_df.columns[0], column))
    return input_df.withColumn(column_func.__name__, column_func(column))


def normalize_key(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each title into a join key."""
    return _derive_column(spark, folder, "tracks_raw", "track_name", text.normalize_key)


def strip_text(spark: SparkSession, folder: str) -> DataFrame:
    """Strip leading and trailing whitespace from each nominee."""
    return _derive_column(spark, folder, "awards_raw", "nominee", text.strip_text)


def first_token(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the text before the first comma of each artist credit."""
    return _derive_column(spark, folder, "tracks_raw", "artists", text.first_token)


def genre_category(spark: SparkSession, folder: str) -> DataFrame:
    """Map each listing's genre to its broad category."""
    inputs = Inputs(spark, folder)
    categorised = with_genre_category(inputs["tracks_raw"], inputs["genre_map"])
    return categorised.select("track_row", "track_genre", "genre_category")


def duration_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each listing's duration to whole minutes."""
    return _derive_column(
        spark, folder, "tracks_raw", "duration_ms", labels.duration_minutes
    )


def duration_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each listing's duration to seconds."""
    return _derive_column(
        spark, folder, "tracks_raw", "duration_ms", labels.duration_seconds
    )


def duration_label(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket each listing's duration as short, medium or long."""
    return _derive_column(
        spark, folder, "tracks_raw", "duration_ms", labels.duration_label
    )


def popularity_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket each listing's popularity as niche, moderate or popular."""
    return _derive_column(
        spark, folder, "tracks_raw", "popularity", labels.popularity_tier
    )


def inferred_mood(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each listing's mood from its valence."""
    return _derive_column(spark, folder, "tracks_raw", "valence", labels.inferred_mood)


def likely_live(spark: SparkSession, folder: str) -> DataFrame:
    """Flag listings that are likely live recordings."""
    return _derive_column(spark, folder, "tracks_raw", "liveness", labels.likely_live)


def credit_in_parentheses(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the parenthesized text from each nomination's credits."""
    return _derive_column(
        spark, folder, "awards_raw", "workers", credits.credit_in_parentheses
    )


def credit_single_name(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each nomination's credits when they consist of a single name."""
    return _derive_column(
        spark, folder, "awards_raw", "workers", credits.credit_single_name
    )


def credit_first_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the first segment of each nomination's credits when it is a name without a role."""
    return _derive_column(
        spark, folder, "awards_raw", "workers", credits.credit_first_segment
    )


def credit_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the names listed with an artist role in each nomination's credits."""
    return _derive_column(
        spark, folder, "awards_raw", "workers", credits.credit_by_role
    )
