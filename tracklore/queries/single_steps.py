"""Queries that run each cleaning, ordering and join step in isolation on a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tracklore import rules, schemas
from tracklore.operators import cleaning, fan_out, joins, numbering, ordering
from tracklore.plans import artists, awards, tracks
from tracklore.queries.inputs import Inputs
from tracklore.storage.scratch import pin_as_table


def select_required(spark: SparkSession, folder: str) -> DataFrame:
    """Select the name and followers columns from the artist profiles."""
    return cleaning.select_required(
        spark, Inputs(spark, folder)["artists_raw"], schemas.FOLLOWERS
    )


def drop_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the timestamp and image columns from the awards, failing if any is missing."""
    unused_columns = ["published_at", "updated_at", "img"]
    return cleaning.drop_strict(Inputs(spark, folder)["awards_raw"], unused_columns)


def drop_if_present(spark: SparkSession, folder: str) -> DataFrame:
    """Drop index columns and columns unused by the analysis from the awards, if present."""
    unused_columns = [
        *rules.INDEX_COLUMNS,
        "title",
        "published_at",
        "updated_at",
        "workers",
        "img",
    ]
    return cleaning.drop_if_present(Inputs(spark, folder)["awards_raw"], unused_columns)


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rename the awards' ``winner`` column to its published name, ``is_nominated``."""
    return cleaning.rename_columns(
        Inputs(spark, folder)["awards_raw"], {"winner": "is_nominated"}
    )


def select_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Select the catalog's numeric columns, excluding categorical codes, and convert NaN to null."""
    categorical_columns = ["key", "mode", "time_signature"]
    return cleaning.nan_to_null(
        cleaning.select_numeric(
            Inputs(spark, folder)["tracks_raw"], categorical_columns
        )
    )


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Drop listings with a missing value in any column."""
    return cleaning.drop_incomplete_rows(Inputs(spark, folder)["tracks_raw"])


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Drop nominations with a null nominee."""
    return cleaning.drop_null_keys(Inputs(spark, folder)["awards_raw"], ["nominee"])


def rows_with_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return nominations with a null artist."""
    return cleaning.filter_null_rows(Inputs(spark, folder)["awards_raw"], "artist")


def filter_in_list(spark: SparkSession, folder: str) -> DataFrame:
    """Filter nominations to the major categories."""
    awards_df = Inputs(spark, folder)["awards_raw"]
    return cleaning.filter_in_list(awards_df, "category", rules.MAJOR_CATEGORIES)


def filter_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Return winning nominations that credit an artist other than the compilation placeholder."""
    conditions = [("winner", "==", True), ("artist", "!=", rules.COMPILATION_CREDIT)]
    return cleaning.filter_compare(Inputs(spark, folder)["awards_raw"], *conditions)


def drop_uncredited(spark: SparkSession, folder: str) -> DataFrame:
    """Drop uncredited nominations in the excluded categories."""
    inputs = Inputs(spark, folder)
    return awards.drop_uncredited(inputs["awards_raw"], inputs["excluded_categories"])


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Fill nulls in the awards' title, category and winner columns with default values."""
    defaults = {"title": rules.NO_AWARD, "category": rules.NO_AWARD, "winner": False}
    return cleaning.fill_defaults(Inputs(spark, folder)["awards_raw"], defaults)


def fill_from_column(spark: SparkSession, folder: str) -> DataFrame:
    """Fill a null ``artist`` from ``nominee`` where ``workers`` is also null."""
    awards_df = Inputs(spark, folder)["awards_raw"]
    return cleaning.fill_from_column(
        awards_df, "artist", "nominee", where=isnull("workers")
    )


def replace_values(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the compilation placeholder in the awards with its published spelling."""
    replacements = {rules.COMPILATION_CREDIT: rules.COMPILATION_ARTIST}
    return cleaning.replace_values(
        Inputs(spark, folder)["awards_raw"], "artist", replacements
    )


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Remove exact duplicate nominations, keeping the first occurrence."""
    return ordering.deduplicate_rows(Inputs(spark, folder)["awards_raw"], "award_row")


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct track IDs in the catalog."""
    return ordering.distinct_keys(Inputs(spark, folder)["tracks_raw"], "track_id")


def keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first complete listing for each track ID."""
    return tracks.deduplicate_listings(Inputs(spark, folder)["tracks_raw"])


def best_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most popular complete listing for each title and artist credit."""
    return tracks.select_most_popular_versions(
        tracks.drop_incomplete_listings(Inputs(spark, folder)["tracks_raw"])
    )


def dense_row_id(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive zero-based IDs to the cleaned nominations in source order."""
    return numbering.dense_row_id(
        Inputs(spark, folder).nominations(), ["award_row"], "record_id"
    )


def sort_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Sort artist profiles by follower count, descending."""
    profiles = Inputs(spark, folder)["artists_raw"]
    return ordering.sort_by_value(profiles, "followers", ["profile_row"])


def restore_order(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the cleaned songs into their original catalog order."""
    return ordering.restore_order(Inputs(spark, folder).songs(), "track_row")


def head_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five nominations."""
    return ordering.head_rows(Inputs(spark, folder)["awards_raw"], "award_row")


def normalized_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Left join songs to nominations on the normalized title."""
    inputs = Inputs(spark, folder)
    songs = inputs.songs().select("track_id", "track_name", "artists")
    return fan_out.normalized_left_join(
        songs, inputs.nominations(), "track_name", "nominee"
    )


def first_token_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the follower count of each listing's first credited artist."""
    inputs = Inputs(spark, folder)
    artist_credits = inputs["tracks_raw"].select("track_row", "artists")
    return joins.first_token_lookup(
        artist_credits,
        inputs["artists_raw"],
        "artists",
        "artist_name",
        ["followers"],
        "profile_row",
    )


def top_k_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the prepared listings to the 20 largest genres."""
    return joins.top_k_semi_join(
        pin_as_table(Inputs(spark, folder).analysis_listings()), "track_genre", 20
    )


def explode_artist_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Extract every artist ID from the successful track API responses."""
    return artists.extract_artist_mentions(Inputs(spark, folder)["track_responses"])
