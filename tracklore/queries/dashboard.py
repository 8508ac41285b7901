"""Dashboard metrics and record matching across songs, nominations and profiles."""

from pyspark.sql import DataFrame, SparkSession

from tracklore.plans import dashboard, matching
from tracklore.queries.inputs import Inputs


def genre_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of merged rows in four genre categories, with all others in one bucket."""
    inputs = Inputs(spark, folder)
    return dashboard.genre_share(inputs.labelled_songs(), inputs.nominations())


def nominations_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and share of merged rows per award category."""
    inputs = Inputs(spark, folder)
    return dashboard.nominations_by_category(inputs.songs(), inputs.nominations())


def top_artists_by_followers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten artist profiles by follower count."""
    return dashboard.top_artists_by_followers(Inputs(spark, folder)["artists_raw"])


def title_match_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the join fan-out: the number of merged rows each matched title produces."""
    inputs = Inputs(spark, folder)
    return dashboard.title_match_fanout(inputs.songs(), inputs.nominations())


def artist_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize songs, popularity, followers, nominations and wins per credited artist."""
    inputs = Inputs(spark, folder)
    return dashboard.artist_scorecard(
        inputs.songs(), inputs.nominations(), inputs["artists_raw"]
    )


def genre_label_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate songs by genre category, popularity tier and mood, including all subtotals."""
    return dashboard.genre_label_totals(Inputs(spark, folder).labelled_songs())


def nominated_song_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare winning, nominated and other songs per genre category."""
    inputs = Inputs(spark, folder)
    return dashboard.nominated_song_comparison(
        inputs.labelled_songs(), inputs.nominations(), inputs["artists_raw"]
    )


def song_popularity_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank songs by popularity, overall and within each genre category."""
    return dashboard.song_popularity_ranking(Inputs(spark, folder).labelled_songs())


def artist_confirmed_awards(spark: SparkSession, folder: str) -> DataFrame:
    """Match songs to nominations on title and artist, so that covers do not inherit awards."""
    inputs = Inputs(spark, folder)
    return matching.artist_confirmed_awards(inputs.songs(), inputs.nominations())


def nomination_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Match each nomination to a song, album or artist, and flag whether the title-only join finds it."""
    inputs = Inputs(spark, folder)
    return matching.nomination_coverage(inputs.songs(), inputs.nominations())


def nearest_title_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy match nominees that have no exact match to catalog titles one edit away."""
    inputs = Inputs(spark, folder)
    return matching.nearest_title_matches(inputs["tracks_raw"], inputs["awards_raw"])


def duplicate_track_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group track ids of the same song, linked transitively through listings with variant spellings."""
    return matching.duplicate_track_groups(Inputs(spark, folder)["tracks_raw"])


def genre_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find genres that have tracks in common."""
    return matching.genre_overlap(Inputs(spark, folder)["tracks_raw"])
