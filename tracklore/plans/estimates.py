"""Approximate profiling of very large catalogs using sketches and sampling."""

from pyspark.sql import DataFrame

from tracklore import rules
from tracklore.operators import sketches


def distinct_by_genre(catalog: DataFrame) -> DataFrame:
    """Estimate distinct track, credit, album and title counts in the raw catalog, per genre and overall."""
    column_aliases = {
        "track_id": "track_ids",
        "artists": "credits",
        "album_name": "albums",
        "track_name": "titles",
    }
    return sketches.approx_distinct_counts(
        catalog, "track_genre", column_aliases
    ).selectExpr(
        "nvl2(track_genre, 'genre', 'all') AS scope",
        "nvl(track_genre, 'All') AS track_genre",
        "row_count",
        *column_aliases.values(),
    )


def feature_quartiles(listings: DataFrame) -> DataFrame:
    """Compute approximate quartiles of popularity, duration and the audio features per genre."""
    features = ["popularity", "duration_ms", *rules.AUDIO_FEATURES]
    return sketches.approx_quartiles(listings, ["track_genre"], features)


def dominant_values(catalog: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find frequent credits, titles and albums in the raw catalog, using ``min_share`` as the threshold."""
    frequent = sketches.frequent_values(
        catalog, ["artists", "track_name", "album_name"], min_share
    )
    return frequent.withColumnRenamed("row_count", "estimated_count")


def sample_by_genre(listings: DataFrame, one_in: int = 20, seed: int = 0) -> DataFrame:
    """Return a deterministic sample stratified by genre, for scatter plots and inspection."""
    projected = listings.select(
        "track_row", "track_id", "track_genre", "popularity", "danceability", "energy"
    )
    sample = sketches.stratified_sample(
        projected, "track_genre", "track_row", one_in, seed
    )
    return sample.withColumnRenamed("group_rows", "genre_rows")
