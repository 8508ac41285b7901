"""Reports on the catalog. ``listings`` is always the output of ``tracks.analysis_listings``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, when

from tracklore import rules
from tracklore.operators import correlations, distributions, statistics
from tracklore.operators.cleaning import filter_compare, nan_to_null, select_numeric
from tracklore.operators.ordering import first_n_per_group, head_rows, top_k_rows
from tracklore.operators.profiling import distinct_counts

# Longer tracks are rare outliers that would compress all other values into the first histogram bins.
MAX_CHART_DURATION_SECONDS = 600

# Numeric columns excluded from correlations: codes, and duration_ms, which duplicates duration_sec.
_NON_MEASURE_COLUMNS = ("track_row", "duration_ms", "key", "mode", "time_signature")


def preview(catalog: DataFrame, rows: int = 5) -> DataFrame:
    """Return the first rows of the raw catalog."""
    return nan_to_null(head_rows(catalog, "track_row", rows))


def distinct_names(listings: DataFrame) -> DataFrame:
    """Return exact distinct counts of artist credits, albums, titles, track ids and genres."""
    columns = ["artists", "album_name", "track_name", "track_id", "track_genre"]
    return distinct_counts(listings, columns)


def describe(listings: DataFrame) -> DataFrame:
    """Compute summary statistics for each numeric catalog column."""
    numeric_df = select_numeric(listings, exclude=["track_row", "duration_sec"])
    return statistics.describe_numeric(numeric_df, numeric_df.columns)


def top_genres_and_artists(
    listings: DataFrame, genres: int = 20, artists: int = 10
) -> DataFrame:
    """Return the top genres and artist credits by listing count."""
    counts = (
        listings.unpivot([], ["track_genre", "artists"], "column_name", "label")
        .groupBy("column_name", "label")
        .agg(count("*").alias("row_count"))
    )
    ranked = first_n_per_group(
        counts, ["column_name"], [desc("row_count"), "label"], max(genres, artists)
    )
    top_n = ranked.filter(f"place <= if(column_name = 'artists', {artists}, {genres})")
    return top_n.select("column_name", "place", "label", "row_count")


def top_genre_danceability(listings: DataFrame, genres: int = 5) -> DataFrame:
    """Compute box plot statistics of danceability for the genres with the most listings."""
    # Computing statistics for all genres is cheaper than a second scan to find the largest ones.
    genre_stats = statistics.box_stats(listings, ["track_genre"], "danceability")
    return top_k_rows(genre_stats, "row_count", ["track_genre"], genres)


def popularity_by_explicit(listings: DataFrame) -> DataFrame:
    """Compute box plot statistics of popularity for explicit and non-explicit tracks."""
    return statistics.box_stats(listings, ["explicit"], "popularity")


def popularity_duration_histograms(listings: DataFrame, bins: int = 50) -> DataFrame:
    """Compute histograms of popularity and of track durations under ten minutes."""
    duration = col("duration_sec")
    chart_data = listings.withColumn(
        "duration_sec", when(duration < MAX_CHART_DURATION_SECONDS, duration)
    )
    return distributions.multi_histogram(
        chart_data, ["popularity", "duration_sec"], bins
    )


def audio_feature_histograms(listings: DataFrame, bins: int = 30) -> DataFrame:
    """Compute a histogram of each audio feature."""
    return distributions.multi_histogram(listings, rules.AUDIO_FEATURES, bins)


def popularity_density(listings: DataFrame) -> DataFrame:
    """Compute a kernel density estimate of popularity."""
    return distributions.kernel_density(listings, "popularity")


def feature_correlations(listings: DataFrame) -> DataFrame:
    """Compute the correlation matrix of popularity, duration and the audio features."""
    features = select_numeric(listings, exclude=_NON_MEASURE_COLUMNS)
    return correlations.correlation_matrix(features, features.columns).drop("row_count")


def dance_energy_grid(listings: DataFrame, bins: int = 30) -> DataFrame:
    """Compute a 2D histogram of danceability and energy, which avoids plotting every row."""
    return distributions.density_grid(listings, "danceability", "energy", bins)


def hit_profile(listings: DataFrame) -> DataFrame:
    """Compute summary statistics for listings above the hit popularity threshold."""
    hits = filter_compare(listings, ("popularity", ">", rules.HIT_POPULARITY_THRESHOLD))
    return statistics.describe_numeric(
        hits, ["popularity", "duration_sec", *rules.AUDIO_FEATURES]
    )


def hit_cohort_means(listings: DataFrame) -> DataFrame:
    """Compare the mean audio features of hits with those of all other listings."""
    is_hit = col("popularity") > rules.HIT_POPULARITY_THRESHOLD
    cohorts = {"hit_mean": is_hit, "rest_mean": ~is_hit}
    return statistics.cohort_means(listings, rules.AUDIO_FEATURES, cohorts)
