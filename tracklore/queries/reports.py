"""Queries for individual reports and full analysis jobs over the raw catalog and awards data."""

from pyspark.sql import DataFrame, SparkSession

from tracklore.jobs import analysis
from tracklore.plans import award_reports, estimates, quality, track_reports
from tracklore.queries.inputs import Inputs, create_temp_warehouse


def track_analysis_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all catalog reports and return their row counts."""
    return analysis.analyse_tracks(
        Inputs(spark, folder)["tracks_raw"], create_temp_warehouse(spark)
    )


def award_analysis_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all awards reports and return their row counts."""
    return analysis.analyse_awards(
        Inputs(spark, folder)["awards_raw"], create_temp_warehouse(spark)
    )


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the row count, data type and missing values of every column in both sources."""
    inputs = Inputs(spark, folder)
    track_report = quality.track_null_profile(inputs["tracks_raw"])
    return track_report.union(quality.award_null_profile(inputs["awards_raw"]))


def rows_missing_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return listings without artists and nominations without a nominee, with their missing fields."""
    inputs = Inputs(spark, folder)
    track_report = quality.tracks_without_artists(inputs["tracks_raw"])
    return track_report.union(quality.awards_without_nominee(inputs["awards_raw"]))


def duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate rows in both sources."""
    inputs = Inputs(spark, folder)
    track_report = quality.track_duplicates(inputs["tracks_raw"])
    return track_report.union(quality.award_duplicates(inputs["awards_raw"]))


def flag_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and percentages of explicit listings and winning nominations."""
    inputs = Inputs(spark, folder)
    track_report = quality.explicit_shares(inputs.analysis_listings())
    return track_report.union(quality.winner_shares(inputs.analysis_nominations()))


def preview_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five rows of the catalog."""
    return track_reports.preview(Inputs(spark, folder)["tracks_raw"])


def prepare_track_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the complete, deduplicated listings used by the catalog reports."""
    return Inputs(spark, folder).analysis_listings()


def track_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact distinct counts of artist credits, albums, titles, track IDs and genres."""
    return track_reports.distinct_names(Inputs(spark, folder).analysis_listings())


def describe_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for every numeric catalog column."""
    return track_reports.describe(Inputs(spark, folder).analysis_listings())


def top_genres_and_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 genres and top 10 artist credits by listing count."""
    return track_reports.top_genres_and_artists(
        Inputs(spark, folder).analysis_listings()
    )


def top_genre_danceability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics of danceability for the five largest genres."""
    return track_reports.top_genre_danceability(
        Inputs(spark, folder).analysis_listings()
    )


def popularity_by_explicit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics of popularity for explicit and non-explicit tracks."""
    return track_reports.popularity_by_explicit(
        Inputs(spark, folder).analysis_listings()
    )


def popularity_duration_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute histograms of popularity and of track durations under ten minutes."""
    return track_reports.popularity_duration_histograms(
        Inputs(spark, folder).analysis_listings()
    )


def audio_feature_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute histograms of the six audio features."""
    return track_reports.audio_feature_histograms(
        Inputs(spark, folder).analysis_listings()
    )


def popularity_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a kernel density estimate of popularity."""
    return track_reports.popularity_density(Inputs(spark, folder).analysis_listings())


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation matrix of popularity, track duration and the audio measures."""
    return track_reports.feature_correlations(Inputs(spark, folder).analysis_listings())


def dance_energy_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 2D histogram of listings by danceability and energy."""
    return track_reports.dance_energy_grid(Inputs(spark, folder).analysis_listings())


def hit_track_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for listings with popularity above 90."""
    return track_reports.hit_profile(Inputs(spark, folder).analysis_listings())


def hit_cohort_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean of each audio feature for hits and for all other listings."""
    return track_reports.hit_cohort_means(Inputs(spark, folder).analysis_listings())


def approx_distinct_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of tracks, artist credits, albums and titles per genre and overall."""
    return estimates.distinct_by_genre(Inputs(spark, folder)["tracks_raw"])


def approx_feature_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles of popularity, duration and the audio features per genre."""
    return estimates.feature_quartiles(Inputs(spark, folder).analysis_listings())


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent artist credits, titles and albums in the raw catalog."""
    return estimates.dominant_values(Inputs(spark, folder)["tracks_raw"])


def genre_stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic 5% sample, stratified by genre."""
    return estimates.sample_by_genre(Inputs(spark, folder).analysis_listings())


def prepare_award_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated, trimmed nominations used by the awards reports."""
    return Inputs(spark, folder).analysis_nominations()


def award_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the year range and distinct counts of categories, artists and nominees."""
    return award_reports.overview(Inputs(spark, folder).analysis_nominations())


def nominations_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count nominations per year."""
    return award_reports.nominations_per_year(
        Inputs(spark, folder).analysis_nominations()
    )


def categories_missing_artist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten categories whose nominations most often have a null artist."""
    return award_reports.categories_missing_artist(Inputs(spark, folder)["awards_raw"])


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 categories with the most nominations."""
    return award_reports.top_categories(Inputs(spark, folder).analysis_nominations())


def top_nominated_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most nominated artists, with and without the compilation placeholder."""
    return award_reports.top_nominated_artists(
        Inputs(spark, folder).analysis_nominations()
    )


def top_winning_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 artists with the most wins."""
    return award_reports.top_winning_artists(
        Inputs(spark, folder).analysis_nominations()
    )


def major_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count nominations in each of the four major categories."""
    return award_reports.major_category_counts(
        Inputs(spark, folder).analysis_nominations()
    )


def major_category_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten artists by nominations and by wins in the major categories."""
    return award_reports.major_category_leaders(
        Inputs(spark, folder).analysis_nominations()
    )


def major_category_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the win rate of the ten most nominated artists in the major categories."""
    return award_reports.major_category_win_rate(
        Inputs(spark, folder).analysis_nominations()
    )
