"""Track and award analysis jobs: profile a raw source, prepare it once, and write all of its reports."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from tracklore.operators.literals import create_literal_df
from tracklore.plans import award_reports, awards, quality, track_reports, tracks
from tracklore.sources.tables import Warehouse

Transform = Callable[[DataFrame], DataFrame]

# Each report ends in a few small stages, so run several concurrently to keep the cluster utilized.
_MAX_CONCURRENT_REPORTS = 6

RAW_TRACK_REPORTS = {
    "preview_tracks": track_reports.preview,
    "null_profile": quality.track_null_profile,
    "rows_missing_names": quality.tracks_without_artists,
    "duplicate_counts": quality.track_duplicates,
}
PREPARED_TRACK_REPORTS = {
    "describe_tracks": track_reports.describe,
    "hit_track_profile": track_reports.hit_profile,
    "top_genre_danceability": track_reports.top_genre_danceability,
    "popularity_by_explicit": track_reports.popularity_by_explicit,
    "track_distinct_counts": track_reports.distinct_names,
    "top_genres_and_artists": track_reports.top_genres_and_artists,
    "flag_shares": quality.explicit_shares,
    "popularity_duration_histograms": track_reports.popularity_duration_histograms,
    "audio_feature_histograms": track_reports.audio_feature_histograms,
    "popularity_density": track_reports.popularity_density,
    "feature_correlations": track_reports.feature_correlations,
    "dance_energy_grid": track_reports.dance_energy_grid,
    "hit_cohort_means": track_reports.hit_cohort_means,
}
RAW_AWARD_REPORTS = {
    "null_profile": quality.award_null_profile,
    "rows_missing_names": quality.awards_without_nominee,
    "duplicate_counts": quality.award_duplicates,
    "categories_missing_artist": award_reports.categories_missing_artist,
}
PREPARED_AWARD_REPORTS = {
    "award_overview": award_reports.overview,
    "flag_shares": quality.winner_shares,
    "nominations_per_year": award_reports.nominations_per_year,
    "top_categories": award_reports.top_categories,
    "top_nominated_artists": award_reports.top_nominated_artists,
    "top_winning_artists": award_reports.top_winning_artists,
    "major_category_counts": award_reports.major_category_counts,
    "major_category_leaders": award_reports.major_category_leaders,
    "major_category_win_rate": award_reports.major_category_win_rate,
}


def _write_reports(
    raw_df: DataFrame,
    prepare_step: tuple[str, Transform],
    raw_reports: Mapping[str, Transform],
    prepared_reports: Mapping[str, Transform],
    target: Warehouse,
) -> DataFrame:
    @inheritable_thread_target(target.spark)
    def write_report(
        name: str, transform: Transform, source_df: DataFrame
    ) -> tuple[str, int]:
        return name, target.save(name, transform(source_df)).count()

    prepared_name, prepare = prepare_step
    with ThreadPoolExecutor(_MAX_CONCURRENT_REPORTS) as pool:
        futures = [
            pool.submit(write_report, name, report, raw_df)
            for name, report in raw_reports.items()
        ]
        # Materialize the prepared table so each report scans only the columns it needs.
        prepared_df = target.save(prepared_name, prepare(raw_df))
        futures += [
            pool.submit(write_report, name, report, prepared_df)
            for name, report in prepared_reports.items()
        ]
        row_counts = [
            (prepared_name, prepared_df.count()),
            *[future.result() for future in futures],
        ]
    return create_literal_df(
        target.spark, "report string, row_count bigint", row_counts
    )


def analyse_tracks(catalog: DataFrame, target: Warehouse) -> DataFrame:
    """Write each catalog report as a table, overwriting previous output, and return the row counts."""
    prepare_step = ("prepare_track_analysis", tracks.analysis_listings)
    return _write_reports(
        catalog, prepare_step, RAW_TRACK_REPORTS, PREPARED_TRACK_REPORTS, target
    )


def analyse_awards(raw_awards: DataFrame, target: Warehouse) -> DataFrame:
    """Write each awards report as a table, overwriting previous output, and return the row counts."""
    prepare_step = ("prepare_award_analysis", awards.analysis_nominations)
    return _write_reports(
        raw_awards, prepare_step, RAW_AWARD_REPORTS, PREPARED_AWARD_REPORTS, target
    )
