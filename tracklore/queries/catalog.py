"""Queries that clean, merge and export the catalog."""

from pyspark.sql import DataFrame, SparkSession

from tracklore import schemas
from tracklore.jobs import steps
from tracklore.jobs.merged_table import MergedTable
from tracklore.jobs.upkeep import TrackTable
from tracklore.operators import profiling
from tracklore.plans import awards, merge, tracks, updates
from tracklore.queries.inputs import Inputs, create_temp_warehouse
from tracklore.sources.csv_delivery import delivery_from_table, summarize_delivery
from tracklore.sources.csv_files import export_csv, read_export
from tracklore.sources.json_records import read_json_records, write_json_records
from tracklore.storage.scratch import pin_as_table, create_scratch_folder


def validate_track_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate a CSV delivery before loading, summarizing each file's header and valid and invalid records."""
    delivery = delivery_from_table(Inputs(spark, folder)["track_csv"])
    return summarize_delivery(delivery, schemas.CATALOG)


def clean_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """One labelled row per song, its most popular version."""
    inputs = Inputs(spark, folder)
    return steps.clean_tracks(
        inputs["tracks_raw"], inputs["genre_map"], create_temp_warehouse(spark)
    )


def track_drop_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Label each raw listing as kept, or with the cleaning step that drops it and the row kept instead."""
    return tracks.assign_drop_reasons(Inputs(spark, folder)["tracks_raw"])


def clean_awards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nominations that have an artist, filling in missing artists from the credits."""
    inputs = Inputs(spark, folder)
    warehouse = create_temp_warehouse(spark)
    return steps.clean_awards(
        inputs["awards_raw"], inputs["excluded_categories"], warehouse
    )


def award_drop_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Label each raw nomination with the cleaning step that drops it, or the source of its artist."""
    inputs = Inputs(spark, folder)
    warehouse = create_temp_warehouse(spark)
    return steps.explain_award_cleaning(
        inputs["awards_raw"], inputs["excluded_categories"], warehouse
    )


def recover_award_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Extract artists from free-text credits, along with the rule that matched each."""
    return awards.recover_artists(Inputs(spark, folder)["awards_raw"])


def award_credit_people(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize nominations and wins for the people and roles in the award credits."""
    return awards.summarize_credited_people(Inputs(spark, folder)["awards_raw"])


def merge_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Join cleaned songs with their nominations and first artist's followers, and assign record ids."""
    inputs = Inputs(spark, folder)
    return steps.merge_sources(
        inputs.labelled_songs(), inputs.nominations(), inputs["artists_raw"]
    )


def refresh_merged_table(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored merged table with catalog changes and new follower counts, preserving record ids."""
    inputs = Inputs(spark, folder)
    sources = (
        inputs["tracks_raw"],
        pin_as_table(inputs.nominations()),
        inputs["artists_raw"],
        inputs["genre_map"],
    )
    table = MergedTable(create_temp_warehouse(spark), *sources)
    table.start()
    table.refresh(inputs["track_updates"], inputs["artist_responses"])
    return table.rows()


def sql_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the SQL type required for each column of the merged table."""
    inputs = Inputs(spark, folder)
    merged = merge.merge_without_record_ids(
        inputs.labelled_songs(), inputs.nominations(), inputs["artists_raw"]
    )
    # Only the type of record_id matters here, so reuse track_row and avoid the sort needed to assign ids.
    return profiling.sql_type_profile(
        merged.withColumnRenamed("track_row", "record_id").drop("award_row")
    )


def export_merged_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the merged table as CSV and read it back."""
    output_path = f"{create_scratch_folder(spark, 'export')}/csv"
    export_csv(Inputs(spark, folder).merged().orderBy("record_id"), output_path)
    return read_export(spark, output_path, schemas.MERGED)


def stage_json_handoff(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the raw catalog as JSON records and read it back."""
    output_path = f"{create_scratch_folder(spark, 'handoff')}/json"
    write_json_records(Inputs(spark, folder)["tracks_raw"], output_path)
    return read_json_records(spark, output_path, schemas.TRACKS)


def upsert_track_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the entire change feed into the stored track table in batches and return the result."""
    inputs = Inputs(spark, folder)
    table = TrackTable(spark, create_scratch_folder(spark, "tracks"))
    table.start(inputs["tracks_raw"])
    table.catch_up(inputs["track_updates"])
    return table.tracks()


def clean_catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned songs that the change feed adds, drops, replaces or rescores."""
    inputs = Inputs(spark, folder)
    return updates.compute_catalog_changes(
        inputs["tracks_raw"], inputs["track_updates"]
    )


def track_popularity_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validity periods during which each track's popularity was unchanged."""
    return updates.build_popularity_history(Inputs(spark, folder)["track_updates"])
