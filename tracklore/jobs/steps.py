"""Pipeline steps from the sources to the merged table. Each can also run as a standalone job.

Steps log their row counts. Those before the merge save their output and return the saved table.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from tracklore import schemas
from tracklore.operators.cleaning import require_columns
from tracklore.operators.counting import ObservedCounts
from tracklore.operators.frequencies import union_with_label
from tracklore.plans import artists, awards, merge, tracks
from tracklore.sources import csv_delivery
from tracklore.sources.lookup import LookupService
from tracklore.sources.tables import Warehouse
from tracklore.storage.scratch import pin_as_table

log = logging.getLogger(__name__)

DEFAULT_ARTIST_LIMIT = 100


def log_row_counts(step: str, **tables: DataFrame | None) -> None:
    """Log row counts of stored tables in one job that reads no columns. Warns if any table is empty or None."""
    available_tables = {
        name: df.select() for name, df in tables.items() if df is not None
    }
    counts = dict(
        union_with_label("name", available_tables).groupBy("name").count().collect()
    )
    level = logging.INFO if len(counts) == len(tables) else logging.WARNING
    log.log(
        level,
        "%s, rows of %s",
        step,
        ", ".join(f"{name}: {counts.get(name, 0)}" for name in tables),
    )


def ingest_catalog(
    spark: SparkSession, csv_folder: str, target: Warehouse
) -> DataFrame:
    """Load delivered CSV files into the ``records`` table and return the accepted records.

    The table is partitioned by ``verdict``, so rejected records are quarantined with their raw text.
    Files that cannot be loaded at all are listed in ``rejected_files`` with the reason.
    """
    delivery = csv_delivery.read_delivery(spark, csv_folder)
    bad_files = csv_delivery.check_headers(delivery, schemas.CATALOG).filter(
        "field_count IS NULL"
    )
    reason = coalesce("unread", lit(csv_delivery.BAD_HEADER)).alias("reason")
    files = ObservedCounts(
        bad_files.select("file_name", "header", reason), rejected=lit(True)
    )
    target.replace("rejected_files", files.rows)

    is_rejected = col("verdict") != csv_delivery.ACCEPTED
    validated_df = csv_delivery.check_records(delivery, schemas.CATALOG).drop(
        "unclosed"
    )
    records = ObservedCounts(
        validated_df.withColumn("text", when(is_rejected, col("text"))),
        rejected=is_rejected,
    )
    target.save("records", records.rows, partition_by=["verdict"])
    if files["rejected"] or records["rejected"]:
        log.warning(
            "Catalog ingest: %d files and %d records were set aside",
            files["rejected"],
            records["rejected"],
        )
    return read_ingested_catalog(target)


def read_ingested_catalog(target: Warehouse) -> DataFrame:
    """Read the records accepted by ``ingest_catalog``, keyed by file name and record number."""
    return (
        target.read("records")
        .filter(col("verdict") == csv_delivery.ACCEPTED)
        .drop("text", "verdict")
    )


def read_rejected_records(target: Warehouse) -> DataFrame:
    """Read the records rejected by ``ingest_catalog``, with their raw text and rejection reason."""
    rejected_df = target.read("records").filter(col("verdict") != csv_delivery.ACCEPTED)
    return rejected_df.selectExpr("file_name", "record_no", "text", "verdict AS reason")


def clean_tracks(
    catalog: DataFrame, genre_map: DataFrame, target: Warehouse
) -> DataFrame:
    """Save one labelled row per song as table ``songs``."""
    songs = target.save("songs", tracks.clean_tracks(catalog, genre_map))
    log_row_counts("Track cleaning", catalog=catalog, songs=songs)
    return songs


def clean_awards(
    raw_awards: DataFrame, excluded_categories: DataFrame, target: Warehouse
) -> DataFrame:
    """Save the nominations that have an artist to the ``nominations`` table."""
    nominations = target.save(
        "nominations", awards.clean_awards(raw_awards, excluded_categories)
    )
    log_row_counts("Award cleaning", awards=raw_awards, nominations=nominations)
    return nominations


def explain_award_cleaning(
    raw_awards: DataFrame, excluded_categories: DataFrame, target: Warehouse
) -> DataFrame:
    """Save each nomination's cleaning outcome to the ``award_outcomes`` table and log row counts per step."""
    conditions = {reason: col("outcome") == reason for reason in awards.DROP_REASONS}
    conditions |= {"all": lit(True), "from_nominee": col("artist_from") == "nominee"}
    outcomes = ObservedCounts(
        awards.assign_drop_reasons(raw_awards, excluded_categories), **conditions
    )
    saved_df = target.save("award_outcomes", outcomes.rows)
    remaining = outcomes["all"]
    for reason in awards.DROP_REASONS:
        remaining -= outcomes[reason]
        log.info(
            "Award cleaning: %s drops %d rows and leaves %d",
            reason,
            outcomes[reason],
            remaining,
        )
    log.info(
        "Award cleaning: %d artists are taken from the nominee",
        outcomes["from_nominee"],
    )
    return saved_df


def _fetch_from_service(
    service: LookupService, endpoint: str, ids_df: DataFrame, key: str, position: str
) -> ObservedCounts:
    calls = artists.with_entries(
        service.calls(endpoint, ids_df, key, position), endpoint
    )
    return ObservedCounts(calls.drop("body"), failed=isnull("entries"))


def _limit_artist_ids(artist_ids: DataFrame, limit: int | None) -> DataFrame:
    if limit is None:
        return artist_ids
    if (skipped_count := artist_ids.count() - limit) > 0:
        log.warning(
            "Artist discovery: the limit of %d leaves out %d artists",
            limit,
            skipped_count,
        )
    return artist_ids.orderBy("artist_id").limit(limit)


def discover_artists(
    catalog: DataFrame,
    service: LookupService,
    target: Warehouse,
    artist_limit: int | None = DEFAULT_ARTIST_LIMIT,
) -> DataFrame:
    """Look up the catalog's tracks, then their artists, and save the artists to the ``profiles`` table.

    ``artist_limit`` reduces load on the service by requesting only the lowest N ids; None requests all.
    """
    require_columns(catalog, ["track_id"], "The catalog")
    position = "track_row" if "track_row" in catalog.columns else "track_id"
    track_calls = _fetch_from_service(service, "tracks", catalog, "track_id", position)
    ids_df = _limit_artist_ids(
        pin_as_table(artists.get_catalog_artist_ids(catalog, track_calls.rows)),
        artist_limit,
    )
    artist_calls = _fetch_from_service(
        service, "artists", ids_df, "artist_id", "artist_id"
    )
    profiles = target.save(
        "profiles", artists.get_profiles_for_artists(ids_df, artist_calls.rows)
    )
    for endpoint, calls in {"tracks": track_calls, "artists": artist_calls}.items():
        if calls["failed"]:
            log.warning(
                "Artist discovery: skipping %d failed calls to %s",
                calls["failed"],
                endpoint,
            )
    log_row_counts("Artist discovery", profiles=profiles)
    return profiles


def merge_sources(
    songs: DataFrame | None,
    nominations: DataFrame | None,
    profiles: DataFrame | None,
    profile_order: str = "profile_row",
) -> DataFrame:
    """Join the three sources and assign record ids. The caller is responsible for saving the result."""
    log_row_counts("Merge", profiles=profiles)
    return merge.merge_catalog(songs, nominations, profiles, profile_order)
