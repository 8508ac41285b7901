"""Streaming cleaning jobs that produce the same results as the batch plans."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, lit, xxhash64

from tracklore import rules, schemas
from tracklore.operators.literals import empty_table
from tracklore.operators.ordering import keep_first
from tracklore.plans import awards, tracks
from tracklore.sources.change_table import ChangeTable
from tracklore.storage.files import Location
from tracklore.streaming.jobs import (
    UpsertTable,
    StreamJob,
    append_rows,
    create_batch_sink,
)

# Songs are keyed by a 128-bit hash of title and artist credit, and listings by their position. The checksum
# distinguishes listings that were assigned the same position.
_SONG_KEY_COLUMNS = ["song_high", "song_low"]
_LISTING_KEY_COLUMNS = ["track_row", "checksum"]


def award_cleaning(
    raw_df: DataFrame, excluded_categories: DataFrame, folder: str
) -> StreamJob:
    """Append cleaned nominations to ``kept``, and rejected ones with their rejection reason to ``dropped``."""
    validated_df = awards.validate_nominations(raw_df, excluded_categories)
    valid_job = append_rows(
        awards.get_valid_nominations(validated_df), f"{folder}/kept"
    )
    rejected_job = append_rows(
        awards.get_rejected_nominations(validated_df), f"{folder}/dropped"
    )
    return StreamJob(
        raw_df.sparkSession, [*valid_job.sinks, *rejected_job.sinks], valid_job.result
    )


@contextmanager
def _cache_keys(keys: DataFrame) -> Iterator[DataFrame]:
    """Cache the keys for a ``with`` block, so Spark knows their size and can broadcast them if small."""
    try:
        keys.persist().count()
        yield keys
    finally:
        keys.unpersist()


def _label_listings(catalog: DataFrame, genre_map: DataFrame) -> DataFrame:
    """Convert each complete listing to a labeled song row with a checksum, without deduplicating."""
    songs = tracks.label_songs(
        tracks.drop_incomplete_listings(catalog), broadcast(genre_map)
    )
    return songs.withColumn("checksum", F.hash("*"))


def _select_dedup_columns(labeled_df: DataFrame) -> DataFrame:
    """Select the columns needed to deduplicate listings by track and by song."""
    song_hashes = xxhash64(*rules.SONG_KEY), xxhash64(lit(1), *reversed(rules.SONG_KEY))
    return labeled_df.withColumns(dict(zip(_SONG_KEY_COLUMNS, song_hashes))).select(
        "track_id", *_SONG_KEY_COLUMNS, "popularity", *_LISTING_KEY_COLUMNS
    )


def track_cleaning(catalog: DataFrame, genre_map: DataFrame, folder: str) -> StreamJob:
    """Incrementally maintain the cleaned songs, regardless of the order in which listings arrive.

    A late listing can reassign a track from one song to another. Each batch therefore looks up which
    listings of its tracks are now superseded, and recomputes the songs that gain or lose a listing.
    No other history is read. A listing's full row is stored once, on arrival. Deduplication shuffles
    only compact keys, and the song table references the listing selected for each song.
    """
    spark = catalog.sparkSession
    if (Location(spark, folder) / "rows").exists():
        raise ValueError(
            f"{folder} holds songs in an earlier layout; start the job in a new folder"
        )
    empty_listings = _label_listings(empty_table(spark, schemas.TRACKS), genre_map)
    empty_keys = _select_dedup_columns(empty_listings)
    values_table = ChangeTable(
        spark,
        f"{folder}/values",
        empty_listings.schema,
        _LISTING_KEY_COLUMNS,
        ["track_id"],
    )
    listings_table = ChangeTable(
        spark,
        f"{folder}/listings",
        empty_keys.schema,
        ["track_id"],
        _LISTING_KEY_COLUMNS,
        lookup_by=["track_id"],
    )
    versions_table, superseded_table = (
        ChangeTable(
            spark,
            f"{folder}/{name}",
            empty_keys.drop("track_id").schema,
            _LISTING_KEY_COLUMNS,
            _SONG_KEY_COLUMNS,
            lookup_by=_SONG_KEY_COLUMNS,
        )
        for name in ("versions", "outranked")
    )
    songs_table = UpsertTable(
        spark,
        f"{folder}/songs",
        empty_keys.selectExpr(
            *_SONG_KEY_COLUMNS, *_LISTING_KEY_COLUMNS, "true AS gone"
        ).schema,
        _SONG_KEY_COLUMNS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_keys = _select_dedup_columns(
            values_table.apply(_label_listings(batch_df, genre_map), batch_id)
        )
        new_listings = listings_table.apply(
            keep_first(batch_keys, ["track_id"], _LISTING_KEY_COLUMNS), batch_id
        )
        versions_table.apply(new_listings, batch_id)
        # A redelivered listing ties with the original, so it does not supersede itself.
        rank = F.rank().over(
            Window.partitionBy("track_id").orderBy(*_LISTING_KEY_COLUMNS)
        )
        superseded_listings = superseded_table.apply(
            listings_table.lookup(new_listings)
            .withColumn("rank", rank)
            .filter("rank > 1"),
            batch_id,
        )
        with _cache_keys(
            new_listings.select(*_SONG_KEY_COLUMNS)
            .union(superseded_listings.select(*_SONG_KEY_COLUMNS))
            .distinct()
        ) as affected_songs:
            versions = versions_table.lookup(affected_songs).withColumn(
                "gone", lit(False)
            )
            tombstones = superseded_table.lookup(affected_songs).withColumn(
                "gone", lit(True)
            )
            candidates = keep_first(
                versions.unionByName(tombstones), _LISTING_KEY_COLUMNS, [desc("gone")]
            )
            songs_table.upsert(
                keep_first(
                    candidates,
                    _SONG_KEY_COLUMNS,
                    ["gone", desc("popularity"), *_LISTING_KEY_COLUMNS],
                ),
                batch_id,
            )

    def read_result() -> DataFrame:
        selected_keys = (
            songs_table.read().filter("NOT gone").select(*_LISTING_KEY_COLUMNS)
        )
        return (
            values_table.read()
            .join(selected_keys, _LISTING_KEY_COLUMNS)
            .drop("checksum")
        )

    return StreamJob(
        spark, [create_batch_sink(catalog, folder, process_batch)], read_result
    )
