"""Clean and deduplicate the raw catalog from one row per listing (a track under a genre) to one per song."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from tracklore import rules, schemas
from tracklore.functions import labels
from tracklore.operators.cleaning import (
    drop_if_present,
    drop_incomplete_rows,
    all_not_null,
    require_columns,
)
from tracklore.operators.frequencies import union_with_label
from tracklore.operators.joins import skew_join
from tracklore.operators.ordering import (
    keep_max_per_group,
    deduplicate_rows,
    keep_first,
)
from tracklore.storage.scratch import pin

# Catalog columns passed through unchanged to the cleaned songs.
_RETAINED_COLUMNS = (
    "track_row",
    "track_id",
    "artists",
    "album_name",
    "track_name",
    "popularity",
    "explicit",
    "danceability",
    "energy",
)


def drop_incomplete_listings(catalog: DataFrame) -> DataFrame:
    """Drop listings with any missing value. Raise an error if a catalog column is missing."""
    catalog = drop_if_present(catalog, rules.INDEX_COLUMNS)
    require_columns(catalog, schemas.TRACKS.names, "The catalog")
    return drop_incomplete_rows(catalog.selectExpr(*schemas.TRACKS.names))


def deduplicate_listings(catalog: DataFrame) -> DataFrame:
    """Keep the first complete listing per track id, which also determines the track's genre."""
    return keep_first(drop_incomplete_listings(catalog), ["track_id"], ["track_row"])


def select_most_popular_versions(tracks: DataFrame) -> DataFrame:
    """Keep the most popular track per title and artist credit, breaking ties by lowest ``track_row``."""
    return keep_max_per_group(tracks, rules.SONG_KEY, "popularity", ["track_row"])


def deduplicate_songs(catalog: DataFrame) -> DataFrame:
    """Return one row per song with all catalog columns.

    Two shuffles are enough. Dropping exact duplicates, or rows with the same core attributes, would
    only remove rows that these two deduplication steps drop anyway; see ``assign_drop_reasons``.
    """
    return select_most_popular_versions(deduplicate_listings(catalog))


def with_genre_category(tracks: DataFrame, genre_map: DataFrame) -> DataFrame:
    """Add the broad category of each row's ``track_genre``; unmapped genres default to ``Other``."""
    joined = skew_join(
        tracks, genre_map.select(*schemas.GENRE_MAP.names), "track_genre", "left"
    )
    category = coalesce("genre_category", lit(rules.OTHER_GENRE))
    return joined.withColumn("genre_category", category)


def label_songs(songs: DataFrame, genre_map: DataFrame) -> DataFrame:
    """Replace raw features with derived genre category, duration, popularity tier, mood and live columns."""
    derived_columns = {
        "duration_minutes": labels.duration_minutes("duration_ms"),
        "duration_label": labels.duration_label("duration_ms"),
        "popularity_tier": labels.popularity_tier("popularity"),
        "inferred_mood": labels.inferred_mood("valence"),
        "likely_live": labels.likely_live("liveness"),
    }
    labelled = with_genre_category(songs, genre_map).withColumns(derived_columns)
    return labelled.selectExpr(*_RETAINED_COLUMNS, "genre_category", *derived_columns)


def clean_tracks(catalog: DataFrame, genre_map: DataFrame) -> DataFrame:
    """One labelled row per song: its most popular version."""
    return label_songs(deduplicate_songs(catalog), genre_map)


def analysis_listings(catalog: DataFrame) -> DataFrame:
    """Return complete, distinct listings with ``duration_sec``. A track appears once per listing."""
    listings = deduplicate_rows(drop_incomplete_listings(catalog), "track_row")
    return listings.withColumn("duration_sec", labels.duration_seconds("duration_ms"))


def assign_drop_reasons(catalog: DataFrame) -> DataFrame:
    """Label each raw row as ``kept``, or with the cleaning step that drops it and the row kept instead."""
    dedup_steps = {
        "exact_copy": (schemas.CATALOG.names, "min(track_row)"),
        "repeated_id": (["track_id"], "min(track_row)"),
        "same_core": (rules.CORE_ATTRIBUTES, "min(track_row)"),
        "other_version": (
            rules.SONG_KEY,
            "min_by(track_row, struct(-popularity, track_row))",
        ),
    }
    null_lost_to_row = (
        lit(None).cast(catalog.schema["track_row"].dataType).alias("lost_to_row")
    )
    outcomes = {
        "incomplete": catalog.filter(~all_not_null(schemas.CATALOG)).select(
            "track_row", null_lost_to_row
        )
    }
    remaining = drop_incomplete_listings(catalog)
    for step, (keys, survivor_expr) in dedup_steps.items():
        key_groups = remaining.groupBy(*keys).agg(
            expr(f"{survivor_expr} AS winner"), expr("count(*) AS rivals")
        )
        flagged = pin(
            skew_join(
                remaining, key_groups.filter("rivals > 1"), keys, "left"
            ).selectExpr(
                "track_row",
                "nullif(winner, track_row) AS lost_to_row",
                "track_id",
                *rules.CORE_ATTRIBUTES,
            )
        )
        outcomes[step] = flagged.filter("lost_to_row IS NOT NULL").select(
            "track_row", "lost_to_row"
        )
        remaining = flagged.filter("lost_to_row IS NULL")
    outcomes["kept"] = remaining.select("track_row", null_lost_to_row)
    return union_with_label("outcome", outcomes).select(
        "track_row", "outcome", "lost_to_row"
    )
