"""Build track-artist links and artist profiles from the lookup API call logs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    datediff,
    explode,
    expr,
    lag,
    posexplode,
    try_divide,
)

from tracklore import schemas
from tracklore.functions.responses import HTTP_OK, parse_response_entries
from tracklore.operators.cleaning import drop_null_keys
from tracklore.operators.joins import skew_join
from tracklore.operators.ordering import distinct_keys, keep_first, keep_last

# Sort key that orders an artist's fetched profiles from oldest to newest.
_FETCH_ORDER = ("called_at", "call_id", "entry_no")
_PROFILE_VALUE_COLUMNS = ("artist_name", "followers", "popularity", "genres")


def with_entries(calls: DataFrame, endpoint: str) -> DataFrame:
    """Add the parsed ``entries`` column, null for failed calls. An existing column is reused, not parsed again."""
    if "entries" in calls.columns:
        return calls
    # Exploding a one-element array keeps later filters from parsing the body again.
    return calls.withColumn("entries", explode(array(parse_response_entries(endpoint))))


def _explode_entries(calls: DataFrame, endpoint: str) -> DataFrame:
    """Explode successful calls into one row per response entry, with a zero-based ``entry_index``."""
    successful_calls = with_entries(calls, endpoint).filter(
        col("http_status") == HTTP_OK
    )
    return successful_calls.select(
        "*", posexplode("entries").alias("entry_index", "entry")
    )


def extract_artist_mentions(track_calls: DataFrame) -> DataFrame:
    """Extract every artist id in the responses, with the call timestamp and the requested track id."""
    return (
        _explode_entries(track_calls, "tracks")
        .selectExpr(
            "called_at",
            "get(requested_ids, entry_index) AS track_id",
            "posexplode_outer(entry.artists) AS (artist_index, artist)",
        )
        .filter("artist.id != ''")
        .selectExpr(
            "called_at",
            "track_id",
            "artist.id AS artist_id",
            "artist_index + 1 AS credit_no",
        )
    )


def track_artist_links(track_calls: DataFrame) -> DataFrame:
    """Return distinct track-artist pairs; ``credit_no`` is the artist's earliest position in the credits."""
    return (
        extract_artist_mentions(track_calls)
        .filter("track_id != ''")
        .groupBy("track_id", "artist_id")
        .agg(F.min("credit_no").alias("credit_no"))
    )


def extract_lookup_results(track_calls: DataFrame) -> DataFrame:
    """Return the batch status and lead artist, if any, for each id requested in a run of live calls."""
    return (
        track_calls.withColumn("entries", parse_response_entries("tracks"))
        .selectExpr("*", "posexplode(requested_ids) AS (entry_index, track_id)")
        .selectExpr(
            "track_id",
            "call_id AS batch_no",
            "attempts",
            "http_status",
            "get(get(entries, entry_index).artists, 0).id AS artist_id",
        )
    )


def extract_profile_entries(artist_calls: DataFrame) -> DataFrame:
    """Flatten each response entry that has an id into a profile row. Duplicate calls are not removed."""
    return (
        _explode_entries(artist_calls, "artists")
        .filter("entry.id != ''")
        .selectExpr(
            "call_id",
            "entry_index + 1 AS entry_no",
            "called_at",
            "entry.id AS artist_id",
            "entry.name AS artist_name",
            "entry.followers.total AS followers",
            "entry.popularity AS popularity",
            "concat_ws(', ', entry.genres) AS genres",
        )
    )


def get_fetched_profiles(artist_calls: DataFrame) -> DataFrame:
    """Return all fetched profiles, deduplicated to one row per call and entry."""
    return extract_profile_entries(artist_calls).distinct()


def get_latest_profiles(artist_calls: DataFrame) -> DataFrame:
    """Return the latest profile for each artist, with its ``fetched_at`` timestamp."""
    latest = keep_last(
        extract_profile_entries(artist_calls), ["artist_id"], _FETCH_ORDER
    )
    return latest.selectExpr(*schemas.PROFILES.names, "called_at AS fetched_at")


def get_catalog_artist_ids(catalog: DataFrame, track_calls: DataFrame) -> DataFrame:
    """Return the distinct ids of the artists credited on the catalog's tracks."""
    track_ids = distinct_keys(catalog, "track_id")
    mentions = skew_join(
        extract_artist_mentions(track_calls), track_ids, "track_id", "left_semi"
    )
    return distinct_keys(mentions, "artist_id")


def get_profiles_for_artists(
    artist_ids: DataFrame, artist_calls: DataFrame
) -> DataFrame:
    """Return the latest profile for each of the given artists, omitting those without one."""
    profiles = get_latest_profiles(artist_calls).select(*schemas.PROFILES.names)
    # A semi join would be pushed below the deduplication, where an artist is still a hot key.
    return profiles.join(artist_ids, "artist_id")


def lookup_backlog(catalog: DataFrame, track_calls: DataFrame) -> DataFrame:
    """Return the catalog track ids that no call has resolved to an artist yet, with the reason."""
    has_artist_sql = "entry -> exists(entry.artists, artist -> artist.id != '') IS TRUE"
    request_stats = (
        track_calls.withColumn("entries", parse_response_entries("tracks"))
        .withColumn("hits", expr(f"transform(entries, {has_artist_sql})"))
        .selectExpr("*", "posexplode(requested_ids) AS (entry_index, track_id)")
        .groupBy("track_id")
        .agg(
            count_distinct("call_id").alias("calls"),
            F.max("called_at").alias("last_called_at"),
            expr("bool_or(hits IS NOT NULL)").alias("answered"),
            expr("bool_or(get(hits, entry_index))").alias("resolved"),
        )
    )
    reason = """CASE WHEN calls IS NULL THEN 'never_requested'
                     WHEN answered THEN 'no_artists' ELSE 'failed' END"""
    return (
        distinct_keys(catalog, "track_id")
        .join(request_stats, "track_id", "left")
        .filter("resolved IS NOT TRUE")
        .selectExpr(
            "track_id",
            f"{reason} AS reason",
            "nvl(calls, 0) AS calls",
            "last_called_at",
        )
    )


def build_initial_profiles(stored_profiles: DataFrame) -> DataFrame:
    """Build the initial table for profile upserts, keeping the first stored row per artist id."""
    deduplicated = keep_first(
        drop_null_keys(stored_profiles, ["artist_id"]), ["artist_id"], ["profile_row"]
    )
    return deduplicated.selectExpr(
        *schemas.PROFILES.names,
        "CAST(NULL AS TIMESTAMP_NTZ) AS fetched_at",
        "'kept' AS outcome",
    )


def upsert_profiles(profiles: DataFrame, artist_calls: DataFrame) -> DataFrame:
    """Upsert the latest fetched profiles, replacing whole rows, and record each artist's ``outcome``.

    A fetch older than the stored profile, for example from a replayed log, is ignored.
    """

    def pack_profile(df: DataFrame, alias: str) -> DataFrame:
        struct_sql = f"struct({', '.join(_PROFILE_VALUE_COLUMNS)})"
        return df.selectExpr(
            "artist_id", f"{struct_sql} AS {alias}", f"fetched_at AS {alias}_at"
        )

    outcome = """CASE WHEN stored IS NULL THEN 'inserted'
                      WHEN fresh IS NULL OR fresh_at < stored_at THEN 'kept'
                      WHEN fresh <=> stored THEN 'unchanged' ELSE 'updated' END"""
    return (
        pack_profile(profiles, "stored")
        .join(
            pack_profile(get_latest_profiles(artist_calls), "fresh"),
            "artist_id",
            "full",
        )
        .selectExpr("*", f"{outcome} AS outcome")
        .selectExpr(
            "artist_id",
            "if(outcome = 'kept', stored, fresh) AS profile",
            "if(outcome = 'kept', stored_at, fresh_at) AS fetched_at",
            "outcome",
        )
        .select("artist_id", "profile.*", "fetched_at", "outcome")
    )


def follower_growth(artist_calls: DataFrame) -> DataFrame:
    """Return each artist's last follower count per day and the change since the previous observed day."""
    snapshots = drop_null_keys(extract_profile_entries(artist_calls), ["followers"])
    snapshots = snapshots.withColumn("fetched_on", col("called_at").cast("date"))
    daily = keep_last(snapshots, ["artist_id", "fetched_on"], _FETCH_ORDER)
    # Skew is not a concern for this window: each artist now has at most one row per day.
    artist_window = Window.partitionBy("artist_id").orderBy("fetched_on")
    previous_followers = lag("followers").over(artist_window)
    gain = col("followers") - previous_followers
    return daily.select(
        "artist_id",
        "fetched_on",
        "followers",
        datediff("fetched_on", lag("fetched_on").over(artist_window)).alias(
            "days_since"
        ),
        gain.alias("gain"),
        try_divide(gain * 100.0, previous_followers).alias("gain_pct"),
    )
