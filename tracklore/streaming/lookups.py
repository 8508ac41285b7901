"""Streaming jobs that consume the call logs of the lookup service's two endpoints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, size

from tracklore.functions.responses import (
    HTTP_TOO_MANY_REQUESTS,
    is_successful_response,
    retry_delay_seconds,
)
from tracklore.operators.frequencies import union_with_label
from tracklore.operators.joins import skew_join
from tracklore.plans.artists import extract_artist_mentions, extract_profile_entries
from tracklore.sources.change_table import ChangeTable
from tracklore.streaming.jobs import (
    UpsertTable,
    StreamJob,
    create_batch_sink,
    deduplicate_stream,
    upsert_aggregate,
)

PROFILE_SLA_HOURS = 168


def _get_call_outcomes(calls: DataFrame, endpoint: str) -> DataFrame:
    """Return the hour and outcome of each call."""
    return calls.select(
        "call_id",
        # Unlike date_trunc, this does not depend on the session time zone.
        expr(
            "timestampadd(HOUR, hour(called_at), to_timestamp_ntz(date(called_at))) AS hour_start"
        ),
        is_successful_response(endpoint).alias("answered"),
        col("http_status").eqNullSafe(HTTP_TOO_MANY_REQUESTS).alias("rate_limited"),
        size("requested_ids").alias("ids"),
        retry_delay_seconds().alias("wait_seconds"),
    )


def lookup_health(
    track_calls: DataFrame, artist_calls: DataFrame, folder: str
) -> StreamJob:
    """Maintain hourly totals per endpoint: calls by outcome, skipped ids and seconds spent waiting."""
    outcomes = {
        "tracks": _get_call_outcomes(track_calls, "tracks"),
        "artists": _get_call_outcomes(artist_calls, "artists"),
    }
    calls = deduplicate_stream(
        union_with_label("endpoint", outcomes), ["endpoint", "call_id"]
    )
    keys = ["endpoint", "hour_start"]
    totals = calls.groupBy(*keys).agg(
        count("*").alias("calls"),
        count_if("answered").alias("answered"),
        count_if("rate_limited").alias("rate_limited"),
        expr("count_if(NOT answered AND NOT rate_limited) AS failed"),
        expr("sum(if(answered, 0, ids)) AS skipped_ids"),
        F.sum("wait_seconds").alias("wait_seconds"),
    )
    return upsert_aggregate(totals, keys, folder)


def _get_artist_discoveries(events: DataFrame) -> DataFrame:
    """Return when each artist first appeared on a track, and their first profile time within the SLA."""
    first_seen = (
        events.filter("endpoint = 'tracks'")
        .groupBy("artist_id")
        .agg(F.min("called_at").alias("first_seen_at"))
    )
    deadline = f"first_seen_at + INTERVAL {PROFILE_SLA_HOURS} HOURS"
    within_sla = (
        f"endpoint = 'artists' AND called_at BETWEEN first_seen_at AND {deadline}"
    )
    return (
        skew_join(events, first_seen, "artist_id")
        .groupBy("artist_id", "first_seen_at")
        .agg(expr(f"min(called_at) FILTER (WHERE {within_sla}) AS profile_at"))
    )


def artist_discovery(
    track_calls: DataFrame, artist_calls: DataFrame, folder: str
) -> StreamJob:
    """Maintain each artist's first track mention time and first profile time within the following week.

    A late track call can move that window earlier, and a stream-stream join cannot retract rows it has
    emitted. Events are therefore stored, and each batch looks up the history of the artists it contains.
    """
    spark = track_calls.sparkSession
    events_by_endpoint = {
        "tracks": extract_artist_mentions(track_calls),
        "artists": extract_profile_entries(artist_calls),
    }
    event_stream = union_with_label(
        "endpoint",
        {
            endpoint: df.select("artist_id", "called_at")
            for endpoint, df in events_by_endpoint.items()
        },
    )
    events_table = ChangeTable(
        spark,
        f"{folder}/sightings",
        event_stream.schema,
        event_stream.columns,
        ["called_at"],
        lookup_by=["artist_id"],
    )
    artists_table = UpsertTable(
        spark,
        folder,
        _get_artist_discoveries(events_table.stored_rows()).schema,
        ["artist_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Keep every profile event, as any may be needed later, but only each artist's earliest track event.
        profile_time = expr("if(endpoint = 'artists', called_at, NULL) AS profile_time")
        grouped_events = batch_df.groupBy("endpoint", "artist_id", profile_time)
        new_events = events_table.apply(
            grouped_events.agg(F.min("called_at").alias("called_at")), batch_id
        )
        history = events_table.lookup(new_events.select("artist_id").distinct())
        artists_table.upsert(_get_artist_discoveries(history), batch_id)

    return StreamJob(
        spark,
        [create_batch_sink(event_stream, folder, process_batch)],
        artists_table.read,
    )
