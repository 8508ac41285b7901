"""Helpers for building and inspecting small test DataFrames. All names and values are synthetic."""

import json
import random
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tracklore.operators.literals import create_literal_df

BASE_TIME = datetime(2025, 3, 1)

DEFAULT_TRACK = {
    "track_id": "T",
    "artists": "Ana",
    "album_name": "Album",
    "track_name": "One",
    "popularity": 50,
    "duration_ms": 200_000,
    "explicit": False,
    "danceability": 0.5,
    "energy": 0.6,
    "key": 1,
    "loudness": -7.5,
    "mode": 1,
    "speechiness": 0.1,
    "acousticness": 0.2,
    "instrumentalness": 0.0,
    "liveness": 0.3,
    "valence": 0.4,
    "tempo": 120.0,
    "time_signature": 4,
    "track_genre": "rock",
}


def create_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    tuples = [
        map(row.get, schema.names) if isinstance(row, dict) else row for row in rows
    ]
    return create_literal_df(spark, schema, tuples)


def collect_column(df: DataFrame, column: str, order_by: str | None = None) -> list:
    """Collect a column's values, sorted by `order_by` or, by default, by the column itself."""
    return [row[column] for row in df.orderBy(order_by or column).collect()]


def timestamp_at(hours: float) -> datetime:
    return BASE_TIME + timedelta(hours=hours)


def incompressible_text(seed: int) -> str:
    """Return a long incompressible string, used to measure how many times a column is shuffled."""
    return random.Random(seed).randbytes(5000).hex()


def make_listing(position: int, **overrides) -> dict:
    return {
        "track_row": position,
        **DEFAULT_TRACK,
        "track_id": f"T{position}",
        **overrides,
    }


def nomination(position: int, **overrides) -> dict:
    defaults = {
        "year": 2000,
        "title": "Ceremony",
        "category": "Best Song",
        "nominee": "One",
    }
    return {
        "award_row": position,
        **defaults,
        "artist": "Ana",
        "winner": False,
        **overrides,
    }


def make_profile(
    position: int, name: str | None, followers: int | None, **overrides
) -> dict:
    defaults = {
        "artist_id": f"A{position}",
        "artist_name": name,
        "followers": followers,
    }
    return {"profile_row": position, **defaults, **overrides}


def update(
    update_id: int,
    track_id: str | None,
    changed: float,
    received: float | None = None,
    **overrides,
):
    timestamps = {
        "changed_at": timestamp_at(changed),
        "received_at": timestamp_at(changed if received is None else received),
    }
    return {
        "update_id": update_id,
        **timestamps,
        **DEFAULT_TRACK,
        "track_id": track_id,
        **overrides,
    }


def make_call(
    call_id: int, hours: float, ids: list, body, status: int | None = 200, **overrides
) -> dict:
    body_text = json.dumps(body) if isinstance(body, dict) else body
    request_fields = {
        "call_id": call_id,
        "called_at": timestamp_at(hours),
        "requested_ids": ids,
    }
    return {**request_fields, "http_status": status, "body": body_text, **overrides}


def make_track_call(call_id: int, hours: float, **artist_ids_by_track: list) -> dict:
    """Build a successful track call. Each keyword argument maps a track ID to its artist IDs."""
    entries = [
        {"artists": [{"id": artist_id} for artist_id in ids]}
        for ids in artist_ids_by_track.values()
    ]
    return make_call(call_id, hours, list(artist_ids_by_track), {"tracks": entries})


def make_artist_call(call_id: int, hours: float, **artists: tuple) -> dict:
    """Build a successful artist call. Each keyword argument maps an artist ID to (name, followers)."""
    entries = [
        {"id": artist_id, "name": name, "followers": {"total": followers}}
        for artist_id, (name, followers) in artists.items()
    ]
    return make_call(call_id, hours, list(artists), {"artists": entries})


def evaluate_column_function(
    spark: SparkSession, function, data_type: str, values
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_df(spark, f"position int, value {data_type}", enumerate(values))
    return collect_column(
        df.withColumn("result", function("value")), "result", "position"
    )


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Return the file scan's output row count, before any Spark-side filter. The plan must have no shuffles."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )
