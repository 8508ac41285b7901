"""Streaming jobs that consume the catalog change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tracklore.functions.text import first_token, normalize_key
from tracklore.operators.cleaning import drop_null_keys
from tracklore.operators.joins import first_per_normalized_name, skew_join
from tracklore.operators.literals import empty_table
from tracklore.plans.merge import nomination_totals
from tracklore.plans.tracks import with_genre_category
from tracklore.sources.change_table import ChangeTable
from tracklore.storage.scratch import pin_as_table
from tracklore.streaming.jobs import (
    StreamJob,
    create_batch_sink,
    deduplicate_stream,
    upsert_aggregate,
)

LATENESS_THRESHOLD_HOURS = 48


def track_state(updates: DataFrame, folder: str) -> StreamJob:
    """Maintain each track's latest state, first change time and peak popularity.

    Min and max are unaffected by duplicates and arrival order, so the state is one small row per track.
    """
    update_struct = "struct(changed_at, update_id, removed IS TRUE AS removed, popularity, track_genre)"
    states = (
        drop_null_keys(updates, ["track_id"])
        .groupBy("track_id")
        .agg(
            expr(f"max({update_struct}) AS latest"),
            F.min("changed_at").alias("first_changed_at"),
            F.max("popularity").alias("peak_popularity"),
        )
        .select(
            "track_id",
            "latest.update_id",
            "latest.changed_at",
            "latest.removed",
            "latest.popularity",
            "latest.track_genre",
            "first_changed_at",
            "peak_popularity",
        )
    )
    return upsert_aggregate(states, ["track_id"], folder)


def enriched_updates(
    updates: DataFrame,
    nominations: DataFrame,
    profiles: DataFrame,
    genre_map: DataFrame,
    folder: str,
) -> StreamJob:
    """Append deduplicated updates, excluding removals, with genre category, award counts and followers."""
    spark = updates.sparkSession
    # Reduce the lookup tables to one row per join key once at startup, rather than in every batch.
    awards = pin_as_table(nomination_totals(nominations, "nominee", "folded_title"))
    followers = pin_as_table(
        first_per_normalized_name(
            profiles, "artist_name", "profile_row", ["followers"], "first_artist"
        )
    )
    valid_updates = drop_null_keys(
        updates, ["track_id", "track_name", "artists"]
    ).filter("removed IS NOT TRUE")
    keyed_updates = valid_updates.select(
        "update_id",
        "track_id",
        "track_genre",
        normalize_key("track_name").alias("folded_title"),
        normalize_key(first_token("artists")).alias("first_artist"),
    )

    def enrich(df: DataFrame) -> DataFrame:
        df = skew_join(
            with_genre_category(df, genre_map), awards, "folded_title", "left"
        )
        df = skew_join(df, followers, "first_artist", "left").na.fill(0)
        return df.select(
            "update_id",
            "track_id",
            "genre_category",
            "nominations",
            "wins",
            "followers",
        )

    empty_df = empty_table(spark, keyed_updates.schema)
    table = ChangeTable(
        spark, f"{folder}/rows", enrich(empty_df).schema, ["update_id"], ["update_id"]
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful query's session cannot split skewed join keys. The union rebinds the batch to our session.
        table.apply(enrich(empty_df.unionByName(batch_df)), batch_id)

    sink = create_batch_sink(
        deduplicate_stream(keyed_updates, ["update_id"]), folder, append_batch
    )
    return StreamJob(spark, [sink], table.stored_rows)


def genre_activity(updates: DataFrame, genre_map: DataFrame, folder: str) -> StreamJob:
    """Maintain daily update counts per genre category, counting late arrivals separately."""
    changes = updates.filter("removed IS NOT TRUE").selectExpr(
        "update_id",
        "track_genre",
        "popularity",
        "date(changed_at) AS changed_on",
        f"received_at > changed_at + INTERVAL {LATENESS_THRESHOLD_HOURS} HOURS AS late",
    )
    keys = ["changed_on", "genre_category"]
    totals = (
        with_genre_category(deduplicate_stream(changes, ["update_id"]), genre_map)
        .groupBy(*keys)
        .agg(
            expr("count_if(NOT late) AS updates"),
            expr("avg(if(late, NULL, popularity)) AS mean_popularity"),
            expr("count_if(late) AS late_updates"),
        )
    )
    return upsert_aggregate(totals, keys, folder)
