"""Dashboard metrics across songs, nominations and profiles.

Metrics on the merged table are computed without materializing it: each side is pre-aggregated by
title and the counts are multiplied, which avoids the join fan-out on common titles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from tracklore import rules
from tracklore.functions.text import split_credit_names, normalize_key
from tracklore.operators.cleaning import drop_null_keys
from tracklore.operators.frequencies import with_shares
from tracklore.operators.joins import first_per_normalized_name, skew_join
from tracklore.operators.numbering import SortedPartitions
from tracklore.operators.ordering import top_k_rows
from tracklore.operators.statistics import exact_quantiles
from tracklore.plans.merge import nomination_totals, with_followers
from tracklore.storage.scratch import pin

ALL = "All"
OTHER_GENRES = "Others"


def _count_songs_per_title(songs: DataFrame, *group_columns: str) -> DataFrame:
    title = normalize_key("track_name").alias("folded_title")
    return songs.groupBy(title, *group_columns).agg(count("*").alias("songs"))


def _mean_aggregates(*columns: str) -> list:
    return [avg(column).alias(f"mean_{column}") for column in columns]


def genre_share(songs: DataFrame, nominations: DataFrame) -> DataFrame:
    """Compute the merged row count and share per dashboard genre, grouping the rest as ``Others``."""
    category = col("genre_category")
    genre_group = when(category.isin(*rules.DASHBOARD_GENRES), category).otherwise(
        OTHER_GENRES
    )
    counts = (
        _count_songs_per_title(
            songs.withColumn("genre_group", genre_group), "genre_group"
        )
        .join(
            nomination_totals(nominations, "nominee", "folded_title"),
            "folded_title",
            "left",
        )
        .groupBy("genre_group")
        .agg(expr("sum(songs * coalesce(nominations, 1))").alias("row_count"))
    )
    return with_shares(counts)


def nominations_by_category(songs: DataFrame, nominations: DataFrame) -> DataFrame:
    """Compute the merged row count and share per award category, excluding songs with no nomination."""
    nominations_per_title = (
        nominations.filter(col("category") != rules.NO_AWARD)
        .groupBy(normalize_key("nominee").alias("folded_title"), "category")
        .agg(count("*").alias("nominations"))
    )
    counts = (
        skew_join(nominations_per_title, _count_songs_per_title(songs), "folded_title")
        .groupBy("category")
        .agg(expr("sum(songs * nominations)").alias("row_count"))
    )
    return with_shares(counts)


def title_match_fanout(songs: DataFrame, nominations: DataFrame) -> DataFrame:
    """Count the rows that the title-only join produces for each title present on both sides."""
    return (
        _count_songs_per_title(songs)
        .join(nomination_totals(nominations, "nominee", "folded_title"), "folded_title")
        .withColumn("merged_rows", col("songs") * col("nominations"))
    )


def top_artists_by_followers(profiles: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` profiles by follower count, with the count also given in millions."""
    follower_counts = drop_null_keys(profiles, ["followers"]).select(
        "artist_name", "followers"
    )
    top_artists = top_k_rows(
        follower_counts, "followers", [asc_nulls_last("artist_name")], k
    )
    return top_artists.withColumn("followers_millions", col("followers") / 1_000_000)


def artist_scorecard(
    songs: DataFrame, nominations: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Summarize song count, popularity, top track, followers and awards per credited artist name."""
    popularity_order = struct(-col("popularity"), "track_row")
    artist_stats = (
        songs.withColumn("artist_key", explode(split_credit_names("artists", "[;,]")))
        .groupBy("artist_key")
        .agg(
            count("*").alias("songs"),
            *_mean_aggregates("popularity"),
            min_by("track_id", popularity_order).alias("top_track_id"),
        )
    )
    followers = first_per_normalized_name(
        profiles, "artist_name", "profile_row", ["followers"], "artist_key"
    )
    return (
        artist_stats.join(followers, "artist_key", "left")
        .join(
            nomination_totals(nominations, "artist", "artist_key"), "artist_key", "left"
        )
        .na.fill({"nominations": 0, "wins": 0})
    )


def genre_label_totals(songs: DataFrame) -> DataFrame:
    """Cube songs by genre category, popularity tier and mood, with subtotals labelled ``All``.

    Songs are pre-aggregated at the finest grain, so the cube's eightfold expansion applies to few rows.
    """
    dimensions = ["genre_category", "popularity_tier", "inferred_mood"]
    pre_aggregated = songs.groupBy(*dimensions).agg(
        count("*").alias("songs"),
        *[F.sum(measure).alias(measure) for measure in ("danceability", "energy")],
        *[count_if(flag).alias(flag) for flag in ("explicit", "likely_live")],
    )
    song_count = F.sum("songs")
    totals = pre_aggregated.cube(*dimensions).agg(
        song_count.alias("songs"),
        (F.sum("danceability") / song_count).alias("mean_danceability"),
        (F.sum("energy") / song_count).alias("mean_energy"),
        (F.sum("explicit") * 100.0 / song_count).alias("explicit_pct"),
        (F.sum("likely_live") * 100.0 / song_count).alias("live_pct"),
    )
    return totals.na.fill(ALL, dimensions)


def nominated_song_comparison(
    songs: DataFrame, nominations: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compare winning, nominated and other songs per genre category, counting each song once."""
    keys = ["genre_category", "award_status"]
    measures = ["popularity", "danceability", "energy"]
    enriched_songs = with_followers(songs, profiles).withColumn(
        "folded_title", normalize_key("track_name")
    )
    totals = nomination_totals(nominations, "nominee", "folded_title")
    status = "CASE WHEN wins > 0 THEN 'won' WHEN nominations > 0 THEN 'nominated' ELSE 'none' END"
    songs_with_status = pin(
        skew_join(enriched_songs, totals, "folded_title", "left").selectExpr(
            "genre_category", f"{status} AS award_status", *measures, "followers"
        )
    )
    means = songs_with_status.groupBy(*keys).agg(
        count("*").alias("songs"), *_mean_aggregates(*measures)
    )
    return means.join(
        exact_quantiles(
            songs_with_status, keys, "followers", {"median_followers": 0.5}
        ),
        keys,
    )


def song_popularity_ranking(songs: DataFrame) -> DataFrame:
    """Rank songs by popularity, overall and per category, with the percentage of less popular songs."""
    partitions = SortedPartitions(
        songs.select("track_id", "genre_category", "popularity", "track_row"),
        [desc("popularity"), "track_row"],
    )
    rank = partitions.row_number()
    song_count = partitions.rows.count()
    percentiles = partitions.rows.groupBy("popularity").agg(
        ((song_count - F.max(rank)) * 100.0 / song_count).alias("less_popular_pct")
    )
    category_ranks = partitions.with_running_total(
        ["genre_category"], lit(1), "category_place", "_songs"
    )
    return skew_join(category_ranks, percentiles, "popularity").select(
        "track_id",
        "genre_category",
        "popularity",
        rank.alias("overall_place"),
        "category_place",
        "less_popular_pct",
    )
