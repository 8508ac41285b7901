"""Alternatives to the merge's exact title join: artist-confirmed, fuzzy and transitive matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    get,
    isnotnull,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tracklore.functions.text import split_credit_names, normalize_key
from tracklore.operators.cleaning import drop_null_keys
from tracklore.operators.graphs import connected_components_from_groups
from tracklore.operators.joins import skew_join
from tracklore.operators.layout import force_shuffle_join
from tracklore.operators.ordering import distinct_keys, keep_first
from tracklore.operators.typos import find_one_edit_matches
from tracklore.storage.scratch import pin_as_table

_NAME_SEPARATORS = "[;,&]| featuring "

# Below this length, a single edit is more likely to be a different word than a typo.
MIN_FUZZY_MATCH_LENGTH = 5


def artist_confirmed_awards(songs: DataFrame, nominations: DataFrame) -> DataFrame:
    """Return the song-nomination pairs that share a title and at least one artist.

    The artist name is part of the join key, which avoids fan-out on common titles.
    """

    def explode_names(
        df: DataFrame, title_column: str, credit_column: str, *columns: str
    ) -> DataFrame:
        name = explode(split_credit_names(credit_column, _NAME_SEPARATORS))
        return df.select(
            normalize_key(title_column).alias("folded_title"),
            name.alias("name"),
            *columns
        )

    award_columns = ["award_row", "year", "category", "is_nominated"]
    pairs = skew_join(
        explode_names(songs, "track_name", "artists", "track_id"),
        explode_names(nominations, "nominee", "artist", *award_columns),
        ["folded_title", "name"],
    )
    return pairs.select("track_id", *award_columns).distinct()


def _match_songs_by_any_artist(
    queries: DataFrame, candidates: DataFrame, query_keys: list[str]
) -> DataFrame:
    """Count the distinct songs that match the ``text`` and any artist name, per query and ``rule``.

    A query's names are sorted by descending frequency, and each adds only the credits that contain none
    of the preceding names. Queries with a common prefix of names share these partial counts, so a hot
    key, like the "Sons" of "A & Sons", is aggregated once instead of once per query.
    """
    join_keys = ["name", "rule", "text"]
    candidates = pin_as_table(
        skew_join(
            candidates,
            force_shuffle_join(queries.select(*join_keys).distinct()),
            join_keys,
        )
    )
    names_by_frequency = sort_array(collect_list(struct("count", "name")), asc=False)[
        "name"
    ]
    prefixes = pin_as_table(
        skew_join(queries, candidates.groupBy(*join_keys).count(), join_keys)
        .groupBy(*query_keys, "rule", "text")
        .agg(names_by_frequency.alias("names"))
        .selectExpr("*", "posexplode(names) AS (index, name)")
        .selectExpr(*query_keys, *join_keys, "slice(names, 1, index) AS counted")
    )
    prefix_keys = [*join_keys, "counted"]
    partial_counts = (
        skew_join(prefixes.select(*prefix_keys).distinct(), candidates, join_keys)
        .filter(~arrays_overlap("counted", "names"))
        .groupBy(*prefix_keys)
        .agg(F.sum("songs").alias("songs"), F.max("best").alias("best"))
    )
    return (
        skew_join(prefixes, partial_counts, prefix_keys)
        .groupBy(*query_keys, "rule")
        .agg(
            F.sum("songs").alias("songs"),
            F.max("best")["track_id"].alias("top_track_id"),
        )
    )


def nomination_coverage(songs: DataFrame, nominations: DataFrame) -> DataFrame:
    """Classify whether each nomination ``refers_to`` a song, an album or the artist, using that artist's songs.

    ``songs`` counts the matching songs and ``top_track_id`` is the most popular. ``in_merged`` flags
    whether the title-only merge matches any song. Nominations are deduplicated by nominee and credit,
    and songs are pre-aggregated by credit before the join, so a prolific artist contributes
    one row per credit instead of one per song.
    """
    match_types = ("song", "album", "artist")
    songs = pin_as_table(
        songs.select(
            "track_row", "track_id", "artists", "track_name", "album_name", "popularity"
        )
    )
    # An artist nomination matches all of that artist's songs, so its rule joins on an empty string.
    match_texts = array(
        normalize_key("track_name"), normalize_key("album_name"), lit("")
    )
    top_track = F.max(struct("popularity", bitwise_not("track_row"), "track_id"))
    candidates = (
        songs.select("*", posexplode(match_texts).alias("rule", "text"))
        .groupBy("artists", "rule", "text")
        .agg(count("*").alias("songs"), top_track.alias("best"))
        .select(
            "rule",
            "text",
            "songs",
            "best",
            split_credit_names("artists", _NAME_SEPARATORS).alias("names"),
        )
        .withColumn("name", explode_outer("names"))
    )
    query_keys = ["folded_title", "artist"]
    normalized_title = normalize_key("nominee").alias("folded_title")
    nominations = pin_as_table(
        nominations.select("award_row", "artist", normalized_title)
    )
    artist_rule_text = when(col("folded_title") == normalize_key("artist"), "")
    queries = (
        nominations.select(*query_keys)
        .distinct()
        .select(
            "*",
            posexplode(array("folded_title", "folded_title", artist_rule_text)).alias(
                "rule", "text"
            ),
        )
        .withColumn("name", explode(split_credit_names("artist", _NAME_SEPARATORS)))
    )
    matches = _match_songs_by_any_artist(queries, candidates, query_keys)
    titles = songs.select(
        normalize_key("track_name").alias("folded_title"), lit(True).alias("titled")
    ).distinct()
    classified = skew_join(
        nominations, keep_first(matches, query_keys, ["rule"]), query_keys, "left"
    )
    return skew_join(classified, titles, "folded_title", "left").select(
        "award_row",
        coalesce(get(lit(list(match_types)), "rule"), lit("none")).alias("refers_to"),
        coalesce("songs", lit(0)).alias("songs"),
        "top_track_id",
        isnotnull("titled").alias("in_merged"),
    )


def nearest_title_matches(catalog: DataFrame, awards: DataFrame) -> DataFrame:
    """Fuzzy-match nominees that have no exact title match to the titles one edit away.

    Returns the lexicographically smallest candidate title and the number of candidates.
    """

    def get_distinct_normalized(df: DataFrame, column: str) -> DataFrame:
        return (
            drop_null_keys(df, [column])
            .select(normalize_key(column).alias("text"))
            .distinct()
        )

    nominees = get_distinct_normalized(awards, "nominee").filter(
        length("text") >= MIN_FUZZY_MATCH_LENGTH
    )
    matches = find_one_edit_matches(
        nominees, get_distinct_normalized(catalog, "track_name")
    )
    return matches.toDF("folded_nominee", "folded_title", "candidates")


def duplicate_track_groups(catalog: DataFrame) -> DataFrame:
    """Group track ids into connected components, linking listings with the same normalized title and credit."""
    song_key = struct(
        normalize_key("track_name").alias("title"),
        normalize_key("artists").alias("credit"),
    )
    memberships = (
        drop_null_keys(catalog, ["track_id"])
        .select(col("track_id").alias("node"), song_key.alias("group"))
        .filter("group.title != '' AND group.credit != ''")
        .distinct()
    )
    components = connected_components_from_groups(
        distinct_keys(catalog, "track_id").toDF("node"), memberships
    )
    return components.withColumnRenamed("node", "track_id")


def genre_overlap(catalog: DataFrame) -> DataFrame:
    """Compute the shared track count and Jaccard ``overlap`` for each pair of genres with tracks in common.

    Tracks are pre-aggregated by genre combination, so each combination is exploded into pairs once,
    regardless of its track count. Array sizes are bounded by the number of genres.
    """
    combinations = (
        drop_null_keys(catalog, ["track_id", "track_genre"])
        .groupBy("track_id")
        .agg(sort_array(collect_set("track_genre")).alias("genres"))
        .groupBy("genres")
        .agg(count("*").alias("tracks"))
        .selectExpr("*", "posexplode_outer(genres) AS (index, genre_a)")
    )
    genre_counts = combinations.groupBy("genre_a").agg(
        F.sum("tracks").alias("tracks_a")
    )
    pair_counts = (
        combinations.selectExpr(
            "*", "explode(slice(genres, index + 2, size(genres))) AS genre_b"
        )
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("tracks").alias("shared_tracks"))
    )
    return (
        pair_counts.join(genre_counts, "genre_a")
        .join(genre_counts.toDF("genre_b", "tracks_b"), "genre_b")
        .selectExpr(
            "genre_a",
            "genre_b",
            "tracks_a",
            "tracks_b",
            "shared_tracks",
            "shared_tracks / (tracks_a + tracks_b - shared_tracks) AS overlap",
        )
    )
