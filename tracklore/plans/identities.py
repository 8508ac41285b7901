"""Entity resolution for artists across catalog credits, award credits and profiles.

The lookup API's artist id is the canonical key. All names seen with one id resolve to one artist,
which covers spelling variants and name changes; identical names with different ids stay separate.
A name without an id is resolved by the strongest applicable rule, recorded in ``matched_by``:

==============  ==========================================================================
``own_id``      the profile has its own artist id
``track_link``  the API lists an artist at this position in this track's credits
``only_name``   exactly one known artist has this name
``same_title``  the name is ambiguous, and this artist is linked to a song with this title
``best_known``  the name is ambiguous, and this artist occurs with it most often
``no_accents``  the name matches a known artist when accents are ignored; the weakest rule
``name_only``   no known artist matches, so the name's spelling key forms a new identity
==============  ==========================================================================
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    when,
)

from tracklore import rules
from tracklore.functions.credits import strip_roles
from tracklore.functions.text import (
    normalize_key,
    spelling_key,
    strip_text,
    strip_accents,
)
from tracklore.operators.frequencies import union_with_label
from tracklore.operators.joins import skew_join
from tracklore.plans.artists import extract_profile_entries, track_artist_links
from tracklore.plans.credit_lists import split_credits
from tracklore.storage.scratch import pin_as_table

_PROFILE_SOURCE = "artists_raw.artist_name"
_MENTION_COLUMNS = ("source", "source_row", "credit_no", "name")


def _build_track_lineups(links: DataFrame) -> DataFrame:
    """Return each track's ``artists`` count from the API and a ``line_up`` map of credit position to artist id."""
    artist_positions = links.groupBy("track_id", "credit_no").agg(
        F.min("artist_id").alias("artist_id")
    )
    lineup = map_from_entries(collect_list(struct("credit_no", "artist_id")))
    return artist_positions.groupBy("track_id").agg(
        F.max("credit_no").alias("artists"), lineup.alias("line_up")
    )


def _extract_credits(
    catalog: DataFrame, awards: DataFrame, links: DataFrame
) -> DataFrame:
    """Extract all listing and nomination credits, with the normalized title and the track lineup, if any."""

    def select_credits(
        df: DataFrame,
        row_id_column: str,
        credit: Column,
        title_column: str,
        *extra_columns: str,
    ) -> DataFrame:
        credits = df.select(
            row_id_column, credit, normalize_key(title_column), *extra_columns
        )
        return credits.toDF("source_row", "credit", "title", *extra_columns)

    new_artist_name = when(col("category") == rules.NEW_ARTIST_CATEGORY, col("nominee"))
    award_credits = {
        "awards_raw.artist": select_credits(
            awards, "award_row", coalesce("artist", new_artist_name), "nominee"
        ),
        "awards_raw.workers": select_credits(
            awards, "award_row", strip_roles("workers"), "nominee"
        ),
    }
    catalog_credits = select_credits(
        catalog, "track_row", col("artists"), "track_name", "track_id"
    )
    return (
        skew_join(catalog_credits, _build_track_lineups(links), "track_id", "left")
        .withColumns(
            {"source": lit("tracks_raw.artists"), "in_catalog": isnotnull("track_id")}
        )
        .drop("track_id")
        .unionByName(
            union_with_label("source", award_credits), allowMissingColumns=True
        )
        .filter("credit IS NOT NULL")
    )


def _extract_profile_names(profiles: DataFrame, artist_calls: DataFrame) -> DataFrame:
    """Return the distinct profile names for each artist id, with the time each was last fetched."""
    fetched = extract_profile_entries(artist_calls).select(
        "artist_id", "artist_name", "called_at"
    )
    return (
        fetched.unionByName(
            profiles.select("artist_id", "artist_name"), allowMissingColumns=True
        )
        .filter("artist_id != '' AND artist_name IS NOT NULL")
        .groupBy("artist_id", strip_text("artist_name").alias("name"))
        .agg(F.max("called_at").alias("fetched_at"))
        .withColumn("name_key", spelling_key("name"))
        .filter("name_key != ''")
    )


def _extract_mentions(
    credits: DataFrame, profiles: DataFrame, profile_names: DataFrame
) -> DataFrame:
    """Extract every name mention in the three sources, with an ``artist_id`` where the source provides one."""
    names = split_credits(credits, profile_names).withColumn(
        "name_key", spelling_key("name")
    )
    # Positions are comparable only if the credit and the API list the same number of artists.
    artist_id_sql = (
        "if(names = artists, try_element_at(line_up, credit_no), NULL) AS artist_id"
    )
    credit_mentions = (
        skew_join(credits, names.withColumnRenamed("artists", "names"), "credit")
        .filter(col("name_key") != rules.COMPILATION_ARTIST.lower())
        .selectExpr(*_MENTION_COLUMNS, "name_key", "title", artist_id_sql)
    )
    profile_mentions = profiles.select(
        lit(_PROFILE_SOURCE).alias("source"),
        col("profile_row").alias("source_row"),
        lit(1).alias("credit_no"),
        strip_text("artist_name").alias("name"),
        spelling_key("artist_name").alias("name_key"),
        expr("nullif(artist_id, '') AS artist_id"),
    ).filter("artist_id IS NOT NULL OR name_key != ''")
    return credit_mentions.unionByName(profile_mentions, allowMissingColumns=True)


def _count_occurrences(occurrences: DataFrame, *keys: str) -> DataFrame:
    return occurrences.groupBy(*keys, "artist_id").agg(F.sum("seen").alias("seen"))


def _most_frequent_artist(counts: DataFrame, *keys: str) -> DataFrame:
    """Return the most frequent artist id (``likeliest``) and the candidate count (``choices``) per key."""
    most_frequent = expr("min_by(artist_id, struct(-seen, artist_id)) AS likeliest")
    return counts.groupBy(*keys).agg(most_frequent, count("*").alias("choices"))


def _assign_identities(mentions: DataFrame, profile_names: DataFrame) -> DataFrame:
    """Assign ``identity_id`` and ``matched_by`` to each mention. Each join processes only unresolved mentions."""
    mentions_with_id = mentions.filter("artist_id IS NOT NULL").withColumn(
        "seen", lit(1)
    )
    occurrences = mentions_with_id.unionByName(
        profile_names.withColumn("seen", lit(1)), allowMissingColumns=True
    )
    occurrences = pin_as_table(_count_occurrences(occurrences, "name_key"))
    by_name = _most_frequent_artist(occurrences, "name_key").withColumnRenamed(
        "likeliest", "by_name"
    )
    name_matches = pin_as_table(
        skew_join(mentions.filter("artist_id IS NULL"), by_name, "name_key", "left")
    )

    ambiguous_names = pin_as_table(by_name.filter("choices > 1").select("name_key"))
    title_keys = ["name_key", "title"]
    by_title = _most_frequent_artist(
        _count_occurrences(
            skew_join(mentions_with_id, ambiguous_names, "name_key"), *title_keys
        ),
        *title_keys,
    )
    ambiguous_mentions = skew_join(
        name_matches.filter("choices > 1"), by_title.drop("choices"), title_keys, "left"
    )

    unaccented_key = strip_accents("name_key")
    by_unaccented_name = _most_frequent_artist(
        _count_occurrences(
            occurrences.withColumn("plain_key", unaccented_key), "plain_key"
        ),
        "plain_key",
    )
    unmatched = name_matches.filter("choices IS NULL").withColumn(
        "plain_key", unaccented_key
    )
    unmatched = skew_join(
        unmatched, by_unaccented_name.drop("choices"), "plain_key", "left"
    )

    match_cases = [
        (
            mentions_with_id,
            "artist_id",
            f"if(source = '{_PROFILE_SOURCE}', 'own_id', 'track_link')",
        ),
        (name_matches.filter("choices = 1"), "by_name", "'only_name'"),
        (
            ambiguous_mentions,
            "nvl(likeliest, by_name)",
            "nvl2(likeliest, 'same_title', 'best_known')",
        ),
        (
            unmatched,
            "nvl(likeliest, 'name:' || name_key)",
            "nvl2(likeliest, 'no_accents', 'name_only')",
        ),
    ]
    resolved_dfs = (
        df.selectExpr(
            *_MENTION_COLUMNS, f"{id_sql} AS identity_id", f"{rule_sql} AS matched_by"
        )
        for df, id_sql, rule_sql in match_cases
    )
    return reduce(DataFrame.union, resolved_dfs)


def resolve_artists(
    catalog: DataFrame,
    awards: DataFrame,
    profiles: DataFrame,
    track_calls: DataFrame,
    artist_calls: DataFrame,
) -> DataFrame:
    """Resolve each name in a listing, nomination or profile to an ``identity_id``, one row per mention.

    A mention is keyed by its ``source`` column, ``source_row`` and ``credit_no``, its position in the credit.
    ``identity_name`` is the name on the artist's latest profile, falling back to the most frequent spelling.
    """
    credits = pin_as_table(
        _extract_credits(catalog, awards, track_artist_links(track_calls))
    )
    profile_names = pin_as_table(_extract_profile_names(profiles, artist_calls))
    mentions = pin_as_table(_extract_mentions(credits, profiles, profile_names))
    resolved = pin_as_table(_assign_identities(mentions, profile_names))
    spelling_counts = (
        resolved.filter("name != ''")
        .groupBy("identity_id", "name")
        .agg(count("*").alias("seen"))
    )
    official_names = profile_names.selectExpr(
        "artist_id AS identity_id", "name", "fetched_at"
    )
    identity_names = (
        spelling_counts.unionByName(official_names, allowMissingColumns=True)
        .groupBy("identity_id")
        .agg(expr("max_by(name, struct(fetched_at, seen, name)) AS identity_name"))
    )
    return skew_join(resolved, identity_names, "identity_id", "left").select(
        "source",
        "source_row",
        "credit_no",
        "name",
        "identity_id",
        "identity_name",
        "matched_by",
    )
