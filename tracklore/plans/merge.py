"""Join cleaned songs with their nominations and their first artist's followers."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit

from tracklore import rules, schemas
from tracklore.functions.text import normalize_key
from tracklore.operators.cleaning import fill_defaults, require_columns
from tracklore.operators.fan_out import many_to_many_left_join, numbered_left_join
from tracklore.operators.joins import first_token_lookup, check_optional_join_input
from tracklore.operators.literals import empty_table

log = logging.getLogger(__name__)

_AWARD_DEFAULTS = {
    "title": rules.NO_AWARD,
    "category": rules.NO_AWARD,
    "is_nominated": False,
}
_FOLLOWER_DEFAULTS = {"followers": 0}

_MATCHED_COLUMNS = (*_AWARD_DEFAULTS, *_FOLLOWER_DEFAULTS)
_SONG_COLUMNS = tuple(
    name for name in schemas.MERGED.names[1:] if name not in _MATCHED_COLUMNS
)


def with_followers(
    songs: DataFrame, profiles: DataFrame | None, profile_order: str = "profile_row"
) -> DataFrame:
    """Add the follower count of the artist before the first comma in ``artists``, or 0 if unknown.

    If several profiles share that name, the first by ``profile_order`` is used.
    """
    required_columns = [*schemas.FOLLOWERS.names, profile_order]
    if not check_optional_join_input(profiles, required_columns, "artist profiles"):
        return songs.withColumn("followers", lit(0).cast("bigint"))
    joined = first_token_lookup(
        songs,
        profiles.select(*required_columns),
        "artists",
        "artist_name",
        ["followers"],
        profile_order,
    )
    return fill_defaults(joined, _FOLLOWER_DEFAULTS)


def _prepare_join_inputs(
    songs: DataFrame | None,
    nominations: DataFrame | None,
    profiles: DataFrame | None,
    profile_order: str,
    song_columns: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Return the songs (with followers) and the nominations, each with a ``folded_title`` join key."""
    if songs is None:
        raise ValueError("There is no song table to merge")
    required_columns = list(
        dict.fromkeys(["track_row", *song_columns, "artists", "track_name"])
    )
    require_columns(songs, required_columns, "The song table")
    if not check_optional_join_input(
        nominations, schemas.MERGED_NOMINATIONS.names, "nominations"
    ):
        nominations = empty_table(songs.sparkSession, schemas.MERGED_NOMINATIONS)
    # Join followers first because the nominations join fans out the rows.
    songs = with_followers(songs.selectExpr(*required_columns), profiles, profile_order)
    return (
        songs.select(
            "track_row",
            *song_columns,
            "followers",
            normalize_key("track_name").alias("folded_title")
        ),
        nominations.select(
            "award_row",
            *_AWARD_DEFAULTS,
            normalize_key("nominee").alias("folded_title")
        ),
    )


def merge_catalog(
    songs: DataFrame | None,
    nominations: DataFrame | None,
    profiles: DataFrame | None,
    profile_order: str = "profile_row",
    also: Sequence[str] = (),
    song_columns: Sequence[str] = _SONG_COLUMNS,
) -> DataFrame:
    """Left join songs to nominations on normalized title, filling in defaults for unmatched songs.

    ``record_id`` is zero-based and follows catalog order, then award order; the output is unsorted.
    List ``track_row`` or ``award_row`` in ``also`` to retain them. The title is the only join key, so a
    cover inherits the nominations of the original. Only ``song_columns`` are carried through the joins.

    ``songs`` is required. Nominations or profiles that are None, empty or missing a column are
    skipped with a warning, and their columns are filled with defaults.
    """
    join_inputs = _prepare_join_inputs(
        songs, nominations, profiles, profile_order, song_columns
    )
    joined, *counts = numbered_left_join(
        *join_inputs, "folded_title", ["track_row"], ["award_row"], "record_id"
    )
    log.log(
        logging.INFO if counts[0] else logging.WARNING,
        "Merge: %d songs and %d nominations give %d rows",
        *counts
    )
    return fill_defaults(joined, _AWARD_DEFAULTS).selectExpr(
        "record_id", *song_columns, *_MATCHED_COLUMNS, *also
    )


def merge_without_record_ids(
    songs: DataFrame | None,
    nominations: DataFrame | None,
    profiles: DataFrame | None,
    profile_order: str = "profile_row",
    song_columns: Sequence[str] = _SONG_COLUMNS,
) -> DataFrame:
    """Return the rows of ``merge_catalog`` with ``track_row`` and ``award_row`` instead of ``record_id``."""
    joined = many_to_many_left_join(
        *_prepare_join_inputs(
            songs, nominations, profiles, profile_order, song_columns
        ),
        "folded_title"
    )
    return fill_defaults(joined, _AWARD_DEFAULTS).selectExpr(
        "track_row", "award_row", *song_columns, *_MATCHED_COLUMNS
    )


def nomination_totals(nominations: DataFrame, column: str, key_alias: str) -> DataFrame:
    """Count ``nominations`` and ``wins`` per normalized value of ``column``, aliased as ``key_alias``."""
    return nominations.groupBy(normalize_key(column).alias(key_alias)).agg(
        count("*").alias("nominations"), count_if("is_nominated").alias("wins")
    )
