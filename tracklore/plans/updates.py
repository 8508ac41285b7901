"""Apply the catalog change feed to derive current tracks, current songs and popularity history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, when

from tracklore import rules, schemas
from tracklore.operators.cleaning import all_not_null
from tracklore.operators.ordering import keep_max_per_group, keep_last
from tracklore.operators.periods import build_validity_periods
from tracklore.plans.tracks import deduplicate_listings

# Columns that order the successive states of a track. They are null in the initial state, so
# any update takes precedence over it.
STATE_ORDER = ("changed_at", "update_id")


def invalid_reason() -> Column:
    """Return a column with the reason an update is invalid, or null if it is valid."""
    return when(col("track_id").isNull(), "no_track_id").when(
        expr("removed IS NOT TRUE") & ~all_not_null(schemas.CATALOG), "incomplete"
    )


def build_initial_states(catalog: DataFrame) -> DataFrame:
    """Build each track's state before any update from its first complete listing."""
    return deduplicate_listings(catalog).selectExpr(
        *schemas.TRACKS.names,
        "false AS removed",
        "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "CAST(NULL AS BIGINT) AS update_id",
    )


def updated_states(updates: DataFrame) -> DataFrame:
    """Return each track's state after its latest valid update, including deletes."""
    valid_updates = updates.filter(invalid_reason().isNull())
    states = valid_updates.selectExpr(
        *schemas.CATALOG.names, "removed IS TRUE AS removed", *STATE_ORDER
    )
    return keep_last(states, ["track_id"], STATE_ORDER)


def get_active_tracks(states: DataFrame) -> DataFrame:
    """Return the non-deleted tracks, each with the id of its last applied update, if any."""
    return states.filter("NOT removed").selectExpr(*schemas.CATALOG.names, "update_id")


def _select_most_popular_versions(versions: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep each song's most popular track. On ties, prefer catalog tracks to those added by updates."""
    tiebreakers = [asc_nulls_last("track_row"), "track_id"]
    return keep_max_per_group(
        versions, [*rules.SONG_KEY, *extra_keys], "popularity", tiebreakers
    )


def get_current_songs(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per song after all updates, with the time and id of its last applied update, if any.

    Tracks that are not in the catalog have a null ``track_row``.
    """
    state_columns = [
        name
        for name in (*schemas.CATALOG.names, "removed", *STATE_ORDER)
        if name != "track_id"
    ]
    # Use separate columns rather than a struct so that Spark can prune unused ones before the shuffle.
    new_states = updated_states(updates).withColumnsRenamed(
        {name: f"new_{name}" for name in state_columns}
    )
    upsert_exprs = [
        f"if(new_removed IS NULL, {name}, new_{name}) AS {name}"
        for name in state_columns
    ]
    states = (
        build_initial_states(catalog)
        .join(new_states, "track_id", "full")
        .selectExpr("track_row", "track_id", *upsert_exprs)
    )
    return _select_most_popular_versions(states.filter("NOT removed").drop("removed"))


def compute_catalog_changes(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the cleaned songs that the updates add, drop, replace with another track, or rescore."""
    version_struct = "struct(track_name, artists, popularity, removed)"
    old_states = build_initial_states(catalog).selectExpr(
        "track_id", "track_row", f"{version_struct} AS old"
    )
    new_states = updated_states(updates).selectExpr(
        "track_id", f"{version_struct} AS new"
    )
    versions = (
        old_states.join(new_states, "track_id", "full")
        .selectExpr(
            "track_id",
            "track_row",
            "stack(2, 'old', old, 'new', nvl(new, old)) AS (side, v)",
        )
        .filter("NOT v.removed")
        .select("side", "track_id", "track_row", "v.*")
    )
    most_popular = _select_most_popular_versions(versions, "side")
    pivot_columns = {
        f"{side}_{column}": expr(f"max({column}) FILTER (WHERE side = '{side}')")
        for column in ("track_id", "popularity")
        for side in ("old", "new")
    }
    change_kind_expr = """CASE WHEN old_track_id IS NULL THEN 'added'
                   WHEN new_track_id IS NULL THEN 'dropped'
                   WHEN old_track_id != new_track_id THEN 'replaced'
                   WHEN old_popularity != new_popularity THEN 'rescored' END"""
    return (
        most_popular.groupBy(*rules.SONG_KEY)
        .agg(*[agg_expr.alias(name) for name, agg_expr in pivot_columns.items()])
        .selectExpr(
            *rules.SONG_KEY, f"{change_kind_expr} AS change_kind", *pivot_columns
        )
        .filter("change_kind IS NOT NULL")
    )


def build_popularity_history(updates: DataFrame) -> DataFrame:
    """Build the validity periods (SCD Type 2) during which a track was listed with unchanged popularity."""
    states = updates.filter(
        "track_id IS NOT NULL AND (removed OR popularity IS NOT NULL)"
    ).selectExpr(
        "track_id", *STATE_ORDER, "if(removed, NULL, popularity) AS popularity"
    )
    states = keep_last(states, ["track_id", "changed_at"], ["update_id"])
    periods = build_validity_periods(states, "track_id", "changed_at", "popularity")
    return periods.filter("popularity IS NOT NULL")
