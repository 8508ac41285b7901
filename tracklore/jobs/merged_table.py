"""Refresh the stored merged table while keeping record ids stable for downstream consumers.

Songs are deduplicated, joined and assigned ids using only their key columns. The remaining columns are
joined last, from the listing or update identified by ``origin``, so they are shuffled only once.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tracklore import schemas
from tracklore.operators.counting import ObservedCounts
from tracklore.operators.numbering import dense_row_id
from tracklore.operators.ordering import keep_first
from tracklore.plans import artists, merge, tracks, updates
from tracklore.sources.tables import Warehouse
from tracklore.storage.scratch import pin_as_table

log = logging.getLogger(__name__)

_TABLE_NAME = "merged_current"
_VALUE_COLUMNS = schemas.MERGED.names[1:]
_OUTCOMES = ("unchanged", "updated", "inserted", "deleted")


def get_current_profiles(
    stored_profiles: DataFrame, artist_calls: DataFrame
) -> DataFrame:
    """Upsert fetched profiles and add a ``profile_row`` sort key that keeps the stored order, with new ids last."""
    upserted = artists.upsert_profiles(
        artists.build_initial_profiles(stored_profiles), artist_calls
    )
    first_rows = stored_profiles.groupBy("artist_id").agg(
        F.min("profile_row").alias("first_row")
    )
    sort_key = struct(isnull("first_row").alias("is_new"), "first_row", "artist_id")
    return upserted.join(first_rows, "artist_id", "left").withColumn(
        "profile_row", sort_key
    )


def _origin_key(position: Column | str, *state_columns: str) -> Column:
    """Build the key that identifies a listing or update. The checksum distinguishes rows with the same position."""
    return struct(position, xxhash64("track_id", *state_columns)).cast(
        "struct<position: bigint, checksum: bigint>"
    )


def _row_hash() -> Column:
    """Compute a 128-bit hash of a merged row's values. Null flags are included because xxhash64 skips nulls."""
    values = [*_VALUE_COLUMNS, *map(isnull, _VALUE_COLUMNS)]
    return struct(
        xxhash64(*values).alias("high"),
        xxhash64(lit(1), *reversed(values)).alias("low"),
    )


def _reconcile(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Full outer join stored and current rows. Deleted rows have a null ``origin``, new rows a null ``record_id``."""

    def with_join_key(df: DataFrame) -> DataFrame:
        # A struct key makes the join null-safe on award_row.
        return df.withColumn("identity", struct("track_id", "award_row")).drop(
            "track_id", "award_row"
        )

    hashes = stored.select(
        "record_id", "track_id", "award_row", _row_hash().alias("stored_digest")
    )
    return (
        with_join_key(hashes)
        .join(with_join_key(current), "identity", "full")
        .select("identity.*", "*")
        .drop("identity")
    )


@dataclass(frozen=True)
class MergedTable:
    """The merged table, keyed by ``track_id`` and the nomination's ``award_row``.

    Rows are soft-deleted so that record ids are never reused. Each refresh writes a new
    version, so an interrupted refresh leaves the previous version intact.
    """

    target: Warehouse
    catalog: DataFrame
    nominations: DataFrame
    profiles: DataFrame
    genre_map: DataFrame

    def start(self) -> None:
        """Run the initial load by merging the sources, unless the table already exists."""
        if not self.target.exists(_TABLE_NAME):
            songs = tracks.deduplicate_songs(self.catalog).withColumn(
                "origin", _origin_key("track_row")
            )
            keys = merge.merge_catalog(
                songs,
                self.nominations,
                self.profiles,
                also=["award_row"],
                song_columns=["origin"],
            )
            self.target.replace(
                _TABLE_NAME, self._completed(keys, self._listings(), lit("inserted"))
            )

    def refresh(self, track_updates: DataFrame, artist_calls: DataFrame) -> None:
        """Apply all track updates and fetched profiles to date. Idempotent with respect to values and record ids."""
        origin = _origin_key(coalesce("update_id", "track_row"), *updates.STATE_ORDER)
        songs = updates.get_current_songs(self.catalog, track_updates).withColumn(
            "origin", origin
        )
        profiles = pin_as_table(get_current_profiles(self.profiles, artist_calls))
        current = merge.merge_without_record_ids(
            songs, self.nominations, profiles, song_columns=["track_id", "origin"]
        )
        reconciled = pin_as_table(_reconcile(self.rows(), current.drop("track_row")))

        stored = self.target.read(_TABLE_NAME)
        next_id = stored.selectExpr("nvl(max(record_id) + 1, 0)").first()[0]
        new_rows = reconciled.filter("record_id IS NULL").drop("record_id")
        inserted = dense_row_id(
            new_rows, ["track_id", "award_row"], "record_id", next_id
        )
        keys = (
            reconciled.filter("record_id IS NOT NULL AND origin IS NOT NULL")
            .unionByName(inserted)
            .drop("track_id")
        )
        deleted = reconciled.filter("origin IS NULL").selectExpr(
            "record_id", "track_id", "award_row", "'deleted' AS outcome"
        )

        valid_df = track_updates.filter(updates.invalid_reason().isNull())
        changes = valid_df.select(
            _origin_key("update_id", *updates.STATE_ORDER).alias("origin"),
            *schemas.CATALOG.names,
        )
        old_hash = col("stored_digest")
        status = (
            when(old_hash.isNull(), "inserted")
            .when(old_hash == _row_hash(), "unchanged")
            .otherwise("updated")
        )
        active_rows = self._completed(
            keys, self._listings().unionByName(changes), status
        )
        conditions = {outcome: col("outcome") == outcome for outcome in _OUTCOMES}
        observed = ObservedCounts(
            active_rows.unionByName(deleted, allowMissingColumns=True), **conditions
        )
        self.target.replace(
            _TABLE_NAME, observed.rows.unionByName(stored.filter("outcome = 'deleted'"))
        )
        log.info(
            "Merged table: %s",
            ", ".join(f"{observed[outcome]} rows {outcome}" for outcome in _OUTCOMES),
        )

    def rows(self) -> DataFrame:
        """Return the non-deleted rows, each with its ``outcome`` from the last refresh."""
        return self.target.read(_TABLE_NAME).filter("outcome != 'deleted'")

    def _listings(self) -> DataFrame:
        listings = tracks.drop_incomplete_listings(self.catalog)
        return listings.select(
            _origin_key("track_row").alias("origin"), *schemas.CATALOG.names
        )

    def _completed(
        self, keys: DataFrame, versions: DataFrame, outcome: Column
    ) -> DataFrame:
        """Join ``keys`` to the labelled song ``versions`` on ``origin`` and project to the stored schema."""
        # Temporarily rename origin to track_row, which label_songs passes through unchanged.
        labelled = tracks.label_songs(
            versions.withColumnRenamed("origin", "track_row"), broadcast(self.genre_map)
        )
        songs = keep_first(
            labelled.withColumnRenamed("track_row", "origin"), ["origin"], ["track_id"]
        )
        return keys.join(songs, "origin").select(
            *schemas.MERGED.names, "award_row", outcome.alias("outcome")
        )
