"""Jobs that incrementally update the track table and the artist profiles table."""

import logging
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit
from pyspark.sql.types import StringType, StructField, StructType

from tracklore import schemas
from tracklore.operators.joins import skew_join
from tracklore.plans import artists, updates
from tracklore.sources.change_table import ChangeTable
from tracklore.sources.tables import Warehouse
from tracklore.storage.scratch import pin_as_table

log = logging.getLogger(__name__)

PROFILE_TABLE = "artist_profiles"

_TRACK_STATE_SCHEMA = StructType(
    [field for field in schemas.TRACK_UPDATES if field.name != "received_at"]
)
_REJECTED_UPDATES_SCHEMA = StructType(
    [*schemas.TRACK_UPDATES, StructField("reason", StringType())]
)
_MERGED_IDS_SCHEMA = StructType([schemas.TRACK_UPDATES["update_id"]])
_INITIAL_BATCH_ID = 0


def _received_after(timestamp: datetime | None) -> Column:
    return (
        expr(f"received_at > TIMESTAMP_NTZ '{timestamp}'") if timestamp else lit(True)
    )


class TrackTable:
    """Persistent table with one row per track ID, maintained by merging in the update feed.

    Withdrawn tracks are kept as tombstones so that a late-arriving older update cannot restore them.
    Progress is tracked by merged update ID, so late and out-of-order updates are handled correctly.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        newest_first = [desc(column) for column in updates.STATE_ORDER]
        self._states = ChangeTable(
            spark,
            f"{base_path}/states",
            _TRACK_STATE_SCHEMA,
            ["track_id"],
            newest_first,
        )
        self._rejected = ChangeTable(
            spark,
            f"{base_path}/rejected",
            _REJECTED_UPDATES_SCHEMA,
            ["update_id"],
            ["reason"],
        )
        self._merged_ids = ChangeTable(
            spark,
            f"{base_path}/merged",
            _MERGED_IDS_SCHEMA,
            ["update_id"],
            ["update_id"],
        )

    def start(self, catalog_df: DataFrame) -> None:
        """Initialise the table from the raw catalog if it does not exist yet."""
        if self._states.last_batch() is None:
            self._states.apply(
                updates.build_initial_states(catalog_df), _INITIAL_BATCH_ID
            )

    def catch_up(self, feed_df: DataFrame, batches: int = 3) -> None:
        """Merge all updates not yet committed, in batches covering equal ``received_at`` intervals."""
        last_batch_id = self._states.last_batch()
        if last_batch_id is None:
            raise FileNotFoundError("The track table has not been started")
        pending_df = pin_as_table(
            skew_join(feed_df, self._merged_ids.stored_rows(), "update_id", "left_anti")
        )
        earliest, latest = pending_df.agg(
            F.min("received_at"), F.max("received_at")
        ).first()
        if earliest is None:
            return
        end_times = sorted(
            {latest - (latest - earliest) / batches * i for i in range(batches)}
        )
        for batch_id, (start, end) in enumerate(
            pairwise([None, *end_times]), last_batch_id + 1
        ):
            self._merge(
                pending_df.filter(_received_after(start) & ~_received_after(end)),
                batch_id,
            )
            log.info(
                "Track table: batch %d merged the updates received up to %s",
                batch_id,
                end,
            )

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = batch_df.withColumn("reason", updates.invalid_reason()).filter(
            "reason IS NOT NULL"
        )
        self._rejected.apply(invalid_df, batch_id)
        self._states.apply(updates.updated_states(batch_df), batch_id)
        # Write the merged IDs last, because this write commits the batch.
        self._merged_ids.apply(batch_df.select("update_id").distinct(), batch_id)

    def tracks(self) -> DataFrame:
        """Return the currently active tracks."""
        return updates.get_active_tracks(self._states.read())

    def rejected_updates(self) -> DataFrame:
        """Return the deduplicated rejected updates, each with its rejection ``reason``."""
        return self._rejected.read()


def refresh_profiles(
    stored_profiles_df: DataFrame, artist_calls_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert fetched profiles into ``artist_profiles``, seeding it from the stored profiles on the first run."""
    if not warehouse.exists(PROFILE_TABLE):
        warehouse.replace(
            PROFILE_TABLE, artists.build_initial_profiles(stored_profiles_df)
        )
    return warehouse.save(
        PROFILE_TABLE,
        artists.upsert_profiles(warehouse.read(PROFILE_TABLE), artist_calls_df),
    )
