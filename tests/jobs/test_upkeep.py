from math import nan

import pytest

from tests.comparison import assert_same_rows
from tests.rows import make_artist_call, make_listing, make_profile, create_df, update
from tracklore import schemas
from tracklore.jobs.upkeep import TrackTable, refresh_profiles
from tracklore.plans import updates

UPDATE_FEED = [
    update(1, "T1", changed=9, popularity=60),
    update(2, "T2", changed=9, removed=True, tempo=None),
    update(3, "T3", changed=10, tempo=nan),
    update(4, None, changed=50),
    update(5, "T4", changed=50, removed=True),
    update(6, "T1", changed=1, received=90, popularity=1),
    update(7, "T2", changed=1, received=90),
    update(8, "T4", changed=100, popularity=4),
]
EXPECTED_TRACKS = [("T1", 60, 1), ("T3", 50, None), ("T4", 4, 8)]


def collect_tracks(track_table):
    return sorted(
        track_table.tracks().select("track_id", "popularity", "update_id").collect()
    )


@pytest.fixture
def catalog(spark):
    return create_df(
        spark, schemas.TRACKS, [make_listing(1), make_listing(2), make_listing(3)]
    )


@pytest.mark.parametrize("batches", [1, 5])
def test_late_updates_do_not_overwrite_newer_rows_or_restore_deleted_rows(
    spark, tmp_path, catalog, batches
):
    for _ in range(2):
        track_table = TrackTable(spark, str(tmp_path))
        track_table.start(catalog)
        track_table.catch_up(
            create_df(spark, schemas.TRACK_UPDATES, UPDATE_FEED * 2), batches
        )
        assert collect_tracks(track_table) == EXPECTED_TRACKS
    assert sorted(
        track_table.rejected_updates().select("update_id", "reason").collect()
    ) == [
        (3, "incomplete"),
        (4, "no_track_id"),
    ]


def test_merges_backfilled_updates_with_already_processed_arrival_times(
    spark, tmp_path, catalog
):
    track_table = TrackTable(spark, str(tmp_path))
    track_table.start(catalog)
    same_timestamp_update = update(9, "T3", changed=100, popularity=70)
    for feed in (UPDATE_FEED[3:], [*UPDATE_FEED, same_timestamp_update]):
        track_table.catch_up(create_df(spark, schemas.TRACK_UPDATES, feed), batches=1)
    assert collect_tracks(track_table) == [("T1", 60, 1), ("T3", 70, 9), ("T4", 4, 8)]
    assert track_table.rejected_updates().count() == 2


def test_restart_merges_only_uncommitted_batches(spark, tmp_path, catalog, monkeypatch):
    original_updated_states = updates.updated_states
    batch_update_ids = []

    def interrupt_second_batch(batch_df):
        batch_update_ids.append(sorted(row.update_id for row in batch_df.collect()))
        if len(batch_update_ids) == 2:
            raise KeyboardInterrupt
        return original_updated_states(batch_df)

    monkeypatch.setattr(updates, "updated_states", interrupt_second_batch)
    track_table = TrackTable(spark, str(tmp_path))
    feed_df = create_df(spark, schemas.TRACK_UPDATES, UPDATE_FEED)
    track_table.start(catalog)
    with pytest.raises(KeyboardInterrupt):
        track_table.catch_up(feed_df)
    TrackTable(spark, str(tmp_path)).catch_up(feed_df, batches=1)
    assert batch_update_ids == [[1, 2, 3], [4, 5], [4, 5, 6, 7, 8]]
    assert collect_tracks(track_table) == EXPECTED_TRACKS


def test_refresh_profiles_upserts_full_rows_and_ignores_stale_profiles(
    spark, warehouse
):
    stored_df = create_df(
        spark,
        schemas.STORED_PROFILES,
        [make_profile(n, "Ana", n, genres="") for n in (1, 2, 3)],
    )

    def refresh_and_collect(logged_call):
        refreshed_df = refresh_profiles(
            stored_df, create_df(spark, schemas.CALLS, [logged_call]), warehouse
        )
        return refreshed_df.select("artist_id", "followers", "outcome").collect()

    artist_call = make_artist_call(1, 24, A1=("Ana", 1), A2=("Ana", None), A4=("Bo", 4))
    assert_same_rows(
        refresh_and_collect(artist_call),
        [
            ("A1", 1, "unchanged"),
            ("A2", None, "updated"),
            ("A3", 3, "kept"),
            ("A4", 4, "inserted"),
        ],
    )
    assert {outcome for _, _, outcome in refresh_and_collect(artist_call)} == {
        "unchanged",
        "kept",
    }
    assert ("A4", 4, "kept") in refresh_and_collect(
        make_artist_call(2, 0, A4=("Bo", 0))
    )
