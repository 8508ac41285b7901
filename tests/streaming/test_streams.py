"""Streaming job tests. Jobs are stopped and recreated after each delivery, which also exercises checkpoint recovery."""

import uuid
from datetime import date

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.rough_tables import generate_dirty_rows, write_rows
from tests.rows import (
    make_artist_call,
    timestamp_at,
    make_call,
    collect_column,
    make_listing,
    incompressible_text,
    make_profile,
    count_scanned_rows,
    create_df,
    make_track_call,
    update,
)
from tracklore import schemas
from tracklore.operators.joins import skew_join
from tracklore.queries.definitions import get_query_sql
from tracklore.sources.tables import default_excluded_categories, default_genre_map
from tracklore.streaming import cleaning, lookups, updates
from tracklore.streaming.jobs import read_file_stream


class StreamFixture:
    """Manages an input folder per source table and a target folder for the streaming job under test."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.target = str(folder / "target")

    def stream(self, table_name):
        (self.folder / table_name).mkdir(exist_ok=True)
        return read_file_stream(
            self.spark,
            str(self.folder / table_name),
            schemas.SOURCE_TABLES[table_name],
            1,
        )

    def deliver(self, table_name, rows):
        stream_df = self.stream(table_name)
        write_rows(self.folder / "upload", table_name, rows)
        (self.folder / "upload").rename(
            self.folder / table_name / f"{uuid.uuid4().hex}.parquet"
        )
        return stream_df

    def lose_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
        for commits_dir in (self.folder / "target").rglob("checkpoint/commits"):
            last_commit = max(
                commits_dir.glob("[0-9]*"), key=lambda file: int(file.name)
            )
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamFixture(spark, tmp_path)


def test_every_nomination_is_kept_or_dropped_exactly_once(spark, inbox, rough_tables):
    raw_rows = generate_dirty_rows()["awards_raw"]
    for rows in (raw_rows[:100], raw_rows[100:], []):
        stream_df = inbox.deliver("awards_raw", rows)
        valid_df = cleaning.award_cleaning(
            stream_df, default_excluded_categories(spark), inbox.target
        ).catch_up()
        inbox.lose_last_commit()
    assert_matches_sql(valid_df, get_query_sql("clean_awards"), rough_tables)
    dropped_df = spark.read.parquet(f"{inbox.target}/dropped/rows")
    assert sorted(
        collect_column(valid_df, "award_row") + collect_column(dropped_df, "award_row")
    ) == sorted(row["award_row"] for row in raw_rows)


def test_streamed_songs_match_batch_result(spark, inbox, rough_tables):
    raw_rows = sorted(
        generate_dirty_rows()["tracks_raw"], key=lambda row: -row["track_row"]
    )
    for rows in (raw_rows[:300], raw_rows[300:550], raw_rows[550:]):
        stream_df = inbox.deliver("tracks_raw", rows)
        songs_df = cleaning.track_cleaning(
            stream_df, default_genre_map(spark), inbox.target
        ).catch_up()
        inbox.lose_last_commit()
    assert_matches_sql(songs_df, get_query_sql("clean_tracks"), rough_tables)


def test_song_falls_back_or_is_removed_when_its_track_is_reassigned(spark, inbox):
    def process_batch(*rows):
        job = cleaning.track_cleaning(
            inbox.deliver("tracks_raw", rows), default_genre_map(spark), inbox.target
        )
        return dict(job.catch_up().select("track_name", "track_id").collect())

    assert process_batch(make_listing(8, popularity=90), make_listing(9)) == {
        "One": "T8"
    }
    assert process_batch(make_listing(2, track_id="T8", track_name="Two")) == {
        "One": "T9",
        "Two": "T8",
    }
    assert process_batch(make_listing(1, track_id="T9", track_name="Two")) == {
        "Two": "T9"
    }


def test_single_row_batch_avoids_full_history_scan(spark, inbox, monkeypatch):
    def process_batch(rows):
        job = cleaning.track_cleaning(
            inbox.deliver("tracks_raw", rows), default_genre_map(spark), inbox.target
        )
        return job.catch_up()

    def skew_join_spy(history_df, *args):
        scanned_counts.append(count_scanned_rows(history_df))
        return skew_join(history_df, *args)

    scanned_counts = []
    process_batch([make_listing(i, track_name=f"Song {i}") for i in range(1, 60_001)])
    monkeypatch.setattr("tracklore.sources.change_table.skew_join", skew_join_spy)
    assert (
        process_batch([make_listing(0, track_id="T7", track_name="Song 8")]).count()
        == 59_999
    )
    assert (
        len(scanned_counts) == 3
        and 0 < min(scanned_counts)
        and max(scanned_counts) < 5_000
    )


def test_late_update_extends_history_without_replacing_latest_state(inbox):
    deliveries = [
        [
            update(1, "T", 5),
            update(2, "T", 5, popularity=None, removed=True),
            update(3, None, 9),
        ],
        [update(9, "T", 0, received=500, popularity=99), update(1, "T", 5)],
    ]
    for rows in deliveries:
        state_df = updates.track_state(
            inbox.deliver("track_updates", rows), inbox.target
        ).catch_up()
        inbox.lose_last_commit()
    assert state_df.collect() == [
        ("T", 2, timestamp_at(5), True, None, "rock", timestamp_at(0), 99)
    ]


def test_each_update_is_enriched_once(spark, inbox):
    nominations_df = create_df(
        spark, "nominee string, is_nominated boolean", [("one", True), (" ONE", None)]
    )
    profiles_df = create_df(
        spark,
        schemas.STORED_PROFILES,
        [make_profile(2, "ana", 99), make_profile(1, "Ana", 10)],
    )
    matched = update(1, "T", 0, artists="ANA, Bo")
    unmatched = update(2, "U", 0, track_name="Two", artists="Cy", track_genre=None)
    for rows in (
        [matched, matched, update(3, "T", 0, removed=True)],
        [matched, unmatched, update(4, "T", 0, artists=None)],
    ):
        stream_df = inbox.deliver("track_updates", rows)
        job = updates.enriched_updates(
            stream_df,
            nominations_df,
            profiles_df,
            default_genre_map(spark),
            inbox.target,
        )
        enriched_df = job.catch_up()
        inbox.lose_last_commit()
    assert_same_rows(
        enriched_df.collect(),
        [(1, "T", "Rock/Metal", 2, 1, 10), (2, "U", "Other", 0, 0, 0)],
    )


def test_late_updates_are_counted_separately_by_event_date(spark, inbox):
    on_time = update(1, "T", 1, received=49, popularity=10)
    deliveries = [
        [
            on_time,
            update(2, "T", 300, track_genre=None, popularity=None),
            update(3, "T", 1, removed=True),
        ],
        [on_time, update(4, "T", 2, popularity=20), update(5, "T", 1, received=49.01)],
    ]
    for rows in deliveries:
        stream_df = inbox.deliver("track_updates", rows)
        totals_df = updates.genre_activity(
            stream_df, default_genre_map(spark), inbox.target
        ).catch_up()
        inbox.lose_last_commit()
    assert_same_rows(
        totals_df.collect(),
        [
            (date(2025, 3, 1), "Rock/Metal", 2, 15.0, 1),
            (date(2025, 3, 13), "Other", 1, None, 0),
        ],
    )


def test_late_track_call_shifts_one_week_profile_fetch_window(inbox):
    def process_batch(table_name, *calls):
        inbox.deliver(table_name, calls)
        job = lookups.artist_discovery(
            inbox.stream("track_responses"),
            inbox.stream("artist_responses"),
            inbox.target,
        )
        artists = job.catch_up().collect()
        inbox.lose_last_commit()
        return artists

    artist_calls = [
        make_artist_call(hours, hours, A=("Ana", 1)) for hours in (200, 468)
    ]
    assert process_batch("artist_responses", *artist_calls) == []
    assert process_batch("track_responses", make_track_call(1, 300, T=["A"])) == [
        ("A", timestamp_at(300), timestamp_at(468))
    ]
    assert process_batch("track_responses", make_track_call(2, 200, T=["A"])) == [
        ("A", timestamp_at(200), timestamp_at(200))
    ]
    assert process_batch("track_responses", make_track_call(3, 31, T=["A"])) == [
        ("A", timestamp_at(31), None)
    ]


def test_calls_are_deduplicated_and_aggregated_by_hour(inbox):
    rate_limited = make_call(1, 0.5, ["a", "a"], None, status=429, retry_after="30")
    deliveries = [
        [rate_limited, make_track_call(2, 0.9, T=[])],
        [rate_limited, make_call(3, 0, ["a"], None, None), make_call(4, 0, [], "{}")],
    ]
    for rows in deliveries:
        log_streams = inbox.deliver("track_responses", rows), inbox.deliver(
            "artist_responses", [rate_limited]
        )
        totals_df = lookups.lookup_health(*log_streams, inbox.target).catch_up()
        inbox.lose_last_commit()
    assert_same_rows(
        totals_df.collect(),
        [
            ("tracks", timestamp_at(0), 4, 1, 1, 2, 3, 31),
            ("artists", timestamp_at(0), 1, 0, 1, 0, 2, 30),
        ],
    )


def test_running_job_updates_table_as_files_arrive(inbox):
    job = updates.track_state(inbox.stream("track_updates"), inbox.target)
    [query] = job.start(every="100 milliseconds")
    try:
        for update_id in (1, 2):
            inbox.deliver("track_updates", [update(update_id, "T", update_id)])
            query.processAllAvailable()
            assert collect_column(job.result(), "update_id") == [update_id]
    finally:
        query.stop()


def test_listing_payload_is_shuffled_only_once(spark, inbox, shuffled):
    rows = [
        make_listing(i, track_name=f"Song {i}", album_name=incompressible_text(i))
        for i in range(200)
    ]
    job = cleaning.track_cleaning(
        inbox.deliver("tracks_raw", rows), default_genre_map(spark), inbox.target
    )
    songs, shuffle_bytes = shuffled(lambda: job.catch_up().collect())
    assert {song.album_name for song in songs} == {row["album_name"] for row in rows}
    assert shuffle_bytes < 1.5 * len(rows) * len(incompressible_text(0))


def test_track_cleaning_rejects_legacy_storage_layout(spark, inbox):
    (inbox.folder / "target" / "rows").mkdir(parents=True)
    with pytest.raises(ValueError, match="earlier layout"):
        cleaning.track_cleaning(
            inbox.stream("tracks_raw"), default_genre_map(spark), inbox.target
        )
