from tests.comparison import assert_same_rows
from tests.rows import (
    make_artist_call,
    timestamp_at,
    make_call,
    create_df,
    make_track_call,
)
from tracklore import schemas
from tracklore.plans import artists, network


def test_links_preserve_array_positions_when_entries_are_skipped(spark):
    third_track = {"id": "other", "artists": [None, {"id": ""}, {"id": "A1"}]}
    body = {"tracks": [None, {}, third_track, {"artists": [{"id": "never asked for"}]}]}
    calls_df = create_df(
        spark, schemas.CALLS, [make_call(1, 0, ["t1", "t2", "t3"], body)]
    )
    assert artists.track_artist_links(calls_df).collect() == [("t3", "A1", 3)]


def test_null_field_does_not_affect_other_profiles(spark):
    named_artist = {"id": "A2", "name": "Zoë", "genres": ["pop", None, "ska"]}
    entries = [None, {"name": "x"}, {"id": "A1", "followers": None}, named_artist]
    calls_df = create_df(
        spark, schemas.CALLS, [make_call(1, 0, [], {"artists": entries})] * 2
    )
    assert_same_rows(
        artists.get_fetched_profiles(calls_df).drop("call_id", "called_at").collect(),
        [(3, "A1", None, None, None, ""), (4, "A2", "Zoë", None, None, "pop, ska")],
    )


def test_lookup_backlog_reports_reason_for_each_unresolved_id(spark):
    catalog_df = create_df(
        spark,
        "track_id string",
        [(track_id,) for track_id in ("done", "bare", "lost", "new", "new", None)],
    )
    failed_call = make_call(1, 5, ["lost", "lost", "bare", "done"], None, status=500)
    calls_df = create_df(
        spark,
        schemas.CALLS,
        [failed_call, failed_call, make_track_call(2, 1, done=["A1"], bare=[""])],
    )
    assert_same_rows(
        artists.lookup_backlog(catalog_df, calls_df).collect(),
        [
            ("bare", "no_artists", 2, timestamp_at(5)),
            ("lost", "failed", 1, timestamp_at(5)),
            ("new", "never_requested", 0, None),
        ],
    )


def test_follower_growth_uses_latest_count_per_day(spark):
    fetches = [
        (9, 1, 7),
        (1, 2, 0),
        (2, 50, 10),
        (3, 50, 20),
        (4, 51, None),
        (5, 72, 15),
    ]
    calls_df = create_df(
        spark,
        schemas.CALLS,
        [
            make_artist_call(call_id, hours, A=("Ana", followers))
            for call_id, hours, followers in fetches
        ],
    )
    growth_df = (
        artists.follower_growth(calls_df)
        .orderBy("fetched_on")
        .drop("artist_id", "fetched_on")
    )
    assert growth_df.collect() == [
        (0, None, None, None),
        (20, 2, 20, None),
        (15, 1, -5, -25.0),
    ]


def test_bands_linked_by_single_collaboration_form_separate_scenes(spark):
    artists_by_track = {
        f"{band}{i}": [f"{band}{(i + offset) % 4}" for offset in range(3)]
        for band in "ab"
        for i in range(8)
    }
    calls_df = create_df(
        spark,
        schemas.CALLS,
        [make_track_call(1, 0, **artists_by_track, guest=["a1", "b2"], solo=["c0"])],
    )
    scenes = network.collaboration_scenes(
        artists.track_artist_links(calls_df)
    ).collect()
    assert {(row.artist_id[0], row.scene_id, row.scene_size) for row in scenes} == {
        ("a", "a0", 4),
        ("b", "b0", 4),
        ("c", "c0", 1),
    }
    assert {row.artist_id for row in scenes if row.scene_ties < row.ties} == {
        "a1",
        "b2",
    }
