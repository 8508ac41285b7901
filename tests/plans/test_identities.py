import pytest

from tests.rows import (
    make_artist_call,
    make_listing,
    incompressible_text,
    nomination,
    make_profile,
    create_df,
    make_track_call,
)
from tracklore import schemas
from tracklore.plans.identities import resolve_artists
from tracklore.queries.inputs import Inputs

TRACKS = "tracks_raw.artists"
PROFILES = "artists_raw.artist_name"
AWARDS = "awards_raw.artist"
WORKERS = "awards_raw.workers"


@pytest.fixture(scope="module")
def resolved(spark):
    catalog = [
        make_listing(1, artists="Ana;Zoë Lind", track_name="Dawn"),
        make_listing(2, artists="ANA ", track_name="Dusk"),
        make_listing(3, artists="Ana", track_name="Noon"),
        make_listing(4, artists="Cy, Di & Sons, Zoë  Lind"),
        make_listing(5, artists="Ed, Flo & Daughters"),
        make_listing(6, artists="Nobody Known; ;nobody  known"),
        make_listing(7, artists=None),
        make_listing(8, artists="Gus & Hal"),
    ]
    awards = [
        nomination(1, artist="Ana", nominee=" dusk"),
        nomination(2, artist="Ana", nominee="Some Album"),
        nomination(3, artist="The Lind Project Featuring Ed, Flo & Daughters"),
        nomination(4, artist=None, workers="(zoë lind)"),
        nomination(5, artist="(Various Artists)"),
        nomination(
            6,
            workers="Pia & Zoë Lind, engineers/mixers, SOLOIST; Cy, Di & Sons, artists (Gus & Hal)",
        ),
        nomination(7, artist="Zoe Lind"),
    ]
    profiles = [
        make_profile(1, "Ana", 1, artist_id="ana1"),
        make_profile(2, "Ana", 1, artist_id="ana2"),
        make_profile(3, "Zoë Lind", 1, artist_id="zoe"),
        make_profile(4, "Cy, Di & Sons", 1, artist_id="sons"),
        make_profile(5, "ZOË LIND", 1, artist_id=None),
    ]
    track_call = make_track_call(
        1, 0, T1=["ana1", "zoe"], T2=["ana2"], T3=["ana1"], T5=["daughters"]
    )
    artist_calls = [
        make_artist_call(1, 0, zoe=("Zoë Lind", 1)),
        make_artist_call(2, 9, zoe=("The Lind Project", 1)),
    ]
    result_df = resolve_artists(
        create_df(spark, schemas.TRACKS, catalog),
        create_df(spark, schemas.AWARDS, awards),
        create_df(spark, schemas.STORED_PROFILES, profiles),
        create_df(spark, schemas.CALLS, [track_call]),
        create_df(spark, schemas.CALLS, artist_calls),
    )
    return result_df.orderBy("credit_no").collect()


def collect_identities(resolved, source, source_row):
    rows = [
        row for row in resolved if (row.source, row.source_row) == (source, source_row)
    ]
    return [(row.identity_id, row.matched_by) for row in rows]


def test_artists_with_same_name_resolve_to_distinct_identities(resolved):
    assert collect_identities(resolved, TRACKS, 1) == [
        ("ana1", "track_link"),
        ("zoe", "track_link"),
    ]
    assert collect_identities(resolved, TRACKS, 2) == [("ana2", "track_link")]
    assert collect_identities(resolved, PROFILES, 2) == [("ana2", "own_id")]
    assert collect_identities(resolved, AWARDS, 1) == [("ana2", "same_title")]
    assert collect_identities(resolved, AWARDS, 2) == [("ana1", "best_known")]


def test_name_variants_resolve_to_one_identity_with_latest_name(resolved):
    assert (
        collect_identities(resolved, WORKERS, 4)
        == collect_identities(resolved, PROFILES, 5)
        == [("zoe", "only_name")]
    )
    assert {row.identity_name for row in resolved if row.identity_id == "zoe"} == {
        "The Lind Project"
    }


def test_name_containing_comma_is_not_split(resolved):
    assert collect_identities(resolved, TRACKS, 4) == [
        ("sons", "only_name"),
        ("zoe", "only_name"),
    ]
    assert collect_identities(resolved, AWARDS, 3) == [
        ("zoe", "only_name"),
        ("daughters", "only_name"),
    ]


def test_extracts_names_but_not_roles_from_free_text_credits(resolved):
    identity_ids = [
        identity_id for identity_id, _ in collect_identities(resolved, WORKERS, 6)
    ]
    assert identity_ids == ["name:pia", "zoe", "sons", "name:gus & hal"]


def test_unknown_names_get_an_identity_but_placeholders_do_not(resolved):
    assert (
        collect_identities(resolved, TRACKS, 6)
        == [("name:nobody known", "name_only")] * 2
    )
    assert (
        collect_identities(resolved, TRACKS, 7)
        == collect_identities(resolved, AWARDS, 5)
        == []
    )


def test_name_matching_recovers_held_out_links(spark, tables):
    inputs = Inputs(spark, tables("sf0.01"))

    def resolve_credits(track_calls_df):
        source_dfs = inputs["tracks_raw"], inputs["awards_raw"], inputs["artists_raw"]
        rows = resolve_artists(
            *source_dfs, track_calls_df, inputs["artist_responses"]
        ).collect()
        assert len({row[:3] for row in rows}) == len(rows)
        return {row[:3]: row for row in rows}

    ground_truth = resolve_credits(inputs["track_responses"])
    predicted = resolve_credits(inputs["track_responses"].filter("call_id % 5 > 0"))
    is_correct = [
        predicted[key].identity_id == row.identity_id
        for key, row in ground_truth.items()
        if row.matched_by == "track_link" and predicted[key].matched_by != "track_link"
    ]
    assert len(is_correct) > 500 and sum(is_correct) / len(is_correct) > 0.97


def test_falls_back_to_accent_insensitive_match(resolved):
    assert collect_identities(resolved, AWARDS, 7) == [("zoe", "no_accents")]


def test_linked_names_skip_fallback_matching(spark, shuffled):
    catalog_df = create_df(
        spark,
        schemas.TRACKS,
        [make_listing(i, track_name=incompressible_text(i)) for i in range(200)],
    )
    track_calls_df = create_df(
        spark,
        schemas.CALLS,
        [make_track_call(1, 0, **{f"T{i}": ["ana"] for i in range(200)})],
    )
    awards_df = create_df(spark, schemas.AWARDS, [])
    profiles_df = create_df(spark, schemas.STORED_PROFILES, [])
    rows, shuffle_bytes = shuffled(
        lambda: resolve_artists(
            catalog_df, awards_df, profiles_df, track_calls_df, track_calls_df.limit(0)
        ).collect()
    )
    assert [(row.identity_id, row.matched_by) for row in rows] == [
        ("ana", "track_link")
    ] * 200
    assert shuffle_bytes < 3.5 * 200 * len(incompressible_text(0))
