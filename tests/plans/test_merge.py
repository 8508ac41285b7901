import pandas as pd
import pytest

from tests.rows import make_listing, nomination, make_profile, create_df
from tracklore import schemas
from tracklore.operators.cleaning import SchemaError
from tracklore.plans import awards, matching, tracks
from tracklore.plans.merge import merge_catalog
from tracklore.queries.catalog import export_merged_csv
from tracklore.rules import NO_AWARD
from tracklore.sources.tables import default_excluded_categories, default_genre_map


@pytest.fixture
def songs(spark):
    rows = [
        make_listing(2**60, artists="Cover Band"),
        make_listing(7, track_name="Two"),
        make_listing(3, artists="Ana, Bo"),
    ]
    return tracks.clean_tracks(
        create_df(spark, schemas.TRACKS, rows), default_genre_map(spark)
    )


@pytest.fixture
def nominations(spark):
    rows = [
        nomination(9, nominee=" ONE ", winner=True, artist="Cy Featuring BO"),
        nomination(1, nominee="one", category=None, winner=None, artist="Bo & Ana"),
    ]
    return awards.clean_awards(
        create_df(spark, schemas.AWARDS, rows), default_excluded_categories(spark)
    )


@pytest.fixture
def profiles(spark):
    return create_df(
        spark,
        schemas.STORED_PROFILES,
        [make_profile(2, "ana", 99), make_profile(1, "ANA ", 10)],
    )


def collect_key_columns(merged_df):
    assert merged_df.schema.simpleString() == schemas.MERGED.simpleString()
    return (
        merged_df.select(
            "record_id", "artists", "category", "is_nominated", "followers"
        )
        .orderBy("record_id")
        .collect()
    )


def test_record_ids_are_ordered_by_song_then_nomination(songs, nominations, profiles):
    assert collect_key_columns(merge_catalog(songs, nominations, profiles)) == [
        (0, "Ana, Bo", NO_AWARD, False, 10),
        (1, "Ana, Bo", "Best Song", True, 10),
        (2, "Ana", NO_AWARD, False, 10),
        (3, "Cover Band", NO_AWARD, False, 0),
        (4, "Cover Band", "Best Song", True, 0),
    ]


@pytest.mark.parametrize(
    "spoil, reason",
    [
        (lambda df: None, "absent"),
        (lambda df: df.limit(0), "empty"),
        (lambda df: df.drop("nominee", "followers"), "without"),
    ],
)
def test_invalid_optional_inputs_are_skipped_with_warning(
    songs, nominations, profiles, caplog, spoil, reason
):
    merged_df = merge_catalog(songs, spoil(nominations), spoil(profiles))
    credits = ["Ana, Bo", "Ana", "Cover Band"]
    assert collect_key_columns(merged_df) == [
        (record_id, credit, NO_AWARD, False, 0)
        for record_id, credit in enumerate(credits)
    ]
    assert caplog.text.count(f"the table is {reason}") == 2


def test_merge_accepts_empty_songs_but_rejects_none_or_missing_columns(
    songs, nominations, profiles
):
    assert (
        collect_key_columns(merge_catalog(songs.limit(0), nominations, profiles)) == []
    )
    with pytest.raises(ValueError):
        merge_catalog(None, nominations, profiles)
    with pytest.raises(SchemaError, match="track_name"):
        merge_catalog(songs.drop("track_name"), nominations, profiles)


def test_artist_confirmed_awards_exclude_cover_versions(songs, nominations):
    confirmed_df = matching.artist_confirmed_awards(songs, nominations)
    assert sorted(confirmed_df.select("track_id", "award_row").collect()) == [
        ("T3", 1),
        ("T3", 9),
    ]


def test_csv_export_preserves_record_order_across_files(spark, tables, many_partitions):
    files = sorted(export_merged_csv(spark, tables("sf0.001")).inputFiles())
    record_ids = pd.concat(map(pd.read_csv, files)).record_id.tolist()
    assert len(files) > 1 and record_ids == list(range(len(record_ids)))
