import logging

import pytest

from tests.rows import (
    make_artist_call,
    make_call,
    collect_column,
    make_listing,
    nomination,
    create_df,
    make_track_call,
)
from tracklore import schemas
from tracklore.jobs import steps
from tracklore.operators.cleaning import SchemaError
from tracklore.sources.lookup import LoggedService
from tracklore.sources.tables import default_excluded_categories, default_genre_map

ARTISTS = [f"A{i:03d}" for i in range(120)]


@pytest.fixture
def service(spark):
    track_calls = [
        make_track_call(1, 0, T1=ARTISTS, other=["stranger"]),
        make_call(2, 0, ["T1"], "<html>", status=502),
    ]
    profiles = dict.fromkeys([*ARTISTS, "stranger"], ("Old", 1))
    artist_calls = [
        make_artist_call(2, 0, **profiles),
        make_artist_call(1, 5, A000=("New", None)),
    ]
    calls_by_endpoint = {"tracks": track_calls, "artists": artist_calls}
    return LoggedService(
        {
            endpoint: create_df(spark, schemas.CALLS, calls)
            for endpoint, calls in calls_by_endpoint.items()
        }
    )


@pytest.fixture
def catalog(spark):
    return create_df(
        spark, schemas.TRACKS, [make_listing(1), make_listing(2, track_id=None)]
    )


def test_discover_artists_limits_to_lowest_100_ids_by_default(
    catalog, service, warehouse, caplog
):
    artists_df = steps.discover_artists(catalog, service, warehouse)
    assert collect_column(artists_df, "artist_id") == ARTISTS[:100]
    assert tuple(artists_df.orderBy("artist_id").first()) == (
        "A000",
        "New",
        None,
        None,
        "",
    )
    assert "skipping 1 failed calls to tracks" in caplog.text
    assert "the limit of 100 leaves out 20 artists" in caplog.text
    assert (
        collect_column(
            steps.discover_artists(catalog, service, warehouse, None), "artist_id"
        )
        == ARTISTS
    )


def test_discover_artists_requires_track_id_column_but_allows_nulls(
    catalog, service, warehouse
):
    artists_df = steps.discover_artists(
        catalog.filter("track_id IS NULL"), service, warehouse
    )
    assert artists_df.columns == schemas.PROFILES.names and artists_df.isEmpty()
    with pytest.raises(SchemaError):
        steps.discover_artists(catalog.drop("track_id"), service, warehouse)


def test_clean_tracks_writes_table_and_logs_row_counts(
    spark, catalog, warehouse, caplog
):
    caplog.set_level(logging.INFO, "tracklore")
    steps.clean_tracks(catalog, default_genre_map(spark), warehouse)
    assert collect_column(warehouse.read("songs"), "track_id") == ["T1"]
    assert "catalog: 2, songs: 1" in caplog.text


@pytest.mark.parametrize("copies", [0, 2])
def test_award_cleaning_logs_row_counts_per_step(spark, warehouse, caplog, copies):
    caplog.set_level(logging.INFO, "tracklore")
    raw_rows = [nomination(1), nomination(2, nominee=None), nomination(3, artist=None)]
    raw_rows.append(nomination(4, artist=None, workers="Bo, producer"))
    awards_df = create_df(spark, schemas.AWARDS, raw_rows * copies)
    steps.explain_award_cleaning(
        awards_df, default_excluded_categories(spark), warehouse
    )
    assert f"no_nominee drops {copies} rows and leaves {3 * copies}" in caplog.text
    assert f"no_artist drops {copies} rows and leaves {2 * copies}" in caplog.text
    assert f"{copies} artists are taken from the nominee" in caplog.text


def test_ingesting_header_only_csv_returns_empty_catalog(spark, tmp_path, warehouse):
    (tmp_path / "a.csv").write_text(",".join(schemas.CATALOG.names))
    catalog_df = steps.ingest_catalog(spark, str(tmp_path / "a.csv"), warehouse)
    assert (
        catalog_df.columns == ["file_name", "record_no", *schemas.CATALOG.names]
        and catalog_df.isEmpty()
    )
