import csv

import pytest

from tests.rows import make_listing, nomination, make_profile, create_df
from tracklore import schemas
from tracklore.jobs.plain_sources import analyse_csv_sources, merge_plain_sources
from tracklore.operators.cleaning import SchemaError
from tracklore.rules import NO_AWARD
from tracklore.sources.tables import Warehouse

AWARDS = [
    nomination(0, year=2001),
    nomination(0, category="Best Video"),
    nomination(0, year=None, category="Early"),
]


def write_csv(path, columns, rows):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)
    return str(path.parent)


@pytest.fixture
def catalog(tmp_path):
    second_file_rows = [
        make_listing(1, track_name="Renamed"),
        make_listing(2, track_name="Two\nlines"),
        make_listing(3, track_name="NA"),
    ]
    write_csv(
        tmp_path / "catalog/b.csv", ["", *schemas.CATALOG.names], second_file_rows
    )
    return write_csv(
        tmp_path / "catalog/a.csv", schemas.CATALOG.names, [make_listing(1)]
    )


def test_row_positions_are_derived_from_file_order_and_sort_columns(
    spark, catalog, warehouse
):
    warehouse.replace(
        "awards_raw", create_df(spark, schemas.PLAIN_AWARDS, [*AWARDS, AWARDS[0]])
    )
    warehouse.replace(
        "artists_raw",
        create_df(spark, schemas.STORED_PROFILES, [make_profile(1, "ana", 10)]),
    )
    merged_df = merge_plain_sources(
        catalog, warehouse, ["year", "category"], warehouse, warehouse
    )
    assert sorted(
        merged_df.select("record_id", "track_name", "category", "followers").collect()
    ) == [
        (0, "One", "Early", 10),
        (1, "One", "Best Video", 10),
        (2, "One", "Best Song", 10),
        (3, "One", "Best Song", 10),
        (4, "Two\nlines", NO_AWARD, 10),
    ]
    with pytest.raises(SchemaError, match="month"):
        merge_plain_sources(catalog, warehouse, ["month"], warehouse, warehouse)


def test_track_and_award_analyses_run_on_csv_sources(spark, catalog, tmp_path):
    awards_dir = write_csv(
        tmp_path / "awards/all.csv", schemas.PLAIN_AWARDS.names, AWARDS
    )
    row_counts = {
        row[:2]: row[2]
        for row in analyse_csv_sources(
            spark, catalog, awards_dir, str(tmp_path / "out")
        ).collect()
    }
    assert len(row_counts) == 32
    assert (
        row_counts["tracks_raw", "prepare_track_analysis"]
        == row_counts["awards_raw", "prepare_award_analysis"]
        == 3
    )
    preview_df = Warehouse(spark, str(tmp_path / "out/tracks_raw")).read(
        "preview_tracks"
    )
    assert sorted(preview_df.select("track_row", "track_id").collect()) == [
        (0, "T1"),
        (1, "T1"),
        (2, "T2"),
        (3, "T3"),
    ]
