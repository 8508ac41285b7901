from math import nan

import pytest
from pyspark.sql.functions import col, lit

from tests.rows import collect_column, get_executed_plan, make_listing, create_df
from tracklore import schemas
from tracklore.operators.cleaning import SchemaError
from tracklore.plans import tracks
from tracklore.sources.tables import default_genre_map

OUTCOME_CASES = [
    (make_listing(0, track_id="T1", track_genre=None), "incomplete", None),
    (make_listing(1, track_id="T1"), "kept", None),
    (make_listing(2, track_id="T1"), "exact_copy", 1),
    (
        make_listing(3, track_id="T1", popularity=99, track_genre="pop"),
        "repeated_id",
        1,
    ),
    (make_listing(4), "same_core", 1),
    (
        make_listing(5, track_name="Two", popularity=10, track_genre="jazz"),
        "other_version",
        6,
    ),
    (
        make_listing(6, track_name="Two", popularity=80, track_genre="jazz"),
        "kept",
        None,
    ),
    (
        make_listing(7, track_name="Two", popularity=80, track_genre="soul"),
        "other_version",
        6,
    ),
    (make_listing(8, track_name="two", popularity=5, track_genre="Jazz"), "kept", None),
    (make_listing(9, track_name="Three", tempo=nan), "incomplete", None),
    (
        make_listing(10, track_id="T1", popularity=99, track_genre="pop"),
        "exact_copy",
        3,
    ),
]


@pytest.fixture
def catalog(spark):
    return create_df(
        spark, schemas.TRACKS, [row for row, _, _ in reversed(OUTCOME_CASES)]
    )


def test_clean_tracks_keeps_most_popular_first_listing_per_song(spark, catalog):
    songs_df = tracks.clean_tracks(catalog, default_genre_map(spark))
    assert songs_df.select("track_row", "genre_category").orderBy(
        "track_row"
    ).collect() == [
        (1, "Rock/Metal"),
        (6, "Jazz/Soul/Funk"),
        (8, "Other"),
    ]


def test_dropped_rows_report_drop_reason_and_retained_row(catalog):
    expected = [
        (row["track_row"], outcome, retained_row)
        for row, outcome, retained_row in OUTCOME_CASES
    ]
    assert (
        tracks.assign_drop_reasons(catalog).orderBy("track_row").collect() == expected
    )


def test_deduplication_ignores_appended_duplicates_and_index_column(catalog):
    duplicates_df = catalog.withColumn("track_row", col("track_row") + 2**50)
    input_df = (
        catalog.union(duplicates_df)
        .repartition(5)
        .withColumn("Unnamed: 0", lit(None).cast("int"))
    )
    assert collect_column(tracks.deduplicate_songs(input_df), "track_row") == [1, 6, 8]


def test_missing_column_raises_schema_error_even_if_not_in_output(catalog):
    with pytest.raises(SchemaError, match="loudness"):
        tracks.deduplicate_songs(catalog.drop("loudness"))


def test_analysis_listings_keeps_all_distinct_listings(catalog):
    assert collect_column(tracks.analysis_listings(catalog), "track_row") == [
        1,
        3,
        4,
        5,
        6,
        7,
        8,
    ]


def test_clean_tracks_uses_two_shuffles(spark, catalog):
    plan = get_executed_plan(tracks.clean_tracks(catalog, default_genre_map(spark)))
    assert plan.count("Exchange hashpartitioning") == 2
