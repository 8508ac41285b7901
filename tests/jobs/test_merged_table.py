from tests.rows import (
    make_artist_call,
    make_listing,
    incompressible_text,
    nomination,
    make_profile,
    create_df,
    update,
)
from tracklore import schemas
from tracklore.jobs.merged_table import MergedTable
from tracklore.sources.tables import default_genre_map


def test_record_ids_are_stable_across_refreshes_and_never_reused(spark, warehouse):
    merged_table = MergedTable(
        warehouse,
        create_df(
            spark,
            schemas.TRACKS,
            [make_listing(1), make_listing(2, track_name="Two", artists="Bo")],
        ),
        create_df(spark, schemas.MERGED_NOMINATIONS, [nomination(7)]),
        create_df(spark, schemas.STORED_PROFILES, [make_profile(1, "Ana", 10)]),
        default_genre_map(spark),
    )
    calls_df = create_df(
        spark, schemas.CALLS, [make_artist_call(1, 0, A1=("Ana", 11), A0=("Ana", 99))]
    )

    def refresh_and_collect(feed):
        merged_table.start()
        merged_table.refresh(create_df(spark, schemas.TRACK_UPDATES, feed), calls_df)
        return sorted(
            merged_table.rows()
            .select("record_id", "track_id", "award_row", "followers", "outcome")
            .collect()
        )

    feed = [update(1, "T3", 0, artists="Cy")]
    assert refresh_and_collect(feed) == [
        (0, "T1", 7, 11, "updated"),
        (1, "T2", None, 0, "unchanged"),
        (2, "T3", 7, 0, "inserted"),
    ]
    feed += [update(2, "T3", 1, removed=True), update(3, "T0", 1, artists="Di")]
    assert refresh_and_collect(feed * 2) == [
        (0, "T1", 7, 11, "unchanged"),
        (1, "T2", None, 0, "unchanged"),
        (3, "T0", 7, 0, "inserted"),
    ]


def test_song_payload_is_shuffled_once_per_table_version(spark, warehouse, shuffled):
    rows = [
        make_listing(i, track_name=f"Song {i}", album_name=incompressible_text(i))
        for i in range(200)
    ]
    merged_table = MergedTable(
        warehouse,
        create_df(spark, schemas.TRACKS, rows),
        create_df(spark, schemas.MERGED_NOMINATIONS, [nomination(7, nominee="Song 1")]),
        create_df(spark, schemas.STORED_PROFILES, [make_profile(1, "Ana", 10)]),
        default_genre_map(spark),
    )

    def refresh_and_collect():
        merged_table.start()
        feed_df = create_df(
            spark,
            schemas.TRACK_UPDATES,
            [update(3, "T3", 0, track_name="Song 3", album_name="New")],
        )
        merged_table.refresh(feed_df, create_df(spark, schemas.CALLS, []))
        return {
            row.record_id: (row.album_name, row.outcome)
            for row in merged_table.rows().collect()
        }

    actual, shuffle_bytes = shuffled(refresh_and_collect)
    assert actual == {
        **{i: (incompressible_text(i), "unchanged") for i in range(200)},
        3: ("New", "updated"),
    }
    assert shuffle_bytes < 2.5 * len(rows) * len(incompressible_text(0))
