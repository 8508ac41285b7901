from tests.comparison import assert_same_rows
from tests.rows import timestamp_at, make_listing, create_df, update
from tracklore import schemas
from tracklore.plans import updates


def test_catalog_changes_detects_each_change_type(spark):
    titles = ["same", "rescored", "dropped", "replaced", "tied", "renamed"]
    catalog = [make_listing(i, track_name=title) for i, title in enumerate(titles)]
    change_events = [
        update(1, "T0", 0, track_name="same", tempo=1.0),
        update(2, "T1", 0, track_name="rescored", popularity=60),
        update(3, "T2", 0, removed=True),
        update(4, "New", 0, track_name="replaced", popularity=51),
        update(5, "A newcomer", 0, track_name="tied"),
        update(6, "T5", 0, track_name="added"),
    ]
    changes_df = updates.compute_catalog_changes(
        create_df(spark, schemas.TRACKS, catalog),
        create_df(spark, schemas.TRACK_UPDATES, change_events),
    )
    assert_same_rows(
        changes_df.drop("artists").collect(),
        [
            ("rescored", "rescored", "T1", "T1", 50, 60),
            ("dropped", "dropped", "T2", None, 50, None),
            ("replaced", "replaced", "T3", "New", 50, 51),
            ("renamed", "dropped", "T5", None, 50, None),
            ("added", "added", None, "T5", None, 50),
        ],
    )


def test_delete_closes_validity_period_and_reinsert_opens_new_one(spark):
    change_events = [
        update(9, "T", 0, received=99),
        update(2, "T", 1),
        update(3, "T", 2, popularity=None),
        update(4, "T", 3, removed=True),
        update(5, "T", 4, popularity=1),
        update(6, "T", 4),
    ]
    history_df = updates.build_popularity_history(
        create_df(spark, schemas.TRACK_UPDATES, change_events * 2)
    )
    assert_same_rows(
        history_df.collect(),
        [("T", 50, timestamp_at(0), timestamp_at(3)), ("T", 50, timestamp_at(4), None)],
    )
