import pytest

from tests.comparison import assert_same_rows
from tests.rows import get_executed_plan, nomination, create_df
from tracklore import schemas
from tracklore.operators.cleaning import SchemaError
from tracklore.plans import award_reports, awards
from tracklore.queries.inputs import Inputs
from tracklore.sources.tables import default_excluded_categories

EXCLUDED_CATEGORY = "Best New Classical Artist"


def test_validation_assigns_artist_or_drop_reason_to_every_nomination(spark):
    rows = [
        nomination(0, artist="", workers="(Bo)"),
        nomination(1, artist="(Various Artists)"),
        nomination(2, artist=None),
        nomination(3, artist=None, category=None),
        nomination(4, artist=None, category=EXCLUDED_CATEGORY, workers="Bo, conductor"),
        nomination(5, category=EXCLUDED_CATEGORY),
        nomination(6, artist=None, category=EXCLUDED_CATEGORY),
        nomination(7, artist=None, workers="P, producer"),
        nomination(8, nominee=None),
    ]
    validated_df = awards.validate_nominations(
        create_df(spark, schemas.AWARDS, rows), default_excluded_categories(spark)
    )
    valid_artists = dict(
        awards.get_valid_nominations(validated_df)
        .select("award_row", "artist")
        .collect()
    )
    drop_reasons = dict(
        awards.get_rejected_nominations(validated_df)
        .select("award_row", "drop_reason")
        .collect()
    )
    assert valid_artists == {
        0: "",
        1: "Various Artists",
        2: "One",
        3: "One",
        4: "Bo",
        5: "Ana",
    }
    assert drop_reasons == {6: "excluded_category", 7: "no_artist", 8: "no_nominee"}


def test_missing_column_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="img"):
        awards.clean_awards(
            create_df(spark, schemas.AWARDS, []).drop("img"),
            default_excluded_categories(spark),
        )


def test_cleaning_plan_prunes_columns_and_avoids_shuffles_and_python_udfs(
    spark, tables
):
    plan = get_executed_plan(Inputs(spark, tables("sf0.001")).nominations())
    assert not any(
        fragment in plan for fragment in ("hashpartitioning", "Python", "img#")
    )
    assert "IsNotNull(nominee)" in plan


def test_analysis_nominations_deduplicates_before_trimming(spark):
    rows = [
        nomination(3, nominee="Bo", category="Best New Artist", artist=None),
        nomination(
            4,
            nominee="Bo",
            category="Best New Artist",
            artist="Bo",
            title="Another ceremony",
        ),
        nomination(5, year=None, artist=None),
        nomination(6, year=None, artist=None, nominee="One "),
    ]
    assert_same_rows(
        awards.analysis_nominations(create_df(spark, schemas.AWARDS, rows)).collect(),
        [
            (3, 2000, "Best New Artist", "Bo", "Bo", False),
            (5, None, "Best Song", "One", None, False),
            (6, None, "Best Song", "One", None, False),
        ],
    )


def test_credited_people_are_counted_once_per_nomination_and_role(spark):
    rows = [
        nomination(
            1, workers="Ana & Bo, Ana, Producers ; Cy; Di, (Ed, mixer)", winner=True
        ),
        nomination(2, workers="Ana, producers", winner=None),
    ]
    assert_same_rows(
        awards.summarize_credited_people(
            create_df(spark, schemas.AWARDS, rows)
        ).collect(),
        [
            ("Ana", "producers", 2, 1),
            ("Bo", "producers", 1, 1),
            ("Cy", "unstated", 1, 1),
            ("Di", "unstated", 1, 1),
        ],
    )


def test_null_outcomes_count_as_nominations_but_are_excluded_from_win_rate(spark):
    outcomes = [
        ("Ana", True),
        ("Ana", False),
        ("Ana", None),
        ("Bo", None),
        ("Bo", None),
        ("Cy", True),
    ]
    rows = [
        nomination(i, year=i, category="Song Of The Year", artist=artist, winner=won)
        for i, (artist, won) in enumerate(outcomes)
    ]
    rates_df = award_reports.major_category_win_rate(
        create_df(spark, schemas.AWARDS, rows), k=2
    )
    assert_same_rows(
        rates_df.collect(), [(1, "Ana", 3, 1, 50.0), (2, "Bo", 2, 0, None)]
    )
