from math import nan

import pytest

from tests.comparison import assert_same_rows
from tests.rows import timestamp_at, create_df
from tracklore.operators import frequencies, profiling


@pytest.fixture
def df(spark):
    rows = [
        ("a", 1.0, True),
        ("a", 1.0, True),
        ("a", nan, False),
        ("", None, None),
        (None, 3.0, True),
    ]
    return create_df(spark, "name string, score double, flag boolean", rows)


def test_null_profile(df):
    expected = [
        ("name", "string", 5, 4, 1),
        ("score", "double", 5, 3, 2),
        ("flag", "boolean", 5, 4, 1),
    ]
    assert_same_rows(profiling.null_profile(df).collect(), expected)


def test_duplicate_counts_distinct_counts_and_value_range(df):
    assert tuple(profiling.count_duplicates(df, ["name"]).first()) == (5, 2)
    assert tuple(profiling.count_duplicates(df.limit(0), ["name"]).first()) == (0, 0)
    assert_same_rows(
        profiling.distinct_counts(df, ["name", "score"]).collect(),
        [("name", 2), ("score", 2)],
    )
    assert tuple(profiling.value_range(df, "score").first()) == (1.0, 3.0)


def test_sql_type_profile_measures_string_length_in_characters(spark):
    schema = "short string, long string, unknown string, number int, time timestamp_ntz, list array<int>"
    profile_df = profiling.sql_type_profile(
        create_df(
            spark, schema, [("🌙" * 255, " " * 256, None, 1, timestamp_at(0), [])]
        )
    )
    assert [
        (row.max_length, row.sql_type)
        for row in profile_df.orderBy("column_no").collect()
    ] == [
        (255, "VARCHAR(255)"),
        (256, "TEXT"),
        (None, "VARCHAR(255)"),
        (None, "BIGINT"),
        (None, "TIMESTAMP"),
        (None, "TEXT"),
    ]


@pytest.mark.parametrize("values", [[1, 1, 2], [1, None]])
def test_require_primary_key_rejects_duplicates_and_nulls(spark, values):
    with pytest.raises(ValueError, match="not a key"):
        profiling.require_primary_key(
            create_df(spark, "id int", [(value,) for value in values]), "id"
        )


def test_shares_and_rates_exclude_nulls(df):
    assert_same_rows(
        frequencies.value_shares(df, "flag").collect(),
        [(True, 3, 75.0), (False, 1, 25.0)],
    )
    rates_df = frequencies.group_rate(df, "name", "flag")
    assert_same_rows(rates_df.collect(), [("a", 3, 2, 200 / 3), ("", 1, 0, None)])


def test_count_fixed_values_includes_zero_counts(df):
    counts_df = frequencies.count_fixed_values(df, "name", ["z", "a"])
    assert_same_rows(counts_df.collect(), [(1, "z", 0, 3), (2, "a", 3, 3)])
