from math import nan

import pytest
from pyspark.sql.functions import col, lit

from tests.rows import collect_column, create_df
from tracklore import schemas
from tracklore.operators import cleaning


@pytest.fixture
def df(spark):
    rows = [
        (1, "a", 1.0, True),
        (2, None, 2.0, None),
        (3, "", nan, False),
        (4, "NA", None, False),
    ]
    return create_df(spark, "id int, name string, score double, flag boolean", rows)


def test_schema_error_lists_missing_columns(df):
    with pytest.raises(cleaning.SchemaError, match="Songs lacks the columns x, y"):
        cleaning.require_columns(df, ["id", "x", "y"], "Songs")


def test_only_strict_drop_rejects_missing_columns(df):
    assert cleaning.drop_if_present(df, ["name", "absent"]).columns == [
        "id",
        "score",
        "flag",
    ]
    with pytest.raises(cleaning.SchemaError):
        cleaning.drop_strict(df, ["name", "absent"])


def test_rename_rejects_duplicate_column_names(df):
    assert (
        cleaning.rename_columns(df, {"name": "title", "absent": "x"}).columns[1]
        == "title"
    )
    with pytest.raises(cleaning.SchemaError):
        cleaning.rename_columns(df, {"name": "id"})


def test_missing_or_invalid_optional_table_returns_empty_df_with_schema(spark, df):
    for invalid_df in (None, df):
        selected_df = cleaning.select_required(spark, invalid_df, schemas.FOLLOWERS)
        assert selected_df.schema == schemas.FOLLOWERS and selected_df.isEmpty()


def test_select_numeric_excludes_booleans(df):
    assert cleaning.select_numeric(df).columns == ["id", "score"]
    assert cleaning.select_numeric(df, exclude=["id"]).columns == ["score"]


def test_nan_is_missing_but_empty_string_is_not(df):
    assert collect_column(cleaning.drop_incomplete_rows(df), "id") == [1]
    assert collect_column(cleaning.drop_null_keys(df, ["name"]), "id") == [1, 3, 4]
    assert collect_column(cleaning.filter_null_rows(df, "score"), "id") == [3, 4]


def test_comparison_filters_exclude_missing_values(df):
    assert collect_column(cleaning.filter_compare(df, ("score", ">", 1)), "id") == [2]
    assert collect_column(
        cleaning.filter_compare(df, ("name", "!=", "a"), ("flag", "==", False)), "id"
    ) == [3, 4]
    assert collect_column(cleaning.filter_in_list(df, "name", ["a", ""]), "id") == [
        1,
        3,
    ]


def test_fills_nulls_and_replaces_values(df):
    filled_df = cleaning.fill_defaults(df, {"name": "?", "flag": False, "absent": 0})
    assert tuple(filled_df.filter("id = 2").first()) == (2, "?", 2.0, False)
    coalesced_df = cleaning.fill_from_column(
        df.withColumn("other", lit("x")), "name", "other", col("id") < 4
    )
    assert collect_column(coalesced_df, "name", "id") == ["a", "x", "", "NA"]
    assert collect_column(
        cleaning.replace_values(df, "name", {"A": "b", "NA": "c"}), "name", "id"
    ) == ["a", None, "", "c"]
