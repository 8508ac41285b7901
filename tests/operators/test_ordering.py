import pytest

from tests.rows import collect_column, get_executed_plan, create_df
from tracklore.operators import ordering


@pytest.fixture
def df(spark):
    rows = [
        (9, "a", 1),
        (2, "a", 1),
        (5, "a", 7),
        (7, "a", 7),
        (3, None, None),
        (4, None, None),
        (8, "b", None),
    ]
    return create_df(spark, "position bigint, key string, score int", rows).repartition(
        4
    )


def test_deduplicate_rows_keeps_first_occurrence(df):
    assert collect_column(ordering.deduplicate_rows(df, "position"), "position") == [
        2,
        3,
        5,
        8,
    ]


def test_distinct_keys_excludes_null(df):
    assert collect_column(ordering.distinct_keys(df, "key"), "key") == ["a", "b"]


def test_keeps_first_last_and_max_row_per_group(df):
    assert collect_column(
        ordering.keep_first(df, ["key"], ["position"]), "position"
    ) == [2, 3, 8]
    assert collect_column(
        ordering.keep_last(df, ["key"], ["score", "position"]), "position"
    ) == [4, 7, 8]
    assert collect_column(
        ordering.keep_max_per_group(df, ["key"], "score", ["position"]), "position"
    ) == [3, 5, 8]


def test_keep_first_applies_partial_group_limit_before_shuffle(df):
    plan = get_executed_plan(ordering.keep_first(df, ["key"], ["position"]))
    exchange_child = plan.split("Exchange hashpartitioning", 1)[1].splitlines()[1]
    assert "WindowGroupLimit" in exchange_child and "Partial" in exchange_child


def test_sort_and_limit_return_rows_in_order(df):
    def collect_positions(result_df):
        return [row.position for row in result_df.collect()]

    assert collect_positions(ordering.sort_by_value(df, "score", ["position"])) == [
        5,
        7,
        2,
        9,
        3,
        4,
        8,
    ]
    assert collect_positions(ordering.restore_order(df, "position")) == [
        2,
        3,
        4,
        5,
        7,
        8,
        9,
    ]
    assert collect_positions(ordering.head_rows(df, "position", 2)) == [2, 3]


def test_top_k_rows_avoids_global_sort(df):
    top_df = ordering.top_k_rows(df.filter("rand() < 2"), "score", ["position"], 3)
    assert collect_column(top_df, "position", "place") == [5, 7, 2]
    assert "TakeOrderedAndProject" in get_executed_plan(top_df)
