from tests.rows import make_call, collect_column, create_df
from tracklore import schemas
from tracklore.functions.responses import (
    is_successful_response,
    parse_response_entries,
    retry_delay_seconds,
)


def evaluate_on_calls(spark, expression, calls):
    return collect_column(
        create_df(spark, schemas.CALLS, calls).withColumn("result", expression),
        "result",
        "call_id",
    )


def test_parsing_requires_success_status_and_valid_json_with_entry_list(spark):
    # Synthetic response bodies that are deliberately malformed or lack the expected list.
    invalid_bodies = [
        None,
        "",
        "{}",
        "null",
        "<html>",
        '{"tracks":[{"artists":[]}',
        '{"tracks":[]} x',
        '{"tracks":[]}}',
        '{"tracks":[]},{}',
        "{'tracks':[]}",
        '{"tracks":{}}',
        '[{"tracks":[]}]',
        '{"Tracks":[]}',
        '{"tracks":[]},"x":1',
        '{"tracks":[]}]',
        '{"tracks":[]},{"seal":0}]',
        '{"tracks":[],"x":NaN}',
        '{"tracks":[],"x":1,"x":2',
        '{"tracks":[{"artists":[1 2]}],"x":1,"x":2}',
        '{"tracks":[],"x":"a\nb"}',
    ]
    calls = [
        make_call(call_id, 0, [], body)
        for call_id, body in enumerate([' {"tracks":[]}\n', *invalid_bodies])
    ]
    calls.append(make_call(99, 0, [], {"tracks": []}, status=500))
    assert evaluate_on_calls(spark, parse_response_entries("tracks"), calls) == [
        [],
        *[None] * (len(invalid_bodies) + 1),
    ]


def test_accepts_duplicate_json_keys(spark):
    body = '{"x":1,"tracks":[{"artists":[{"id":"a","y":1,"y":2}]},null],"x":2}'
    assert evaluate_on_calls(
        spark, parse_response_entries("tracks"), [make_call(1, 0, [], body)]
    ) == [[([("a",)],), None]]
    assert evaluate_on_calls(
        spark, is_successful_response("tracks"), [make_call(1, 0, [], body)]
    ) == [True]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    body = {
        "artists": [
            {"id": "a", "followers": 5, "genres": "pop"},
            "text",
            {"id": "b", "popularity": 3},
        ]
    }
    [[first, second, third]] = evaluate_on_calls(
        spark, parse_response_entries("artists"), [make_call(1, 0, [], body)]
    )
    assert (first.id, first.followers, first.genres) == ("a", None, None)
    assert second is None
    assert (third.id, third.popularity) == ("b", 3)


def test_retry_delay_seconds(spark):
    cases = [
        (429, "12", 12),
        (429, None, 5),
        (429, "12\n", 5),
        (429, "١٢", 5),
        (429, "1" * 10, 5),
    ]
    cases += [(None, None, 1), (503, "9", 0), (200, None, 0)]
    calls = [
        make_call(call_id, 0, [], None, status, retry_after=retry_after)
        for call_id, (status, retry_after, _) in enumerate(cases)
    ]
    assert evaluate_on_calls(spark, retry_delay_seconds(), calls) == [
        seconds for _, _, seconds in cases
    ]
