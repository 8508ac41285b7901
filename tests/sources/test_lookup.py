import json
import uuid

import pytest

from tests.rows import create_df
from tracklore.plans.artists import extract_lookup_results
from tracklore.sources.lookup import (
    CallPolicy,
    LiveService,
    Response,
    call_service,
    call_with_retries,
    build_batches,
)


@pytest.mark.parametrize(
    "answers, status, pauses",
    [
        ([Response(200)], 200, []),
        ([Response(404)], 404, []),
        (
            [
                Response(429, retry_after="12"),
                Response(429, retry_after="Sat, 29 Mar"),
                Response(200),
            ],
            200,
            [12, 5],
        ),
        ([ConnectionError(), Response(503), Response(200)], 200, [1, 0]),
        ([Response(500), TimeoutError(), Response(429)], 429, [0, 1, 5]),
    ],
)
def test_retries_respect_retry_after_and_max_attempts(answers, status, pauses):
    outcomes, sleep_calls = iter(answers), []

    def fetch(_ids):
        outcome = next(outcomes)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    response, attempts = call_with_retries(fetch, ["a"], 3, sleep_calls.append)
    assert (response.http_status, attempts, sleep_calls) == (
        status,
        len(answers),
        pauses,
    )


def test_batches_contain_distinct_ids_in_source_order(spark, many_partitions):
    ids = [f"id{100 - i}" for i in range(101)]
    df = create_df(
        spark,
        "position bigint, id string",
        [(n * 2**40, id_) for n, id_ in enumerate([*ids, None, *ids])],
    )
    batches = build_batches(df, "id", "position", 50).orderBy("call_id").collect()
    assert batches == [(1, ids[:50]), (2, ids[50:100]), (3, ids[100:])]


def test_call_policy_rejects_oversized_batches():
    with pytest.raises(ValueError):
        CallPolicy(batch_size=51)


def test_max_in_flight_limits_partition_count(spark):
    batches_df = spark.range(0, 40, numPartitions=20).selectExpr(
        "id AS call_id", "array('x') AS requested_ids"
    )
    assert (
        call_service(
            batches_df, lambda ids: Response(200), CallPolicy(max_in_flight=3)
        ).rdd.getNumPartitions()
        == 3
    )


def test_failing_batch_is_isolated_and_calls_are_not_recomputed(
    spark, warehouse, tmp_path
):
    trace_dir = tmp_path / "trace"
    trace_dir.mkdir()

    def fetch(ids):
        (trace_dir / f"{ids[0]}.{uuid.uuid4().hex}").touch()
        entries = [{"artists": [{"id": f"of {track_id}"}]} for track_id in ids]
        return (
            Response(500)
            if "c" in ids
            else Response(200, json.dumps({"tracks": entries}))
        )

    service = LiveService({"tracks": fetch}, warehouse, CallPolicy(batch_size=2))
    calls_df = service.calls(
        "tracks", create_df(spark, "n int, id string", enumerate("abcde")), "id", "n"
    )
    for log_df in (calls_df, warehouse.read("tracks_calls")):
        assert extract_lookup_results(log_df).orderBy("track_id").collect() == [
            ("a", 1, 1, 200, "of a"),
            ("b", 1, 1, 200, "of b"),
            ("c", 2, 3, 500, None),
            ("d", 2, 3, 500, None),
            ("e", 3, 1, 200, "of e"),
        ]
    assert sorted(file.stem for file in trace_dir.iterdir()) == list("accce")
