"""Verify that every built-in query with a SQL definition returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tracklore.queries.definitions import get_query_sql, has_definition
from tracklore.queries.registry import QUERIES
from tracklore.storage.scratch import pin, pin_as_table

FORBIDDEN_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in FORBIDDEN_PLAN_OPERATORS if operator in plan]
    return df


def check(spark, name, folder):
    assert_matches_sql(
        assert_scalable(QUERIES[name](spark, folder)), get_query_sql(name), folder
    )


@pytest.fixture(scope="module", autouse=True)
def stored_plans_are_checked(spark):
    """Check the plan before each checkpoint or write, since materializing a result truncates its lineage."""
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "checkpoint", lambda df: checkpoint(assert_scalable(df))
        )
        patch.setattr(
            df_class, "write", property(lambda df: write(assert_scalable(df)))
        )
        yield


@pytest.mark.parametrize("store", [pin, pin_as_table])
def test_forbidden_operator_is_detected_before_materialization(spark, store):
    with pytest.raises(AssertionError):
        store(spark.range(2).crossJoin(spark.range(2).toDF("other")))


@pytest.fixture(scope="module")
def checks(request, spark, tables, rough_tables):
    """Yield a future per selected check. They run concurrently because each mostly waits on tiny stages."""
    # Results must not depend on the session time zone, even across a daylight saving transition.
    new_york_session = spark.newSession()
    new_york_session.conf.set("spark.sql.session.timeZone", "America/New_York")
    folders = {"sample": tables("sf0.01"), "rough": rough_tables}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["data"]): pool.submit(
            check, new_york_session, case["name"], folders[case["data"]]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "rough"])
@pytest.mark.parametrize("name", list(filter(has_definition, QUERIES)))
def test_query_matches_sql_definition(checks, name, data):
    checks[name, data].result()
