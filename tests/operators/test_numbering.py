import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows
from tests.rows import create_df
from tracklore.operators import numbering
from tracklore.operators.periods import build_validity_periods

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def gappy(spark):
    rng = random.Random(3)
    positions = [
        -(2**63),
        2**63 - 1,
        *range(1500),
        *rng.sample(range(2**50, 2**60), 500),
    ]
    rows = [
        (position, rng.choice(["hot", "hot", "cold", None]), rng.randrange(5))
        for position in positions
    ]
    return create_df(
        spark, "position bigint, key string, weight int", rng.sample(rows, len(rows))
    )


def test_row_ids_are_consecutive_despite_gaps_in_sort_key(gappy):
    numbered_df = numbering.dense_row_id(gappy, ["position"], "id")
    assert numbered_df.columns == ["id", *gappy.columns]
    assert [row.id for row in numbered_df.orderBy("position").collect()] == list(
        range(2002)
    )


def test_row_ids_are_stable_after_shuffle_output_loss(spark, gappy):
    numbered_df = (
        numbering.dense_row_id(gappy, ["weight"], "id")
        .select("id", "position")
        .repartition("position")
    )
    original_rows = sorted(numbered_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(numbered_df.collect()) == original_rows
    assert (
        "ReliableCheckpointRDD"
        in numbering.SortedPartitions(gappy, ["weight"])
        .rows.rdd.toDebugString()
        .decode()
    )


def test_dense_row_id_handles_empty_input(gappy):
    assert numbering.dense_row_id(gappy.limit(0), ["position"], "id").isEmpty()


def test_hot_key_is_spread_across_partitions(gappy):
    partition_sizes_df = (
        numbering.SortedPartitions(gappy, ["key", "position"])
        .rows.groupBy(numbering.SLICE)
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 2002 / 4


@pytest.mark.parametrize("order", [["key", "position"], ["position"]])
def test_running_totals_match_window_function(gappy, order):
    partitions = numbering.SortedPartitions(gappy, order)
    result_df = partitions.with_running_total(
        ["key"], col("weight"), "running", "total"
    )
    window = Window.partitionBy("key")
    weight_sum = F.sum("weight")
    expected_df = gappy.select(
        "position", weight_sum.over(window.orderBy("position")), weight_sum.over(window)
    )
    assert_same_rows(
        result_df.select("position", "running", "total").collect(),
        expected_df.collect(),
    )


@pytest.mark.parametrize("chance_of_change", [0.0, 0.003, 0.05, 0.9])
def test_validity_periods_span_partition_boundaries(spark, chance_of_change):
    rng, rows, expected = random.Random(5), [], []
    for key, row_count in {"hot": 1500, "warm": 300, "single": 1}.items():
        states = [1]
        for _ in range(row_count - 1):
            states.append(
                rng.choice([1, 2, None])
                if rng.random() < chance_of_change
                else states[-1]
            )
        rows += [(key, time, state) for time, state in enumerate(states)]
        starts = [
            next(run) for _, run in groupby(enumerate(states), key=lambda pair: pair[1])
        ]
        ends = [time for time, _ in starts[1:]] + [None]
        expected += [
            (key, state, time, end) for (time, state), end in zip(starts, ends)
        ]
    df = create_df(
        spark, "key string, time int, state int", rng.sample(rows, len(rows))
    )
    assert_same_rows(
        build_validity_periods(df, "key", "time", "state").collect(), expected
    )
