from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.comparison import assert_same_rows
from tests.rows import collect_column, get_executed_plan, create_df
from tracklore.operators import fan_out, joins
from tracklore.operators.cleaning import SchemaError


def test_skew_join_splits_hot_key_when_plain_join_does_not(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    facts_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS v"
    )
    counts_df = spark.range(60_000).groupBy(col("id").alias("key")).count()
    assert "skew=true" not in get_executed_plan(
        facts_df.join(counts_df, "key").groupBy("key").agg(F.max("v"), F.max("count"))
    )
    result_df = (
        joins.skew_join(facts_df, counts_df, "key")
        .groupBy("key")
        .agg(F.max("v"), F.max("count"))
    )
    assert "skew=true" in get_executed_plan(result_df)


def test_many_to_many_join_matches_plain_left_join_with_right_side_skew(spark):
    left_df = create_df(
        spark,
        "key string, id int",
        [("hot", 1), ("hot", 2), ("cold", 3), ("alone", 4), (None, 5)],
    )
    keys = ["hot"] * 300 + ["unwanted"] * 90 + [None] * 9 + ["cold"] * 2
    right_df = create_df(spark, "other int, key string", enumerate(keys))
    joined_df = fan_out.many_to_many_left_join(left_df, right_df, "key")
    assert_same_rows(
        joined_df.collect(), left_df.join(right_df, "key", "left").collect()
    )


def test_numbered_join_keeps_order_and_spreads_two_sided_skew_across_partitions(
    spark, many_partitions
):
    left_df = spark.range(30, numPartitions=1).selectExpr(
        "id AS a", "if(id < 3, 0, id) AS key"
    )
    right_df = spark.range(6400, numPartitions=1).selectExpr("-id AS b", "0L AS key")
    result = fan_out.numbered_left_join(
        left_df, right_df, "key", ["a"], ["b"], "number"
    )
    rows = result.rows.withColumn("task", spark_partition_id()).collect()
    assert result[1:] == (30, 6400, 3 * 6400 + 27)
    assert [row.number for row in sorted(rows, key=lambda row: (row.a, row.b))] == list(
        range(result.joined_count)
    )
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4


def test_mismatched_join_key_types_raise_schema_error(spark):
    with pytest.raises(SchemaError, match="same type"):
        joins.skew_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id"
        )


def test_normalized_join_is_many_to_many_and_never_matches_null_keys(spark):
    left_df = create_df(
        spark, "id int, title string", [(1, "One"), (2, None), (3, "Two")]
    )
    right_df = create_df(
        spark,
        "id int, nominee string",
        [(7, " ONE\t"), (8, "one"), (9, None), (10, "none")],
    )
    joined_df = fan_out.normalized_left_join(
        left_df, right_df, "title", "nominee", ("_song", "_award")
    )
    assert_same_rows(
        joined_df.select("id_song", "id_award").collect(),
        [(1, 7), (1, 8), (2, None), (3, None)],
    )


def test_lookup_uses_first_match_even_if_value_is_null(spark):
    left_df = create_df(
        spark, "id int, artists string", enumerate(["Ana, Bo", "Ana;Bo", "bo", None])
    )
    profiles = [
        (1, "ANA", 10),
        (2, "ana", 99),
        (3, "Bo", None),
        (4, "Bo", 5),
        (0, None, 1),
    ]
    right_df = create_df(spark, "position int, name string, followers int", profiles)
    result_df = joins.first_token_lookup(
        left_df, right_df, "artists", "name", ["followers"], "position"
    )
    assert collect_column(result_df, "followers", "id") == [10, None, None, None]


def test_top_k_semi_join_breaks_ties_by_lowest_value(spark):
    df = create_df(
        spark, "id int, genre string", enumerate(["c", "c", "b", "a", None, None, None])
    )
    assert collect_column(joins.top_k_semi_join(df, "genre", 2), "id") == [0, 1, 3]
