from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import create_map, lit, spark_partition_id

from tests.llm.corpora import create_corpus, with_conflicting_columns
from tracklore.llm.queries import document_shards
from tracklore.llm.sharding import assign_shards, shard_for_key


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_follow_weights_and_rebalancing_is_minimal(spark):
    weight_configs = [1, 2, 0, 5], [1, 2, 0, 5, 2], [1, 0, 0, 5]
    rows = (
        spark.range(40_000)
        .select(*[shard_for_key("id", weights) for weights in weight_configs])
        .collect()
    )
    sizes = Counter(row[0] for row in rows)
    assert [sizes[shard] for shard in range(4)] == pytest.approx(
        [5000, 10_000, 0, 25_000], rel=0.05
    )
    assert {after_add for before, after_add, _ in rows if after_add != before} == {4}
    assert {before for before, _, after_drain in rows if after_drain != before} == {1}


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        shard_for_key("id", weights)


def test_slots_are_independent_of_partitioning(spark, settings):
    df = spark.range(2000)
    expected = sorted(assign_shards(df, "id", [1] * 5).collect())
    settings({"spark.sql.shuffle.partitions": "3"})
    assert sorted(assign_shards(df.repartition(7), "id", [1] * 5).collect()) == expected
    assert_contiguous_slots(expected)


def test_hot_key_slot_assignment_is_spread_across_tasks(spark, many_partitions):
    sharded_df = assign_shards(
        spark.range(4000).withColumn("key", lit("hot")), "key", [1] * 5
    )
    rows = sharded_df.withColumn("task", spark_partition_id()).collect()
    assert_contiguous_slots(rows)
    assert max(Counter(row.task for row in rows).values()) < 1200


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (2, "long " * 500_000),
        (3, "twice"),
        (3, "twice"),
    ]
    docs = with_conflicting_columns(create_corpus(spark, rows)).withColumn(
        "tags", create_map(lit("a"), lit(1))
    )
    sharded_df = assign_shards(docs, "doc_id", [1] * 4)
    actual = sharded_df.collect()
    assert sharded_df.columns == docs.columns and {row.part for row in actual} == {
        "mine"
    }
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert len({(row.doc_id, row.shard) for row in actual}) == 4
    assert_contiguous_slots(actual)
    assert assign_shards(create_corpus(spark, []), "doc_id", [1]).isEmpty()


def test_adding_shard_moves_documents_only_to_new_shard(spark, tables):
    rows = document_shards(spark, tables("sf0.01")).collect()
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(24))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}
