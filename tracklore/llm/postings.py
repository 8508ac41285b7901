"""Self-joins within heavily skewed posting lists, where one list may hold a third of all rows.

A posting is a row with a ``token`` and an ``entry`` struct. Postings with the same token form a posting list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tracklore.llm.execution import broadcast_if_small, store
from tracklore.operators.joins import skew_join
from tracklore.operators.layout import force_shuffle_join, repartition_by_keys

TILE_SIZE = 256


def tiled_self_join(
    probes: DataFrame, targets: DataFrame, condition: Column, side: int = TILE_SIZE
) -> DataFrame:
    """Pair each probe ``entry`` with every ``other`` entry in its posting list that satisfies the condition.

    Both sides of a list are hashed into buckets of about ``side`` entries, and each pair of buckets
    (a tile) gets its own join key. The condition is evaluated inside the join, so pairs that fail
    it are never materialized.
    """
    all_tokens = probes.selectExpr("token", "true AS probes").union(
        targets.selectExpr("token", "false")
    )
    bucket_counts = all_tokens.groupBy("token").agg(
        ceil(count_if("probes") / side).alias("rows"),
        ceil(count_if(~col("probes")) / side).alias("columns"),
    )
    bucket_counts = broadcast_if_small(
        store(bucket_counts.filter("rows > 0 AND columns > 0"))
    )

    def replicate_to_tiles(
        postings: DataFrame, hash_axis: str, replicate_axis: str, entry_alias: str
    ) -> DataFrame:
        replicated = skew_join(postings, bucket_counts, "token").select(
            "token",
            pmod(xxhash64("entry"), col(hash_axis)).alias(hash_axis),
            explode(sequence(lit(0), col(replicate_axis) - 1)).alias(replicate_axis),
            col("entry").alias(entry_alias),
        )
        return force_shuffle_join(
            repartition_by_keys(replicated, "token", "rows", "columns")
        )

    left = replicate_to_tiles(probes, "rows", "columns", "entry")
    right = replicate_to_tiles(targets, "columns", "rows", "other")
    return (
        left.join(right, ["token", "rows", "columns"])
        .filter(condition)
        .select("entry", "other")
    )
