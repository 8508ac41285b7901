"""Approximate profiling and sampling, for tables where the exact operators are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from tracklore.operators.frequencies import union_with_label
from tracklore.operators.numbering import SortedPartitions
from tracklore.operators.statistics import QUARTILES, unpivot_features

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_DISTINCT_SKETCH_BITS = 14


def approx_distinct_counts(
    df: DataFrame, key_col: str, column_aliases: dict[str, str]
) -> DataFrame:
    """Return the exact ``row_count`` and approximate distinct counts per non-null key and overall.

    ``column_aliases`` maps each counted column to its output name. The grand total row has a null
    key; it merges the per-group sketches instead of rescanning the input.
    """
    # Hash the values first because the sketch would skip empty strings.
    sketches = [
        hll_sketch_agg(
            when(col(name).isNotNull(), xxhash64(name)), _DISTINCT_SKETCH_BITS
        ).alias(name)
        for name in column_aliases
    ]
    sketches_df = df.groupBy(key_col).agg(count("*").alias("row_count"), *sketches)
    merge_aggs = [
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(alias)
            for name, alias in column_aliases.items()
        ],
    ]
    per_key_df = (
        sketches_df.filter(col(key_col).isNotNull()).groupBy(key_col).agg(*merge_aggs)
    )
    return per_key_df.unionByName(
        sketches_df.agg(*merge_aggs), allowMissingColumns=True
    )


def approx_quartiles(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return ``value_count`` and approximate quartiles (not interpolated) per group and feature."""
    sketch = percentile_approx("value", list(QUARTILES.values()), int(1 / rank_error))
    quartiles = [
        col("sketch")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return (
        unpivot_features(df, features, keep=keys)
        .groupBy(*keys, "feature")
        .agg(count("*").alias("value_count"), sketch.alias("sketch"))
        .select(*keys, "feature", "value_count", *quartiles)
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Count the strings that make up at least a ``min_support`` fraction of a column's non-null rows.

    A fixed-size sketch finds at most ``2 / min_support`` candidates per column, with no false
    negatives. A second pass counts only those, so rare values are never shuffled.
    """
    value_dfs = {
        name: df.select(col(name).alias("label")).na.drop() for name in columns
    }
    candidate_dfs = {
        name: labels_df.stat.freqItems(["label"], min_support / 2).selectExpr(
            "explode(label_freqItems) AS label", "true AS is_candidate"
        )
        for name, labels_df in value_dfs.items()
    }
    return (
        union_with_label("column_name", value_dfs)
        .join(
            broadcast(union_with_label("column_name", candidate_dfs)),
            ["column_name", "label"],
            "left",
        )
        .groupBy("column_name", expr("if(is_candidate, label, NULL) AS label"))
        .agg(count("*").alias("row_count"))
        .withColumn(
            "total_values", F.sum("row_count").over(Window.partitionBy("column_name"))
        )
        .filter(
            col("label").isNotNull()
            & (col("row_count") / col("total_values") >= min_support)
        )
    )


def stratified_sample(
    df: DataFrame, key_col: str, id_col: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample one in ``one_in`` rows per group, rounded up, and add the group size as ``group_rows``.

    Rows with the lowest ``id_col`` hashes are selected, so the result is independent of partitioning.
    """
    partitions = SortedPartitions(df, [key_col, xxhash64(lit(seed), id_col), id_col])
    ranked_df = partitions.with_running_total([key_col], lit(1), "_draw", "group_rows")
    return ranked_df.filter(f"(_draw - 1) * {one_in} < group_rows").select(
        *df.columns, "group_rows"
    )
