"""Counts, percentages and rates per value. Partial aggregation keeps hot values from causing skew."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    try_divide,
)

from tracklore.operators.cleaning import drop_null_keys, filter_in_list
from tracklore.operators.ordering import top_k_rows


def value_counts(df: DataFrame, column: str, count_col: str = "row_count") -> DataFrame:
    """Count the rows for each non-null value."""
    return drop_null_keys(df, [column]).groupBy(column).agg(count("*").alias(count_col))


def with_shares(counts: DataFrame) -> DataFrame:
    """Add ``share_pct``: each ``row_count`` as a percentage of the total."""
    total = counts.agg(F.sum("row_count")).scalar()
    return counts.withColumn("share_pct", col("row_count") * 100.0 / total)


def value_shares(df: DataFrame, column: str) -> DataFrame:
    """Return ``row_count`` and ``share_pct`` for each non-null value."""
    return with_shares(value_counts(df, column))


def count_fixed_values(
    df: DataFrame, column: str, values: Sequence[Any], count_col: str = "row_count"
) -> DataFrame:
    """Count the rows for each of ``values``, returning 0 for values that do not occur.

    ``place`` is the value's one-based position in the list, and ``total`` is the sum of the counts.
    """
    counts = array(*[count_if(col(column) == value) for value in values])
    return (
        filter_in_list(df, column, values)
        .agg(counts.alias("tallies"), count("*").alias("total"))
        .select(posexplode("tallies").alias("index", count_col), "total")
        .select(
            (col("index") + 1).alias("place"),
            get(lit(list(values)), "index")
            .cast(df.schema[column].dataType)
            .alias(column),
            count_col,
            "total",
        )
    )


def group_rate(df: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Return ``row_count``, ``true_count`` and ``true_pct`` of a boolean column per non-null key."""
    return (
        drop_null_keys(df, [key])
        .groupBy(key)
        .agg(
            count("*").alias("row_count"),
            count_if(flag_col).alias("true_count"),
            try_divide(count_if(flag_col) * 100.0, count(flag_col)).alias("true_pct"),
        )
    )


def top_k_frequent(
    df: DataFrame, column: str, k: int, count_col: str = "row_count"
) -> DataFrame:
    """Return the ``k`` most frequent non-null values with their rank (``place``) and count.

    Ties are broken by ascending value.
    """
    return top_k_rows(value_counts(df, column, count_col), count_col, [column], k)


def union_with_label(label_col: str, dfs_by_label: dict[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, prepending a column that identifies each row's source."""
    result, *remaining_dfs = [
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    ]
    for other in remaining_dfs:
        result = result.unionByName(other)
    return result
