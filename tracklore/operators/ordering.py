"""Deterministic deduplication and ordering.

Spark does not guarantee row order, so every operator that chooses between rows takes an
explicit ordering.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tracklore.functions.text import sql_name
from tracklore.operators.cleaning import drop_null_keys, unique_column_name

Order = Sequence[Column | str]


def deduplicate_rows(df: DataFrame, position_col: str) -> DataFrame:
    """Deduplicate on all columns except ``position_col``, keeping the first row. Nulls compare equal."""
    value_cols = [column for column in df.columns if column != position_col]
    return (
        df.groupBy(*value_cols)
        .agg(F.min(position_col).alias(position_col))
        .selectExpr(*map(sql_name, df.columns))
    )


def distinct_keys(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return drop_null_keys(df, [column]).select(column).distinct()


def first_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark pushes the window group limit below the shuffle, so a hot key sends at most
    ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group."""
    rank_col = unique_column_name(df, "_nth")
    return first_n_per_group(df, keys, order_by, 1, rank_col).drop(rank_col)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row of each group, treating nulls in ``order_by`` as earliest."""
    return keep_first(df, keys, [desc(column) for column in order_by])


def keep_max_per_group(
    df: DataFrame, keys: Sequence[str], score_col: str, tie_breakers: Order
) -> DataFrame:
    """Return the highest-scoring row of each group, resolving ties by ``tie_breakers``."""
    return keep_first(df, keys, [desc(score_col), *tie_breakers])


def sort_by_value(df: DataFrame, value_col: str, tie_breakers: Order) -> DataFrame:
    """Sort by ``value_col`` descending, nulls last."""
    return df.orderBy(desc(value_col), *tie_breakers)


def restore_order(df: DataFrame, position_col: str) -> DataFrame:
    """Sort rows back into source order."""
    return df.orderBy(position_col)


def head_rows(df: DataFrame, position_col: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in source order. Each task keeps only ``n``, avoiding a full sort."""
    return restore_order(df, position_col).limit(n)


def top_k_rows(df: DataFrame, value_col: str, tie_breakers: Order, k: int) -> DataFrame:
    """Return the ``k`` rows with the highest value, with their 1-based rank prepended as ``place``."""
    rank = F.row_number().over(Window.orderBy(desc(value_col), *tie_breakers))
    return (
        sort_by_value(df, value_col, tie_breakers)
        .limit(k)
        .select(rank.alias("place"), "*")
    )
