"""Joins on names and other heavily skewed keys."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from tracklore.functions.text import first_token, normalize_key, sql_name
from tracklore.operators.cleaning import (
    SchemaError,
    find_missing_columns,
    unique_column_name,
)
from tracklore.operators.frequencies import top_k_frequent
from tracklore.operators.ordering import keep_first

log = logging.getLogger(__name__)


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution can always split skewed partitions.

    Spark broadcasts a side that it finds to be small, and otherwise splits oversized partitions.
    However, it skips the split when an adjacent aggregate or window reuses the join's shuffle,
    which is the usual case: one side is reduced to one row per key and joined on that key. Adding
    the key's hash to the join keys forces a separate shuffle for the join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched_keys := [
        key for key in keys if left_types.get(key) != right_types.get(key)
    ]:
        raise SchemaError(
            f"Join keys need the same type on both sides: {', '.join(mismatched_keys)}"
        )
    hash_col = unique_column_name(right, unique_column_name(left, "_key_hash"))
    left, right = (side.withColumn(hash_col, xxhash64(*keys)) for side in (left, right))
    return left.join(right, [hash_col, *keys], how).drop(hash_col)


def first_per_normalized_name(
    df: DataFrame,
    name_col: str,
    position_col: str,
    value_cols: Sequence[str],
    key_col: str,
) -> DataFrame:
    """Return the first row's values per normalized name, with that name as ``key_col``.

    The first row is used even if its values are null. Rows with a null name are dropped.
    """
    keyed_df = df.filter(col(name_col).isNotNull()).withColumn(
        key_col, normalize_key(name_col)
    )
    return keep_first(keyed_df, [key_col], [position_col]).select(key_col, *value_cols)


def first_token_lookup(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    value_cols: Sequence[str],
    position_col: str,
    delimiter: str = ",",
) -> DataFrame:
    """Add ``value_cols`` from the first right row that matches the first token of ``left_on``.

    Join keys are normalized on both sides. The join never fans out; unmatched rows get nulls.
    """
    lookup_df = first_per_normalized_name(
        right, right_on, position_col, value_cols, "_folded"
    )
    keyed_df = left.withColumn(
        "_folded", normalize_key(first_token(left_on, delimiter))
    )
    return skew_join(keyed_df, lookup_df, "_folded", "left").drop("_folded")


def top_k_semi_join(df: DataFrame, column: str, k: int) -> DataFrame:
    """Keep rows whose value is among the ``k`` most frequent, broadcasting only those ``k`` values.

    The input is scanned twice, so materialize it first if it is expensive to compute.
    """
    top_values_df = broadcast(top_k_frequent(df, column, k).select(column))
    return df.join(top_values_df, column, "left_semi").selectExpr(
        *map(sql_name, df.columns)
    )


def check_optional_join_input(
    df: DataFrame | None, required_cols: Sequence[str], table_name: str
) -> bool:
    """Return whether an optional join input is usable, logging a warning with the reason if not."""
    if df is None:
        reason = "absent"
    elif missing_cols := find_missing_columns(df, required_cols):
        reason = f"without {', '.join(missing_cols)}"
    elif df.isEmpty():
        reason = "empty"
    else:
        return True
    log.warning("Going on without %s: the table is %s", table_name, reason)
    return False
