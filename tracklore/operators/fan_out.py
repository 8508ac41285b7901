"""Many-to-many joins where a single key can produce far more output rows than input rows.

Spark splits join tasks by input size, not output size. To limit the fan-out, the right side is sorted
by join key and split into small buckets, and each left row is replicated to every bucket containing
its key. Each replica matches at most one bucket of rows, and a hot key is spread across tasks.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode_outer, expr, xxhash64

from tracklore.functions.text import normalize_key, sql_name
from tracklore.operators.cleaning import rename_columns
from tracklore.operators.joins import skew_join
from tracklore.operators.layout import force_shuffle_join
from tracklore.operators.numbering import SortedPartitions
from tracklore.operators.ordering import Order

_ROWS_PER_BUCKET = 64


class _BucketedRightSide:
    """The right side of a join, numbered in key order so each key covers a contiguous row range."""

    def __init__(self, right: DataFrame, key: str, order: Order):
        partitions = SortedPartitions(right.filter(col(key).isNotNull()), [key, *order])
        self._key = key
        self.row_count = partitions.row_count
        self._rows = partitions.rows.select(
            *map(sql_name, right.columns), partitions.row_number(0).alias("_number")
        )

    def locate(self, left: DataFrame) -> DataFrame:
        """Add the first matching row number (``_first``) and match count (``_matches``); null if unmatched."""
        key_ranges = self._rows.groupBy(self._key).agg(
            F.min("_number").alias("_first"), count("*").alias("_matches")
        )
        return skew_join(left, key_ranges, self._key, "left")

    def join(self, left_with_ranges: DataFrame) -> DataFrame:
        """Left join the output of ``locate``, adding each match's zero-based ``_rank`` within its left row."""
        buckets_expr = f"sequence(_first DIV {_ROWS_PER_BUCKET}, (_first + _matches - 1) DIV {_ROWS_PER_BUCKET})"
        left = left_with_ranges.withColumn("_band", explode_outer(expr(buckets_expr)))
        right = self._rows.withColumn("_band", expr(f"_number DIV {_ROWS_PER_BUCKET}"))
        # Force a shuffle: a broadcast join would process all buckets of a left row in the same task.
        joined = skew_join(
            left, force_shuffle_join(right), [self._key, "_band"], "left"
        )
        ranked = joined.withColumn("_rank", expr("nvl(_number - _first, 0)"))
        return ranked.drop("_band", "_number", "_first", "_matches")


def many_to_many_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key``, spreading the work across tasks even if both sides are skewed."""
    bucketed_right = _BucketedRightSide(
        right, key, [xxhash64(*map(sql_name, right.columns))]
    )
    return bucketed_right.join(bucketed_right.locate(left)).drop("_rank")


class NumberedJoin(NamedTuple):
    """The joined ``rows``, plus row counts that are available without executing the join."""

    rows: DataFrame
    left_count: int
    right_count: int
    joined_count: int


def numbered_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_order: Order,
    right_order: Order,
    row_number_col: str,
) -> NumberedJoin:
    """Like ``many_to_many_left_join``, adding a zero-based row number by ``left_order``, then ``right_order``.

    Numbering does not sort or materialise the join output: a running total of match counts gives
    each left row's offset, and the rank of the match is added to it.
    """
    bucketed_right = _BucketedRightSide(right, key, right_order)
    left_partitions = SortedPartitions(
        bucketed_right.locate(left), left_order, weight=expr("nvl(_matches, 1)")
    )
    joined = bucketed_right.join(left_partitions.with_weight_before(row_number_col))
    numbered = joined.withColumn(
        row_number_col, col(row_number_col) + col("_rank")
    ).drop("_rank")
    return NumberedJoin(
        numbered,
        left_partitions.row_count,
        bucketed_right.row_count,
        left_partitions.total_weight,
    )


def normalized_left_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    suffixes: tuple[str, str] = ("_left", "_right"),
) -> DataFrame:
    """Left join on the normalised text of ``left_on`` and ``right_on``, keeping all matches.

    Column names present on both sides are disambiguated with ``suffixes``.
    """
    common_columns = set(left.columns) & set(right.columns)

    def prepare_side(df: DataFrame, column: str, suffix: str) -> DataFrame:
        df = df.withColumn("_folded", normalize_key(column))
        return rename_columns(df, {name: name + suffix for name in common_columns})

    left = prepare_side(left, left_on, suffixes[0])
    right = prepare_side(right, right_on, suffixes[1])
    return many_to_many_left_join(left, right, "_folded").drop("_folded")
