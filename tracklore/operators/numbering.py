"""Distributed row numbers and running totals that avoid moving a table or group into one task.

A plain window would send all rows of a group to one task. Here the rows are range-partitioned
into sorted partitions of similar size, regardless of gaps or hot values in the sort order. Each
partition is counted independently, then offset by the totals of the preceding partitions.
"""

from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tracklore.functions.text import sql_name
from tracklore.operators.ordering import Order
from tracklore.storage.scratch import pin

SLICE, _INDEX = "_slice", "_index"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 2**33


class SortedPartitions:
    """A range-partitioned, sorted DataFrame. ``rows`` adds the partition ID (``SLICE``) and row index.

    Range boundaries come from a sample, so the rows are materialized: every consumer, and every
    task retried after an executor loss, sees the same partitions. Each row may have an integer
    ``weight``.
    """

    def __init__(self, df: DataFrame, order_by: Order, weight: Column | None = None):
        self._weight = lit(1) if weight is None else weight
        sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        position_cols = {
            SLICE: spark_partition_id(),
            _INDEX: monotonically_increasing_id() % _ROWS_PER_PARTITION,
        }
        self.rows = pin(sorted_df.withColumns(position_cols))
        self._slices = max(self.rows.rdd.getNumPartitions(), 1)

    def one_per_task(self) -> DataFrame:
        """Repartition the rows by partition ID, ready for a window within each partition.

        Hashing the ID instead would give some tasks several partitions and others none.
        """
        return self.rows.repartitionById(self._slices, SLICE)

    @cached_property
    def _totals(self) -> list[Row]:
        """The row count and total weight of each non-empty partition."""
        return (
            self.rows.groupBy(SLICE)
            .agg(count("*").alias("size"), F.sum(self._weight).alias("weight"))
            .collect()
        )

    @property
    def row_count(self) -> int:
        return sum(totals.size for totals in self._totals)

    @property
    def total_weight(self) -> int:
        return sum(totals.weight for totals in self._totals)

    def _before_slice(self, metric: str) -> Column:
        totals_by_partition = {totals[SLICE]: totals[metric] for totals in self._totals}
        offsets = accumulate(
            (
                totals_by_partition.get(partition_id, 0)
                for partition_id in range(self._slices - 1)
            ),
            initial=0,
        )
        return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[{SLICE}]")

    def row_number(self, start: int = 1) -> Column:
        """Return an expression that numbers ``rows`` consecutively from ``start``."""
        return self._before_slice("size") + col(_INDEX) + start

    def with_weight_before(self, output_col: str) -> DataFrame:
        """Return the original columns plus the cumulative weight of all preceding rows."""
        running_window = (
            Window.partitionBy(SLICE)
            .orderBy(_INDEX)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        preceding_weight = (
            self._before_slice("weight")
            + F.sum(self._weight).over(running_window)
            - self._weight
        )
        return (
            self.one_per_task()
            .withColumn(output_col, preceding_weight)
            .drop(SLICE, _INDEX)
        )

    def with_running_total(
        self, keys: Sequence[str], weight: Column, running: str, total: str
    ) -> DataFrame:
        """Add each group's inclusive running sum of ``weight`` and its overall total.

        A group's sum over earlier partitions is carried into each partition as a leading offset row.
        """
        weighted_df = self.rows.withColumn(running, weight)
        group_window = Window.partitionBy(*keys)
        partition_sum = F.sum(running)
        offsets_df = weighted_df.groupBy(*keys, SLICE).agg(
            (
                F.sum(partition_sum).over(group_window.orderBy(SLICE)) - partition_sum
            ).alias(running),
            F.sum(partition_sum).over(group_window).alias(total),
        )
        running_window = (
            Window.partitionBy(SLICE, *keys)
            .orderBy(_INDEX)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            weighted_df.unionByName(offsets_df, allowMissingColumns=True)
            .repartitionById(self._slices, SLICE)
            .withColumns(
                {
                    running: F.sum(running).over(running_window),
                    total: F.max(total).over(running_window),
                }
            )
            .filter(col(_INDEX).isNotNull())
        )


def dense_row_id(
    df: DataFrame, order_by: Order, id_col: str, start: int = 0
) -> DataFrame:
    """Sort the rows and prepend a column of consecutive IDs beginning at ``start``."""
    partitions = SortedPartitions(df, order_by)
    return partitions.rows.withColumn(id_col, partitions.row_number(start)).selectExpr(
        id_col, *map(sql_name, df.columns)
    )
