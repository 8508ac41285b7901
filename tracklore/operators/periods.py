"""Collapse timestamped observations into validity periods (SCD Type 2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from tracklore.operators.numbering import SLICE, SortedPartitions


def build_validity_periods(
    df: DataFrame, key_col: str, time_col: str, state_col: str
) -> DataFrame:
    """Return one row per key and run of consecutive equal states, with ``valid_from`` and ``valid_to``.

    A period ends where the key's next one starts; the last is open-ended. Null is treated as a
    regular state, and timestamps must be unique per key.

    A key's rows may span many sorted partitions. Runs are detected within each partition. Only a
    partition's first and last runs depend on other partitions, so only those are windowed per key.
    """
    partition_window = Window.partitionBy(key_col, SLICE).orderBy(time_col)
    runs_df = (
        SortedPartitions(df.select(key_col, time_col, state_col), [key_col, time_col])
        .one_per_task()
        .withColumn("_opens_slice", row_number().over(partition_window) == 1)
        .withColumn(
            "_repeats", col(state_col).eqNullSafe(lag(state_col).over(partition_window))
        )
        .filter("_opens_slice OR NOT _repeats")
        .withColumn("_next_start", lead(time_col).over(partition_window))
    )
    interior_partition_id = expr(
        f"if(_opens_slice OR _next_start IS NULL, NULL, {SLICE})"
    )
    boundary_window = Window.partitionBy(key_col, "_inner_slice")
    previous_state = lag(struct(state_col)).over(boundary_window.orderBy(time_col))
    is_continuation = col("_opens_slice") & previous_state.eqNullSafe(struct(state_col))
    first_change_time = when(col("_continues"), col("_next_start")).otherwise(
        col(time_col)
    )
    later_runs_window = boundary_window.orderBy(desc(time_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        runs_df.withColumn("_inner_slice", interior_partition_id)
        .withColumn("_continues", is_continuation)
        .withColumn(
            "valid_to",
            coalesce("_next_start", F.min(first_change_time).over(later_runs_window)),
        )
        .filter("NOT _continues")
        .select(key_col, state_col, col(time_col).alias("valid_from"), "valid_to")
    )
