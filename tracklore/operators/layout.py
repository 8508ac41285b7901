"""Helpers for controlling partitioning and join strategy."""

from pyspark.sql import DataFrame

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows by key into the configured number of shuffle partitions.

    Without an explicit partition count, Spark coalesces small partitions. That hurts parallelism
    before a step that fans out rows or is expensive per row.
    """
    return df.repartition(int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)), *keys)


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, because Spark estimates exploded data to be as small as its source."""
    return df.hint("merge")
