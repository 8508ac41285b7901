"""Spark execution helpers for the corpus operators: broadcasts, text UDFs and materialisation."""

import ctypes
import math
import pickle
import sys
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit
from pyspark.sql.types import DataType, StructType

from tracklore.llm.kernels.texts import iter_chunks
from tracklore.operators.layout import SHUFFLE_PARTITIONS
from tracklore.storage.scratch import brief_folder, pin_as_table

T = TypeVar("T")

MEGABYTE = 2**20
# A broadcast hash table with this many numeric values takes tens of megabytes.
_MAX_BROADCAST_VALUES = 2_000_000
_MERGE_FAN_IN = 4
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class CachedBroadcast(Generic[T]):
    """A broadcast object of bounded size that each Python worker deserialises once and caches across tasks."""

    def __init__(self, spark: SparkSession, value: T):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    def get(self) -> T:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]


def release_memory() -> None:
    """Return freed memory to the OS. Arrow and glibc would otherwise retain it until the process exits."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def map_text_chunks(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, in chunks to bound worker memory. Nulls are treated as empty.

    Spark's default Arrow batch size assumes short rows, and both the JVM and the Python worker hold copies
    of each batch. This therefore sets a small batch size on the session unless one is already configured.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 8 * MEGABYTE)
    broadcast_func = CachedBroadcast(spark, func)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [broadcast_func.get()(chunk) for chunk in iter_chunks(texts, chunk_bytes)]
        )

    # Mark the UDF nondeterministic so the optimiser does not evaluate it again for a filter on its result.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(text_or_empty())


def tree_aggregate_texts(
    docs_df: DataFrame,
    summarise: Callable[[pa.Array], T],
    merge: Callable[[T, T], T],
    zero_value: T,
    chunk_bytes: int,
) -> T:
    """Aggregate all texts into one bounded-size summary, merging per-partition results with ``treeAggregate``."""

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = (
            summarise(texts)
            for batch in batches
            for texts in iter_chunks(batch["text"], chunk_bytes)
        )
        yield pa.record_batch(
            {"summary": [pickle.dumps(reduce(merge, summaries, zero_value))]}
        )

    summaries_rdd = (
        docs_df.select(text_or_empty().alias("text"))
        .mapInArrow(summarise_partition, "summary binary")
        .rdd
    )
    depth = max(
        2, math.ceil(math.log(summaries_rdd.getNumPartitions() + 1, _MERGE_FAN_IN))
    )
    return summaries_rdd.map(lambda row: pickle.loads(row.summary)).treeAggregate(
        zero_value, merge, merge, depth
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared scratch directory and clean up its upstream shuffle files."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return pin_as_table(df)


@contextmanager
def stored_briefly(
    df: DataFrame, options: Mapping[str, str] | None = None
) -> Iterator[DataFrame]:
    """Like ``store``, but only valid inside the ``with`` block. ``options`` are passed to the Parquet writer."""
    spark = df.sparkSession
    with brief_folder(spark, "table") as path:
        with _shuffle_cleanup_enabled(spark):
            df.write.mode("append").options(**(options or {})).parquet(path)
        yield spark.read.schema(df.schema).parquet(path)


def _count_leaf_fields(data_type: DataType) -> int:
    return (
        sum(_count_leaf_fields(field.dataType) for field in data_type)
        if isinstance(data_type, StructType)
        else 1
    )


def broadcast_if_small(df: DataFrame, num_values: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough, to avoid shuffling both sides of a join.

    ``num_values`` defaults to the row count times the leaf field count, which suits a materialised numeric table.
    """
    num_values = (
        df.count() * _count_leaf_fields(df.schema) if num_values is None else num_values
    )
    return broadcast(df) if num_values <= _MAX_BROADCAST_VALUES else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))
