"""Shared streaming components: a file source, append and upsert sinks, and a job runner.

No job sets a watermark, because late rows must be counted however late they arrive. Each job stores
its checkpoint next to its tables, so restarting it on the same folder resumes it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tracklore.operators.layout import SHUFFLE_PARTITIONS
from tracklore.sources.change_table import ChangeTable

_DEDUP_BUCKETS = 64


def read_file_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def deduplicate_stream(stream: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Keep one row per id, however often or late it is redelivered.

    Spark's streaming deduplication shuffles every duplicate. To limit skew, rows are first salted by
    input partition and deduplicated per bucket, so a hot key sends at most one row per bucket to its final task.
    """
    salted_df = stream.withColumn(
        "_lane", spark_partition_id() % _DEDUP_BUCKETS
    ).dropDuplicates([*id_columns, "_lane"])
    return salted_df.drop("_lane").dropDuplicates(list(id_columns))


@dataclass(frozen=True)
class StreamJob:
    """The sinks of a streaming job, and a function that reads its current result.

    The number of state partitions defaults to the session's shuffle partition count at the first start.
    It cannot change afterwards and adds overhead to every batch, so ``state_partitions`` can override it.
    """

    spark: SparkSession
    sinks: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]

    def start(
        self, every: str = "1 minute", state_partitions: int | None = None
    ) -> list[StreamingQuery]:
        """Start the queries, triggering a micro-batch at each ``every`` interval."""
        return self._start({"processingTime": every}, state_partitions)

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available data, stop the queries and return the result."""
        queries = self._start({"availableNow": True}, state_partitions)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def _start(
        self, trigger: dict, state_partitions: int | None
    ) -> list[StreamingQuery]:
        original_partitions = self.spark.conf.get(SHUFFLE_PARTITIONS)
        self.spark.conf.set(SHUFFLE_PARTITIONS, state_partitions or original_partitions)
        queries = []
        try:
            for sink in self.sinks:
                queries.append(sink.trigger(**trigger).start())
            return queries
        except Exception:
            for query in queries:
                query.stop()
            raise
        finally:
            self.spark.conf.set(SHUFFLE_PARTITIONS, original_partitions)


def create_batch_sink(
    stream: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Create a ``foreachBatch`` sink. ``process_batch`` must be idempotent, as a batch may be replayed."""
    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )


def append_rows(stream: DataFrame, folder: str) -> StreamJob:
    """Append the stream to a Parquet table. Spark's file sink commits each batch exactly once."""
    spark = stream.sparkSession
    table_path = f"{folder}/rows"
    sink = stream.writeStream.format("parquet").options(
        path=table_path, checkpointLocation=f"{folder}/checkpoint"
    )
    return StreamJob(
        spark, [sink], lambda: spark.read.schema(stream.schema).parquet(table_path)
    )


class UpsertTable:
    """A table that holds, for each key, the row from the latest batch that updated it."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, keys: Sequence[str]
    ):
        stored_schema = StructType([*schema, StructField("batch_id", LongType())])
        self._table = ChangeTable(
            spark, f"{folder}/rows", stored_schema, keys, [desc("batch_id")]
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        self._table.apply(
            df.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id")


def upsert_aggregate(
    aggregate: DataFrame, keys: Sequence[str], folder: str
) -> StreamJob:
    """Upsert a streaming aggregate into a table, writing only the groups that each batch changed."""
    table = UpsertTable(aggregate.sparkSession, folder, aggregate.schema, keys)
    sink = create_batch_sink(aggregate, folder, table.upsert).outputMode("update")
    return StreamJob(aggregate.sparkSession, [sink], table.read)
