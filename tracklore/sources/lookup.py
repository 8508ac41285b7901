"""Look up ids in batches by calling a rate-limited web service from the executors.

The caller supplies the service as a function from a list of ids to a ``Response``. Spark retries
a task when its executor is lost, so that function must be idempotent.
"""

import re
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from tracklore import schemas
from tracklore.functions.responses import (
    CONNECTION_ERROR_WAIT_SECONDS,
    DEFAULT_RATE_LIMIT_WAIT_SECONDS,
    HTTP_TOO_MANY_REQUESTS,
    WAIT_SECONDS_PATTERN,
)
from tracklore.operators.cleaning import drop_null_keys
from tracklore.operators.numbering import dense_row_id
from tracklore.sources.tables import Warehouse, read_source

MAX_BATCH_SIZE = 50
CALL_LOG = StructType([*schemas.CALLS, StructField("attempts", IntegerType())])

# Response bodies can be large, so tasks return them in small Arrow batches.
_CALLS_PER_ARROW_BATCH = 100


class Response(NamedTuple):
    """The response to a single call. ``http_status`` is None if the connection failed."""

    http_status: int | None
    body: str | None = None
    retry_after: str | None = None


Fetch = Callable[[list[str]], Response]


@dataclass(frozen=True)
class CallPolicy:
    """Batch size, retry and concurrency limits for calls to the service."""

    batch_size: int = MAX_BATCH_SIZE
    max_attempts: int = 3
    max_in_flight: int = 8

    def __post_init__(self):
        if not 1 <= self.batch_size <= MAX_BATCH_SIZE:
            raise ValueError(f"batch_size must be from 1 to {MAX_BATCH_SIZE}")
        if min(self.max_attempts, self.max_in_flight) < 1:
            raise ValueError("max_attempts and max_in_flight must be at least 1")


def _get_retry_delay(response: Response) -> int | None:
    """Return the seconds to wait after a transient failure, or None if the call should not be retried."""
    if response.http_status is None:
        return CONNECTION_ERROR_WAIT_SECONDS
    if response.http_status == HTTP_TOO_MANY_REQUESTS:
        retry_after_match = re.fullmatch(
            WAIT_SECONDS_PATTERN, response.retry_after or ""
        )
        return (
            int(retry_after_match[0])
            if retry_after_match
            else DEFAULT_RATE_LIMIT_WAIT_SECONDS
        )
    return 0 if response.http_status >= 500 else None


def call_with_retries(
    fetch: Fetch,
    ids: list[str],
    max_attempts: int,
    sleep: Callable[[float], None] = time.sleep,
) -> tuple[Response, int]:
    """Fetch one batch, retrying transient failures. Return the last response and the attempt count."""
    for attempt in range(1, max_attempts + 1):
        try:
            response = fetch(ids)
        except OSError:
            response = Response(None)
        delay = _get_retry_delay(response)
        if delay is None:
            break
        # Back off after the last attempt too, since the next batch goes to the same service.
        sleep(delay)
    return response, attempt


def build_batches(df: DataFrame, key: str, position: str, batch_size: int) -> DataFrame:
    """Batch the distinct non-null keys into ``requested_ids`` by first position, with ``call_id`` from 1."""
    first_positions = (
        drop_null_keys(df, [key]).groupBy(key).agg(F.min(position).alias("_first"))
    )
    sorted_keys = sort_array(collect_list(struct("_number", key)))
    return (
        dense_row_id(first_positions, ["_first"], "_number")
        .groupBy(expr(f"_number DIV {batch_size} + 1").alias("call_id"))
        .agg(sorted_keys[key].alias("requested_ids"))
    )


def call_service(
    batches: DataFrame, fetch: Fetch, policy: CallPolicy = CallPolicy()
) -> DataFrame:
    """Call the service and return one call log row per batch, including batches that exhaust their retries.

    Every action on the result calls the service again, so write it to storage before using it.
    """
    arrow_schema = to_arrow_schema(CALL_LOG)
    max_attempts = policy.max_attempts

    def fetch_batch(batch: dict) -> dict:
        called_at = datetime.now(timezone.utc).replace(tzinfo=None)
        response, attempts = call_with_retries(
            fetch, batch["requested_ids"], max_attempts
        )
        return {
            **batch,
            **response._asdict(),
            "called_at": called_at,
            "attempts": attempts,
        }

    def fetch_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            for start in range(0, record_batch.num_rows, _CALLS_PER_ARROW_BATCH):
                pending = record_batch.slice(start, _CALLS_PER_ARROW_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [fetch_batch(batch) for batch in pending], arrow_schema
                )

    # Each task makes one call at a time, so the partition count limits the number of concurrent calls.
    return batches.repartition(policy.max_in_flight, "call_id").mapInArrow(
        fetch_partition, CALL_LOG
    )


class LookupService(Protocol):
    """A provider of call logs for the ``tracks`` and ``artists`` endpoints."""

    def calls(
        self, endpoint: str, ids_df: DataFrame, key: str, position: str
    ) -> DataFrame:
        """Return a call log that covers the ids in ``ids_df[key]``. It may include other ids too."""


@dataclass(frozen=True)
class LoggedService:
    """A lookup service that replays previously recorded call logs, keyed by endpoint."""

    logs: Mapping[str, DataFrame]

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "LoggedService":
        """Load the ``track_responses`` and ``artist_responses`` logs from a folder of source tables."""
        tables = {"tracks": "track_responses", "artists": "artist_responses"}
        return cls(
            {
                endpoint: read_source(spark, folder, name)
                for endpoint, name in tables.items()
            }
        )

    def calls(
        self, endpoint: str, ids_df: DataFrame, key: str, position: str
    ) -> DataFrame:
        return self.logs[endpoint]


@dataclass(frozen=True)
class LiveService:
    """A lookup service that makes live calls and saves them all, including failures, to ``<endpoint>_calls``."""

    endpoints: Mapping[str, Fetch]
    call_logs: Warehouse
    policy: CallPolicy = CallPolicy()

    def calls(
        self, endpoint: str, ids_df: DataFrame, key: str, position: str
    ) -> DataFrame:
        batches = build_batches(ids_df, key, position, self.policy.batch_size)
        calls = call_service(batches, self.endpoints[endpoint], self.policy)
        return self.call_logs.save(f"{endpoint}_calls", calls)
