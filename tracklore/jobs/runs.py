"""Restart support for long-running jobs: a lease-based run lock and stage completion tracking.

Both store their state in the names of empty marker files, so partial writes are not possible.
"""

import logging
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tracklore.operators.literals import create_literal_df
from tracklore.storage.files import Location

log = logging.getLogger(__name__)

DEFAULT_LEASE_SECONDS = 300


class RunInProgress(RuntimeError):
    """Raised when another run holds the lease on the target."""


class StageResult(NamedTuple):
    """A completed stage, the attempt that produced its output, and the output row count."""

    stage: str
    attempt: int
    row_count: int


def build_stage_report(spark: SparkSession, results: list[StageResult]) -> DataFrame:
    """Convert a run's stage results to a DataFrame."""
    return create_literal_df(
        spark, "stage string, attempt int, row_count bigint", results
    )


@contextmanager
def exclusive_run(
    folder: Location, lease_seconds: float = DEFAULT_LEASE_SECONDS
) -> Iterator[Callable[[], None]]:
    """Acquire the folder's lease or raise ``RunInProgress``. Yields a callable that raises if the lease is lost.

    A background thread renews the lease, so it expires if the process dies.
    """

    def lease_file(lease_id: int, suffix: str = "taken") -> Location:
        return folder / f"{lease_id:08d}.{suffix}"

    last_id = max((int(name.partition(".")[0]) for name in folder.names()), default=0)
    if last_id and not lease_file(last_id, "released").exists():
        ttl = lease_file(last_id).modified_at() + lease_seconds - time.time()
        if ttl > 0:
            raise RunInProgress(
                f"Another run holds {lease_file(last_id).path}; if it has died, wait {ttl:.0f} seconds"
            )
    current_id = last_id + 1
    try:
        lease_file(current_id).create()
    except FileExistsError as error:
        raise RunInProgress(
            f"Another run has just taken {lease_file(current_id).path}"
        ) from error

    def check_lease_held() -> None:
        if lease_file(current_id + 1).exists():
            raise RunInProgress(
                f"The lease ran out and another run holds {lease_file(current_id + 1).path}"
            )

    def renew_lease() -> None:
        while not stop_event.wait(lease_seconds / 5):
            lease_file(current_id).touch()

    stop_event = threading.Event()
    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield check_lease_held
    finally:
        stop_event.set()
        heartbeat_thread.join()
        lease_file(current_id, "released").create()


class RunAttempt:
    """A single attempt of a run. Skips stages completed by earlier attempts."""

    def __init__(self, folder: Location):
        self._finished = folder / "finished"
        self.number = len((folder / "attempts").names()) + 1
        (folder / "attempts" / str(self.number)).create()

    def _record_of(self, stage: str) -> StageResult | None:
        for marker_name in self._finished.names():
            completed_stage, attempt, row_count = marker_name.split(".")
            if completed_stage == stage:
                return StageResult(stage, int(attempt), int(row_count))
        return None

    def run(
        self, stage: str, stage_fn: Callable[[], int], retry_seconds: float
    ) -> StageResult:
        """Run ``stage_fn``, which returns a row count, unless the stage is complete. Retries once on failure."""
        if result := self._record_of(stage):
            log.info("Stage %s was finished by attempt %d with %d rows", *result)
            return result
        try:
            row_count = stage_fn()
        except Exception:
            log.exception(
                "Stage %s failed; trying once more in %s seconds", stage, retry_seconds
            )
            time.sleep(retry_seconds)
            row_count = stage_fn()
        result = StageResult(stage, self.number, row_count)
        (self._finished / "{}.{}.{}".format(*result)).create()
        log.info("Stage %s finished in attempt %d with %d rows", *result)
        return result
