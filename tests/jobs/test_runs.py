import os
import time

import pytest

from tracklore.jobs.runs import RunAttempt, RunInProgress, exclusive_run
from tracklore.storage.files import Location


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


def test_run_lock_is_exclusive_and_released_on_failure(folder):
    with pytest.raises(RunInProgress), exclusive_run(folder), exclusive_run(folder):
        pass
    with exclusive_run(folder) as check_lease:
        check_lease()


def test_active_run_renews_its_lease(folder):
    with exclusive_run(folder, lease_seconds=2):
        time.sleep(3)
        with pytest.raises(RunInProgress), exclusive_run(folder, lease_seconds=2):
            pass


def test_stalled_run_detects_expired_lease(folder, tmp_path):
    with exclusive_run(folder) as check_stalled_lease:
        os.utime(tmp_path / "00000001.taken", (0, 0))
        with exclusive_run(folder), pytest.raises(RunInProgress, match="ran out"):
            check_stalled_lease()


def make_flaky_task(num_failures):
    outcomes = iter([*[None] * num_failures, 7])

    def task():
        if (row_count := next(outcomes)) is None:
            raise OSError("disk trouble")
        return row_count

    return task


def test_failed_stage_is_retried_once_then_rerun_by_next_attempt(folder):
    first_attempt = RunAttempt(folder)
    assert first_attempt.run("load", make_flaky_task(1), retry_seconds=0) == (
        "load",
        1,
        7,
    )
    with pytest.raises(OSError):
        first_attempt.run("export", make_flaky_task(2), retry_seconds=0)
    second_attempt = RunAttempt(folder)
    assert second_attempt.run("load", make_flaky_task(2), retry_seconds=0) == (
        "load",
        1,
        7,
    )
    assert second_attempt.run("export", make_flaky_task(0), retry_seconds=0) == (
        "export",
        2,
        7,
    )
