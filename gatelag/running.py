"""Job execution helpers: per-folder locking, retries and concurrent execution of independent writes."""

import logging
import threading
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

from gatelag.sources.files import Location, OwnedTempDir

log = logging.getLogger(__name__)
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


class RunInProgressError(RuntimeError):
    """Raised when another run holds the lock on the same folder."""


@dataclass(frozen=True)
class Retries:
    """Retry policy for a failed stage: the retry count and the delay between attempts. Stages must be idempotent."""

    count: int
    pause: timedelta = timedelta(0)

    def at_once(self) -> "Retries":
        """Return a policy with the same retry count and no delay, for interactive callers."""
        return Retries(self.count)

    def run(self, stage: Callable[[], Result]) -> Result:
        for attempt in range(1, self.count + 1):
            try:
                return stage()
            except Exception:
                log.exception(
                    "attempt %d failed; trying again in %s", attempt, self.pause
                )
                time.sleep(self.pause.total_seconds())
        return stage()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def only_run(
    spark: SparkSession, folder: str, lease: timedelta = timedelta(minutes=4)
) -> Iterator[None]:
    """Hold an exclusive lock on `folder`, raising `RunInProgressError` if another run is active.

    Each run creates a marker that a heartbeat thread refreshes. A killed run's marker expires
    once it is older than `lease`, so no manual cleanup is needed.
    """
    lock_dir = Location(spark, f"{folder}/_running")
    marker = OwnedTempDir(spark, lock_dir.uri, "run")
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease.total_seconds() / 4):
            marker.touch(time.time())

    heartbeat = threading.Thread(target=renew_lease, daemon=True)
    heartbeat.start()
    try:
        marker_mtimes = lock_dir.modification_times()
        now = marker_mtimes.pop(marker.name)
        if any(now - mtime < lease.total_seconds() for mtime in marker_mtimes.values()):
            raise RunInProgressError(f"another run is working on {folder}")
        yield
    finally:
        stop_event.set()
        heartbeat.join()
        marker.remove()
