"""Spark session configuration and helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Condition

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams and experiments run the same plans repeatedly and checkpoint on each run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression is most of the cost of building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "jamcast", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library also works with any caller-provided session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )


def map_concurrently[T, R](func: Callable[[T], R], items: Iterable[T]) -> list[R]:
    """Apply ``func`` to each item in a thread pool, so their Spark jobs share the cluster."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(*steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(lambda step: step(), steps)


class ResourceBudget:
    """A weighted semaphore that limits concurrent use of a resource, such as executor memory."""

    def __init__(self):
        self._released = Condition()
        self._taken = 0

    @contextmanager
    def share(self, size: int, capacity: int) -> Iterator[None]:
        """Reserve ``size`` units, blocking until available. A step larger than ``capacity`` runs alone."""
        with self._released:
            self._released.wait_for(
                lambda: not self._taken or self._taken + size <= capacity
            )
            self._taken += size
        try:
            yield
        finally:
            with self._released:
                self._taken -= size
                self._released.notify_all()
