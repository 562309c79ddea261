"""Helpers for creating a Spark session and safely sharing a caller-owned session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every column operation dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For sessions that checkpoint to local disk, where Spark's default checkpoint file manager spawns
# several shell processes per file rename.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

_SETTINGS_LOCK = RLock()


def build_session(
    app_name: str = "viewmill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session with the recommended settings. `master` defaults to spark-submit's value."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def runs_locally(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where executors share this machine's file system."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str], unless_set: bool = False
) -> Iterator[None]:
    """Apply SQL settings for a short block, then restore the previous values.

    With `unless_set`, values the caller already set take precedence. A lock serializes blocks
    across threads, so streams that start concurrently do not inherit each other's settings.
    """
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                if previous_settings[key] is None or not unless_set:
                    spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `func` concurrently on a few independent items, under the caller's job group."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
