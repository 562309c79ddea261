"""Scratch space on shared storage that survives executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, SparkSession

from viewmill.files import StoragePath, ScratchFolder
from viewmill.session import runs_locally

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_steps_folder: ContextVar[ScratchFolder | None] = ContextVar(
    "steps_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> StoragePath:
    """Return the cluster's configured checkpoint directory.

    Only a local session may leave it unset, falling back to a temporary directory removed on exit.
    """
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return StoragePath(spark, configured_dir)
    if not runs_locally(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return StoragePath(spark, _get_local_temp_folder().name)


def resolve_job_folder(spark: SparkSession, work_dir: str | None) -> str:
    """Return the folder for a job's tables and checkpoints: `work_dir` or a new scratch folder."""
    return work_dir or create_scratch_folder(spark).uri


def create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Create a scratch folder under the shared folder."""
    return (_steps_folder.get() or get_shared_folder(spark)).new_folder("viewmill-")


def materialize(rows: DataFrame, folder: StoragePath | None = None) -> DataFrame:
    """Write `rows` to shared storage as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    folder = folder or create_scratch_folder(spark)
    rows.write.parquet(folder.uri)
    return spark.read.schema(rows.schema).parquet(folder.uri)


def materialize_and_clean_up(
    spark: SparkSession,
    compute: Callable[[], DataFrame],
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Store the result of `compute`, then remove the intermediate scratch folders it created."""
    scratch_root = create_scratch_folder(spark)
    context = copy_context()
    context.run(_steps_folder.set, scratch_root)
    try:
        return store(context.run(compute))
    finally:
        scratch_root.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage with a reliable checkpoint.

    This is faster than `materialize`, but provides no size statistics.
    """
    spark = rows.sparkSession
    folder = get_shared_folder(spark)
    active_dir = spark.sparkContext.getCheckpointDir()
    # The SparkContext keeps its initial checkpoint directory even if the session setting changes.
    active_dir = f"{StoragePath(spark, active_dir).full_uri()}/" if active_dir else ""
    if not active_dir.startswith(f"{folder.full_uri()}/"):
        spark.sparkContext.setCheckpointDir(folder.uri)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@cache
def _get_local_temp_folder() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="viewmill-", ignore_cleanup_errors=True)
