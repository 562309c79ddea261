"""Atomic writes to plain Parquet tables, assuming a single writer at a time.

Spark's built-in overwrite deletes before it writes, and its append exposes files one by one. This
module writes to a staging directory next to the table, then renames it into place. Replaced data
is moved to `_retired`, also next to the table, for a retention job to expire.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewmill.files import StoragePath, ScratchFolder
from viewmill.sources.tables import Table, empty_dataframe

Combine = Callable[[DataFrame], DataFrame]

_MARKER = "_loads.json"


@dataclass(frozen=True)
class LoadId:
    """Idempotency key used to detect retried writes. `sequence` increases per `source`."""

    source: str
    sequence: int = 0

    @property
    def name(self) -> str:
        return f"{self.source}.{self.sequence}"


def overwrite_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at `path` with `df` and return the stored rows."""
    table_path = StoragePath(df.sparkSession, path)
    _commit_staging_dir(_staged(df, table_path, partition_by), table_path)
    return Table(df.sparkSession, path, df.schema).read().select(df.columns)


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite the partitions of the table at `path` that appear in `df`, one at a time."""
    table_path = StoragePath(df.sparkSession, path)
    staging_dir = _staged(df, table_path, partition_by)
    for partition in staging_dir.names():
        _retire_dir(table_path / partition, table_path)
        (staging_dir / partition).move_to(table_path / partition)
    staging_dir.remove()


class AtomicTable:
    """A table that commits each append as a `part=NAME` directory. A missing table reads as empty.

    If an `append` exceeds `max_parts`, the table is compacted into a single part. This is intended
    for small tables with streaming appends.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        max_parts: int | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.max_parts = max_parts
        self._root = StoragePath(spark, path)
        self._written: dict[str, ScratchFolder] = {}

    def exists(self) -> bool:
        return self._current().exists()

    def parts(self) -> list[str]:
        return [name.removeprefix("part=") for name in self._current().names()]

    def part_bytes(self, part: str) -> int:
        return (self._current() / f"part={part}").size()

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the given parts, or all current parts by default."""
        root = self._current().uri
        paths = [
            f"{root}/part={part}" for part in (self.parts() if parts is None else parts)
        ]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the existing rows, followed by any parts appended later."""
        self.create_if_absent()
        read_options = {"recursiveFileLookup": "true"}
        table = Table(self.spark, self._root.uri, self.schema, options=read_options)
        return table.read_stream(files_per_batch)

    def count(self) -> int:
        return self.read().count()

    def maximum(self, column: str) -> DataFrame:
        """Return a single-row DataFrame with the maximum value of `column`."""
        return self.read().agg(F.max(column).alias(column))

    def create_if_absent(self) -> None:
        _finish_swap(self._root)
        self._root.make_folder()

    def append(
        self,
        df: DataFrame,
        load_id: LoadId | None = None,
        instead_of: str | None = None,
    ) -> int:
        """Append `df` as one part and return the number of rows written.

        If any rows are written, the new part replaces the part named by `instead_of`.
        """
        if load_id and self.has_applied(load_id):
            # Still evaluate the batch: a stateful stream saves its state as rows are computed.
            df.write.format("noop").mode("append").save()
            return 0
        observation = Observation()
        observed_df = df.select(self.schema.names).observe(
            observation, F.count("*").alias("rows")
        )
        staging_dir = _staged(observed_df, self._root)
        if not (row_count := observation.get["rows"]):
            staging_dir.remove()
            return 0
        self.create_if_absent()
        if instead_of:
            self.retire(instead_of)
        part_name = load_id.name if load_id else uuid4().hex
        staging_dir.move_to(self._root / f"part={part_name}")
        self._written[part_name] = staging_dir
        if self.max_parts and len(self.parts()) > self.max_parts:
            self.replace(self.read().hint("rebalance"))
        return row_count

    def retire(self, part: str) -> None:
        """Delete a part if this instance wrote it; otherwise move it to `_retired`."""
        if owned_dir := self._written.pop(part, None):
            owned_dir.remove()
        else:
            _retire_dir(self._root / f"part={part}", self._root)

    def replace(
        self, df: DataFrame, load_id: LoadId | None = None, part: Column | None = None
    ) -> None:
        """Overwrite the table with `df`, as a single part or one part per value of `part`."""
        if load_id and self.has_applied(load_id):
            return
        staging_dir = _create_staging_dir(self._root)
        if part is None:
            df.select(self.schema.names).write.parquet(
                f"{staging_dir.uri}/part={uuid4().hex}"
            )
        else:
            with_part_df = df.select(*self.schema.names, part.alias("part"))
            with_part_df.write.partitionBy("part").parquet(staging_dir.uri)
        applied_loads = self._absorbed_loads() | (
            {load_id.source: load_id.sequence} if load_id else {}
        )
        for source, separator, sequence in (
            name.rpartition(".") for name in self.parts()
        ):
            if separator:
                applied_loads[source] = max(
                    int(sequence), applied_loads.get(source, -1)
                )
        if applied_loads:
            staging_dir.publish_text(_MARKER, json.dumps(applied_loads))
        _commit_staging_dir(staging_dir, self._root)
        self._written.clear()

    def merge(
        self, df: DataFrame, combine: Combine, load_id: LoadId | None = None
    ) -> None:
        """Upsert `df`. `combine` reduces the new and existing rows to one row per key."""
        self.replace(combine(self.read().unionByName(df)), load_id)

    def has_applied(self, load_id: LoadId) -> bool:
        part_exists = (self._current() / f"part={load_id.name}").exists()
        return (
            part_exists
            or self._absorbed_loads().get(load_id.source, -1) >= load_id.sequence
        )

    def _absorbed_loads(self) -> dict[str, int]:
        """Return the latest applied sequence number per source as of the last `replace`.

        Later loads are tracked through their part names.
        """
        marker = self._current() / _MARKER
        return json.loads(marker.read_text()) if marker.exists() else {}

    def _current(self) -> StoragePath:
        pending_path = _pending_swap_path(self._root)
        return pending_path if pending_path.exists() else self._root


def _create_staging_dir(table_path: StoragePath) -> ScratchFolder:
    return (table_path.parent / "_staging").new_folder(f"{table_path.name}-")


def _staged(
    df: DataFrame, table_path: StoragePath, partition_by: str | None = None
) -> ScratchFolder:
    staging_dir = _create_staging_dir(table_path)
    if partition_by:
        # Rebalance to write one file per small partition and split large partitions.
        df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(
            staging_dir.uri
        )
    else:
        df.write.parquet(staging_dir.uri)
    return staging_dir


def _commit_staging_dir(staging_dir: ScratchFolder, table_path: StoragePath) -> None:
    """Swap the staging directory into place.

    The rename to the pending swap path is the commit point; any later writer can finish the swap.
    """
    _finish_swap(table_path)
    staging_dir.move_to(_pending_swap_path(table_path))
    _finish_swap(table_path)


def _pending_swap_path(table_path: StoragePath) -> StoragePath:
    return table_path.parent / f"_staging/{table_path.name}-next"


def _finish_swap(table_path: StoragePath) -> None:
    if (pending_path := _pending_swap_path(table_path)).exists():
        _retire_dir(table_path, table_path)
        pending_path.move_to(table_path)


def _retire_dir(directory: StoragePath, table_path: StoragePath) -> None:
    if directory.exists():
        retired_dir = table_path.parent / "_retired"
        retired_dir.make_folder()
        directory.move_to(retired_dir.new_folder(f"{table_path.name}-"))
