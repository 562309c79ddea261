"""File-based tables with an explicit schema, readable as a snapshot or as a stream."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from viewmill.files import StoragePath

Reader = DataFrameReader | DataStreamReader


@dataclass(frozen=True)
class Table:
    """A table stored as a directory or a single file, read without schema inference."""

    spark: SparkSession
    path: str
    schema: StructType
    table_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read the rows committed so far. Fails if a Parquet table does not exist."""
        return self._load(self.spark.read, self.path)

    def read_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the existing rows and all subsequent appends."""
        path = self.path
        if StoragePath(self.spark, path).is_file():
            # File streams require a directory or a glob, so match a single file with a glob.
            parent_dir, name = posixpath.split(path)
            path = posixpath.join(parent_dir, f"{{{name}}}")
        rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        return self._load(self.spark.readStream.options(**rate_limit), path)

    def _load(self, reader: Reader, path: str) -> DataFrame:
        reader = reader.format(self.table_format).options(**self.options)
        if self.table_format != "delta":
            return reader.schema(self.schema).load(path)
        # Delta rejects an explicit read schema, so create an empty table if none exists yet.
        empty_dataframe(self.spark, self.schema).write.format("delta").mode(
            "ignore"
        ).save(path)
        return reader.load(path)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. Unlike `createDataFrame`, this starts no Python workers."""
    return spark.range(0).select(
        [lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )
