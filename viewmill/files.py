"""File operations for any Hadoop-compatible file system."""

from __future__ import annotations

from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class StoragePath:
    """A file or folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = uri.rstrip("/")
        self.name = self.uri.rpartition("/")[2]

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri}/{name}")

    @property
    def parent(self) -> StoragePath:
        parent_uri, separator, _ = self.uri.rpartition("/")
        return StoragePath(self.spark, parent_uri if separator else ".")

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _files(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def full_uri(self) -> str:
        """Return the fully qualified URI, for readers that lack Spark's file system defaults."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files in this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        entry_names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a file in this folder, so readers never see a partial write."""
        temp_file = self / f"_draft-{uuid4().hex}"
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: StoragePath) -> None:
        """Rename this file or folder. Raise `FileExistsError` rather than overwrite `target`."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def new_folder(self, prefix: str) -> ScratchFolder:
        """Return a unique scratch path under this folder, without creating it."""
        return ScratchFolder(self, prefix)


class ScratchFolder(StoragePath):
    """A folder with a unique random name, making it the only path type that is safe to delete."""

    def __init__(self, parent: StoragePath, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.uri}/{prefix}{uuid4().hex}")

    def move_to(self, target: StoragePath) -> None:
        """Rename this folder and update this object to point to the new path."""
        super().move_to(target)
        self.uri, self.name, self._path = target.uri, target.name, target._path

    def remove(self) -> None:
        self._files.delete(self._path, True)
