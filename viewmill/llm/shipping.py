"""Distribution of this package to executors so their Python workers can import it."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from viewmill.workspace import create_scratch_folder

_PACKAGE = __name__.partition(".")[0]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and ship it to executors via shared storage, once per Spark application."""
    with _lock:
        if spark.sparkContext in _shipped_contexts:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, file in _files(resources.files(_PACKAGE), _PACKAGE):
                archive.writestr(name, file.read_bytes())
        folder = create_scratch_folder(spark)
        name = f"{folder.name}.zip"
        folder.publish_bytes(name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile((folder / name).full_uri())
        _shipped_contexts.add(spark.sparkContext)


def _files(folder: Traversable, path: str) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_file():
            yield f"{path}/{entry.name}", entry
        elif entry.name != "__pycache__":
            yield from _files(entry, f"{path}/{entry.name}")
