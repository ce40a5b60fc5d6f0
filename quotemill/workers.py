"""Ship this package to the Python workers so it does not have to be installed on the executors."""

import io
import posixpath
import weakref
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark import SparkContext
from pyspark.sql import SparkSession

from quotemill import files
from quotemill.workspace import new_scratch_path

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package sources and distribute them to the workers via the shared folder, once per application."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files(__package__), __package__
        ):
            archive.writestr(name, source)
    path = f"{new_scratch_path(spark, __package__)}.zip"
    files.write_bytes_atomic(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        name = posixpath.join(prefix, entry.name)
        if entry.is_dir():
            yield from _iter_source_files(entry, name)
        elif name.endswith(".py"):
            yield name, entry.read_bytes()
