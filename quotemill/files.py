"""File system helpers for any storage Spark can access (local disk, HDFS, object stores)."""

import posixpath
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith("."))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write UTF-8 text atomically using :func:`write_bytes_atomic`."""
    write_bytes_atomic(spark, path, text.encode("utf-8"))


def write_bytes_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically, so readers never see partial content. Fails if ``path`` already exists."""
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_path, path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a completed file or directory to its final path. Fails if ``new_path`` already exists."""
    fs, src_path = _get_fs_and_path(spark, path)
    _, dst_path = _get_fs_and_path(spark, new_path)
    if fs.exists(dst_path):
        raise FileExistsError(f"{new_path} was created by another writer")
    if not fs.rename(src_path, dst_path):
        raise OSError(f"could not rename {path} to {new_path}")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


class TemporaryFolder:
    """A uniquely named directory created under ``parent`` and deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._path = posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._handed_out: set[str] = set()
        fs, hadoop_path = _get_fs_and_path(spark, self._path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def new_path(self, purpose: str) -> str:
        """Allocate a unique path in this directory."""
        path = posixpath.join(self._path, f"{purpose}-{uuid.uuid4().hex}")
        self._handed_out.add(path)
        return path

    def discard(self, spark: SparkSession, path: str) -> None:
        """Recursively delete a path allocated by :meth:`new_path`. Raises ``KeyError`` for any other path."""
        self._handed_out.remove(path)
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
