"""File utilities for any Hadoop-compatible file system that Spark can access."""

import posixpath
from contextlib import closing
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path components onto ``folder``, which may be a plain path or a URI."""
    return posixpath.join(str(folder), *names)


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def arrow_location(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for an absolute path or URI.

    Unlike ``get_filesystem_and_path``, this also works inside executor tasks.
    """
    scheme, _, rest = (f"file:{uri}" if uri.startswith("/") else uri).partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the fully qualified ``path``."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).depth()


def qualify(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves identically on every node."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def usage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the total size in bytes and the file count of ``path``, recursively."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getLength(), summary.getFileCount()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def changed_at(spark: SparkSession, path: str) -> int | None:
    """Return the file's modification time in epoch milliseconds, or ``None`` if it is missing."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid several Py4J round trips per file.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(posixpath.basename(path) for path in joined_paths.split("\0") if path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so it can never be partially written."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    file_system.create(hadoop_path, True).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to ``path``, overwriting any existing file. Intended for small files."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(content)
