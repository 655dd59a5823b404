"""Direct file I/O from Spark tasks, on any filesystem that PyArrow supports.

Abandoned task attempts and earlier jobs may leave orphaned files. Each job therefore finishes by
committing a listing (manifest) of its files to their folder, and readers use only the listed files.
"""

import posixpath
import uuid

import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from genestrata.filesystem import arrow_location
from genestrata.sources.versioned import VersionedTable

LISTING_DIR = "_listing"


def _listing_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, posixpath.join(folder, LISTING_DIR), ["path"])


def write_listing(files: DataFrame, folder: str) -> DataFrame:
    """Atomically overwrite the listing of ``folder`` with ``files``, and return the new listing."""
    _listing_table(files.sparkSession, folder).overwrite(files)
    return read_listing(files.sparkSession, folder)


def read_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest committed listing of ``folder``. Raises if there is none."""
    return _listing_table(spark, folder).read()


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = arrow_location(uri)
    return filesystem.open_input_file(path)


def memory_map_file(uri: str) -> pa.NativeFile:
    """Memory-map a local file so workers on a host share its pages; otherwise use ``open_file``."""
    filesystem, path = arrow_location(uri)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else open_file(uri)
    )


class PendingFile:
    """A file that stays hidden in ``folder`` until it is complete and published."""

    def __init__(self, folder: str) -> None:
        self._folder = folder
        self._store, self._parent = arrow_location(folder)
        self._store.create_dir(self._parent)
        self._hidden = posixpath.join(self._parent, f".{uuid.uuid4().hex}.pending")
        self._stream = self._store.open_output_stream(self._hidden, None, 2**20)
        self._digest = xxhash.xxh3_64()
        self.size = 0

    def write(self, data: bytes) -> None:
        """Append ``data``."""
        self._digest.update(data)
        self.size += self._stream.write(data)

    def publish(self, stem: str, suffix: str) -> str:
        """Publish the file under a name that includes its content hash, and return its URI.

        A retried task either rewrites an identical file or writes one with a different name, so it
        never modifies a file referenced by a successful attempt's listing.
        """
        return self.publish_as(f"{stem}-{self._digest.hexdigest()}{suffix}")

    def publish_as(self, name: str) -> str:
        """Publish the file as ``name``, which must uniquely identify its content; return its URI."""
        self._stream.close()
        self._store.move(self._hidden, posixpath.join(self._parent, name))
        return posixpath.join(self._folder, name)
