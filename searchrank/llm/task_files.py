"""Binary file I/O for Spark tasks, on storage shared by all executors."""

import posixpath
import uuid
from contextlib import AbstractContextManager
from typing import Self
from urllib.parse import urlsplit

import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import SparkSession

from searchrank import files


def qualify_uri(spark: SparkSession, folder: str) -> str:
    """Return ``folder`` as a fully qualified URI that Arrow resolves identically in every task."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    uri = urlsplit(file_system.makeQualified(hadoop_path).toUri().toASCIIString())
    scheme = "s3" if uri.scheme == "s3a" else uri.scheme
    return f"{scheme}://{uri.netloc}{uri.path}"


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random access. ``folder`` is a URI or an absolute local path."""
    file_system, path = fs.FileSystem.from_uri(folder)
    return file_system.open_input_file(posixpath.join(path, name))


class AtomicFile(AbstractContextManager):
    """A file that is written to a hidden temporary path and renamed once complete.

    The final name includes a content hash. A retried task therefore either rewrites an identical
    file or creates a separate one, and never changes the output of a completed attempt.
    """

    def __init__(self, folder: str):
        self._file_system, self._folder = fs.FileSystem.from_uri(folder)
        self._path = posixpath.join(self._folder, f"_draft-{uuid.uuid4().hex}")
        self._digest = xxhash.xxh3_64()
        self.size = 0

    def __enter__(self) -> Self:
        self._file_system.create_dir(self._folder)
        self._stream = self._file_system.open_output_stream(
            self._path, compression=None
        )
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._stream.close()

    def write(self, content: bytes) -> None:
        self._stream.write(content)
        self._digest.update(content)
        self.size += len(content)

    def publish(self, stem: str, suffix: str) -> str:
        """Close and rename the file, and return its final name."""
        self._stream.close()
        name = f"{stem}-{self._digest.hexdigest()}{suffix}"
        self._file_system.move(self._path, posixpath.join(self._folder, name))
        return name
