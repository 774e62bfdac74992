"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

import json
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return sorted entry names, excluding staging and hidden files; empty if ``path`` is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write to, and rename it to ``path`` if the block succeeds.

    Output at ``path`` is therefore always complete, and an interrupted write can be retried without
    cleanup. Like Spark's streaming checkpoints, this relies on an atomic rename.
    """
    fs, target_path = resolve_hadoop_path(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(f"{path} already exists; results are never overwritten")
    parent, name = posixpath.split(path.rstrip("/"))
    staging_path = posixpath.join(parent, f"_draft-{uuid.uuid4().hex}")
    yield staging_path
    if fs.exists(target_path) or not fs.rename(
        resolve_hadoop_path(spark, staging_path)[1], target_path
    ):
        raise OSError(f"could not publish {staging_path} as {name}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    with publishing(spark, path) as staging_path:
        fs, hadoop_path = resolve_hadoop_path(spark, staging_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content)


def write_json(spark: SparkSession, path: str, data: Any) -> None:
    write_bytes(spark, path, json.dumps(data).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())
