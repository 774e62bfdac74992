"""Tests for job output locations and atomic writes."""

import platform
import socket
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from searchrank import files
from searchrank.sources.output import OutputStore
from searchrank.sources.tables import read_table


class FakeSparkSession:
    """Minimal SparkSession stub exposing the master URL, config and checkpoint directory."""

    def __init__(self, master: str, settings: dict[str, str]):
        self.master, self.sparkContext, self.conf = (
            master,
            self,
            SimpleNamespace(get=settings.get),
        )
        self.checkpoint_folder = None

    def getCheckpointDir(self) -> str | None:
        return self.checkpoint_folder

    def setCheckpointDir(self, directory: str) -> None:
        self.checkpoint_folder = directory


def test_shared_directory_comes_from_session_config():
    session = FakeSparkSession("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert OutputStore(session).path("rates").startswith("hdfs:///shared/searchrank-")
    assert OutputStore(session).folder != OutputStore(session).folder


def test_failed_write_leaves_no_output_and_can_be_retried(spark, tmp_path):
    output = OutputStore(spark, str(tmp_path))
    with pytest.raises(Exception, match="is not true"):
        output.store("numbers", spark.range(100).filter("assert_true(id < 99) IS NULL"))
    assert files.list_directory(spark, str(tmp_path)) == []

    assert output.stage("numbers", lambda: spark.range(5)).count() == 5
    assert output.stage("numbers", lambda: spark.range(6)).count() == 5
    with pytest.raises(FileExistsError):
        output.store("numbers", spark.range(7))


PAGE_FAULT_SCRIPT = """
import resource
from searchrank.cluster import reuse_freed_memory

reuse_freed_memory()
for _ in range(5):
    before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
    [bytearray(1 << 20) for _ in range(20)]
print(resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before)
"""
