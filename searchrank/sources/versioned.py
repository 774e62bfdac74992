"""Parquet tables versioned by batch ID, used by merges and streaming jobs.

Each batch is one atomically committed directory. Writes are idempotent: writing an existing batch
ID is a no-op, so a step can be replayed after a failure. Each table has a single writer, and
committed data is never rewritten or deleted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchrank import files
from searchrank.operators.ordering import top_k
from searchrank.operators.reshape import create_local_dataframe


class AppendTable:
    """An append-only table, readable by any Parquet reader as a table partitioned by batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def numbers(self) -> list[int]:
        return [
            int(name.removeprefix("batch="))
            for name in files.list_directory(self.spark, self.path)
        ]

    def has(self, batch_id: int) -> bool:
        return files.exists(self.spark, self._folder(batch_id))

    def append(self, batch_id: int, rows: DataFrame, **side_tables: DataFrame) -> None:
        """Append ``rows`` as batch ``batch_id``, writing any ``side_tables`` in the same commit."""
        if self.has(batch_id):
            return
        with files.publishing(self.spark, self._folder(batch_id)) as staging_path:
            rows.selectExpr(*self.schema.names).write.parquet(staging_path)
            for name, side_df in side_tables.items():
                side_df.write.parquet(f"{staging_path}/{name}")

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        batch_ids = self.numbers() if batch_ids is None else batch_ids
        return self._scan(
            [self._folder(batch_id) for batch_id in batch_ids], self.schema
        )

    def stream(self) -> DataFrame:
        """Read all existing and future batches as a stream."""
        batch_glob = f"{files.escape_glob(self.path)}/batch=*"
        return self.spark.readStream.schema(self.schema).parquet(
            batch_glob, recursiveFileLookup=True
        )

    def read_attached(self, name: str, schema: StructType) -> DataFrame:
        return self._scan(
            [f"{self._folder(batch_id)}/{name}" for batch_id in self.numbers()], schema
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id:010d}"

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)


class KeyedTable:
    """A merge-on-read table with one row per non-null key, updated by batch upserts.

    A batch stores only the rows it changes. Batch IDs are consecutive, starting at 0. To keep reads
    fast, batch ``FIRST_SNAPSHOT`` and every doubling of that ID store a full snapshot, and reads
    start from the latest one. With steady batch sizes, snapshots therefore cost at most twice as
    much as the deltas.
    """

    FIRST_SNAPSHOT = 32

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self.batches = AppendTable(spark, path, schema)
        self.keys = list(keys)

    def next_number(self) -> int:
        return max(self.batches.numbers(), default=-1) + 1

    def upsert(self, batch_id: int, rows: DataFrame, **side_tables: DataFrame) -> None:
        """Upsert ``rows`` as batch ``batch_id``, writing any ``side_tables`` in the same commit."""
        if self.batches.has(batch_id):
            return
        if batch_id and not self.batches.has(batch_id - 1):
            expected_id = self.next_number()
            raise ValueError(
                f"{self.batches.path} expects batch {expected_id}, not {batch_id}"
            )
        if batch_id and batch_id == self._snapshot_up_to(batch_id):
            rows = self._overlay(self.read(), rows)
        self.batches.append(batch_id, rows, **side_tables)

    def read(self) -> DataFrame:
        next_id = self.next_number()
        if next_id == 0:
            return self.batches.read([])
        snapshot_id, *delta_ids = range(self._snapshot_up_to(next_id - 1), next_id)
        if not delta_ids:
            return self.batches.read([snapshot_id])
        changes_df = self.batches.read(delta_ids)
        if len(delta_ids) > 1:
            # Batch directory names are zero-padded, so file paths sort in batch order.
            changes_df = top_k(
                changes_df, self.keys, [F.desc("_metadata.file_path")], 1, "_age"
            )
        return self._overlay(self.batches.read([snapshot_id]), changes_df)

    def _snapshot_up_to(self, batch_id: int) -> int:
        multiples = batch_id // self.FIRST_SNAPSHOT
        return multiples and self.FIRST_SNAPSHOT << multiples.bit_length() - 1

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = base_df.join(updates_df, self.keys, "left_anti")
        return unchanged_df.selectExpr(*base_df.columns).union(
            updates_df.selectExpr(*base_df.columns)
        )
