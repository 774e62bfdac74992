"""DataFrame utilities shared by the corpus operators."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from searchrank import files
from searchrank.cluster import settle_worker, ship_package
from searchrank.functions.fragments import quoted
from searchrank.llm.text import CHUNK_BYTES, chunks
from searchrank.operators.skew import skew_aware_join
from searchrank.session import session_settings
from searchrank.sources.output import OutputStore

Batches = Iterator[pa.RecordBatch]
ColumnBatch = Mapping[str, np.ndarray | pa.Array | Sequence]

# Lookup tables up to this size are worth broadcasting to avoid shuffling the corpus.
MAX_BROADCAST_BYTES = 32 << 20

_MATERIALIZE_SETTINGS = {
    # Shuffle files are never read again once the table is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process smaller chunks anyway, and each batch is buffered several times in transit.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
}

# By default, Parquet buffers 100 rows before its first size check. It also reads whole row groups.
_LARGE_ROW_SETTINGS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
}

_scratch_dirs: ContextVar[list[str]] = ContextVar("working_folders")


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(
        F.coalesce(F.col(col_name).cast("string"), F.lit(""))
    ).alias(col_name)


def get_other_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Return the quoted column names of ``df`` that are not in ``exclude`` (case-insensitive)."""
    excluded_names = {name.lower() for name in exclude}
    return [quoted(name) for name in df.columns if name.lower() not in excluded_names]


def _release_memory() -> None:
    """Release unused Arrow memory, which reused workers would otherwise hold during later stages."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def add_text_metrics(
    docs: DataFrame,
    metrics_fn: Callable[[pa.Array], ColumnBatch],
    schema: str | StructType,
) -> DataFrame:
    """Add the columns that ``metrics_fn`` computes from size-bounded Arrow chunks of ``text``."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(metrics_fn(texts[chunk]), arrow_schema)
            for chunk in chunks(texts)
        ]
        return pa.concat_batches(results).to_struct_array()

    @F.arrow_udf(spark_schema)
    def metrics_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        settle_worker()
        yield from map(compute_batch_metrics, batches)
        _release_memory()

    ship_package(docs.sparkSession)
    # Wrap the UDF in a generator so predicate pushdown does not duplicate it in downstream filters.
    metric_cols = F.inline(F.array(metrics_udf(sanitize_text())))
    return docs.select(*get_other_columns(docs, spark_schema.names), metric_cols)


def map_batches(
    df: DataFrame,
    transform: Callable[[Batches], Iterator[ColumnBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``transform`` to each partition's non-empty Arrow batches and cast to ``schema``."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Batches) -> Batches:
        settle_worker()
        for columns in transform(filter(len, batches)):
            yield pa.record_batch(columns, arrow_schema)
        _release_memory()

    ship_package(df.sparkSession)
    return df.mapInArrow(map_partition, spark_schema)


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield the rows of Arrow batches as dicts, converting one size-bounded chunk at a time."""
    for batch in batches:
        rows_per_chunk = max(1, len(batch) * CHUNK_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows_per_chunk):
            yield from batch.slice(start, rows_per_chunk).to_pylist()


def map_rows(
    df: DataFrame, transform: Callable[[Batches], Iterator[dict]], schema: str
) -> DataFrame:
    """Like :func:`map_batches`, but ``transform`` yields rows, which are batched by size."""

    def transform_and_batch(batches: Batches) -> Iterator[ColumnBatch]:
        columns, buffered_bytes = defaultdict(list), 0
        for row in transform(batches):
            for name, value in row.items():
                columns[name].append(value)
                buffered_bytes += len(value) if isinstance(value, bytes | str) else 8
            if buffered_bytes >= CHUNK_BYTES:
                yield columns
                columns, buffered_bytes = defaultdict(list), 0
        if columns:
            yield columns

    return map_batches(df, transform_and_batch, schema)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so it is computed once and survives executor loss."""
    output_store = OutputStore(df.sparkSession)
    _scratch_dirs.get([]).append(output_store.folder)
    with session_settings(output_store.spark, _MATERIALIZE_SETTINGS):
        return output_store.store("rows", df)


def store_large_rows(df: DataFrame) -> DataFrame:
    """Like :func:`store`, but for megabyte-sized rows: writers and readers buffer only a few."""
    with session_settings(df.sparkSession, _LARGE_ROW_SETTINGS):
        return store(df)


def store_with_cleanup(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_fn``, then delete the intermediate tables it stored."""
    intermediate_dirs: list[str] = []
    token = _scratch_dirs.set(intermediate_dirs)
    try:
        df = build_fn()
    finally:
        _scratch_dirs.reset(token)
    result = store(df)
    for directory in intermediate_dirs:
        fs, hadoop_path = files.resolve_hadoop_path(df.sparkSession, directory)
        fs.delete(hadoop_path, True)
    return result


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Broadcast join ``lookup_df`` if its measured size allows; otherwise join with hot keys salted."""
    return skew_aware_join(
        df, lookup_df, join_keys, how, spread_by, MAX_BROADCAST_BYTES
    )


def uniform(*key_cols: Column | str, seed: int) -> Column:
    """Hash ``key_cols`` to a deterministic uniform value in the open interval (0, 1)."""
    return (
        F.shiftrightunsigned(F.xxhash64(*key_cols, F.lit(seed)), 12) + 0.5
    ) / 2.0**52
