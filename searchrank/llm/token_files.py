"""Read and write a tokenized corpus as bit-packed files sorted by ``doc_id``.

The folder contains ``tokens/*.bits`` and ``manifest.parquet``. Tasks write the token files, and
Spark commits the manifest last. Only files listed in the manifest belong to the corpus, so orphaned
files from lost executors are never read. See :mod:`searchrank.llm.packed_ids` for the file format.
"""

import zlib
from collections.abc import Iterator
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchrank.llm import text
from searchrank.llm.frames import (
    Batches,
    ColumnBatch,
    iter_rows,
    map_batches,
    map_rows,
    store,
    sanitize_text,
)
from searchrank.llm.packed_ids import PackedIdReader, PackedIdWriter, get_bit_width
from searchrank.llm.task_files import AtomicFile, open_file, qualify_uri
from searchrank.llm.text import RaggedArray
from searchrank.llm.tokenizing import TokenEncoder
from searchrank.sources.output import OutputStore
from searchrank.sources.tables import get_table_path

_ENCODE_CHUNK_BYTES = 2 << 20
_READ_BATCH_IDS = 1 << 18


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    ids_per_block: int = 4096,
    target_file_bytes: int = 1 << 28,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and write the ids at the minimum bit width.

    Returns the manifest: ``file``, ``n_docs``, ``n_tokens``, and ``start``, the number of tokens in
    all preceding files. Each row is one document, and duplicates are preserved. A null text encodes
    to just ``eos_id``. Rows with the same integer ``doc_id`` are ordered by text, and null ids sort
    first.
    """
    spark = docs.sparkSession
    tokens_uri = f"{qualify_uri(spark, folder)}/tokens"
    encoder = TokenEncoder(tokenizer_path)
    bit_width = get_bit_width(max(encoder.greatest_id, eos_id))
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_file(chunks: Iterator[pa.RecordBatch], stem: str) -> dict:
        with AtomicFile(tokens_uri) as output_file:
            writer = PackedIdWriter(output_file, bit_width, ids_per_block)
            for chunk in chunks:
                ids = broadcast_encoder.value.encode(chunk["text"])
                ids_with_eos = np.insert(ids.values, ids.offsets[1:], eos_id)
                writer.add(
                    chunk["doc_id"],
                    RaggedArray.from_lengths(ids_with_eos, ids.lengths + 1),
                )
                if output_file.size >= target_file_bytes:
                    break
            n_docs, n_tokens = writer.finish()
            return {
                "file": output_file.publish(stem, ".bits"),
                "n_docs": n_docs,
                "n_tokens": n_tokens,
            }

    def write_partition(batches: Batches) -> Iterator[dict]:
        partition_id = TaskContext.get().partitionId()
        chunks = (
            batch[rows]
            for batch in batches
            for rows in text.chunks(batch["text"], _ENCODE_CHUNK_BYTES)
        )
        for file_index, first_chunk in zip(count(), chunks):
            yield write_file(
                chain([first_chunk], chunks), f"{partition_id:08}-{file_index:06}"
            )

    sorted_docs = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(
        "doc_id"
    )
    sorted_docs = sorted_docs.sortWithinPartitions("doc_id", "text").select(
        "doc_id", sanitize_text()
    )
    file_stats = store(
        map_rows(
            sorted_docs, write_partition, "file string, n_docs long, n_tokens long"
        )
    )
    # The unpartitioned window has only one row per file, and file names sort in document order.
    start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    return OutputStore(spark, folder).store(
        "manifest", file_stats.withColumn("start", start)
    )


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` is the number of tokens in all preceding documents. The checksum is computed over the
    document's token ids as little-endian 32-bit integers.
    """
    tokens_uri = f"{qualify_uri(spark, folder)}/tokens"

    def read_file(reader: PackedIdReader, token_offset: int) -> Iterator[ColumnBatch]:
        batch_starts = text.find_run_starts(reader.starts[:-1] // _READ_BATCH_IDS)
        for start, stop in pairwise([*batch_starts.tolist(), len(reader.doc_ids)]):
            ids = reader.documents(start, stop)
            yield {
                "doc_id": reader.doc_ids[start:stop],
                "start": token_offset + reader.starts[start:stop],
                "n_tokens": ids.lengths,
                "ids_crc32": [zlib.crc32(row.astype("<u4", copy=False)) for row in ids],
                "ids": pa.ListArray.from_arrays(ids.offsets, ids.values.view(np.int32)),
            }

    def read_partition(batches: Batches) -> Iterator[ColumnBatch]:
        for entry in iter_rows(batches):
            with open_file(tokens_uri, entry["file"]) as file:
                yield from read_file(PackedIdReader(file), entry["start"])

    manifest = spark.read.parquet(get_table_path(folder, "manifest"))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    schema += ", ids array<int>" if with_ids else ""
    return map_batches(
        manifest.repartition(max(manifest.count(), 1)), read_partition, schema
    )
