"""Round-trip tests for WARC archives: full scans, record id lookups and plain Zstandard decoding."""

import random
import re
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark import TaskContext

from searchrank.llm.jobs import archive_pages, read_corpus_table
from searchrank.llm.jobs_sql import ARCHIVED_RECORDS
from searchrank.llm.seekable import FrameReader
from searchrank.llm.warc import fetch_records, read_archive, write_archive
from searchrank.operators.reshape import create_local_dataframe
from searchrank.session import session_settings
from tests.llm.corpus import collect_by_key, generate_text
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def pages_dir(tmp_path_factory) -> str:
    """Write synthetic pages, including some that inject WARC headers or record delimiters."""
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("pages")
    payloads = [
        None,
        "",
        "é" * 500,
        "é" * 500,
        "x" * 999,
        "x" * 999,
        "\r\n\r\nWARC/1.1\r\n",
    ]
    payloads += (
        [generate_text(rng, 300)] * 30
        + [generate_text(rng, 400) for _ in range(40)]
        + ["long " * 300_000]
    )
    urls = [
        None,
        "",
        "http://example.org/a b\r\nInjected: é",
        "http://example.org/?q=1",
    ]
    rows = [
        {"page_id": i - 9, "url": urls[i % 4], "html": html, "payload": 1, "content": 1}
        for i, html in enumerate(payloads)
    ]
    pq.write_table(pa.Table.from_pylist(rows), data_dir / "pages.parquet")
    return str(data_dir)


def test_records_and_revisits_round_trip(spark, pages_dir, as_if_large):
    assert_same_rows(
        archive_pages(spark, pages_dir), run_sql(pages_dir, ARCHIVED_RECORDS)
    )


def test_bundles_are_seekable_and_index_locates_every_record(
    spark, pages_dir, tmp_path
):
    pages_df = read_corpus_table(spark, pages_dir, "pages")
    index_df = write_archive(
        pages_df, str(tmp_path), frame_bytes=6000, bundle_bytes=15_000
    )
    bundles = sorted((tmp_path / "bundles").iterdir())
    entries = index_df.collect()
    assert len(bundles) > 1 and any(
        entry.frame_no and entry.offset for entry in entries
    )
    for bundle in bundles:
        content = bundle.read_bytes()
        reader = FrameReader(pa.BufferReader(content))
        assert content[-9:] == struct.pack("<IBI", len(reader), 0, 0x8F92EAB1)
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(content, read_across_frames=True)
            .read()
        )
        assert decompressed == b"".join(map(reader.read, range(len(reader))))
        assert b"\nInjected" not in decompressed
        for entry in (entry for entry in entries if entry.bundle == bundle.name):
            record = reader.read(entry.frame_no)[entry.offset :][
                : entry.length
            ].decode()
            assert re.fullmatch(
                rf"(?s)WARC/1.1\r\n.*{entry.record_id}.*\r\n\r\n", record
            )

    # An orphaned bundle from a failed task is not in the index, so reads must ignore it.
    (tmp_path / "bundles" / "orphan.warc.zst").write_bytes(bundles[0].read_bytes())
    records = collect_by_key(read_archive(spark, str(tmp_path)), "record_id")
    assert (
        collect_by_key(fetch_records(index_df, str(tmp_path)), "record_id") == records
    )
    payloads = {
        record["page_id"]: records[record["refers_to_record"] or record_id][
            "payload"
        ].decode()
        for record_id, record in records.items()
    }
    assert payloads == {page.page_id: page.html or "" for page in pages_df.collect()}


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, tmp_path):
    rows = [(page_id, None, "x" * 1000) for page_id in (1, 1, 2, 2, None)]
    pages_df = create_local_dataframe(
        spark, rows, "page_id long, url string, html string"
    )
    write_archive(pages_df, str(tmp_path / "odd"))
    records = read_archive(spark, str(tmp_path / "odd")).orderBy("page_id").collect()
    assert [record.refers_to for record in records] == [None, 2, 2, None, None]
    write_archive(pages_df.limit(0), str(tmp_path / "empty"))
    assert read_archive(spark, str(tmp_path / "empty")).isEmpty()


def test_archive_is_complete_after_task_fails_mid_bundle(spark, pages_dir, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failed on purpose")

    pages_df = read_corpus_table(spark, pages_dir, "pages")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        write_archive(
            pages_df.mapInArrow(fail_first_attempt, pages_df.schema),
            str(tmp_path),
            frame_bytes=6000,
        )
    expected = run_sql(pages_dir, ARCHIVED_RECORDS)
    assert_same_rows(
        read_archive(spark, str(tmp_path)).select(expected.column_names), expected
    )


def test_rejects_file_without_seek_table():
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(pa.BufferReader(zstandard.compress(b"a single plain frame")))
