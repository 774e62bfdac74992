"""Read and write WARC 1.1 archives as seekable Zstandard bundles, indexed by record id.

An archive is a directory containing ``bundles/*.warc.zst`` and ``index.parquet``. Tasks write the
bundles, and Spark commits the index last. Only bundles listed in the index belong to the archive,
so orphaned files from lost executors are never read.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count, groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchrank.llm.frames import (
    Batches,
    join_lookup,
    iter_rows,
    map_rows,
    store,
    sanitize_text,
)
from searchrank.llm.seekable import FrameReader, FrameWriter
from searchrank.llm.task_files import AtomicFile, open_file, qualify_uri
from searchrank.sources.output import OutputStore
from searchrank.sources.tables import get_table_path

_INDEX_SCHEMA = """record_id string, page_id long, record_type string, bundle string, frame_no int,
    offset long, length long"""
_RECORDS_SCHEMA = """page_id long, payload_bytes long, payload_digest string, record_type string,
    refers_to long, record_id string, refers_to_record string, url string, payload binary"""

_EPOCH = datetime.fromtimestamp(0, UTC)
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": _labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return _BLANK_LINE.join(("\r\n".join(["WARC/1.1", *lines]).encode(), block, b""))


def _build_warcinfo_record(name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(name),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: searchrank\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, date: str) -> tuple[dict, bytes]:
    """Return a page's WARC header fields and serialized record.

    Revisit records include the HTTP header but omit the payload.
    """
    payload = page["payload"]
    original_page_id = page["refers_to"]
    digest = _labelled_digest(payload)
    fields = {
        "WARC-Type": "response" if original_page_id is None else "revisit",
        "WARC-Record-ID": _make_record_id(f"{page['page_id']} {digest}"),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_SAFE_CHARS),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original_page_id is not None:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(f"{original_page_id} {digest}")
        fields["WARC-Refers-To-Page-ID"] = original_page_id
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    return fields, _serialize_record(
        fields, http_header.encode() + (payload if original_page_id is None else b"")
    )


def _parse_header(content: bytes, start: int) -> tuple[dict[str, str], int]:
    """Parse the WARC or HTTP header at ``start`` and return its fields and the body offset."""
    end = content.index(_BLANK_LINE, start)
    lines = content[start:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)


def _parse_record(frame: bytes, start: int) -> tuple[dict | None, int]:
    """Parse the record at ``start`` and return it with the offset of the next record.

    The returned record is None for types other than response and revisit.
    """
    fields, body_start = _parse_header(frame, start)
    block = frame[body_start : body_start + int(fields["Content-Length"])]
    next_start = body_start + len(block) + len(_BLANK_LINE)
    if _labelled_digest(block) != fields["WARC-Block-Digest"]:
        raise ValueError(f"the record {fields['WARC-Record-ID']} is damaged")
    if fields["WARC-Type"] not in ("response", "revisit"):
        return None, next_start

    http_fields, payload_start = _parse_header(block, 0)
    if fields["WARC-Type"] == "response":
        payload = block[payload_start:]
        size = len(payload)
        digest = hashlib.sha1(payload).digest()
    else:
        payload = None
        size = int(http_fields["Content-Length"])
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    record = {
        "page_id": page_id,
        "payload_bytes": size,
        "payload_digest": digest.hex(),
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "record_id": fields["WARC-Record-ID"],
        "refers_to_record": fields.get("WARC-Refers-To"),
        "url": fields["WARC-Target-URI"],
        "payload": payload,
    }
    return record, next_start


def _deduplicate_payloads(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``payload``, and point ``refers_to`` of duplicates at the largest matching page id."""
    payload = sanitize_text("html").cast("binary")
    page_id = F.col("page_id").cast("long")
    content_hash = F.when(
        F.length("payload") >= min_revisit_bytes, F.unhex(F.sha2("payload", 256))
    )
    hashed_df = pages_df.select(page_id, "url", payload.alias("payload")).withColumn(
        "content", content_hash
    )
    duplicates_df = (
        hashed_df.groupBy("content")
        .agg(F.max("page_id").alias("original"), F.min("page_id").alias("first"))
        .filter("first < original")
        .drop("first")
    )
    joined_df = join_lookup(
        hashed_df, store(duplicates_df), ["content"], "left", spread_by=["page_id"]
    )
    refers_to = F.when(F.col("page_id") < F.col("original"), F.col("original"))
    return joined_df.select("page_id", "url", "payload", refers_to.alias("refers_to"))


def write_archive(
    pages_df: DataFrame,
    archive_dir: str,
    captured_at: datetime = _EPOCH,
    min_revisit_bytes: int = 1000,
    frame_bytes: int = 1 << 18,
    bundle_bytes: int = 1 << 27,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per row of ``pages_df`` (page_id, url, html) and return the index.

    The index maps each ``record_id`` to its ``bundle``, ``frame_no``, and ``offset`` and ``length``
    within that frame. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    page with the largest id is written as a response and the others as revisit records. Duplicate
    input rows produce duplicate records. Null HTML becomes an empty payload, a null URL becomes
    ``about:blank``, and invalid URI characters are percent-encoded.
    """
    spark = pages_df.sparkSession
    bundles_uri = f"{qualify_uri(spark, archive_dir)}/bundles"
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_bundle(rows: Iterator[dict], stem: str) -> Iterator[dict]:
        entries = []
        with AtomicFile(bundles_uri) as temp_file:
            writer = FrameWriter(temp_file, frame_bytes, compression_level)
            writer.add(_build_warcinfo_record(f"{bundles_uri}/{stem}", date))
            for page in rows:
                fields, record = _build_page_record(page, date)
                metadata = (
                    fields["WARC-Record-ID"],
                    page["page_id"],
                    fields["WARC-Type"],
                )
                entries.append((*metadata, *writer.add(record), len(record)))
                if temp_file.size >= bundle_bytes:
                    break
            writer.finish()
            bundle = temp_file.publish(stem, ".warc.zst")
        columns = "record_id", "page_id", "record_type", "frame_no", "offset", "length"
        return (dict(zip(columns, entry), bundle=bundle) for entry in entries)

    def write_partition(batches: Batches) -> Iterator[dict]:
        rows = iter_rows(batches)
        partition_id = TaskContext.get().partitionId()
        for bundle_no, first_row in zip(count(), rows):
            yield from write_bundle(
                chain([first_row], rows), f"{partition_id:06}-{bundle_no:04}"
            )

    index_df = map_rows(
        _deduplicate_payloads(pages_df, min_revisit_bytes),
        write_partition,
        _INDEX_SCHEMA,
    )
    return OutputStore(spark, archive_dir).store("index", index_df)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(
        get_table_path(archive_dir, "index")
    )


def read_archive(
    spark: SparkSession, archive_dir: str, payloads: bool = True
) -> DataFrame:
    """Read all page records from an archive's bundles, verifying each against its digest.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the full payload. Revisit records
    have a null ``payload`` and reference their response via ``refers_to`` and ``refers_to_record``.
    """
    bundles_uri = f"{qualify_uri(spark, archive_dir)}/bundles"

    def read_partition(batches: Batches) -> Iterator[dict]:
        for row in iter_rows(batches):
            with open_file(bundles_uri, row["bundle"]) as file:
                reader = FrameReader(file)
                for frame in map(reader.read, range(len(reader))):
                    start = 0
                    while start < len(frame):
                        record, start = _parse_record(frame, start)
                        if record:
                            yield record if payloads else record | {"payload": None}

    bundles_df = store(read_index(spark, archive_dir).select("bundle").distinct())
    records_df = map_rows(
        bundles_df.repartition(max(bundles_df.count(), 1)),
        read_partition,
        _RECORDS_SCHEMA,
    )
    return records_df if payloads else records_df.drop("payload")


def fetch_records(requested_df: DataFrame, archive_dir: str) -> DataFrame:
    """Fetch records by ``record_id``, reading only the frames that contain them."""
    spark = requested_df.sparkSession
    bundles_uri = f"{qualify_uri(spark, archive_dir)}/bundles"

    def fetch_partition(batches: Batches) -> Iterator[dict]:
        for bundle, bundle_entries in groupby(iter_rows(batches), itemgetter("bundle")):
            with open_file(bundles_uri, bundle) as file:
                reader = FrameReader(file)
                for frame_no, entries in groupby(
                    bundle_entries, itemgetter("frame_no")
                ):
                    frame = reader.read(frame_no)
                    yield from (
                        _parse_record(frame, entry["offset"])[0] for entry in entries
                    )

    ids_df = requested_df.select("record_id").distinct()
    locations_df = (
        read_index(spark, archive_dir)
        .join(ids_df, "record_id")
        .select("bundle", "frame_no", "offset")
    )
    sorted_df = locations_df.repartition("bundle").sortWithinPartitions(
        *locations_df.columns
    )
    return map_rows(sorted_df, fetch_partition, _RECORDS_SCHEMA)
