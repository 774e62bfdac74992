"""Reader and writer for the Zstandard seekable format: independent frames plus a seek table.

The seek table is a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from searchrank.llm.task_files import AtomicFile

# Magic numbers, seek table header and file footer, as defined by the format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_TABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_CHECKSUM_FLAG = 0x80


class FrameWriter:
    """Groups records into frames of about ``frame_bytes``. No record is split between frames."""

    def __init__(self, output_file: AtomicFile, frame_bytes: int, level: int):
        self._draft = output_file
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = bytearray()
        self._sizes: list[tuple[int, int]] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset within the uncompressed frame."""
        position = len(self._sizes), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return position

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._draft.write(frame)
        self._sizes.append((len(frame), len(self._pending)))
        self._pending.clear()

    def finish(self) -> None:
        if self._pending:
            self._end_frame()
        seek_table = np.array(self._sizes, "<u4").tobytes()
        seek_table += _FOOTER.pack(len(self._sizes), 0, _SEEKABLE_MAGIC)
        self._draft.write(
            _TABLE_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    """Provides random access to the individual frames of a seekable file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.size() - _FOOTER.size
        footer = (
            file.read_at(_FOOTER.size, table_end)
            if table_end > 0
            else bytes(_FOOTER.size)
        )
        n_frames, descriptor, magic = _FOOTER.unpack(footer)
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file does not end in a Zstandard seek table")
        n_fields = 3 if descriptor & _CHECKSUM_FLAG else 2
        seek_table = file.read_at(
            4 * n_fields * n_frames, table_end - 4 * n_fields * n_frames
        )
        compressed_sizes = np.frombuffer(seek_table, "<u4")[::n_fields]
        self._starts = [0, *np.cumsum(compressed_sizes, dtype=np.int64).tolist()]

    def __len__(self) -> int:
        return len(self._starts) - 1

    def read(self, frame_index: int) -> bytes:
        start, end = self._starts[frame_index : frame_index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
