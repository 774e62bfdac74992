"""A random-access file format for token ids, bit-packed at a fixed width.

All numbers are little-endian. The file layout is:

- Data blocks of ``block_ids`` token ids each; the last may be shorter. Ids are packed least
  significant bit first, and each block is padded to a multiple of eight ids.
- The byte offset of each block, followed by the end offset, as 64-bit integers.
- The start position of each document, the end position, and the document ids, as 64-bit integers.
- A null mask with one byte per document, set to 1 if the document id is null.
- A footer: document and token counts (64 bits each), ``block_ids`` and ``bits`` (32 bits each), and
  the magic bytes.
"""

import struct

import numpy as np
import pyarrow as pa

from searchrank.llm.task_files import AtomicFile
from searchrank.llm.text import RaggedArray

_MAGIC = b"TOKBITS1"
_FOOTER = struct.Struct("<QQII8s")


def get_bit_width(max_id: int) -> int:
    return max(max_id.bit_length(), 1)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ``ids`` using ``bits`` bits per id.

    Eight ids fill exactly ``bits`` bytes, so each of the eight lanes is vectorized across groups.
    """
    if not 1 <= bits <= 32 or int(ids.max(initial=0)) >> bits:
        raise ValueError(f"the ids do not fit into {bits} bits")
    groups = np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bits, 8)
        shifted = groups[:, lane].astype(np.uint64) << shift
        for byte in range((shift + bits + 7) // 8):
            packed[:, byte_offset + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()


def unpack(packed: bytes, bits: int) -> np.ndarray:
    """Decode all ids in ``packed``, including padding."""
    ids = np.empty((len(packed) // bits, 8), np.uint32)
    padded = packed + bytes(bits + 8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bits, 8)
        words = np.ndarray(len(ids), "<u8", padded, byte_offset, (bits,))
        ids[:, lane] = words >> shift & (1 << bits) - 1
    return ids.ravel()


class PackedIdWriter:
    """Appends documents to a packed id file, buffering less than one block of token ids."""

    def __init__(self, output_file: AtomicFile, bits: int, block_ids: int):
        if block_ids < 8 or block_ids % 8:
            raise ValueError("block_ids must be a positive multiple of 8")
        self._draft = output_file
        self._bits = bits
        self._block_ids = block_ids
        self._pending = np.empty(0, np.uint32)
        self._doc_ids: list[pa.Array] = []
        self._lengths: list[np.ndarray] = []

    def add(self, doc_ids: pa.Array, token_ids: RaggedArray) -> None:
        self._doc_ids.append(pa.array(doc_ids.to_pylist(), pa.int64()))
        self._lengths.append(token_ids.lengths)
        pending = np.concatenate([self._pending, token_ids.values])
        flush_count = len(pending) - len(pending) % self._block_ids
        self._draft.write(pack(pending[:flush_count], self._bits))
        self._pending = pending[flush_count:]

    def finish(self) -> tuple[int, int]:
        """Flush the buffer, write the index and footer, and return (documents, tokens) counts."""
        self._draft.write(pack(self._pending, self._bits))
        data_end = self._draft.size
        block_bytes = self._block_ids * self._bits // 8
        doc_starts = np.r_[0, np.cumsum(np.concatenate(self._lengths))]
        doc_ids = pa.concat_arrays(self._doc_ids)
        for section in (
            np.r_[0:data_end:block_bytes, data_end],
            doc_starts,
            doc_ids.fill_null(0).to_numpy(),
        ):
            self._draft.write(section.astype("<i8").tobytes())
        self._draft.write(doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes())
        counts = len(doc_ids), int(doc_starts[-1])
        self._draft.write(_FOOTER.pack(*counts, self._block_ids, self._bits, _MAGIC))
        return counts


class PackedIdReader:
    """Reads any range of token ids, decoding only the blocks needed. Requires no Spark session."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - _FOOTER.size
        footer = (
            file.read_at(_FOOTER.size, footer_offset)
            if footer_offset > 0
            else bytes(_FOOTER.size)
        )
        num_docs, self.n_ids, self._block_ids, self.bits, magic = _FOOTER.unpack(footer)
        if magic != _MAGIC:
            raise ValueError("the file does not hold packed token ids")
        num_blocks = -(-self.n_ids // self._block_ids)
        num_entries = num_blocks + 1 + num_docs + 1 + num_docs
        index_bytes = file.read_at(
            8 * num_entries + num_docs, footer_offset - 8 * num_entries - num_docs
        )
        self._block_offsets, self.starts, doc_ids = np.split(
            np.frombuffer(index_bytes, "<i8", num_entries),
            [num_blocks + 1, num_blocks + num_docs + 2],
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index_bytes, bool, offset=8 * num_entries)
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, relative to this file."""
        if not 0 <= start <= stop <= self.n_ids:
            raise IndexError(f"the file has no ids from {start} to {stop}")
        start_block = start // self._block_ids
        stop_block = -(-stop // self._block_ids)
        start_byte, stop_byte = self._block_offsets[[start_block, stop_block]].tolist()
        ids = unpack(self._file.read_at(stop_byte - start_byte, start_byte), self.bits)
        return ids[start - start_block * self._block_ids :][: stop - start]

    def documents(self, start: int, stop: int) -> RaggedArray:
        """Return the token ids of the documents at indices ``[start, stop)`` in this file."""
        offsets = self.starts[start : stop + 1]
        return RaggedArray(self.read(offsets[0], offsets[-1]), offsets - offsets[0])
