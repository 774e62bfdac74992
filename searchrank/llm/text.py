"""Vectorized word, character and n-gram extraction from batches of texts into flat NumPy arrays."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 1 << 11

# Odd multipliers derived from the golden ratio, for multiplicative hashing.
GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, np.r_[0, np.cumsum(lengths, dtype=np.int64)])

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> Self:
        """View the bytes of a string or binary column as ``dtype``. Nulls are not supported."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per row."""
        byte_offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self[row] for row in range(len(self)))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self, dtype: type = np.int64) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self), dtype=dtype), self.lengths)

    def sums(self, weights: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        """Return the per-row sum of ``weights``, which has one entry per value."""
        totals = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def take(self, row_indices: np.ndarray) -> Self:
        """Return the rows at ``row_indices``, in the given order."""
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        offsets = np.r_[0, np.cumsum(lengths)]
        value_indices = np.repeat(starts - offsets[:-1], lengths)
        value_indices += np.arange(len(value_indices))
        return RaggedArray(self.values[value_indices], offsets)

    def window_starts(self, width: int) -> np.ndarray:
        """Return a mask of the positions where a window of ``width`` values fits within its row."""
        mask = np.ones(len(self.values), bool)
        for offset_from_end in range(1, width):
            mask[
                self.offsets[1:][self.lengths >= offset_from_end] - offset_from_end
            ] = False
        return mask


def chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Yield slices of at most ``max_bytes`` and ``max_rows``. An oversized text gets its own slice."""
    offsets = RaggedArray.from_binary(texts).offsets
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split texts on whitespace and return each text's word ids and the vocabulary they index."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.values.dictionary_encode()
    # Leading or trailing whitespace produces an empty token.
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    token_ids = RaggedArray(encoded.indices.to_numpy(), tokens.offsets.to_numpy())
    words = RaggedArray.from_lengths(
        token_ids.values[non_empty], token_ids.sums(non_empty, np.int64)
    )
    return words, encoded.dictionary


def hash_vocabulary(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across batches."""
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def hash_words(words: RaggedArray, vocabulary: pa.Array) -> RaggedArray:
    return RaggedArray(hash_vocabulary(vocabulary)[words.values], words.offsets)


def hash_lowercase_words(texts: pa.Array) -> RaggedArray:
    """Hash the words of each text after lowercasing ASCII letters."""
    return hash_words(*split_words(pc.ascii_lower(texts)))


def to_code_points(texts: pa.Array) -> RaggedArray:
    utf32_bytes = str(RaggedArray.from_binary(texts).values.data, "utf-8").encode(
        "utf-32-le"
    )
    return RaggedArray.from_lengths(
        np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(texts).to_numpy()
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 32-bit or 64-bit values to improve avalanche behaviour."""
    multiplier = GOLDEN_RATIO_64 if hashes.itemsize == 8 else GOLDEN_RATIO_32
    mixed = hashes * multiplier
    mixed ^= mixed >> (4 * hashes.itemsize)
    mixed *= multiplier
    return mixed


def rolling_hashes(values: np.ndarray, max_width: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all sliding windows for each width from 1 to ``max_width``.

    The last ``width - 1`` positions are omitted because their windows would run past the end.
    """
    hashes = mix_hashes(values)
    yield hashes
    for width in range(2, max_width + 1):
        hashes = mix_hashes(hashes[:-1] + values[width - 1 :])
        yield hashes


def hash_ngrams(
    rows: RaggedArray, min_width: int, max_width: int
) -> Iterator[RaggedArray]:
    """Yield the per-row n-gram hashes for each width from ``min_width`` to ``max_width``."""
    for width, hashes in enumerate(rolling_hashes(rows.values, max_width), 1):
        if width >= min_width:
            ngram_hashes = hashes[rows.window_starts(width)[: len(hashes)]]
            yield RaggedArray.from_lengths(
                ngram_hashes, np.maximum(rows.lengths - width + 1, 0)
            )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts = find_run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def hash_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to a bucket index using its top ``bits`` bits."""
    return (hashes >> (8 * hashes.itemsize - bits)).astype(np.uint32, copy=False)
