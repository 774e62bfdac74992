"""Shingling, MinHash LSH half-keys and exact Jaccard similarity checks for batches of texts."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from searchrank.llm import text
from searchrank.llm.text import RaggedArray

PARITY_WORDS = 16

_PARITY_BITS = 10
_PAIR_BATCH_SIZE = 1 << 15
_MAX_HALF_KEYS = 32


@dataclass(frozen=True)
class SimilarityRule:
    """A near-duplicate threshold and the tensored LSH banding used to find matching pairs.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``min_percent`` percent. A half-key combines ``half_rows`` minhashes. There are two
    collections of half-keys, and each pair in their Cartesian product keys one hash table, so the
    number of minhashes grows only with the square root of the number of tables (Christiani, 2019).
    The collections are sized so that the false negative rate is at most ``miss_probability`` for
    pairs exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    half_rows: int = 3
    miss_probability: float = 1e-4
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_percent <= 100
            or min(self.shingle_words, self.half_rows) < 1
        ):
            raise ValueError("sizes must be positive, and min_percent at most 100")
        if self.half_keys > _MAX_HALF_KEYS:
            raise ValueError("so low a threshold needs fewer half_rows")

    @property
    def half_keys(self) -> int:
        """The number of half-keys per collection. Its square is the number of hash tables."""
        p_mismatch = 1 - (self.min_percent / 100) ** self.half_rows
        return (
            math.ceil(math.log(self.miss_probability / 2, p_mismatch))
            if p_mismatch
            else 1
        )

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A non-empty text with fewer than ``shingle_words`` words is padded to a single shingle.
        """
        words = text.hash_lowercase_words(texts)
        width = self.shingle_words
        pad_lengths = np.where(
            words.lengths > 0, np.maximum(width - words.lengths, 0), 0
        )
        padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
        [shingles] = text.hash_ngrams(
            RaggedArray.from_lengths(padded, words.lengths + pad_lengths), width, width
        )
        for row in shingles:
            row.sort()
        is_first = np.zeros(len(shingles.values), bool)
        is_first[text.find_run_starts(shingles.values)] = True
        is_first[shingles.offsets[:-1][shingles.lengths > 0]] = True
        return RaggedArray.from_lengths(
            shingles.values[is_first], shingles.sums(is_first, np.int64)
        )

    def halves(self, shingle_sets: RaggedArray) -> np.ndarray:
        """Return one row of half-keys per set: the first collection, followed by the second."""
        shape = (self.half_rows, 2 * self.half_keys)
        multipliers = np.random.default_rng(self.seed).integers(
            0, 1 << 32, shape, np.uint32
        )
        non_empty = shingle_sets.lengths > 0
        shingles = text.hash_to_buckets(shingle_sets.values, 32)
        starts = shingle_sets.offsets[:-1][non_empty]
        keys = np.tile(
            np.arange(shape[1], dtype=np.uint64) << 32, (len(shingle_sets), 1)
        )
        for row in multipliers | 1:
            minhashes = [
                np.minimum.reduceat(shingles * multiplier, starts) for multiplier in row
            ]
            keys[non_empty] = text.mix_hashes(keys[non_empty] + np.transpose(minhashes))
        return keys.view(np.int64)

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        merged = np.concatenate([left, right])
        merged.sort(kind="stable")
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * intersection_size >= self.min_percent * (
            len(merged) - intersection_size
        )

    def possible_pairs(
        self,
        sizes: np.ndarray,
        parities: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs, comparing set ``i`` with the sets in ``starts[i]:ends[i]``.

        The size difference of two sets and the Hamming distance of their parity sketches are both
        lower bounds on the size of their symmetric difference, so pruning never drops a true match.
        """
        max_diff_ratio = (100 - self.min_percent) / (100 + self.min_percent) + 1e-12
        pair_counts = ends - starts
        batch_starts = text.find_run_starts(np.cumsum(pair_counts) // _PAIR_BATCH_SIZE)
        for rows in np.split(np.arange(len(sizes)), batch_starts[1:]):
            counts = pair_counts[rows]
            left = np.repeat(rows, counts)
            right = np.repeat(ends[rows] - np.cumsum(counts), counts) + np.arange(
                len(left)
            )
            is_candidate = np.abs(sizes[left] - sizes[right]) <= max_diff_ratio * (
                sizes[left] + sizes[right]
            )
            left = left[is_candidate]
            right = right[is_candidate]
            hamming_distances = np.bitwise_count(parities[left] ^ parities[right]).sum(
                axis=1
            )
            is_candidate = hamming_distances <= max_diff_ratio * (
                sizes[left] + sizes[right]
            )
            yield left[is_candidate], right[is_candidate]


def compute_parity_sketches(shingle_sets: RaggedArray) -> np.ndarray:
    """Return a 1024-bit sketch per set, where each bit is the parity of one hash bucket's count."""
    bit_indices = shingle_sets.owners() << _PARITY_BITS | text.hash_to_buckets(
        shingle_sets.values, _PARITY_BITS
    )
    parity_bits = (
        np.bincount(bit_indices, minlength=len(shingle_sets) << _PARITY_BITS).astype(
            np.uint8
        )
        & 1
    )
    return (
        np.packbits(parity_bits)
        .view(np.uint64)
        .reshape(len(shingle_sets), PARITY_WORDS)
    )
