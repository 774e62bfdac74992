"""Log-frequency Bloom filters (Talbot and Osborne, 2007).

Each count is quantised to the level ``1 + floor(log2(count))``, and its key is inserted once for
every level up to that one. A lookup probes levels 1, 2, ... until the first miss. Levels are thus
never underestimated, and each level of overestimation requires another false positive. All bits of
a probe fall in the same 64-bit word, so each probe costs one memory access.
"""

import numpy as np

from searchrank.llm.text import RaggedArray, mix_hashes

MAX_LEVEL = 63

_BITS_PER_PROBE_KEY = 4

# The estimated count for a level is the geometric mean of its minimum and maximum counts.
_LEVEL_MIN_COUNTS = 2.0 ** np.arange(MAX_LEVEL)
LEVEL_COUNT_ESTIMATES = np.r_[
    0, np.sqrt(_LEVEL_MIN_COUNTS * (2 * _LEVEL_MIN_COUNTS - 1))
]


def quantise(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def _probe(
    keys: np.ndarray, level: int, sizes: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each 32-bit key's word index and bitmask at ``level``, for filters of ``sizes`` words."""
    hashes = mix_hashes(keys.astype(np.uint64) | np.uint64(level << 32))
    hashes ^= hashes >> 29
    masks = np.zeros(len(keys), np.uint64)
    for bit in range(_BITS_PER_PROBE_KEY):
        masks |= np.uint64(1) << (hashes >> 6 * bit & 63)
    return ((hashes >> 32) * sizes >> 32).view(np.int64), masks


def build_filter(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a filter's word array for distinct 32-bit ``keys``, sized by the number of insertions."""
    levels = quantise(counts)
    words = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        np.bitwise_or.at(words, *_probe(keys, level, len(words)))
        keys = keys[levels > level]
        levels = levels[levels > level]
    return words


def lookup_levels(
    filters: RaggedArray, filter_indices: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return each key's level in its corresponding filter, or 0 if the key is absent."""
    levels, active_indices = np.zeros(len(keys), np.uint8), np.arange(len(keys))
    starts, sizes = (
        filters.offsets[filter_indices],
        filters.lengths.astype(np.uint64)[filter_indices],
    )
    for level in range(1, MAX_LEVEL + 1):
        word_indices, masks = _probe(keys, level, sizes)
        hits = np.flatnonzero(filters.values[starts + word_indices] & masks == masks)
        if not len(hits):
            break
        active_indices, keys, starts, sizes = (
            array[hits] for array in (active_indices, keys, starts, sizes)
        )
        levels[active_indices] = level
    return levels
