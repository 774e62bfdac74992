"""Count all n-grams in a corpus and store the counts in log-frequency Bloom filters.

N-grams are sharded by hash, and the number of shards scales with the corpus, so counts are never
pruned. Each task pre-aggregates chunks of text before the shuffle, so even the most frequent n-gram
emits only one entry per chunk. Each shard stores exact unigram counts alongside its filter.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchrank.llm import bloom, text
from searchrank.llm.frames import (
    Batches,
    ColumnBatch,
    map_batches,
    store_large_rows,
    sanitize_text,
)
from searchrank.llm.text import RaggedArray

_COUNT_CHUNK_BYTES = 4 << 20
_COUNT_CHUNK_ROWS = 1 << 16
# A space can never be a word, so it is safe to use as the end-of-text token.
_END_TOKEN = pa.array([" "])


@dataclass(frozen=True)
class TokenizedTexts:
    """Lowercased words of each text, wrapped in end tokens. The leading one is context only.

    ``sequences`` holds indices into ``vocabulary``, which holds token hashes.
    """

    vocabulary: np.ndarray
    sequences: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        word_ids, unique_words = text.split_words(pc.ascii_lower(texts))
        vocabulary = np.r_[
            text.hash_vocabulary(unique_words), text.hash_vocabulary(_END_TOKEN)
        ]
        padded_ids = np.insert(
            word_ids.values, np.repeat(word_ids.offsets, 2)[1:-1], len(unique_words)
        )
        return cls(
            vocabulary, RaggedArray.from_lengths(padded_ids, word_ids.lengths + 2)
        )

    def ends_of(self, width: int) -> np.ndarray:
        """Return the end positions of all n-grams of the given width, which must be at least 2."""
        return np.flatnonzero(self.sequences.window_starts(width)) + width - 1

    def longer_ngrams(self, order: int) -> np.ndarray:
        """Return bigram hashes in text order, then trigram hashes, and so on up to ``order``."""
        token_hashes = RaggedArray(
            self.vocabulary[self.sequences.values], self.sequences.offsets
        )
        return np.concatenate(
            [ngrams.values for ngrams in text.hash_ngrams(token_hashes, 2, order)]
        )


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each hash to a shard by splitting the hash space into equal ranges."""
    return ((hashes >> 32) * np.uint64(num_shards) >> 32).view(np.int64)


def bloom_filter_key(hashes: np.ndarray) -> np.ndarray:
    """Fold hashes into 32-bit keys that identify n-grams within a shard.

    Key collisions are far rarer than Bloom filter false positives.
    """
    return (hashes ^ hashes >> 32).astype(np.uint32)


@dataclass(frozen=True)
class NgramCounts:
    """A materialized table of ``shard``, ``filter``, hashed ``tokens`` and their ``counts``."""

    table: DataFrame
    order: int
    shards: int
    total_tokens: int
    distinct_tokens: int
    size_bytes: int


def _count_chunk(texts: pa.Array, order: int, num_shards: int) -> ColumnBatch:
    tokens = TokenizedTexts.of(texts)
    counts = np.bincount(
        tokens.sequences.values[tokens.ends_of(2)], None, len(tokens.vocabulary)
    )
    seen_ids = np.flatnonzero(counts)
    seen_ids = seen_ids[np.argsort(tokens.vocabulary[seen_ids])]
    unigrams = tokens.vocabulary[seen_ids]
    unigram_counts = counts[seen_ids]
    ngrams, ngram_counts = text.count_values(tokens.longer_ngrams(order))
    # Most higher-order n-grams occur only once per chunk, so those are shuffled without a count.
    is_repeated = ngram_counts > 1
    payloads = {
        "tokens": (unigrams, unigrams),
        "counts": (unigrams, unigram_counts.astype(np.uint32)),
        "singles": (ngrams[~is_repeated], bloom_filter_key(ngrams[~is_repeated])),
        "repeats": (ngrams[is_repeated], bloom_filter_key(ngrams[is_repeated])),
        "repeat_counts": (
            ngrams[is_repeated],
            ngram_counts[is_repeated].astype(np.uint32),
        ),
    }
    ngram_shards = assign_shards(ngrams, num_shards)
    shard_ids = np.union1d(
        assign_shards(unigrams, num_shards),
        ngram_shards[text.find_run_starts(ngram_shards)],
    )
    columns = {"shard": shard_ids}
    for name, (hashes, values) in payloads.items():
        starts = np.searchsorted(assign_shards(hashes, num_shards), shard_ids)
        columns[name] = RaggedArray(values, np.r_[starts, len(values)]).to_binary()
    return columns


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sort_order = np.argsort(keys)
    starts = text.find_run_starts(keys[sort_order])
    return keys[sort_order[starts]], np.add.reduceat(
        counts[sort_order], starts, dtype=np.int64
    )


def _build_shard(partial_counts: pa.Table, bits_per_entry: int) -> pa.Table:
    def decode_column(name: str, dtype: type = np.uint32) -> np.ndarray:
        return RaggedArray.from_binary(partial_counts[name], dtype).values

    tokens, counts = _sum_by_key(
        decode_column("tokens", np.uint64), decode_column("counts")
    )
    repeat_keys, repeat_counts = _sum_by_key(
        np.r_[bloom_filter_key(tokens), decode_column("repeats")],
        np.r_[counts, decode_column("repeat_counts")],
    )
    keys, key_counts = text.count_values(np.r_[decode_column("singles"), repeat_keys])
    key_counts[np.searchsorted(keys, repeat_keys)] += repeat_counts - 1
    shard_row = {
        "shard": partial_counts["shard"][0].as_py(),
        "filter": bloom.build_filter(keys, key_counts, bits_per_entry).tobytes(),
        "tokens": tokens.tobytes(),
        "counts": counts.tobytes(),
        "total": counts.sum(),
    }
    return pa.Table.from_pylist([shard_row])


def count_ngrams(
    docs: DataFrame,
    order: int = 3,
    bits_per_entry: int = 10,
    shard_text_bytes: int = 4 << 20,
) -> NgramCounts:
    """Count the n-grams of 1 to ``order`` tokens in the ``text`` column.

    Each text is tokenized into ASCII-lowercased words followed by an end token; a null text yields
    only the end token. Duplicate rows are counted each time. One shard is created per
    ``shard_text_bytes`` of text. With ``bits_per_entry=10``, the false positive rate is about 2%.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    [(text_bytes,)] = docs.selectExpr(
        "sum(coalesce(octet_length(text), 0) + 1L)"
    ).collect()
    num_shards = (text_bytes or 0) // shard_text_bytes + 1

    def count_batches(batches: Batches) -> Iterator[ColumnBatch]:
        for batch in batches:
            for row_slice in text.chunks(
                batch["text"], _COUNT_CHUNK_BYTES, _COUNT_CHUNK_ROWS
            ):
                yield _count_chunk(batch["text"][row_slice], order, num_shards)

    def merge_counts(group: pa.Table) -> pa.Table:
        return _build_shard(group, bits_per_entry)

    partial_counts = map_batches(
        docs.select(sanitize_text()),
        count_batches,
        "shard long, tokens binary, counts binary, singles binary, repeats binary,"
        " repeat_counts binary",
    )
    schema = "shard long, filter binary, tokens binary, counts binary, total long"
    table = store_large_rows(
        partial_counts.groupBy("shard").applyInArrow(merge_counts, schema)
    )
    totals = table.agg(
        F.sum("total"),
        F.sum(F.expr("length(tokens) DIV 8")),
        F.sum(F.length("filter") + F.length("tokens") + F.length("counts")),
    ).first()
    return NgramCounts(
        table.drop("total"), order, num_shards, *(total or 0 for total in totals)
    )
