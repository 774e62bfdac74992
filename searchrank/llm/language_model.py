"""Score texts with an interpolated n-gram model whose counts are stored in Bloom filters.

Consecutive count shards form a shard group, identified by the ``slab`` column. If the measured
model size permits, all groups are broadcast and the texts are not shuffled. Otherwise, each chunk's
hashes are shuffled to the shard groups and the lookup results are shuffled back. Both strategies
probe the same filters and produce identical scores.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchrank.llm import bloom, text
from searchrank.llm.frames import (
    MAX_BROADCAST_BYTES,
    Batches,
    ColumnBatch,
    iter_rows,
    map_batches,
    map_rows,
    store,
    store_large_rows,
    store_with_cleanup,
    sanitize_text,
)
from searchrank.llm.ngram_counts import (
    NgramCounts,
    TokenizedTexts,
    bloom_filter_key,
    assign_shards,
)
from searchrank.llm.text import RaggedArray

SHARDS_PER_GROUP = 16

_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
_ROUTED_CHUNK_BYTES = 2 << 20

# Chunks are scored in this many rounds, so only one round's shuffle files exist at a time.
_SCORING_ROUNDS = 4


class _LookupRequest(NamedTuple):
    """A chunk's request to a shard group: token hashes, and higher-order n-gram keys by shard."""

    words: np.ndarray
    keys: np.ndarray
    keys_per_shard: np.ndarray

    def to_row(self) -> dict[str, bytes]:
        return {name: values.tobytes() for name, values in self._asdict().items()}

    @classmethod
    def from_row(cls, row: dict) -> Self:
        dtypes = np.uint64, np.uint32, np.int32
        return cls(
            *(
                np.frombuffer(row[name], dtype)
                for name, dtype in zip(cls._fields, dtypes)
            )
        )


# (shard group ID, request) -> (exact token counts, quantised count levels of all requested n-grams)
Lookup = Callable[[int, _LookupRequest], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class JelinekMercerSmoothing:
    """Jelinek-Mercer interpolation of each n-gram order with the next lower one.

    For a context seen ``c`` times, the maximum-likelihood estimate has weight
    ``trust * c / (c + prior)``. The base case is the add-one smoothed unigram distribution.
    """

    trust: float = 0.3
    prior: float = 1.0


@dataclass(frozen=True)
class _ShardGroup:
    shards: int
    filters: RaggedArray
    tokens: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, rows: Iterable[dict], shards: int) -> Self:
        rows = sorted(rows, key=itemgetter("shard"))
        filters = [bytes(8)] * SHARDS_PER_GROUP
        for row in rows:
            filters[row["shard"] % SHARDS_PER_GROUP] = row["filter"]
        filter_words = np.frombuffer(b"".join(filters), np.uint64)
        # Append a sentinel (maximum hash, count 0) to keep binary search results in bounds.
        tokens = np.frombuffer(
            b"".join([*(row["tokens"] for row in rows), b"\xff" * 8]), np.uint64
        )
        counts = np.frombuffer(
            b"".join([*(row["counts"] for row in rows), bytes(8)]), np.int64
        )
        return cls(
            shards,
            RaggedArray.from_lengths(
                filter_words, [len(filter_bytes) // 8 for filter_bytes in filters]
            ),
            tokens,
            counts.astype(np.min_scalar_type(counts.max())),
        )

    def answer(self, request: _LookupRequest) -> tuple[np.ndarray, np.ndarray]:
        tokens = request.words
        indices = np.searchsorted(self.tokens, tokens)
        counts = np.where(
            self.tokens[indices] == tokens, self.counts[indices], 0
        ).astype(np.int64)
        filter_ids = np.r_[
            assign_shards(tokens, self.shards) % SHARDS_PER_GROUP,
            np.arange(SHARDS_PER_GROUP).repeat(request.keys_per_shard),
        ]
        keys = np.r_[bloom_filter_key(tokens), request.keys]
        return counts, bloom.lookup_levels(self.filters, filter_ids, keys)


@dataclass(frozen=True)
class _Scorer:
    order: int
    shards: int
    add_one_total: int
    smoothing: JelinekMercerSmoothing

    @property
    def slab_count(self) -> int:
        return -(-self.shards // SHARDS_PER_GROUP)

    def _by_shard(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort ``hashes`` by shard, and the shard offsets into them."""
        shard_ids = assign_shards(hashes, self.shards)
        sort_order = np.argsort(
            shard_ids.astype(np.min_scalar_type(self.shards)), kind="stable"
        )
        shard_sizes = np.bincount(
            shard_ids, minlength=self.slab_count * SHARDS_PER_GROUP
        )
        return sort_order, np.r_[0, shard_sizes.cumsum()]

    def questions(
        self, tokens: TokenizedTexts
    ) -> Iterator[tuple[int, _LookupRequest, np.ndarray]]:
        """Yield (group ID, lookup request, n-gram indices) for each shard group to be queried.

        The indices refer to the distinct tokens followed by the higher-order n-grams, ordered by n.
        """
        words = tokens.vocabulary
        ngrams = tokens.longer_ngrams(self.order)
        (word_order, word_offsets), (ngram_order, ngram_offsets) = map(
            self._by_shard, (words, ngrams)
        )
        keys = bloom_filter_key(ngrams)
        for group_id in np.flatnonzero(
            np.diff((word_offsets + ngram_offsets)[::SHARDS_PER_GROUP])
        ):
            start = group_id * SHARDS_PER_GROUP
            end = (group_id + 1) * SHARDS_PER_GROUP
            word_indices = word_order[word_offsets[start] : word_offsets[end]]
            ngram_indices = ngram_order[ngram_offsets[start] : ngram_offsets[end]]
            keys_per_shard = np.diff(ngram_offsets[start : end + 1]).astype(np.int32)
            request = _LookupRequest(
                words[word_indices], keys[ngram_indices], keys_per_shard
            )
            yield int(group_id), request, np.r_[
                word_indices, ngram_indices + len(words)
            ]

    def score(self, docs: pa.RecordBatch, lookup: Lookup) -> ColumnBatch:
        tokens = TokenizedTexts.of(docs["text"])
        sequences = tokens.sequences
        offset = len(tokens.vocabulary)
        ends_by_order = [tokens.ends_of(n) for n in range(2, self.order + 1)]
        exact_counts = np.zeros(offset, np.int64)
        levels = np.zeros(offset + sum(map(len, ends_by_order)), np.uint8)
        for group_id, request, indices in self.questions(tokens):
            exact_counts[indices[: len(request.words)]], levels[indices] = lookup(
                group_id, request
            )

        # Both arrays have one entry per sequence position, for the n-gram that ends there.
        prev_levels = np.minimum(levels[:offset], bloom.quantise(exact_counts))[
            sequences.values
        ]
        probs = (bloom.LEVEL_COUNT_ESTIMATES[prev_levels] + 1) / self.add_one_total
        for ends in ends_by_order:
            # An n-gram cannot outnumber its prefix or suffix; this removes most false positives.
            upper_bound = np.minimum(prev_levels[ends - 1], prev_levels[ends])
            ngram_levels = np.minimum(levels[offset : offset + len(ends)], upper_bound)
            context_counts = bloom.LEVEL_COUNT_ESTIMATES[prev_levels[ends - 1]]
            weight = self.smoothing.trust / (context_counts + self.smoothing.prior)
            ngram_counts = bloom.LEVEL_COUNT_ESTIMATES[ngram_levels]
            probs[ends] = (
                weight * ngram_counts + (1 - weight * context_counts) * probs[ends]
            )
            prev_levels[ends], offset = ngram_levels, offset + len(ends)

        def sum_per_doc(values: np.ndarray, dtype: type) -> np.ndarray:
            values[sequences.offsets[:-1]] = 0
            return sequences.sums(values, dtype)

        unigram_log_probs = np.log10((exact_counts + 1) / self.add_one_total)
        return {
            "doc_id": docs["doc_id"],
            "n_tokens": sequences.lengths - 1,
            "n_known": sum_per_doc((exact_counts > 0)[sequences.values], np.int64),
            "base_score": sum_per_doc(unigram_log_probs[sequences.values], np.float64),
            "score": sum_per_doc(np.log10(probs), np.float64),
        }


def _score_with_broadcast(
    docs: DataFrame, shards: DataFrame, scorer: _Scorer, schema: StructType
) -> DataFrame:
    sc = docs.sparkSession.sparkContext
    broadcasts = []
    for group_id in range(scorer.slab_count):
        rows = shards.filter(F.col("slab") == group_id).toArrow().to_pylist()
        broadcasts.append(sc.broadcast(_ShardGroup.of(rows, scorer.shards)))

    def score_batches(batches: Batches) -> Iterator[ColumnBatch]:
        for batch in batches:
            for rows in text.chunks(batch["text"]):
                yield scorer.score(
                    batch[rows], lambda i, request: broadcasts[i].value.answer(request)
                )

    scores = store(map_batches(docs, score_batches, schema))
    for broadcast in broadcasts:
        broadcast.destroy()
    return scores


def _score_with_shuffle(
    docs: DataFrame, shards: DataFrame, scorer: _Scorer, schema: StructType
) -> DataFrame:
    def serialize_chunks(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            for rows in text.chunks(batch["text"], _ROUTED_CHUNK_BYTES):
                with pa.ipc.new_stream(
                    sink := pa.BufferOutputStream(), batch.schema
                ) as stream:
                    stream.write(batch[rows])
                payload = sink.getvalue().to_pybytes()
                yield {"chunk": xxhash.xxh3_128_digest(payload), "docs": payload}

    def deserialize_chunk(row: dict) -> pa.RecordBatch:
        return pa.ipc.open_stream(row["docs"]).read_next_batch()

    def build_requests(batches: Batches) -> Iterator[dict]:
        for row in iter_rows(batches):
            for group_id, request, _ in scorer.questions(
                TokenizedTexts.of(deserialize_chunk(row)["text"])
            ):
                yield {"chunk": row["chunk"], "slab": group_id, **request.to_row()}

    def run_lookups(batches: Batches) -> Iterator[dict]:
        for group_id, rows in groupby(iter_rows(batches), itemgetter("slab")):
            shard_group = _ShardGroup.of([], scorer.shards)
            for is_shard, run in groupby(rows, lambda row: row["chunk"] is None):
                if is_shard:
                    shard_group = _ShardGroup.of(run, scorer.shards)
                    continue
                for row in run:
                    request = _LookupRequest.from_row(row)
                    exact_counts, levels = (
                        array.tobytes() for array in shard_group.answer(request)
                    )
                    yield {
                        "chunk": row["chunk"],
                        "slab": group_id,
                        "exact": exact_counts,
                        "levels": levels,
                    }

    def score_chunks(batches: Batches) -> Iterator[ColumnBatch]:
        for _, rows in groupby(iter_rows(batches), itemgetter("chunk")):
            responses = {}
            for row in rows:
                if row["docs"] is None:
                    exact_counts = np.frombuffer(row["exact"], np.int64)
                    responses[row["slab"]] = exact_counts, np.frombuffer(
                        row["levels"], np.uint8
                    )
                else:
                    yield scorer.score(
                        deserialize_chunk(row),
                        lambda i, _, results=responses: results[i],
                    )

    def tag_and_union(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
        """Union both DataFrames, adding a ``turn`` sort key that puts ``first_df`` rows first."""
        return first_df.withColumn("turn", F.lit(1)).unionByName(
            second_df.withColumn("turn", F.lit(2)), allowMissingColumns=True
        )

    def score_round(chunks: DataFrame) -> DataFrame:
        request_schema = (
            "chunk binary, slab long, words binary, keys binary, keys_per_shard binary"
        )
        response_schema = "chunk binary, slab long, exact binary, levels binary"
        shards_and_requests = tag_and_union(
            shards, map_rows(chunks, build_requests, request_schema)
        )
        # One partition per shard group: hash partitioning so few keys would cause skew.
        by_group = shards_and_requests.repartitionById(
            scorer.slab_count, F.col("slab").cast("int")
        )
        responses = map_rows(
            by_group.sortWithinPartitions("slab", "turn"), run_lookups, response_schema
        )
        by_chunk = tag_and_union(responses, chunks).repartition("chunk")
        return store(
            map_batches(
                by_chunk.sortWithinPartitions("chunk", "turn"), score_chunks, schema
            )
        )

    def score_all_rounds() -> DataFrame:
        # Materialise the chunks, since a retried task could produce different chunk boundaries.
        chunks = store_large_rows(
            map_rows(docs, serialize_chunks, "chunk binary, docs binary")
        )
        round_id = F.pmod(F.xxhash64("chunk"), F.lit(_SCORING_ROUNDS))
        chunks_by_round = (chunks.filter(round_id == i) for i in range(_SCORING_ROUNDS))
        return reduce(DataFrame.union, map(score_round, chunks_by_round))

    return store_with_cleanup(score_all_rounds)


def score_texts(
    docs: DataFrame,
    counts: NgramCounts,
    smoothing: JelinekMercerSmoothing = JelinekMercerSmoothing(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the text's log10 probability under the smoothed model, including the end token.
    ``base_score`` is the same under an exact add-one unigram model, and ``n_known`` counts the
    tokens seen in training. A null or empty text has only the end token. An empty model gives every
    token probability 1. Each Python worker holds a full copy of a model of up to
    ``max_broadcast_bytes``; larger models are loaded one shard group at a time.
    """
    add_one_total = counts.total_tokens + counts.distinct_tokens + 1
    scorer = _Scorer(counts.order, counts.shards, add_one_total, smoothing)
    shards = counts.table.withColumn("slab", F.expr(f"shard DIV {SHARDS_PER_GROUP}"))
    schema = StructType(
        [*docs.select("doc_id").schema, *StructType.fromDDL(_SCORES_SCHEMA)]
    )
    score_fn = (
        _score_with_broadcast
        if counts.size_bytes <= max_broadcast_bytes
        else _score_with_shuffle
    )
    return score_fn(docs.select("doc_id", sanitize_text()), shards, scorer, schema)
