"""Quality filtering with two heuristic rules and a calibrated classifier on hashed n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchrank.llm import text
from searchrank.llm.frames import (
    Batches,
    ColumnBatch,
    iter_rows,
    map_batches,
    add_text_metrics,
    uniform,
)
from searchrank.llm.logistic import (
    SparseExamples,
    fit_logistic,
    fit_platt_scaling,
    sigmoid,
)
from searchrank.llm.text import RaggedArray

_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Corpus-independent thresholds that a document must meet to pass the filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True)
class NgramHashingVectorizer:
    """Hashes word and character n-grams into two separate ranges of ``2 ** bits`` buckets.

    A bucket with count ``c`` has the value ``1 + ln(c)``. Word and character features are
    L2-normalized separately.
    """

    word_sizes: tuple[int, int] = (1, 2)
    character_sizes: tuple[int, int] = (2, 3)
    bits: int = 16

    def __post_init__(self) -> None:
        if self.size * text.CHUNK_ROWS > 1 << 32:
            raise ValueError("a row number and a bucket must fit into 32 bits together")

    @property
    def size(self) -> int:
        return 2 << self.bits

    def of(
        self, texts: pa.Array, word_hashes: RaggedArray
    ) -> tuple[RaggedArray, np.ndarray]:
        """Return the sorted bucket indices of each text and the corresponding feature values."""
        families = (
            (word_hashes, self.word_sizes),
            (text.to_code_points(texts), self.character_sizes),
        )
        base_keys = np.arange(2 * len(texts), dtype=np.uint32) << self.bits
        keys = [
            np.repeat(base_keys[family::2], ngrams.lengths)
            | text.hash_to_buckets(ngrams.values, self.bits)
            for family, (tokens, ngram_range) in enumerate(families)
            for ngrams in text.hash_ngrams(tokens, *ngram_range)
        ]
        keys, counts = text.count_values(np.concatenate(keys))
        values = 1 + np.log(counts, dtype=np.float32)
        segments = RaggedArray(keys, np.r_[np.searchsorted(keys, base_keys), len(keys)])
        values = values / np.repeat(
            np.sqrt(segments.sums(values * values)), segments.lengths
        )
        return RaggedArray(keys & (self.size - 1), segments.offsets[::2]), values


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A logistic regression model that predicts the probability that a text is high quality."""

    features: NgramHashingVectorizer
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array, word_hashes: RaggedArray) -> np.ndarray:
        buckets, values = self.features.of(texts, word_hashes)
        return sigmoid(
            buckets.sums(self.weights[buckets.values] * values) + self.intercept
        )


def _fit_partition(
    features: NgramHashingVectorizer, max_entries: int, penalty: float, batches: Batches
) -> Iterator[ColumnBatch]:
    """Fit on a partition's leading examples, up to ``max_entries`` non-zero features in total."""
    selected_rows, n_entries = [], 0
    for row in iter_rows(batches):
        n_entries += len(row["buckets"]) // 4
        if n_entries <= max_entries:
            selected_rows.append(row)

    def build_split(held_out: bool) -> SparseExamples:
        rows = [row for row in selected_rows if row["held_out"] == held_out]
        buckets, values = (
            RaggedArray.from_binary(
                pa.array([row[name] for row in rows], pa.binary()), dtype
            )
            for name, dtype in (("buckets", np.int32), ("values", np.float32))
        )
        return SparseExamples(
            buckets, values.values, np.array([row["label"] for row in rows])
        )

    training = build_split(False)
    calibration = build_split(True)
    if len(set(training.labels)) == 2:
        weights = fit_logistic(training, features.size, penalty)
        slope, shift = fit_platt_scaling(
            calibration.margins(weights), calibration.labels
        )
        intercept = slope * weights[-1] + shift
        yield {"weights": [(slope * weights[:-1]).tobytes()], "intercept": [intercept]}


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    features: NgramHashingVectorizer = NgramHashingVectorizer(),
    max_examples: int = 4000,
    max_entries: int = 8_000_000,
    calibration_fraction: float = 0.25,
    penalty: float = 1e-4,
    seed: int = 1,
) -> QualityModel:
    """Fit a logistic regression to ``labels`` (doc_id, quality 0 or 1) and calibrate it.

    Training runs in a single task on the full text of at most ``max_examples`` labelled documents,
    sampled by a hash of their ids. The sample is truncated if it exceeds ``max_entries`` non-zero
    features. A ``calibration_fraction`` of it is held out for Platt scaling; duplicate texts are
    assigned to the same split. Null and conflicting labels are ignored, and rows with the same
    ``doc_id`` are deduplicated to the first text in code point order. If the training split lacks
    either class, the returned model predicts 0.5 for every text.
    """
    valid_labels = (
        labels.filter(F.col("quality").cast("double").isin(0.0, 1.0))
        .groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("label"))
        .filter("label IN (0, 1)")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    shuffled_labels = valid_labels.withColumn(
        "turn", uniform("doc_id", seed=seed)
    ).orderBy("turn")
    sample = docs.select("doc_id", "text").join(
        F.broadcast(shuffled_labels.limit(max_examples)), "doc_id"
    )
    sample = sample.groupBy("turn", "label").agg(F.min("text").alias("text"))
    sample = sample.withColumn(
        "held_out", uniform("text", seed=seed) < calibration_fraction
    )

    def vectorize(texts: pa.Array) -> ColumnBatch:
        buckets, values = features.of(texts, text.hash_words(*text.split_words(texts)))
        values = RaggedArray(values.astype(np.float32), buckets.offsets)
        return {"buckets": buckets.to_binary(), "values": values.to_binary()}

    examples = add_text_metrics(
        sample, vectorize, "buckets binary, values binary"
    ).drop("text")
    sorted_examples = examples.repartition(1).sortWithinPartitions("turn", "label")
    fit = partial(_fit_partition, features, max_entries, penalty)
    model_rows = map_batches(
        sorted_examples, fit, "weights binary, intercept double"
    ).collect()
    if not model_rows:
        return QualityModel(features, np.zeros(features.size), 0.0)
    return QualityModel(
        features, np.frombuffer(model_rows[0].weights), model_rows[0].intercept
    )


def _count_repeated_words(words: RaggedArray, vocabulary_size: int) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    starts = np.flatnonzero(words.window_starts(_REPEAT_WINDOW))
    ngram_ids = words.owners()[starts] * vocabulary_size + words.values[starts]
    for offset in range(1, _REPEAT_WINDOW):
        # Dictionary-encode after each word so the keys stay collision-free within 64 bits.
        extended_keys = (
            ngram_ids.astype(np.int64) * vocabulary_size + words.values[starts + offset]
        )
        ngram_ids = pa.array(extended_keys).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.values), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return words.sums(is_repeated, np.int64)


def _count_duplicate_lines(text_bytes: np.ndarray) -> int:
    lines = [line for line in text_bytes.tobytes().split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_quality_metrics(texts: pa.Array, model: QualityModel) -> ColumnBatch:
    text_bytes = RaggedArray.from_binary(texts)
    words, vocabulary = text.split_words(texts)
    n_spaces = text_bytes.sums(_IS_SPACE[text_bytes.values], np.int64)
    return {
        "n_words": words.lengths,
        "word_chars": pc.utf8_length(texts).to_numpy() - n_spaces,
        "n_symbols": text_bytes.sums(_IS_SYMBOL[text_bytes.values], np.int64),
        "n_dup_lines": [_count_duplicate_lines(row) for row in text_bytes],
        "n_repeat_words": _count_repeated_words(words, len(vocabulary)),
        "probability": model.probabilities(texts, text.hash_words(words, vocabulary)),
    }


def evaluate_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add metrics, a quality ``probability`` and filter flags for each ``text``.

    The metrics are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the
    characters among ``#*$%&|<>``; ``n_dup_lines``, the non-blank lines that duplicate an earlier
    line; and ``n_repeat_words``, the words in trigrams that occur more than once.
    ``base_failed`` flags texts that are too short or too repetitive, including null and empty ones.
    ``kept`` flags the remaining texts whose probability meets the threshold. Rows are scored
    independently, so duplicate rows get the same result and no shuffle is needed.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = f"{_COUNTS_SCHEMA}, probability double"
    metrics_df = add_text_metrics(
        docs,
        lambda texts: _compute_quality_metrics(texts, broadcast_model.value),
        schema,
    )
    n_words = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    fails_rules = (n_words < thresholds.min_words) | is_repetitive
    passes_classifier = F.col("probability") >= thresholds.min_probability
    return metrics_df.withColumns(
        {"base_failed": fails_rules, "kept": ~fails_rules & passes_classifier}
    )
