"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the distinct character n-grams, up to a maximum length,
that two texts share, normalised by the geometric mean of their own counts (Ionescu, Popescu and
Cahill, 2014). The Nyström approximation restricts the solution to kernel values against a few
landmark texts, so training only needs to aggregate two small matrices across the cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchrank.llm import text
from searchrank.llm.frames import (
    ColumnBatch,
    add_text_metrics,
    store,
    uniform,
    sanitize_text,
)
from searchrank.llm.text import RaggedArray
from searchrank.operators.partitions import aggregate_batches

UNDETERMINED_LANGUAGE = "und"

_HASH_BITS = 21
# Presence matrices are multiplied in blocks of at most this many cells.
_BLOCK_CELLS = 1 << 22
# Regression outputs sum to about 1 for a known language. A sum below this lowers the score.
_FULL_SUPPORT_THRESHOLD = 0.5


def hash_char_ngrams(texts: pa.Array, max_n: int) -> RaggedArray:
    """Return each lowercased text's distinct hashed n-grams of 1 to ``max_n`` characters."""
    row_prefixes = np.arange(len(texts), dtype=np.uint32) << _HASH_BITS
    keys = [
        np.repeat(row_prefixes, ngrams.lengths)
        | text.hash_to_buckets(ngrams.values, _HASH_BITS)
        for ngrams in text.hash_ngrams(
            text.to_code_points(pc.utf8_lower(texts)), 1, max_n
        )
    ]
    keys = np.sort(np.concatenate(keys))
    keys = keys[text.find_run_starts(keys)]
    return RaggedArray(
        keys & ((1 << _HASH_BITS) - 1),
        np.r_[np.searchsorted(keys, row_prefixes), len(keys)],
    )


def _inverse_norms(spectra: RaggedArray) -> np.ndarray:
    return 1 / np.sqrt(np.maximum(spectra.lengths, 1))


@dataclass(frozen=True, eq=False)
class Landmarks:
    """The n-gram sets (spectra) of the landmark texts, mapped to presence matrix columns.

    ``columns`` maps each hashed n-gram to a column. Out-of-vocabulary n-grams share the last one.
    """

    columns: np.ndarray
    width: int
    spectra: RaggedArray

    @classmethod
    def of(cls, spectra: RaggedArray) -> Self:
        vocabulary = np.unique(spectra.values)
        columns = np.full(1 << _HASH_BITS, len(vocabulary), np.int32)
        columns[vocabulary] = np.arange(len(vocabulary))
        return cls(columns, len(vocabulary) + 1, spectra)

    def _presence(
        self, spectra: RaggedArray, block_width: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the binary text-by-n-gram matrix in blocks of ``block_width`` columns."""
        rows = spectra.owners()
        columns = self.columns[spectra.values]
        for start in range(0, self.width, block_width):
            block = np.zeros(
                (len(spectra), min(block_width, self.width - start)), np.float32
            )
            in_block = (
                slice(None)
                if block_width >= self.width
                else columns // block_width == start // block_width
            )
            block[rows[in_block], columns[in_block] - start] = 1
            yield slice(start, start + block_width), block

    def kernel(self, spectra: RaggedArray) -> np.ndarray:
        """Compute the kernel matrix between the given texts and the landmarks."""
        block_width = _BLOCK_CELLS // max(len(spectra), len(self.spectra))
        blocks = zip(
            self._presence(spectra, block_width),
            self._presence(self.spectra, block_width),
        )
        overlap = sum(
            text_block @ landmark_block.T
            for (_, text_block), (_, landmark_block) in blocks
        )
        return overlap * np.outer(_inverse_norms(spectra), _inverse_norms(self.spectra))

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert dual coefficients to primal per-n-gram weights.

        ``product(x, weights)`` equals ``kernel(x) @ coefficients``, but multiplying in this order
        makes the scoring cost independent of the number of landmarks.
        """
        weights = np.zeros((self.width, coefficients.shape[1]))
        for ngrams, scale, row in zip(
            self.spectra, _inverse_norms(self.spectra), coefficients
        ):
            weights[self.columns[ngrams]] += scale * row
        return weights.astype(np.float32)

    def product(self, spectra: RaggedArray, weights: np.ndarray) -> np.ndarray:
        blocks = self._presence(spectra, _BLOCK_CELLS // len(spectra))
        return (
            sum(block @ weights[cols] for cols, block in blocks)
            * _inverse_norms(spectra)[:, None]
        )


@dataclass(frozen=True, eq=False)
class LanguageIdentifier:
    """A one-vs-rest classifier with one regression per language, fitted to 0/1 targets."""

    languages: tuple[str, ...]
    longest: int
    landmarks: Landmarks
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> ColumnBatch:
        scores = self.landmarks.product(
            hash_char_ngrams(texts, self.longest), self.weights
        )
        support = np.maximum(scores, 0)
        confidence = support.max(axis=1) / np.maximum(
            support.sum(axis=1), _FULL_SUPPORT_THRESHOLD
        )
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.array(self.languages, object)[scores.argmax(axis=1)]
        return {
            "lang_pred": np.where(has_letters, predictions, UNDETERMINED_LANGUAGE),
            "score": np.where(has_letters, confidence, 0.0),
        }


def _sample_by_language(
    docs: DataFrame, size: int, max_languages: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` texts stratified by language; sorting by ``turn`` interleaves them."""
    labelled = docs.select("doc_id", F.col("lang").cast("string"), "text").dropna(
        subset="lang"
    )
    lang_counts = labelled.groupBy("lang").count().take(max_languages + 1)
    if len(lang_counts) > max_languages:
        raise ValueError(f"there are more languages than the {max_languages} landmarks")
    count_by_lang = F.create_map(
        *(F.lit(value) for row in lang_counts for value in row)
    )
    sort_key = uniform("doc_id", seed=seed) * (
        count_by_lang[F.col("lang")] if lang_counts else 1
    )
    labelled = labelled.withColumn("turn", sort_key)
    # Compute the cutoff without reading the text column, so that sampling is just a filter.
    smallest_keys = labelled.select("turn").distinct().orderBy("turn").limit(size)
    [(cutoff,)] = smallest_keys.agg(F.max("turn")).collect()
    sampled = labelled.filter(F.col("turn") <= F.lit(cutoff)).filter(
        F.col("text").rlike(r"\p{L}")
    )
    examples = sampled.groupBy("turn", "lang").agg(F.min("text").alias("text"))
    return store(examples.withColumn("text", sanitize_text()))


def fit_language_identifier(
    docs: DataFrame,
    max_examples: int = 8000,
    max_landmarks: int = 256,
    max_n: int = 4,
    l2_penalty: float = 0.1,
    seed: int = 1,
) -> LanguageIdentifier:
    """Fit a model that predicts ``lang`` from ``text`` using n-grams of up to ``max_n`` characters.

    Training uses the full text of at most ``max_examples`` documents, sampled by a hash of
    ``doc_id`` and roughly balanced across languages. The first ``max_landmarks`` are the landmarks.
    Within a language, rows with the same or a null ``doc_id`` are deduplicated, keeping the first
    text in code point order. Rows with no language or no letters are ignored; if none remain, the
    model always predicts ``und``.
    """
    sample = _sample_by_language(docs, max_examples, max_landmarks, seed)
    landmarks_df = add_text_metrics(
        sample.orderBy("turn", "lang", "text").limit(max_landmarks),
        lambda texts: {"grams": hash_char_ngrams(texts, max_n).to_binary()},
        "grams binary",
    )
    spectra = RaggedArray.from_binary(
        landmarks_df.select("grams").toArrow()["grams"], np.uint32
    )
    landmarks = Landmarks.of(spectra)
    languages = tuple(
        sorted(row.lang for row in sample.select("lang").distinct().collect())
    )
    if not languages:
        return LanguageIdentifier(
            (UNDETERMINED_LANGUAGE,), max_n, landmarks, np.zeros((1, 1), np.float32)
        )
    landmarks_bc = docs.sparkSession.sparkContext.broadcast(landmarks)

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        chunks = (
            hash_char_ngrams(batch["text"][rows], max_n)
            for rows in text.chunks(batch["text"])
        )
        kernel = np.vstack([landmarks_bc.value.kernel(chunk) for chunk in chunks])
        targets = batch["lang"].to_numpy(zero_copy_only=False)[:, None] == np.array(
            languages
        )
        return kernel.T @ np.c_[kernel, targets]

    gram, cross_products = np.hsplit(
        aggregate_batches(sample, compute_moments, np.add), [len(spectra)]
    )
    # Duplicate landmarks make the kernel matrix singular, so solve in its truncated eigenbasis.
    eigenvalues, eigenvectors = np.linalg.eigh(landmarks.kernel(spectra))
    is_nonzero = eigenvalues > 1e-8 * eigenvalues.max()
    basis = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    regularised_gram = basis.T @ gram @ basis + l2_penalty * np.eye(basis.shape[1])
    coefficients = basis @ np.linalg.solve(regularised_gram, basis.T @ cross_products)
    return LanguageIdentifier(languages, max_n, landmarks, landmarks.fold(coefficients))


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, the language with the highest regression output, and its ``score``.

    The score is that language's share of all positive outputs, from 0 to 1. It is near 0 for
    out-of-distribution text, such as an unseen script. Ties resolve to the first language in code
    point order. Null texts and texts with no letters get ``und`` and a score of 0. Only ``text`` is
    read, and rows are scored independently without a shuffle.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    return add_text_metrics(docs, lambda texts: model_bc.value.predict(texts), schema)
