"""Tests for the string kernel and language identification accuracy on held-out documents."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from searchrank.llm import language_id
from searchrank.llm.jobs import document_languages
from searchrank.llm.language_id import (
    Landmarks,
    fit_language_identifier,
    identify_languages,
    hash_char_ngrams,
)
from tests.llm.corpus import SYLLABLES, collect_by_key, generate_text


def kernel(left_text: str, right_text: str) -> float:
    left_ngrams, right_ngrams = (
        {text.lower()[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)}
        for text in (left_text, right_text)
    )
    return len(left_ngrams & right_ngrams) / math.sqrt(
        len(left_ngrams) * len(right_ngrams) or 1
    )


@pytest.mark.parametrize("block_cells", [200, 1 << 22])
def test_matrix_products_match_reference_presence_kernel(monkeypatch, block_cells):
    monkeypatch.setattr(language_id, "_BLOCK_CELLS", block_cells)
    rng = random.Random(1)
    landmark_texts = [generate_text(rng, 8, lang) for lang in SYLLABLES]
    texts = [
        "",
        "T",
        landmark_texts[0].upper(),
        *(generate_text(rng, 9, lang) for lang in SYLLABLES),
    ]
    landmarks = Landmarks.of(hash_char_ngrams(pa.array(landmark_texts), 3))
    spectra = hash_char_ngrams(pa.array(texts), 3)
    expected = np.array(
        [[kernel(text, landmark) for landmark in landmark_texts] for text in texts]
    )
    np.testing.assert_allclose(landmarks.kernel(spectra), expected)
    coefficients = np.arange(6.0).reshape(3, 2)
    product = landmarks.product(spectra, landmarks.fold(coefficients))
    np.testing.assert_allclose(product, expected @ coefficients, atol=1e-5)


def test_identifies_language_of_held_out_documents(spark, corpus_dir, documents):
    predictions = collect_by_key(document_languages(spark, corpus_dir))
    is_correct = []
    for document in documents:
        row = predictions[document["doc_id"]]
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1
        has_letter = any(map(str.isalpha, document["text"] or ""))
        assert row["lang_pred"] in (SYLLABLES if has_letter else ["und"])
        if row["held_out"] and document["lang"]:
            is_correct.append(row["lang_pred"] == document["lang"])
    assert len(is_correct) > 20 and np.mean(is_correct) > 0.95


def test_predicts_rows_with_duplicate_or_null_ids(unruly_docs):
    predictions = identify_languages(
        unruly_docs, fit_language_identifier(unruly_docs)
    ).collect()
    lang_by_text = {row.text: row.lang_pred for row in predictions}
    assert len(predictions) == 6 and all(
        isinstance(row.score, float) for row in predictions
    )
    assert (
        lang_by_text["a b c d e f"],
        lang_by_text["j k l m"],
        lang_by_text[None],
    ) == ("en", "de", "und")


def test_unseen_script_gets_low_score(unruly_docs):
    greek_df = unruly_docs.selectExpr("'ελληνικό κείμενο χωρίς παράδειγμα' AS text")
    assert (
        identify_languages(greek_df, fit_language_identifier(unruly_docs)).first().score
        < 0.1
    )


def test_empty_training_set_predicts_undetermined(unruly_docs, no_docs):
    model = fit_language_identifier(no_docs)
    predictions = identify_languages(unruly_docs, model).collect()
    assert {(row.lang_pred, row.score) for row in predictions} == {("und", 0)}
    assert identify_languages(no_docs, model).isEmpty()


def test_training_examples_are_deduplicated_by_id(spark):
    docs_df = spark.range(900).selectExpr(
        "if(id < 3, id, if(id < 400, 3, NULL)) AS doc_id",
        "'text ' || id AS text",
        "'en' AS lang",
    )
    assert len(fit_language_identifier(docs_df).landmarks.spectra) == 5
