"""Tests for document quality counts and for the quality classifier on held-out documents."""

import random
from collections import Counter

import numpy as np
import pytest

from searchrank.llm.jobs import document_quality, read_corpus_table
from searchrank.llm.logistic import fit_platt_scaling, sigmoid
from searchrank.llm.quality import fit_quality_model, evaluate_quality
from tests.llm.corpus import collect_by_key, split_words


def compute_expected_counts(text: str | None) -> dict:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_counts_and_filter_flags_match_reference(spark, corpus_dir, documents):
    quality_by_id = collect_by_key(document_quality(spark, corpus_dir))
    assert len(quality_by_id) == len(documents)
    for document in documents:
        row, expected = quality_by_id[document["doc_id"]], compute_expected_counts(
            document["text"]
        )
        assert {name: row[name] for name in expected} == expected
        assert row["kept"] == (not row["base_failed"] and row["probability"] >= 0.5)


def test_held_out_predictions_are_accurate_and_calibrated(spark, small_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs_df, labels_df.where("doc_id % 3 != 0"))
    held_out_pdf = evaluate_quality(
        docs_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id"), model
    ).toPandas()
    long_docs_pdf = held_out_pdf[held_out_pdf.n_words >= 50]
    assert (long_docs_pdf.kept == long_docs_pdf.quality).mean() > 0.95
    assert (
        (held_out_pdf.probability - held_out_pdf.quality) ** 2
    ).mean() < held_out_pdf.quality.var() / 2


def test_platt_scaling_recovers_true_log_odds():
    rng = random.Random(2)
    margins = np.array([rng.gauss(0, 3) for _ in range(5000)])
    labels = np.array(
        [rng.random() < probability for probability in sigmoid(0.5 * margins - 1)]
    )
    assert fit_platt_scaling(margins, labels) == pytest.approx((0.5, -1), abs=0.1)
    assert fit_platt_scaling(margins, np.ones(5000)) == (1, 0)


def test_probability_defaults_to_half_without_both_classes(unruly_docs, no_docs):
    model = fit_quality_model(
        unruly_docs, unruly_docs.selectExpr("doc_id", "1 AS quality")
    )
    scored_df = evaluate_quality(unruly_docs, model)
    assert scored_df.columns.count("kept") == 1
    assert [(row.probability, row.kept, row.score) for row in scored_df.collect()] == [
        (0.5, False, "clash")
    ] * 6
    empty_model = fit_quality_model(
        no_docs, no_docs.selectExpr("doc_id", "1 AS quality")
    )
    assert evaluate_quality(no_docs, empty_model).isEmpty()


def test_training_examples_are_deduplicated_by_id(spark):
    docs_df = spark.range(40).selectExpr(
        "id AS doc_id", "if(id < 20, 'fine ', '#$% ') || id AS text"
    )
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id < 20) AS quality")
    duplicates_df = spark.range(500).selectExpr(
        "7L AS doc_id", "'version ' || id AS text"
    )
    baseline_model, skewed_model = (
        fit_quality_model(df, labels_df)
        for df in (docs_df, docs_df.union(duplicates_df))
    )
    assert baseline_model.weights.any()
    np.testing.assert_array_equal(baseline_model.weights, skewed_model.weights)
