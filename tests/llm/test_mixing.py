"""Tests for source mix targets and for the sizes and inclusion rates of Pareto samples."""

from collections import Counter
from fractions import Fraction

import pytest

from searchrank.llm.jobs import plan_standard_mix, read_corpus_table, source_mix
from searchrank.llm.mixing import apply_mix, pareto_sample
from tests.llm.corpus import collect_by_key, split_words
from tests.support import assert_same_rows


def compute_expected_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    uncapped_weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        scale = Fraction(
            sizes.total() - sum(targets.values()), sum(uncapped_weights.values())
        )
        over_cap = [
            name
            for name, weight in uncapped_weights.items()
            if weight * scale > 3 * sizes[name]
        ]
        if not over_cap:
            return targets | {
                name: weight * scale for name, weight in uncapped_weights.items()
            }
        for name in over_cap:
            targets[name] = 3 * sizes[name]
            del uncapped_weights[name]


def test_skewed_corpus_meets_capped_targets(spark, corpus_dir, documents, as_if_large):
    plan = collect_by_key(source_mix(spark, corpus_dir))
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for document in documents:
        row, source = plan[document["doc_id"]], document["source"]
        assert row["size"] == len(split_words(document["text"]))
        sizes[source] += row["size"]
        sampled_sizes[source] += row["taken"]
        max_doc_sizes[source] = max(max_doc_sizes[source], row["size"])
    targets = compute_expected_targets(sizes)
    for row in plan.values():
        ratio = targets[row["source"]] / sizes[row["source"]]
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(float(targets[row["source"]]))
        assert row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
        assert abs(row["copies"] - ratio) < 1 if row["size"] else row["copies"] == 0
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source]
        for source in sizes
    )


def test_mix_is_close_to_targets_and_independent_of_partitioning(spark, small_dir):
    plan_df = source_mix(spark, small_dir)
    totals = (
        plan_df.toPandas().groupby("source").agg({"taken": "sum", "target": "first"})
    )
    assert (totals.taken / totals.target).between(0.9, 1.1).all()
    repartitioned_df = read_corpus_table(spark, small_dir, "documents").repartition(5)
    assert_same_rows(plan_standard_mix(repartitioned_df), plan_df)


def test_pareto_sample_matches_sample_size_and_inclusion_probabilities(spark):
    probabilities = [0.1, 0.2, 0.3, 0.4, 0.4, 0.5, 0.6, 0.7, 0.8, 1.0]
    population_df = spark.range(20_000).selectExpr(
        "id AS doc_id",
        "id DIV 10 AS stratum",
        "5 AS sample_size",
        f"double(array{tuple(probabilities)}[int(id % 10)]) AS inclusion",
    )
    sample_pdf = pareto_sample(population_df, ["stratum"], seed=1).toPandas()
    assert (sample_pdf.groupby("stratum").drawn.sum() == 5).all()
    for probability, rate in sample_pdf.groupby("inclusion").drawn.mean().items():
        assert rate == pytest.approx(probability, abs=0.04 * (probability < 1))


def test_mix_handles_duplicate_rows_and_null_ids(unruly_docs):
    plan_df = plan_standard_mix(unruly_docs)
    assert sorted(row.size for row in plan_df.collect()) == [0, 3, 3, 4, 6, 6]
    tripled_df = apply_mix(unruly_docs, plan_df.selectExpr("doc_id", "3 AS copies"))
    assert Counter(tripled_df.collect()) == Counter(3 * unruly_docs.collect())


def test_empty_input_returns_empty_mix(no_docs):
    assert apply_mix(no_docs, plan_standard_mix(no_docs)).isEmpty()
