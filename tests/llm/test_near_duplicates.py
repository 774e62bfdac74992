"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from searchrank.llm.components import connected_components
from searchrank.llm.jobs import duplicate_classes, read_corpus_table
from searchrank.llm.jobs_sql import DUPLICATE_CLASSES
from searchrank.llm.near_duplicates import cluster_near_duplicates
from searchrank.llm.shingles import SimilarityRule, compute_parity_sketches
from searchrank.operators.reshape import create_local_dataframe
from tests.llm.corpus import apply_random_edits, generate_text
from tests.support import assert_same_rows, run_sql

SIMILARITY_RULE = SimilarityRule(shingle_words=3, min_percent=85)


def test_clusters_match_reference_sql_on_shared_tables(spark, tiny_dir):
    assert_same_rows(
        duplicate_classes(spark, tiny_dir), run_sql(tiny_dir, DUPLICATE_CLASSES)
    )


def test_splitting_buckets_into_tiles_preserves_all_matches(
    spark, corpus_dir, as_if_large
):
    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    clusters_df = cluster_near_duplicates(docs_df, SIMILARITY_RULE, block_places=3)
    assert_same_rows(clusters_df, run_sql(corpus_dir, DUPLICATE_CLASSES))


def test_keeps_rows_with_duplicate_or_null_ids(unruly_docs):
    rows = cluster_near_duplicates(unruly_docs).collect()
    assert sorted(row.n_shingles for row in rows) == [0, 1, 1, 1, 2, 2]
    assert all(row.kept and row.component_id == row.doc_id for row in rows)


def test_empty_input_returns_no_clusters(no_docs):
    assert cluster_near_duplicates(no_docs).isEmpty()


def test_similarity_threshold_is_inclusive():
    assert SIMILARITY_RULE.links(np.arange(17), np.arange(20))
    assert not SIMILARITY_RULE.links(np.arange(16), np.arange(19))


def test_half_key_collision_rate_matches_theory_and_pruning_keeps_all_matches():
    rng = random.Random(3)
    originals = [generate_text(rng, 80) for _ in range(500)]
    shingle_sets = SIMILARITY_RULE.sets(
        pa.array(originals + [apply_random_edits(rng, text, 2) for text in originals])
    )
    pairs = [(set(shingle_sets[i]), set(shingle_sets[i + 500])) for i in range(500)]
    jaccard = np.array([len(left & right) / len(left | right) for left, right in pairs])
    half_keys = SIMILARITY_RULE.halves(shingle_sets)
    collisions = (half_keys[:500] == half_keys[500:]).reshape(
        500, 2, SIMILARITY_RULE.half_keys
    )
    assert collisions.mean() == pytest.approx(
        (jaccard**SIMILARITY_RULE.half_rows).mean(), abs=0.02
    )
    assert collisions.any(axis=2).all()

    starts = np.r_[500:1000, np.zeros(500, int)]
    ends = starts + (starts > 0)
    [(candidates, _)] = SIMILARITY_RULE.possible_pairs(
        shingle_sets.lengths, compute_parity_sketches(shingle_sets), starts, ends
    )
    assert set(candidates) >= set(np.flatnonzero(jaccard >= 0.85))


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    path = random.Random(4).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 140)),
        (500, 500),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a long, b long"), links_per_task=40
    )
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 140), 199], 100
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(expected.items())
