"""Tests for LambdaMART: brute-force parity and robustness to partitioning, restarts and cache loss."""

import pickle
import random
import shutil
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from searchrank.models.trees import TreeEnsemble
from searchrank.operators.reshape import create_local_dataframe
from searchrank.plans import saved_ranker
from searchrank.plans.common_sql import search_splits_sql
from searchrank.plans.ingest_sql import RANKING_RECORDS
from searchrank.plans.saved_ranker_sql import FEATURE_IMPORTANCES
from tests import brute_force
from tests.support import assert_same_rows, run_sql, write_table

ROW_SCHEMA = "row_id bigint, srch_id bigint, prop_id bigint, side string, label int, features array<double>"


class InjectedFailure(Exception):
    pass


def make_synthetic_rows() -> list[tuple]:
    """Generate searches of 1 to 9 rows, plus one very large search per split.

    Only the first two features affect the label.
    """
    rng, rows = random.Random(3), []
    searches = [
        (i, rng.randint(1, 9), "train" if i % 4 else "valid") for i in range(-80, 120)
    ]
    for search_id, size, split in [
        *searches,
        (2**50, 500, "train"),
        (2**50, 400, "valid"),
    ]:
        for _ in range(size):
            features = [rng.random(), float(rng.randint(0, 3)), rng.gauss(0, 1e9), 7.0]
            relevance = features[0] + features[1] / 3 + rng.gauss(0, 0.2)
            label = 5 if relevance > 1.7 else int(relevance > 1.3)
            rows.append(
                (len(rows) * 3, search_id, rng.randrange(6), split, label, features)
            )
    return rows


@pytest.fixture(scope="module")
def rows(spark):
    return create_local_dataframe(spark, make_synthetic_rows(), ROW_SCHEMA)


def load_records_by_split(data_dir: str) -> dict[str, list[dict]]:
    sql = f"""WITH records AS ({RANKING_RECORDS})
        SELECT line_no AS row_id, NULL AS prop_id, *
        FROM records JOIN {search_splits_sql("records")} USING (srch_id)"""
    records_by_split = defaultdict(list)
    for record in run_sql(data_dir, sql).to_pylist():
        records_by_split[record["side"]].append(record)
    return records_by_split


def assert_leaf_limits(trees, train_rows, max_leaves: int, min_rows: int) -> None:
    for tree in trees:
        leaf_sizes = Counter(
            tree.leaf_of(row["features"])["node_id"] for row in train_rows
        )
        assert len(leaf_sizes) == len(tree.leaves) <= max_leaves
        assert min(leaf_sizes.values()) >= min_rows


def compute_best_first_gains(
    targets, splits, max_leaves: int, min_rows: int
) -> list[float]:
    """Compute the split gains of a best-first tree by evaluating every split on every leaf."""

    def squared_error(mask) -> float:
        return targets[mask].var() * mask.sum()

    leaves, gains = [np.ones(len(targets), bool)], []
    while len(leaves) < max_leaves:
        candidates = [
            (
                squared_error(leaf)
                - squared_error(leaf & left)
                - squared_error(leaf & ~left),
                index,
                left,
            )
            for index, leaf in enumerate(leaves)
            for left in splits
            if min((leaf & left).sum(), (leaf & ~left).sum()) >= min_rows
        ]
        gain, index, left = max(candidates, key=lambda candidate: candidate[0])
        leaves[index : index + 1] = leaves[index] & left, leaves[index] & ~left
        gains.append(gain)
    return gains


def test_saved_ranker_round_trips(spark, odd_dir):
    nodes_df = spark.read.parquet(f"{odd_dir}/ranker_nodes.parquet")
    assert_same_rows(TreeEnsemble.from_table(nodes_df).to_table(spark), nodes_df)
    with pytest.raises(ValueError, match="binary tree"):
        TreeEnsemble.from_table(nodes_df.filter("NOT (is_leaf AND leaf_value > 0)"))


def assert_refit_matches_brute_force(spark, data_dir, output_dir):
    records = [
        record for split in load_records_by_split(data_dir).values() for record in split
    ]
    scores, expected = {record["row_id"]: 0.0 for record in records}, {}
    for tree in brute_force.parse_saved_trees(
        run_sql(data_dir, "FROM ranker_nodes").to_pylist()
    ):
        gradients, weights = brute_force.compute_lambda_gradients(
            records, scores, decimals=9
        )
        row_ids_by_leaf = defaultdict(list)
        for record in records:
            row_ids_by_leaf[tree.leaf_of(record["features"])["node_id"]].append(
                record["row_id"]
            )
        for leaf in tree.leaves:
            row_ids = row_ids_by_leaf[leaf["node_id"]]
            total_weight = sum(weights[row_id] for row_id in row_ids)
            value = (
                0.02 * sum(gradients[row_id] for row_id in row_ids) / total_weight
                if total_weight
                else 0.0
            )
            approx_value = pytest.approx(value, abs=1e-10)
            expected[leaf["node_id"]] = (leaf["tree_no"], len(row_ids), approx_value)
            scores |= {row_id: scores[row_id] + value for row_id in row_ids}

    leaves_df = saved_ranker.ranker_leaf_refit(spark, data_dir, str(output_dir))
    assert {leaf.node_id: tuple(leaf[1:]) for leaf in leaves_df.collect()} == expected
    stored_df = spark.read.parquet(str(output_dir / "ranker_nodes.parquet"))
    unchanged_columns_sql = "SELECT * EXCLUDE (leaf_value) FROM ranker_nodes"
    assert_same_rows(
        stored_df.drop("leaf_value"), run_sql(data_dir, unchanged_columns_sql)
    )
    columns = ["node_id", "leaf_value"]
    assert_same_rows(
        stored_df.filter("is_leaf").select(columns), leaves_df.select(columns)
    )


def test_leaf_refit_on_shared_tables(spark, tiny_dir, tmp_path):
    assert_refit_matches_brute_force(spark, tiny_dir, tmp_path)


def test_leaf_refit_on_edge_case_and_skewed_tables(
    spark, odd_dir, tmp_path, as_if_large
):
    assert_refit_matches_brute_force(spark, odd_dir, tmp_path)
