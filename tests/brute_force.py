"""Brute-force reference implementations of ranking metrics, gradients and tree scoring."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import permutations


def dcg(labels: Sequence[int], k: int = 5) -> float:
    return sum(
        (2**label - 1) / math.log2(rank + 1) for rank, label in enumerate(labels[:k], 1)
    )


def ndcg(labels: Sequence[int], k: int = 5) -> float:
    ideal_dcg = dcg(sorted(labels, reverse=True), k)
    return dcg(labels, k) / ideal_dcg if ideal_dcg else 0.0


def random_ndcg(labels: Sequence[int]) -> float:
    """Return the expected NDCG of a random ranking.

    Averaging over rotations is enough because they put every label at every rank equally often.
    """
    labels = list(labels)
    return sum(ndcg(labels[n:] + labels[:n]) for n in range(len(labels))) / len(labels)


def rank_searches(
    rows: Iterable[Mapping], scores: Mapping[int, float]
) -> list[list[Mapping]]:
    """Group rows by search, ordered by descending score, then ascending hotel ID and row ID."""
    searches = defaultdict(list)
    sorted_by_hotel = sorted(rows, key=lambda row: (row["prop_id"] or 0, row["row_id"]))
    for row in sorted(sorted_by_hotel, key=lambda row: -scores[row["row_id"]]):
        searches[row["srch_id"]].append(row)
    return list(searches.values())


def mean_ndcg(
    rows: Iterable[Mapping], scores: Mapping[int, float], metric=ndcg
) -> float:
    values = [
        metric([row["label"] for row in search])
        for search in rank_searches(rows, scores)
    ]
    return sum(values) / len(values) if values else 0.0


def lift_over_random(rows: Sequence[Mapping]) -> float:
    scores = {row["row_id"]: row["prediction"] for row in rows}
    return mean_ndcg(rows, scores) - mean_ndcg(rows, scores, random_ndcg)


def compute_lambda_gradients(
    rows: Iterable[Mapping], scores: Mapping[int, float], decimals: int = 20
) -> tuple[dict[int, float], dict[int, float]]:
    gradients = defaultdict(float)
    hessians = defaultdict(float)
    rounded_scores = {
        row_id: round(score, decimals) for row_id, score in scores.items()
    }
    for search in rank_searches(rows, rounded_scores):
        labels = [row["label"] for row in search]
        ideal_dcg = dcg(sorted(labels, reverse=True))
        for i, j in permutations(range(len(search)), 2):
            if labels[i] > labels[j] and min(i, j) < 5:
                swapped = [
                    labels[{i: j, j: i}.get(rank, rank)]
                    for rank in range(len(labels[:5]))
                ]
                delta_ndcg = abs(dcg(swapped) - dcg(labels)) / ideal_dcg
                positive_id = search[i]["row_id"]
                negative_id = search[j]["row_id"]
                rho = 1 / (1 + math.exp(scores[positive_id] - scores[negative_id]))
                gradients[positive_id] += rho * delta_ndcg
                gradients[negative_id] -= rho * delta_ndcg
                hessians[positive_id] += rho * (1 - rho) * delta_ndcg
                hessians[negative_id] += rho * (1 - rho) * delta_ndcg
    return gradients, hessians


class SavedTree:
    """One tree from a node table, validated as a well-formed binary tree."""

    def __init__(self, nodes: Sequence[Mapping]):
        self.nodes = {node["node_id"]: node for node in nodes}
        self.leaves = [node for node in nodes if node["is_leaf"]]
        splits = [node for node in nodes if not node["is_leaf"]]
        child_ids = [node[side] for node in splits for side in ("left_id", "right_id")]
        [self.root] = self.nodes.keys() - set(child_ids)
        assert sorted([self.root, *child_ids]) == sorted(self.nodes)
        for leaf in self.leaves:
            assert leaf["left_id"] == leaf["right_id"] == leaf["node_id"]
            assert leaf["feature_index"] == leaf["threshold"] == leaf["gain"] == 0
            assert math.isfinite(leaf["leaf_value"])
        for split in splits:
            assert (
                split["leaf_value"] == 0
                and split["gain"] >= 0
                and split["feature_index"] >= 1
            )

    def leaf_of(self, features: Sequence[float]) -> Mapping:
        node = self.nodes[self.root]
        while not node["is_leaf"]:
            goes_left = features[node["feature_index"] - 1] <= node["threshold"]
            node = self.nodes[node["left_id" if goes_left else "right_id"]]
        return node


def parse_saved_trees(nodes: Sequence[Mapping]) -> list[SavedTree]:
    assert len({node["node_id"] for node in nodes}) == len(nodes)
    num_trees = max(node["tree_no"] for node in nodes)
    return [
        SavedTree([n for n in nodes if n["tree_no"] == tree_no])
        for tree_no in range(1, num_trees + 1)
    ]


def predict_scores(
    trees: Sequence[SavedTree], rows: Iterable[Mapping]
) -> dict[int, float]:
    scores = defaultdict(float)
    for row in rows:
        for tree in trees:
            scores[row["row_id"]] += tree.leaf_of(row["features"])["leaf_value"]
    return scores
