"""Additive tree ensembles: scoring, and serialization to and from a node table."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from searchrank.cluster import ship_package
from searchrank.operators.partitions import to_feature_major_matrix
from searchrank.operators.reshape import create_local_dataframe
from searchrank.schema import RANKER_NODES_SCHEMA

# Cap the model size because it is sent to every task. 2,000 trees of 10 leaves have 38,000 nodes.
MAX_NODES = 1_000_000


class Node(NamedTuple):
    """A split node, or a leaf if ``feature_index`` is 0. Feature indices are 1-based.

    A row goes to the child at index ``left`` if its feature value is at most ``threshold``, and to
    the child at ``left + 1`` otherwise. Only saved nodes have a ``node_id``.
    """

    feature_index: int = 0
    threshold: float = 0.0
    left: int = 0
    leaf_value: float = 0.0
    gain: float = 0.0
    node_id: int | None = None

    @property
    def is_leaf(self) -> bool:
        return self.feature_index == 0


class Tree(NamedTuple):
    """A regression tree stored with the root first and every parent before its children."""

    nodes: tuple[Node, ...] = (Node(),)

    @property
    def leaves(self) -> list[int]:
        return [index for index, node in enumerate(self.nodes) if node.is_leaf]

    def route(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return each sample's leaf node index, given a (features, samples) matrix."""
        index_type = np.min_scalar_type(len(self.nodes)).type
        node_indices = np.zeros(feature_matrix.shape[1], index_type)
        for index, node in enumerate(self.nodes):
            if not node.is_leaf:
                goes_right = feature_matrix[node.feature_index - 1] > node.threshold
                child_offset = goes_right.view(np.uint8) + index_type(node.left - index)
                node_indices += (node_indices == index).view(np.uint8) * child_offset
        return node_indices

    def predict(self, feature_matrix: np.ndarray) -> np.ndarray:
        return np.array([node.leaf_value for node in self.nodes]).take(
            self.route(feature_matrix)
        )

    def with_leaf_values(self, values: Iterable[float]) -> "Tree":
        """Return a copy with new leaf values, given in the order of ``leaves``."""
        nodes = list(self.nodes)
        for index, value in zip(self.leaves, values, strict=True):
            nodes[index] = nodes[index]._replace(leaf_value=float(value))
        return Tree(tuple(nodes))


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees in boosting order. A row's prediction is the sum of its leaf values across trees."""

    trees: tuple[Tree, ...] = ()

    @classmethod
    def from_table(cls, nodes_df: DataFrame) -> "TreeEnsemble":
        node_rows = nodes_df.coalesce(1).take(MAX_NODES + 1)
        if len(node_rows) > MAX_NODES:
            raise ValueError(f"a ranker may have at most {MAX_NODES} nodes")
        rows_by_tree = defaultdict(dict)
        for row in node_rows:
            rows_by_tree[row.tree_no][row.node_id] = row
        return cls(
            tuple(
                _build_tree(rows_by_tree[tree_no]) for tree_no in sorted(rows_by_tree)
            )
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node, preserving existing ids and assigning unused ids to new nodes."""
        return create_local_dataframe(spark, self._records(), RANKER_NODES_SCHEMA)

    def _records(self) -> Iterator[tuple]:
        used_ids = {node.node_id for tree in self.trees for node in tree.nodes}
        unused_ids = (node_id for node_id in count(1) if node_id not in used_ids)
        for tree_no, tree in enumerate(self.trees, 1):
            ids = [
                next(unused_ids) if node.node_id is None else node.node_id
                for node in tree.nodes
            ]
            for node_id, node in zip(ids, tree.nodes):
                child_ids = (
                    (node_id, node_id)
                    if node.is_leaf
                    else ids[node.left : node.left + 2]
                )
                split = (node.feature_index, node.threshold, *child_ids)
                yield node_id, tree_no, node.is_leaf, *split, node.leaf_value, node.gain

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column computed from ``features``.

        Trees are evaluated in an Arrow UDF because a large ensemble written as a single SQL
        expression exceeds the JVM's compilation limits.
        """
        trees = self.trees
        if not trees:
            return df.withColumn("prediction", F.lit(0.0))

        @F.arrow_udf("double")
        def predict(features: pa.Array) -> pa.Array:
            feature_matrix = to_feature_major_matrix(features)
            return pa.array(sum(tree.predict(feature_matrix) for tree in trees))

        ship_package(df.sparkSession)
        return df.withColumn("prediction", predict("features"))

    def transform_by_stage(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per ``tree_no``, with the cumulative ``prediction``."""
        trees = self.trees

        @F.arrow_udf("array<double>")
        def predict_stages(features: pa.Array) -> pa.Array:
            feature_matrix = to_feature_major_matrix(features)
            staged_predictions = np.cumsum(
                [tree.predict(feature_matrix) for tree in trees], axis=0
            )
            offsets = np.arange(len(features) + 1, dtype=np.int32) * len(trees)
            return pa.ListArray.from_arrays(offsets, staged_predictions.T.ravel())

        ship_package(df.sparkSession)
        stages = F.posexplode(predict_stages("features")).alias("tree_no", "prediction")
        return (
            df.select("*", stages)
            .withColumn("tree_no", F.col("tree_no") + 1)
            .drop("features")
        )


def _build_tree(rows_by_id: dict[int, Row]) -> Tree:
    """Build a tree from its saved node rows, in breadth-first order from the root."""
    split_rows = [row for row in rows_by_id.values() if not row.is_leaf]
    child_ids = [
        child_id for row in split_rows for child_id in (row.left_id, row.right_id)
    ]
    bfs_order = list(rows_by_id.keys() - set(child_ids))
    if len(bfs_order) != 1 or sorted(bfs_order + child_ids) != sorted(rows_by_id):
        raise ValueError(f"the nodes {sorted(rows_by_id)} do not form a binary tree")
    nodes = []
    for node_id in bfs_order:
        row = rows_by_id[node_id]
        feature_index, left = (
            (0, 0) if row.is_leaf else (row.feature_index, len(bfs_order))
        )
        nodes.append(
            Node(feature_index, row.threshold, left, row.leaf_value, row.gain, node_id)
        )
        if not row.is_leaf:
            bfs_order += [row.left_id, row.right_id]
    return Tree(tuple(nodes))


def build_feature_index_table(
    spark: SparkSession, feature_names: Sequence[str]
) -> DataFrame:
    return create_local_dataframe(
        spark, enumerate(feature_names, 1), "feature_index bigint, feature_name string"
    )


def feature_importances(nodes_df: DataFrame, feature_names_df: DataFrame) -> DataFrame:
    """Return each feature's split count, share of total gain and 1-based rank by that share."""
    split_stats_df = (
        nodes_df.filter("NOT is_leaf")
        .groupBy("feature_index")
        .agg(F.count("*").alias("split_count"), F.sum("gain").alias("gain"))
    )
    features_df = feature_names_df.join(split_stats_df, "feature_index", "left").fillna(
        0
    )
    # Unpartitioned windows are safe here because there is only one row per feature.
    gain_share = F.try_divide("gain", F.sum("gain").over(Window.partitionBy()))
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "feature_index"))
    return features_df.withColumn(
        "importance", F.coalesce(gain_share, F.lit(0.0))
    ).select(
        "feature_name",
        "feature_index",
        "split_count",
        "importance",
        rank.alias("rank_no"),
    )
