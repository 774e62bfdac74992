"""Evaluate a saved ranker's NDCG after each boosting stage."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchrank.functions.relevance import TOP_K
from searchrank.models.lambdamart.binning import Binning
from searchrank.models.lambdamart.block import Ranking
from searchrank.models.lambdamart.dataset import Scored, add_up, search_blocks
from searchrank.models.trees import Tree, TreeEnsemble
from searchrank.operators import metrics
from searchrank.operators.ordering import order_by_score_desc


def _sum_complete_search_ndcg(trees: list[Tree], k: int, stored: Scored) -> list:
    """Return the per-stage NDCG sums and the count of searches fully contained in a block."""
    packed_block, score = stored
    block = packed_block.scored(score)
    block = block.take(np.flatnonzero(~block.is_split))
    ndcg_sums = []
    for tree in trees:
        block = block._replace(score=block.score + tree.predict(block.bins))
        ndcg_sums.append(block.gain @ Ranking(block, k).discount)
    return [np.array(ndcg_sums), np.count_nonzero(block.opens_search())]


def ndcg_by_stage(ensemble: TreeEnsemble, df: DataFrame, k: int = TOP_K) -> list[float]:
    """Return the mean NDCG of the searches in ``df`` after each tree, or zeros if ``df`` is empty.

    Rows are shuffled once by search, and each task applies the trees incrementally. Only hot
    searches, which span multiple partitions, need a distributed ranking for every tree.
    """
    df = df.withColumns({"side": F.lit("valid"), "validates": F.lit(True)})
    binning = Binning.at_splits(ensemble.trees)
    blocks, hot_keys = search_blocks(
        df.withColumn("prediction", F.lit(0.0)), binning, k
    )
    evaluate_block = partial(
        _sum_complete_search_ndcg, list(map(binning.on_bins, ensemble.trees)), k
    )
    ndcg_sums, num_complete_searches = add_up(blocks.map(evaluate_block)) or (
        np.zeros(len(ensemble.trees)),
        0,
    )
    search_counts = np.full(len(ndcg_sums), num_complete_searches)
    if hot_keys:
        hot_df = df.filter(hot_keys.matches())
        staged_df = ensemble.transform_by_stage(hot_df)
        dcg_df = metrics.search_dcg(
            staged_df, order_by_score_desc(), ["srch_id", "tree_no"], k
        )
        by_tree = dcg_df.join(
            metrics.ideal_dcg(hot_df, k=k), "srch_id", "left"
        ).groupBy("tree_no")
        totals_df = by_tree.agg(F.sum(metrics.normalize_dcg("dcg")), F.count("*"))
        for tree_no, total, count in totals_df.collect():
            ndcg_sums[tree_no - 1] += total
            search_counts[tree_no - 1] += count
    return (ndcg_sums / np.maximum(search_counts, 1)).tolist()
