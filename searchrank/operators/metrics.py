"""Ranking and regression metrics.

NDCG@k is a search's discounted cumulative gain (DCG) divided by its ideal DCG, or 0 if the search
has no gain. Only the top ``k`` rows contribute, so each search is pruned to ``k`` rows per task
before the shuffle, regardless of its size.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchrank.functions.relevance import TOP_K, discount, gain
from searchrank.operators.ordering import SortOrder, top_k

SEARCH_KEYS = ("srch_id",)


def search_dcg(
    df: DataFrame,
    order: SortOrder,
    group_keys: Sequence[str] = SEARCH_KEYS,
    k: int = TOP_K,
    name: str = "dcg",
) -> DataFrame:
    """Compute DCG@k for each group of labelled rows, ranked by ``order``."""
    top_k_df = top_k(df, group_keys, order, k, "_rank")
    discounted_gain = gain("label") * discount(F.col("_rank"), k)
    return top_k_df.groupBy(*group_keys).agg(F.sum(discounted_gain).alias(name))


def ideal_dcg(
    df: DataFrame, group_keys: Sequence[str] = SEARCH_KEYS, k: int = TOP_K
) -> DataFrame:
    """Compute the ideal DCG@k for each group. Groups with no positive label are omitted."""
    return search_dcg(
        df.filter("label > 0"), [F.desc("label")], group_keys, k, "ideal_dcg"
    )


def normalize_dcg(dcg_column: str) -> Column:
    """Divide ``dcg_column`` by the left-joined ``ideal_dcg`` column, returning 0 if it is null."""
    return F.coalesce(F.col(dcg_column) / F.col("ideal_dcg"), F.lit(0.0))


def ndcg_at_k(
    df: DataFrame,
    order: SortOrder,
    group_keys: Sequence[str] = SEARCH_KEYS,
    k: int = TOP_K,
) -> DataFrame:
    """Compute ``ndcg`` for each group of labelled rows, ranked by ``order``."""
    joined_df = search_dcg(df, order, group_keys, k).join(
        ideal_dcg(df, group_keys, k), list(group_keys), "left"
    )
    return joined_df.select(*group_keys, normalize_dcg("dcg").alias("ndcg"))


def expected_random_dcg(k: int = TOP_K) -> Column:
    """Return an aggregate expression for a group's expected DCG@k under a random ranking.

    The expected gain at every rank is the group's mean gain.
    """
    cumulative_discounts = list(
        accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1))
    )
    num_ranks = F.least(F.count("*"), F.lit(k)).cast("int")
    return F.avg(gain("label")) * F.element_at(F.lit(cumulative_discounts), num_ranks)


def ndcg_random_baseline(
    df: DataFrame, group_keys: Sequence[str] = SEARCH_KEYS, k: int = TOP_K
) -> DataFrame:
    """Compute the expected ``ndcg`` of a random ranking for each group of labelled rows."""
    expected_dcg_df = df.groupBy(*group_keys).agg(expected_random_dcg(k).alias("dcg"))
    joined_df = expected_dcg_df.join(
        ideal_dcg(df, group_keys, k), list(group_keys), "left"
    )
    return joined_df.select(*group_keys, normalize_dcg("dcg").alias("ndcg"))


def mean_ndcg(ndcg_df: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate per-search ``ndcg`` values into ``search_count`` and an unweighted ``mean_ndcg``."""
    return ndcg_df.groupBy(*group_keys).agg(
        F.count("ndcg").alias("search_count"), F.avg("ndcg").alias("mean_ndcg")
    )


def r2_score(df: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count`` and the ``r2`` of ``prediction`` against ``label``.

    ``r2`` is null if the labels are constant.
    """
    unexplained_variance_ratio = "avg(pow(label - prediction, 2)) / var_pop(label)"
    return df.groupBy(*group_keys).agg(
        F.count("*").alias("row_count"),
        F.expr(
            f"if(min(label) < max(label), 1 - {unexplained_variance_ratio}, NULL)"
        ).alias("r2"),
    )
