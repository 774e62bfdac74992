"""Compute LambdaMART gradients as a DataFrame, to inspect the targets the next tree would fit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchrank.cluster import materialize
from searchrank.functions.relevance import TOP_K, discount, gain
from searchrank.operators.metrics import SEARCH_KEYS, ideal_dcg
from searchrank.operators.ordering import order_by_score_desc, top_k
from searchrank.operators.skew import skew_aware_join


def _collect_top_k_per_search(df: DataFrame, key: str, k: int) -> DataFrame:
    """Return the ideal DCG and top ``k`` rows, in rank order, of each search with positive gain."""
    top_k_df = top_k(df, SEARCH_KEYS, order_by_score_desc(ties=[key]), k)
    ranked_item = F.struct("rank_no", F.col(key).alias("key"), "label", "prediction")
    per_search_df = top_k_df.groupBy("srch_id").agg(
        F.sort_array(F.collect_list(ranked_item)).alias("leaders")
    )
    return materialize(per_search_df.join(ideal_dcg(df, k=k), "srch_id"))


def with_lambda_gradients(
    df: DataFrame, key: str = "row_id", k: int = TOP_K
) -> DataFrame:
    """Add ``lambda_value`` and ``weight`` to rows with ``srch_id``, ``label`` and ``prediction``.

    Each pair with different labels contributes a positive gradient to the more relevant row and a
    negative one to the other, proportional to the change in NDCG@k from swapping them. That change
    is 0 unless one of them is in the top ``k``, so each row is compared with at most ``k`` others
    and the cost is linear in the search size. ``key`` must be unique and breaks ranking ties.
    """
    joined_df = skew_aware_join(
        df, _collect_top_k_per_search(df, key, k), SEARCH_KEYS, "inner", spread_by=[key]
    )
    top_k_rank = F.nullif(F.array_position("leaders.key", F.col(key)), F.lit(0))
    pairs_df = (
        joined_df.withColumn("rank_no", F.coalesce(top_k_rank, F.lit(k + 1)))
        .withColumn("leader", F.explode("leaders"))
        .filter("leader.rank_no < rank_no AND leader.label != label")
    )

    direction = F.signum(F.col("label") - F.col("leader.label"))
    misorder_prob = 1 / (
        1 + F.exp(direction * (F.col("prediction") - F.col("leader.prediction")))
    )
    delta_ndcg = (
        F.abs(gain("label") - gain("leader.label"))
        * (discount(F.col("leader.rank_no"), k) - discount(F.col("rank_no"), k))
        / F.col("ideal_dcg")
    )
    pair_terms_df = pairs_df.select(
        F.posexplode(F.array(key, "leader.key")).alias("is_leader", key),
        (direction * misorder_prob * delta_ndcg).alias("push"),
        (misorder_prob * (1 - misorder_prob) * delta_ndcg).alias("weight"),
    )
    gradients_df = pair_terms_df.groupBy(key).agg(
        F.expr("sum(if(is_leader = 1, -push, push)) AS lambda_value"),
        F.sum("weight").alias("weight"),
    )
    return df.join(gradients_df, key, "left").fillna(0.0, ["lambda_value", "weight"])
