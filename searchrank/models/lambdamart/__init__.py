"""Distributed LambdaMART: gradient-boosted regression trees that optimize NDCG.

See Burges (2010), "From RankNet to LambdaRank to LambdaMART: An Overview". MLlib's boosted trees
have no ranking loss, so this package follows their design with a different gradient. Rows are
partitioned by search, binned and cached. Each pass builds gradient histograms, and only the left
and right sums of each leaf's best split are collected to the driver.
"""

from searchrank.models.lambdamart.stages import ndcg_by_stage

__all__ = [
    "ndcg_by_stage",
]
