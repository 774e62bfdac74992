"""Gain and discount terms of discounted cumulative gain (DCG).

See Burges (2010), "From RankNet to LambdaRank to LambdaMART: An Overview".
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rank cutoff: only the top K hotels in each search count towards ranking metrics.
TOP_K = 5


def gain(label: Column | str) -> Column:
    return F.pow(2.0, label) - 1.0


def discount(rank: Column, k: int = TOP_K) -> Column:
    """Return the discount for a 1-based rank, or 0 if the rank is null or outside the top ``k``."""
    return F.when(rank <= k, 1.0 / F.log2(rank + 1)).otherwise(0.0)
