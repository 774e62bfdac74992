"""Deterministic, exact-size samples and splits.

A sample consists of the n keys with the smallest seeded hashes. Finding the n-th hash takes a few
counting passes, after which sampling is just a filter. Rows are neither sorted nor shuffled, and
the result does not depend on storage layout or task retries.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchrank.cluster import materialize, run_together
from searchrank.functions.labels import has_outcome
from searchrank.operators.ordering import number_rows
from searchrank.operators.skew import LOOKUP_BROADCAST_BYTES, skew_aware_join

# One in this many searches is held out for validation.
HOLDOUT_INTERVAL = 9

# Maximum number of searches per class (booked and unbooked) in a balanced sample.
SEARCHES_PER_CLASS = 30_000

_BITS_PER_PASS = 12


def build_exact_sample_filter(
    rows: DataFrame, key_col: str, size: int, seed: int
) -> Column:
    """Build a predicate matching exactly ``size`` rows. ``key_col`` must hold unique integers."""
    if size < 0:
        raise ValueError("a sample cannot have a negative size")
    if size == 0:
        return F.lit(False)
    # For a given seed, xxHash64 permutes the 64-bit integers, so distinct keys never collide.
    key_hash = F.xxhash64(F.lit(seed), F.col(key_col).cast("bigint"))
    hashes_df = rows.select(key_hash.alias("ticket"))
    remaining = size
    for shift in (*range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS), 0):
        buckets_df = hashes_df.groupBy(F.shiftright("ticket", shift)).agg(
            F.min("ticket"), F.max("ticket"), F.count("*")
        )
        for _, low, high, count in sorted(buckets_df.collect()):
            if remaining <= count:
                break
            remaining -= count
        else:
            raise ValueError(f"cannot draw {size} of {size - remaining} rows")
        if remaining == count:
            return key_hash <= high
        if remaining == 1 and low < high:
            return key_hash <= low
        hashes_df = hashes_df.filter(F.col("ticket").between(low, high))
    raise ValueError(f"cannot draw by {key_col}: its values repeat")


def sample_exact(rows: DataFrame, key_col: str, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement; raise if there are too few."""
    return rows.filter(build_exact_sample_filter(rows, key_col, size, seed))


def downsample_majority(log_df: DataFrame, seed: int = 123) -> DataFrame:
    """Keep all booked rows and sample as many unbooked rows, or all of them if there are fewer.

    Sampling is per row, so searches are not kept intact.
    """
    is_booked = has_outcome("booked")
    is_unbooked = has_outcome("unbooked")
    [class_sizes] = log_df.agg(F.count_if(is_booked), F.count_if(is_unbooked)).collect()
    is_sampled = build_exact_sample_filter(
        log_df.filter(is_unbooked), "row_id", min(class_sizes), seed
    )
    return log_df.filter(is_booked | (is_unbooked & is_sampled))


def sample_balanced_search_ids(
    rows: DataFrame,
    is_booked: Column,
    max_per_class: int = SEARCHES_PER_CLASS,
    seeds: tuple[int, int] = (22, 13),
) -> DataFrame:
    """Sample equal numbers of search IDs with exactly one booking and with no bookings.

    Each class contributes ``max_per_class`` searches, capped at the size of the smaller class.
    """
    searches_df = materialize(
        rows.groupBy("srch_id").agg(F.count_if(is_booked).alias("bookings"))
    )
    has_one_booking = F.col("bookings") == 1
    has_no_booking = F.col("bookings") == 0
    [class_sizes] = searches_df.agg(
        F.count_if(has_one_booking), F.count_if(has_no_booking)
    ).collect()
    size = min(max_per_class, *class_sizes)
    booked_df, unbooked_df = run_together(
        rows.sparkSession,
        lambda: sample_exact(
            searches_df.filter(has_one_booking), "srch_id", size, seeds[0]
        ),
        lambda: sample_exact(
            searches_df.filter(has_no_booking), "srch_id", size, seeds[1]
        ),
    )
    return booked_df.unionByName(unbooked_df).select("srch_id")


def semi_join_searches(rows: DataFrame, searches_df: DataFrame) -> DataFrame:
    """Filter ``rows`` to the searches in ``searches_df``, preserving the schema."""
    return skew_aware_join(rows, searches_df, ["srch_id"], "left_semi").to(rows.schema)


def sample_balanced_searches(
    log_df: DataFrame, max_per_class: int = SEARCHES_PER_CLASS
) -> DataFrame:
    """Sample equal numbers of booked and unbooked searches, keeping all rows of each search."""
    return semi_join_searches(
        log_df, sample_balanced_search_ids(log_df, has_outcome("booked"), max_per_class)
    )


def assign_random_split(
    rows: DataFrame, test_fraction: float = 0.33, seed: int = 13
) -> Column:
    """Label ``test_fraction`` of ``rows``, rounded up, as 'test' and the rest as 'train'.

    The split depends only on ``row_id``, so it applies to any table derived from the same rows.
    """
    test_size = math.ceil(Fraction(str(test_fraction)) * rows.count())
    return F.when(
        build_exact_sample_filter(rows, "row_id", test_size, seed), "test"
    ).otherwise("train")


def assign_holdout_split(number_col: str, interval: int = HOLDOUT_INTERVAL) -> Column:
    """Label every ``interval``-th number after the first as 'valid' and the rest as 'train'.

    The default interval holds out 10, 19, 28, ...
    """
    index = F.col(number_col) - 1
    return F.when((index > 0) & (index % interval == 0), "valid").otherwise("train")


def assign_search_splits(
    rows: DataFrame, interval: int = HOLDOUT_INTERVAL
) -> DataFrame:
    """Return ``(srch_id, search_no, side)`` for each search, numbered in ``srch_id`` order."""
    numbered_df = number_rows(
        rows.select("srch_id").distinct(), ["srch_id"], "search_no"
    )
    return numbered_df.withColumn("side", assign_holdout_split("search_no", interval))


def group_holdout_split(rows: DataFrame, sides: DataFrame | None = None) -> DataFrame:
    """Add a ``side`` column that holds out whole searches: per ``sides``, or else every ninth."""
    sides = assign_search_splits(rows) if sides is None else sides
    holdout_df = sides.filter("side = 'valid'").selectExpr("srch_id", "true AS side")
    flagged_df = skew_aware_join(
        rows, holdout_df, ["srch_id"], allowance=LOOKUP_BROADCAST_BYTES, hashed=True
    )
    return flagged_df.withColumn("side", F.expr("if(side, 'valid', 'train')"))
