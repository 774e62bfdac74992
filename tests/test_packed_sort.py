"""Test the packed sort against Spark's built-in sort and check that its partitions are balanced."""

import math
import random
from collections.abc import Callable

import pytest

from searchrank.operators import packed_sort
from searchrank.operators.packed_sort import compute_range_bounds, sort_packed
from searchrank.operators.reshape import create_local_dataframe
from tests.support import write_table

SORT_KEYS = ["srch_id", "row_id"]


def sort_into_ranges(df, num_ranges: int):
    return sort_packed(
        df, compute_range_bounds(df.select(SORT_KEYS), df.count(), num_ranges)
    )


def measure_shuffle_bytes(spark, job: Callable[[], object]) -> int:
    def get_total_shuffle_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before


@pytest.mark.parametrize(("size", "ranges"), [(0, 4), (3, 9), (900, 1), (900, 13)])
def test_matches_spark_sort_for_null_extreme_and_duplicate_keys(
    spark, as_if_large, size, ranges
):
    rng = random.Random(1)
    srch_ids = [None, -(2**63), -1, 0, 2**53, 2**53 + 1, 2**63 - 1]
    values = [None, math.nan, -math.inf, -0.0, 0.1]
    keys = [(rng.choice(srch_ids), rng.randrange(60)) for _ in range(size)]
    records = [
        (row_id or None, values[row_id % 5], srch_id) for srch_id, row_id in keys
    ]
    df = create_local_dataframe(
        spark, records, "row_id bigint, value double, srch_id bigint"
    ).repartition(3)
    assert repr(sort_into_ranges(df, ranges).collect()) == repr(
        df.orderBy(SORT_KEYS).collect()
    )


def test_hot_key_is_spread_evenly_across_range_partitions(spark):
    size = 2 * packed_sort.ROWS_PER_SORT_BUFFER + 5
    df = spark.range(size, numPartitions=1).selectExpr(
        "if(id % 10 = 0, id, 77) AS srch_id", "xxhash64(id) AS row_id"
    )
    actual = (
        sort_into_ranges(df, 10)
        .selectExpr("*", "spark_partition_id() AS range_no")
        .toArrow()
    )
    assert actual.select(SORT_KEYS).equals(df.orderBy(SORT_KEYS).toArrow())
    assert actual.to_pandas().range_no.value_counts().max() < size / 8
