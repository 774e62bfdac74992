"""Test the distributed operators against NumPy, pandas and pure Python reference results."""

import math
import random
from itertools import groupby, permutations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from searchrank.operators import profiling
from searchrank.operators.metrics import ndcg_at_k, ndcg_random_baseline, r2_score
from searchrank.operators.ordering import (
    order_by_score_desc,
    number_rows,
    number_runs,
    rank_within_group,
    sort_and_rank,
    top_k,
)
from searchrank.operators.quantiles import quantiles
from searchrank.operators.reshape import create_local_dataframe
from searchrank.operators.skew import find_hot_keys, can_broadcast, skew_aware_join
from searchrank.session import session_settings
from tests import brute_force
from tests.support import assert_same_rows, get_physical_plan

PROBABILITIES = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
VALUE_STRATEGY = (
    st.none() | st.floats(width=32) | st.sampled_from([0.0, -0.0, 1.0, 1.0001])
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have srch_id 0."""
    return spark.range(6000).selectExpr(
        "id AS row_id",
        "if(id % 2 = 0, 0, id % 499) AS srch_id",
        "id % 7 AS prop_id",
        "if(id % 11 = 0, NULL, double(id % 13)) AS prediction",
    )


def get_largest_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(600).selectExpr("id % 300 AS srch_id", "id AS extra")
    salted_df = skew_aware_join(skewed, lookup_df, ["srch_id"], how)
    assert_same_rows(salted_df, skewed.join(lookup_df, "srch_id", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    lookup_df = spark.range(499).toDF("srch_id")
    assert len(find_hot_keys(skewed, ["srch_id"]).hashes) == 1
    assert get_largest_partition_share(skewed.join(lookup_df, "srch_id")) > 0.5
    assert (
        get_largest_partition_share(skew_aware_join(skewed, lookup_df, ["srch_id"]))
        < 0.25
    )


def test_salt_count_is_proportional_to_key_frequency(spark, as_if_large):
    df = spark.range(8000).selectExpr("if(id < 3000, 0, id DIV 1000) AS key")
    hot_keys = find_hot_keys(df, ["key"])
    salt_counts = dict(
        spark.range(9).toDF("key").select("key", hot_keys.salts(64)).collect()
    )
    assert salt_counts == {0: 24, 1: 1, 2: 1, 3: 8, 4: 8, 5: 8, 6: 8, 7: 8, 8: 1}


def test_sort_and_rank_handles_groups_spanning_partitions(skewed, as_if_large):
    window = Window.partitionBy("srch_id").orderBy(*order_by_score_desc())
    expected_df = skewed.withColumn("rank_no", F.row_number().over(window))
    ranked_df = sort_and_rank(skewed, "srch_id", order_by_score_desc())
    assert ranked_df.collect() == expected_df.orderBy("srch_id", "rank_no").collect()
    assert get_largest_partition_share(ranked_df) < 0.25


def test_lookup_is_broadcast_only_below_size_threshold(spark, skewed):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10KB"}):
        assert can_broadcast(spark.range(100))
        assert not can_broadcast(spark.range(1000))
        assert not can_broadcast(spark.range(2).selectExpr("repeat('x', 6000) AS text"))
        small_df, large_df = (spark.range(size).toDF("srch_id") for size in (9, 9000))
        assert "Broadcast" in get_physical_plan(
            skew_aware_join(skewed, small_df, ["srch_id"])
        )
        assert "Broadcast" not in get_physical_plan(
            skew_aware_join(skewed, large_df, ["srch_id"])
        )


def test_hot_key_ranking_matches_window_without_partition_skew(skewed, as_if_large):
    window = Window.partitionBy("srch_id").orderBy(*order_by_score_desc())
    expected_df = skewed.withColumn("rank_no", F.row_number().over(window))
    ranked_df = rank_within_group(skewed, ["srch_id"], order_by_score_desc())
    assert_same_rows(ranked_df, expected_df)
    assert get_largest_partition_share(ranked_df.where("rank_no > 0")) < 0.25
    assert_same_rows(
        top_k(skewed, ["srch_id"], order_by_score_desc(), 3),
        expected_df.where("rank_no < 4"),
    )


def test_top_k_applies_limit_before_shuffle(skewed):
    _, pre_shuffle_plan = get_physical_plan(
        top_k(skewed, ["srch_id"], order_by_score_desc(), 5)
    ).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_rows_are_numbered_across_partitions(spark, as_if_large):
    sparse_keys = random.Random(1).sample(range(-(10**12), 10**12), 500)
    keys = [-(2**63), 2**63 - 1, *sparse_keys, *range(300)]
    numbered_df = number_rows(
        create_local_dataframe(spark, zip(keys), "key bigint"), ["key"], "place"
    )
    assert [(row.place, row.key) for row in numbered_df.collect()] == list(
        enumerate(sorted(keys), 1)
    )
    assert get_largest_partition_share(numbered_df) < 0.25
    assert number_rows(spark.range(0), ["id"], "place").isEmpty()


@pytest.mark.parametrize(
    "keys", [[], [5], [5] * 400, [1, 2] * 200, [1] * 10 + [2] * 350 + [1] * 30 + [3]]
)
def test_runs_are_numbered_across_partitions(spark, as_if_large, keys):
    df = create_local_dataframe(
        spark, enumerate(keys), "place int, key bigint"
    ).repartition(3)
    expected = [run_no for run_no, (_, run) in enumerate(groupby(keys), 1) for _ in run]
    numbered_df = number_runs(df.orderBy("place"), "key", "run_no")
    assert [row.run_no for row in numbered_df.collect()] == expected


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(VALUE_STRATEGY, max_size=60))
def test_quantiles_match_numpy_for_arbitrary_values(spark, values):
    finite_values = [
        value for value in values if value is not None and math.isfinite(value)
    ]
    count, actual = quantiles(
        create_local_dataframe(spark, zip(values), "x double"), {"x": PROBABILITIES}
    )["x"]
    assert count == len(finite_values)
    expected = (
        np.quantile(finite_values, PROBABILITIES).tolist()
        if finite_values
        else [None] * 7
    )
    assert actual == pytest.approx(expected)


def test_quantiles_are_exact_for_tightly_clustered_values(spark):
    rng = np.random.default_rng(0)
    columns = {
        "neighbours": 1e9 + np.spacing(1e9) * rng.integers(0, 50_000, 20_001),
        "nested": 1 + rng.random(20_001) ** 30,
        "spiked": np.where(
            rng.random(20_001) < 0.4, 3.5, rng.normal(3.5, 1e-3, 20_001)
        ),
        "wide": rng.normal(size=20_001) * 10.0 ** rng.integers(-30, 30, 20_001),
    }
    df = spark.createDataFrame(pd.DataFrame(columns))
    exact = quantiles(df, dict.fromkeys(columns, PROBABILITIES))
    approximate = quantiles(df, dict.fromkeys(columns, [0.5]), rank_error=0.01)
    for name, values in columns.items():
        assert exact[name].values == np.quantile(values, PROBABILITIES).tolist()
        assert (
            np.quantile(values, 0.49)
            <= approximate[name].values[0]
            <= np.quantile(values, 0.51)
        )


def test_correlations_use_pairwise_complete_rows(spark, as_if_large):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.integers(0, 50, (900, 3)).astype(float), columns=["a", "b", "c"]
    )
    pdf = pdf.assign(b=pdf.a + pdf.b).mask(rng.random(pdf.shape) < 0.3)
    pdf["constant_with_a"] = np.where(pdf.a.notna(), 0.1, rng.random(900))
    pdf["far_without_a"] = np.where(pdf.a.notna(), pdf.c, 1e12)
    pdf["empty"] = np.nan
    corr_matrix = pdf.corr()
    pair_counts = pdf.notna().T.astype(int) @ pdf.notna().astype(int)

    shifted_pdf = pdf.assign(b=pdf.b + 1e15, c=pdf.c.fillna(np.inf))
    for pair in profiling.correlations(
        spark.createDataFrame(shifted_pdf), list(pdf)
    ).collect():
        expected = corr_matrix.loc[pair.col_a, pair.col_b]
        assert pair.pair_count == pair_counts.loc[pair.col_a, pair.col_b]
        assert pair.correlation == (
            None if np.isnan(expected) else pytest.approx(expected, abs=1e-11)
        )


def test_only_last_histogram_bin_includes_upper_edge(spark):
    values = [-1.0, 0.0, 50.0, 500.0, 501.0, math.nan, None]
    prices_df = create_local_dataframe(spark, zip(values), "price double")
    bins = profiling.histogram(
        prices_df, "price", profiling.equal_width_edges(0, 500)
    ).collect()
    assert [row.row_count for row in bins] == [1, 1, 0, 0, 0, 0, 0, 0, 0, 1]


@pytest.mark.parametrize("k", [1, 5, 10])
def test_ndcg_and_random_baseline_match_brute_force(spark, k):
    searches = [[0, 5, 1], [0, 0], [1], [1, 0, 0, 0, 0, 5, 5]]
    labels_by_id = dict(enumerate(searches)).items()
    records = [
        (srch_id, position, label)
        for srch_id, labels in labels_by_id
        for position, label in enumerate(labels)
    ]
    df = create_local_dataframe(spark, records, "srch_id int, place int, label int")
    expected_ndcg = {
        srch_id: brute_force.ndcg(labels, k) for srch_id, labels in labels_by_id
    }
    expected_baseline = {
        srch_id: np.mean([brute_force.ndcg(order, k) for order in permutations(labels)])
        for srch_id, labels in labels_by_id
    }
    assert dict(ndcg_at_k(df, ["place"], k=k).collect()) == pytest.approx(expected_ndcg)
    assert dict(ndcg_random_baseline(df, k=k).collect()) == pytest.approx(
        expected_baseline
    )


def test_r2_may_be_negative_and_is_null_for_constant_labels(spark):
    records = [("bad", 0, 5.0), ("bad", 1, -5.0), ("flat", 1, 0.0), ("flat", 1, 2.0)]
    df = create_local_dataframe(
        spark, records, "model string, label int, prediction double"
    )
    scores_df = r2_score(df, ["model"]).select("model", "r2")
    assert dict(scores_df.collect()) == {"bad": -121.0, "flat": None}
