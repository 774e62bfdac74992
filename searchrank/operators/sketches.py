"""Single-pass, fixed-memory approximations for exploring very large logs."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchrank.functions.fragments import double, finite_or_null, quoted
from searchrank.operators.quantiles import Quantiles

# A theta sketch with 2**15 entries is exact up to that cardinality, with about 0.55% error beyond.
_THETA_LOG_ENTRIES = 15

# A KLL sketch of size k has a rank error of about 3 / k at 99% confidence; 10 leaves a wide margin.
_KLL_SIZE_FACTOR = 10


def approx_quantiles(
    df: DataFrame,
    probabilities: Mapping[str, Sequence[float]],
    rank_error: float = 0.001,
) -> dict[str, Quantiles]:
    """Estimate quantiles of each column's ``n`` finite values to within ``rank_error * n`` ranks.

    Uses KLL sketches, which are randomized, so results may vary between runs within that error.
    """
    sketch_size = math.ceil(_KLL_SIZE_FACTOR / rank_error)
    agg_exprs = []
    for name, column_probs in probabilities.items():
        value_expr = finite_or_null(f"double({quoted(name)})")
        sketch_expr = f"kll_sketch_agg_double({value_expr}, {sketch_size})"
        quantiles_expr = f"kll_sketch_get_quantile_double({sketch_expr}, array({', '.join(map(double, column_probs))}))"
        agg_exprs.append(
            f"struct(count({value_expr}), if(count({value_expr}) > 0, {quantiles_expr}, NULL))"
        )
    [result_row] = df.selectExpr(*agg_exprs).collect()
    return {
        name: Quantiles(count, values or [None] * len(column_probs))
        for (name, column_probs), (count, values) in zip(
            probabilities.items(), result_row
        )
    }


def build_distinct_sketch(column: Column | str) -> Column:
    """Aggregate ``column`` into a theta sketch, which depends only on its set of non-null values."""
    return F.theta_sketch_agg(column, _THETA_LOG_ENTRIES)


def approx_distinct(column: Column | str) -> Column:
    return F.theta_sketch_estimate(build_distinct_sketch(column))


def approx_overlap(left_df: DataFrame, right_df: DataFrame, key_col: str) -> DataFrame:
    """Return one row of estimated distinct key counts: ``in_left``, ``in_right``, ``in_both``."""
    keys_df = left_df.select(F.col(key_col).alias("left_key")).unionByName(
        right_df.select(F.col(key_col).alias("right_key")), allowMissingColumns=True
    )
    sketches_df = keys_df.agg(
        build_distinct_sketch("left_key").alias("left_keys"),
        build_distinct_sketch("right_key").alias("right_keys"),
    )
    return sketches_df.selectExpr(
        "theta_sketch_estimate(left_keys) AS in_left",
        "theta_sketch_estimate(right_keys) AS in_right",
        "theta_sketch_estimate(theta_intersection(left_keys, right_keys)) AS in_both",
    ).withColumn("in_both", F.least("in_left", "in_right", "in_both"))


def approx_frequent_items(
    df: DataFrame,
    key_col: str,
    include_threshold: float = 0.002,
    exclude_threshold: float = 0.001,
) -> DataFrame:
    """Return the frequent values of ``key_col`` with their approximate row count in ``estimate``.

    Every value whose share of rows is at least ``include_threshold`` is returned, and none whose
    share is below ``exclude_threshold``.
    """
    # The error in a share is at most 3.5 / max_tracked, under half the gap between the thresholds.
    max_tracked = math.ceil(8 / (include_threshold - exclude_threshold))
    max_candidates = min(math.ceil(1 / exclude_threshold), max_tracked)
    candidates_df = df.selectExpr(
        "count(*) AS total",
        f"approx_top_k({quoted(key_col)}, {max_candidates}, {max_tracked}) AS candidates",
    )
    return (
        candidates_df.select("total", F.inline("candidates").alias(key_col, "estimate"))
        .filter(
            f"estimate >= {double((include_threshold + exclude_threshold) / 2)} * total"
        )
        .drop("total")
    )
