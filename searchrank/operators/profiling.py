"""Summary tables for exploratory plots, and data quality audits of missing and infinite values."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchrank.functions.fragments import INFINITY, double, is_finite, quoted, text
from searchrank.functions.labels import has_outcome
from searchrank.operators.moments import pair_moments
from searchrank.operators.quantiles import Quantiles, quantiles
from searchrank.operators.reshape import (
    unpivot_finite_values,
    get_float_columns,
    create_local_dataframe,
)

QUARTILES = (0.25, 0.5, 0.75)

# Whisker length in IQRs, and a tolerance so that a value exactly on a fence counts as an inlier.
_WHISKER_REACH, _FENCE_MARGIN = 1.5, 1e-9


def _aggregate_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Return one row per mapping of SQL aggregates and literals, in a single pass over ``df``."""
    structs = (
        f"struct({', '.join(f'{expr} AS {name}' for name, expr in spec.items())})"
        for spec in row_specs
    )
    return df.selectExpr(f"array({', '.join(structs)}) AS records").select(
        F.inline("records")
    )


def _missing_conditions(df: DataFrame) -> dict[str, str]:
    """Map each column to a SQL predicate that is true when its value is null or NaN."""
    float_cols = get_float_columns(df)
    conditions = {name: f"{quoted(name)} IS NULL" for name in df.columns}
    return conditions | {
        name: f"nanvl({quoted(name)}, NULL) IS NULL" for name in float_cols
    }


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, value, row_count)`` for ``columns``, which must share a type."""
    long_df = df.unpivot([], list(columns), "column_name", "value")
    return long_df.groupBy("column_name", "value").agg(F.count("*").alias("row_count"))


def item_overlap(
    training_df: DataFrame, scoring_df: DataFrame, item_col: str = "prop_id"
) -> DataFrame:
    """Return each item's row count in ``scoring_df`` and whether it appears in ``training_df``."""
    training_items_df = (
        training_df.select(item_col).distinct().withColumn("known", F.lit(True))
    )
    counts_df = (
        scoring_df.groupBy(item_col).count().join(training_items_df, item_col, "left")
    )
    return counts_df.selectExpr(
        item_col, "count AS scoring_rows", "known IS NOT NULL AS in_training"
    )


def histogram(
    df: DataFrame,
    column: str,
    edges: Sequence[float],
    cohorts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count rows per bin, including empty bins, for each cohort's SQL predicate.

    ``edges`` must be ascending, and the last bin includes its upper edge. Missing and out-of-range
    values are ignored.
    """
    value = quoted(column)
    bins = [
        {
            "cohort": text(cohort),
            "bin_no": bin_no,
            "low_edge": double(low),
            "high_edge": double(high),
            "row_count": f"count_if(({condition}) AND {value} >= {double(low)}"
            f" AND {value} {'<=' if high == edges[-1] else '<'} {double(high)})",
        }
        for cohort, condition in (cohorts or {"all": "true"}).items()
        for bin_no, (low, high) in enumerate(pairwise(edges))
    ]
    return _aggregate_rows(df, bins)


def equal_width_edges(low: float, high: float, bins: int = 10) -> list[float]:
    """Return equal-width bin edges, rounded to remove floating-point error in values like 0.3."""
    return [round(low + (high - low) * step / bins, 12) for step in range(bins + 1)]


def null_audit(df: DataFrame) -> DataFrame:
    """Count the missing (null or NaN) and infinite values in each column."""
    float_cols = get_float_columns(df)
    row_specs = [
        {
            "column_name": text(name),
            "row_count": "count(*)",
            "missing_count": f"count_if({is_missing})",
            "infinite_count": (
                f"count_if(abs({quoted(name)}) = {INFINITY})"
                if name in float_cols
                else "0L"
            ),
        }
        for name, is_missing in _missing_conditions(df).items()
    ]
    return _aggregate_rows(df, row_specs).selectExpr(
        "*", "missing_count > 0 AS has_missing"
    )


def finite_audit(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report in one row which ``columns``, and how many rows, contain a null, NaN or infinity."""
    is_invalid = {
        name: f"({is_finite(f'double({quoted(name)})')}) IS NOT TRUE"
        for name in columns
    }
    invalid_names_sql = ", ".join(
        f"if(any({is_invalid[name]}), {text(name)}, NULL)" for name in columns
    )
    return df.selectExpr(
        "count(*) AS row_count",
        f"count_if({' OR '.join(is_invalid.values())}) AS bad_rows",
        f"concat_ws(',', {invalid_names_sql}) AS bad_features",
    ).selectExpr("*", "bad_rows = 0 AS all_finite")


def outcomes_by_missingness(log_df: DataFrame) -> DataFrame:
    """Compare booked and clicked percentages between rows where a column is missing and present.

    Columns with no missing values are omitted.
    """
    conditions = _missing_conditions(log_df)
    missing_counts_sql = ", ".join(
        f"{text(name)}, count_if({is_missing})"
        for name, is_missing in conditions.items()
    )
    per_outcome_df = log_df.groupBy(
        has_outcome("booked").alias("booked"), has_outcome("clicked").alias("clicked")
    ).agg(F.count("*").alias("total"), F.expr(f"map({missing_counts_sql}) AS gaps"))
    long_df = per_outcome_df.selectExpr(
        "*", "explode(gaps) AS (column_name, missing)"
    ).selectExpr("*", "total - missing AS present")
    states = ("missing", "present")
    count_exprs = [f"sum({state}) AS {state}_rows" for state in states]
    percentage_exprs = [
        f"try_divide(100D * sum(if({outcome}, {state}, 0)), sum({state})) AS {outcome}_pct_{state}"
        for outcome in ("booked", "clicked")
        for state in states
    ]
    summary_df = long_df.groupBy("column_name").agg(
        *map(F.expr, count_exprs + percentage_exprs)
    )
    return summary_df.filter("missing_rows > 0")


def column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, min, max and exact quartiles of each column's finite values."""
    column_quantiles = quantiles(df, dict.fromkeys(columns, (0.0, *QUARTILES, 1.0)))
    return create_local_dataframe(
        df.sparkSession,
        [(name, count, *values) for name, (count, values) in column_quantiles.items()],
        "column_name string, value_count bigint, min_value double,"
        " q1 double, q2 double, q3 double, max_value double",
    )


def column_spread(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``mean`` and population ``stddev`` of each column's finite values.

    The ``stddev`` of a constant column is exactly 0.
    """
    stats_df = (
        unpivot_finite_values(df, columns)
        .groupBy("column_no")
        .agg(
            F.avg("value").alias("mean"),
            F.expr("if(min(value) = max(value), 0, stddev_pop(value)) AS stddev"),
        )
    )
    names_df = create_local_dataframe(
        df.sparkSession, enumerate(columns), "column_no int, column_name string"
    )
    return names_df.join(stats_df, "column_no", "left").drop("column_no")


def box_plot_stats(df: DataFrame, quartiles: Mapping[str, Quantiles]) -> DataFrame:
    """Compute whiskers and outlier counts from each column's exact or approximate quartiles."""
    quartiles_df = create_local_dataframe(
        df.sparkSession,
        [
            (i, name, count, *values)
            for i, (name, (count, values)) in enumerate(quartiles.items())
        ],
        "column_no int, column_name string, value_count bigint, q1 double, q2 double, q3 double",
    )
    fence_offset = f"({double(_WHISKER_REACH)} * (q3 - q1) + {double(_FENCE_MARGIN)})"
    fences_df = quartiles_df.selectExpr(
        "column_no", f"q1 - {fence_offset} AS low", f"q3 + {fence_offset} AS high"
    )
    whiskers_df = (
        unpivot_finite_values(df, list(quartiles))
        .join(F.broadcast(fences_df), "column_no")
        .selectExpr(
            "column_no", "if(value >= low AND value <= high, value, NULL) AS inlier"
        )
        .groupBy("column_no")
        .agg(
            F.min("inlier").alias("low_whisker"),
            F.max("inlier").alias("high_whisker"),
            F.expr("count_if(inlier IS NULL) AS outlier_count"),
        )
    )
    return (
        quartiles_df.join(whiskers_df, "column_no", "left")
        .drop("column_no")
        .fillna({"outlier_count": 0})
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both are finite.

    ``col_a`` is the later column of each pair, so the result is the matrix's strict lower triangle.
    """
    moments = pair_moments(df, columns)
    pairs = [
        (columns[a], columns[b], int(moments.count[a, b]), moments.correlation(a, b))
        for a in range(len(columns))
        for b in range(a)
    ]
    schema = "col_a string, col_b string, pair_count bigint, correlation double"
    return create_local_dataframe(df.sparkSession, pairs, schema)
