"""DuckDB SQL for the log and feature table audits."""

from searchrank.plans.common_sql import (
    FIVE_NUMBER_SUMMARY,
    from_minimum,
    unpivot_sql,
    nan_to_null_sql,
)
from searchrank.plans.features_sql import SCORING_TABLE, TRAINING_TABLE
from searchrank.schema import DOUBLE, FEATURE_COLUMNS, SEARCH_LOG_SCHEMA, TABLE_SCHEMAS

_LOG_TABLES = ("search_log", "scoring_log")
_FEATURE_TABLES_CTE = f"""
WITH train AS MATERIALIZED ({TRAINING_TABLE}), scoring AS MATERIALIZED ({SCORING_TABLE})
"""


def _is_missing_sql(column: str) -> str:
    is_double = SEARCH_LOG_SCHEMA[column].dataType == DOUBLE
    return f"coalesce(isnan({column}), true)" if is_double else f"{column} IS NULL"


LOG_ROW_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS log_name, count(*) AS row_count, count(DISTINCT srch_id) AS search_count,
        count(DISTINCT prop_id) AS hotel_count,
        count(*) FILTER (prop_log_historical_price = 0) AS zero_history_rows,
        count(*) FILTER (price_usd > 50000) AS outlier_rows
    FROM {nan_to_null_sql(table)}""" for table in _LOG_TABLES)

MISSING_VALUES = " UNION ALL ".join(f"""
    SELECT '{table}' AS log_name, '{field.name}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({_is_missing_sql(field.name)}) AS missing_count,
        count(*) FILTER ({f"isinf({field.name})" if field.dataType == DOUBLE else "false"})
            AS infinite_count,
        missing_count > 0 AS has_missing
    FROM {table}""" for table in _LOG_TABLES for field in TABLE_SCHEMAS[table])

OUTCOMES_BY_MISSINGNESS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) FILTER (missing) AS missing_rows,
        count(*) FILTER (NOT missing) AS present_rows,
        100 * avg(booked) FILTER (missing) AS booked_pct_missing,
        100 * avg(booked) FILTER (NOT missing) AS booked_pct_present,
        100 * avg(clicked) FILTER (missing) AS clicked_pct_missing,
        100 * avg(clicked) FILTER (NOT missing) AS clicked_pct_present
    FROM (
        SELECT {_is_missing_sql(name)} AS missing, (booking_bool = 1)::INTEGER AS booked,
            (click_bool = 1)::INTEGER AS clicked
        FROM search_log)
    HAVING missing_rows > 0"""
    for name in SEARCH_LOG_SCHEMA.names
    if name != "gross_bookings_usd"
)

_NON_FINITE_CONDITIONS = {
    name: f"isfinite({name}::DOUBLE) IS NOT TRUE" for name in FEATURE_COLUMNS
}
_NON_FINITE_NAME_EXPRS = ", ".join(
    f"CASE WHEN bool_or({condition}) THEN '{name}' END"
    for name, condition in _NON_FINITE_CONDITIONS.items()
)

NON_FINITE_FEATURES = _FEATURE_TABLES_CTE + " UNION ALL ".join(f"""
    SELECT '{table}' AS dataset, count(*) AS row_count,
        count(*) FILTER ({" OR ".join(_NON_FINITE_CONDITIONS.values())}) AS bad_rows,
        concat_ws(',', {_NON_FINITE_NAME_EXPRS}) AS bad_features, bad_rows = 0 AS all_finite
    FROM {table}""" for table in ("train", "scoring"))

FEATURE_QUARTILES = f"""
{_FEATURE_TABLES_CTE}
SELECT column_name AS feature_name, {FIVE_NUMBER_SUMMARY}
FROM {unpivot_sql("train", FEATURE_COLUMNS)} GROUP BY column_name
"""

FEATURE_LABEL_CORRELATIONS = _FEATURE_TABLES_CTE + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature_name, count(*) AS pair_count,
        CASE WHEN min({name}) < max({name}) AND min(score) < max(score)
            THEN corr({name}, score) END AS correlation
    FROM (SELECT {from_minimum(name)}, score FROM train) WHERE {name} IS NOT NULL"""
    for name in FEATURE_COLUMNS
)


def _mean_stddev_sql(table: str) -> str:
    return f"""(
        SELECT column_name AS feature_name, avg(value) AS {table}_mean,
            CASE WHEN min(value) = max(value) THEN 0 ELSE stddev_pop(value) END AS {table}_stddev
        FROM {unpivot_sql(table, FEATURE_COLUMNS)} GROUP BY column_name)"""


FEATURE_SHIFTS = f"""
{_FEATURE_TABLES_CTE}
SELECT *, (scoring_mean - train_mean) / nullif(train_stddev, 0) AS mean_shift
FROM {_mean_stddev_sql("train")} JOIN {_mean_stddev_sql("scoring")} USING (feature_name)
"""
