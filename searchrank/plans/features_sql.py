"""DuckDB SQL for the cleaned log and the feature tables."""

from searchrank.plans.common_sql import (
    COMPETITOR_MEAN,
    FEATURE_ARRAY,
    LABEL,
    LABEL_BOOKED_10,
    RATE_PERCENTAGES,
    STAR_RATING_DIFF,
    UNBOUNDED_PRICE_DIFF,
    finite_or_null_sql,
    search_splits_sql,
    nan_to_null_sql,
)
from searchrank.schema import COMPETITOR_COLUMNS, DOUBLE, SEARCH_LOG_SCHEMA

_PRICE_OUTLIER_FILTER = "(price_usd > 50000) IS NOT TRUE"


def _log_statistics_sql(log_table: str) -> str:
    return f"""
    SELECT quantile_cont({finite_or_null_sql("orig_destination_distance")}, 0.75) AS distance_q75,
        quantile_cont({finite_or_null_sql("prop_location_score2")}, 0.5) AS location_score2_median,
        quantile_cont({finite_or_null_sql("visitor_hist_starrating")}, 0.5) AS hist_starrating_median,
        quantile_cont({finite_or_null_sql("visitor_hist_adr_usd")}, 0.5) AS hist_adr_usd_median,
        max(srch_booking_window) FILTER ({_PRICE_OUTLIER_FILTER}) AS max_booking_window,
        max(srch_children_count) FILTER ({_PRICE_OUTLIER_FILTER}) AS max_children_count
    FROM {nan_to_null_sql(log_table)}"""


def _impute_missing_sql(log_table: str) -> str:
    return f"""
    SELECT * REPLACE (
        coalesce(prop_review_score, 0) AS prop_review_score,
        coalesce(srch_query_affinity_score, -326.5675e0) AS srch_query_affinity_score,
        coalesce(orig_destination_distance, (SELECT distance_q75 FROM fitted))
            AS orig_destination_distance,
        coalesce(prop_location_score2, (SELECT location_score2_median FROM fitted))
            AS prop_location_score2,
        coalesce(visitor_hist_starrating, (SELECT hist_starrating_median FROM fitted))
            AS visitor_hist_starrating,
        coalesce(visitor_hist_adr_usd, (SELECT hist_adr_usd_median FROM fitted))
            AS visitor_hist_adr_usd)
    FROM {nan_to_null_sql(log_table)}"""


def _feature_table_sql(
    log_table: str, fit_table: str, rates_sql: str, rows: str = _PRICE_OUTLIER_FILTER
) -> str:
    position_sql, score_sql = (
        ("position,", f", {LABEL} AS score") if log_table == "search_log" else ("", "")
    )
    return f"""
    WITH fitted AS ({_log_statistics_sql(fit_table)})
    SELECT row_id, srch_id, visitor_location_country_id,
        {finite_or_null_sql("visitor_hist_starrating")} AS visitor_hist_starrating,
        prop_country_id, prop_id, prop_starrating,
        {finite_or_null_sql("prop_review_score")} AS prop_review_score, prop_brand_bool,
        {finite_or_null_sql("prop_location_score1")} AS prop_location_score1,
        {finite_or_null_sql("prop_location_score2")} AS prop_location_score2,
        {finite_or_null_sql("prop_log_historical_price")} AS prop_log_historical_price, {position_sql}
        {finite_or_null_sql("price_usd")} AS price_usd,
        promotion_flag, srch_destination_id, srch_length_of_stay, srch_booking_window,
        srch_adults_count,
        {finite_or_null_sql("orig_destination_distance")} AS orig_destination_distance,
        {finite_or_null_sql(STAR_RATING_DIFF)} AS starrating_diff,
        coalesce({finite_or_null_sql(UNBOUNDED_PRICE_DIFF)}, 1.1) AS usd_diff,
        {finite_or_null_sql("prop_starrating - prop_review_score")} AS ad_vs_real,
        coalesce(booked_percentage, 1.92) AS booked_percentage,
        coalesce(clicked_percentage, 2.74) AS clicked_percentage,
        if(isnan({COMPETITOR_MEAN}), 0, {finite_or_null_sql(COMPETITOR_MEAN)}) AS avg_comp_rate,
        srch_room_count::BIGINT * (SELECT max_booking_window FROM fitted) + srch_booking_window
            AS roomcount_bookwindow,
        srch_adults_count::BIGINT * (SELECT max_children_count FROM fitted) + srch_children_count
            AS adultcount_childrencount,
        CASE WHEN visitor_location_country_id = prop_country_id THEN 1 ELSE 0 END
            AS bool_same_country {score_sql}
    FROM ({_impute_missing_sql(log_table)}) LEFT JOIN ({rates_sql}) USING (prop_id) WHERE {rows}"""


CLEANED_LOG = f"""
WITH fitted AS ({_log_statistics_sql("search_log")}) SELECT * FROM ({_impute_missing_sql("search_log")}) WHERE {_PRICE_OUTLIER_FILTER}
"""

FITTED_STATISTICS = " UNION ALL ".join(
    f"SELECT '{log_table}' AS log_name, * FROM ({_log_statistics_sql(log_table)})"
    for log_table in ("search_log", "scoring_log")
)

HOTEL_RATES = f"SELECT prop_id, {RATE_PERCENTAGES} FROM search_log GROUP BY prop_id"

_IN_SAMPLE_RATES = f"""
SELECT prop_id, nullif(booked_percentage, 0) AS booked_percentage,
    nullif(clicked_percentage, 0) AS clicked_percentage
FROM (SELECT prop_id, {RATE_PERCENTAGES} FROM {nan_to_null_sql("search_log")} WHERE {_PRICE_OUTLIER_FILTER} GROUP BY prop_id)
"""

_TRAIN_SPLIT_RATES = f"""
SELECT prop_id, {RATE_PERCENTAGES} FROM search_log JOIN {search_splits_sql("search_log")} USING (srch_id)
WHERE side = 'train' GROUP BY prop_id
"""

TRAINING_TABLE = _feature_table_sql("search_log", "search_log", _IN_SAMPLE_RATES)
SCORING_TABLE = _feature_table_sql("scoring_log", "scoring_log", HOTEL_RATES)
FROZEN_SCORING_TABLE = _feature_table_sql(
    "scoring_log", "search_log", HOTEL_RATES, rows="true"
)

HOLDOUT_TABLE = f"""
SELECT * EXCLUDE (search_no)
FROM ({_feature_table_sql("search_log", "search_log", _TRAIN_SPLIT_RATES)})
JOIN {search_splits_sql("search_log")} USING (srch_id)
"""

FEATURE_VECTORS = f"""
SELECT row_id, srch_id, prop_id, score::DOUBLE AS label, {FEATURE_ARRAY} AS features
FROM ({TRAINING_TABLE})
"""

_REGRESSION_PASSTHROUGH_COLUMNS = ", ".join(
    (
        f"{finite_or_null_sql(field.name)} AS {field.name}"
        if field.dataType == DOUBLE
        else field.name
    )
    for field in SEARCH_LOG_SCHEMA
    if field.name not in ("date_time", "gross_bookings_usd", *COMPETITOR_COLUMNS)
)

REGRESSION_TABLE = f"""
SELECT {_REGRESSION_PASSTHROUGH_COLUMNS}, {finite_or_null_sql(STAR_RATING_DIFF)} AS starrating_diff,
    coalesce({finite_or_null_sql(UNBOUNDED_PRICE_DIFF)}, 0) AS usd_diff,
    month(date_time)::INTEGER AS month, {LABEL_BOOKED_10} AS score
FROM {nan_to_null_sql("search_log")}
"""
