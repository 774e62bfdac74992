"""DuckDB SQL for the exploratory analysis tables."""

from searchrank.plans.common_sql import (
    EVENT_COUNTS,
    FIVE_NUMBER_SUMMARY,
    RATE_PERCENTAGES,
    STAR_RATING_DIFF,
    UNBOUNDED_PRICE_DIFF,
    from_minimum,
    unpivot_sql,
    nan_to_null_sql,
)
from searchrank.plans.exploration import BOX_PLOT_COLUMNS
from searchrank.plans.features_sql import HOTEL_RATES
from searchrank.schema import SEARCH_LOG_SCHEMA

FIRST_LOG_ROWS = "SELECT * FROM search_log ORDER BY row_id LIMIT 5"

LAST_SEARCH = (
    "SELECT * FROM search_log WHERE srch_id = (SELECT max(srch_id) FROM search_log)"
)

CLICKED_NOT_BOOKED = (
    "SELECT * FROM search_log WHERE click_bool = 1 AND booking_bool = 0"
)

CLASS_COUNTS = """
SELECT 'booking_bool' AS flag, booking_bool AS flag_value, count(*) AS row_count
FROM search_log GROUP BY booking_bool
UNION ALL
SELECT 'click_bool', click_bool, count(*) FROM search_log GROUP BY click_bool
"""

SEARCH_OUTCOME_COUNTS = f"""
SELECT srch_id, count(*) AS row_count, {EVENT_COUNTS} FROM search_log GROUP BY srch_id
"""

SEARCH_OUTCOME_DISTRIBUTION = f"""
WITH searches AS ({SEARCH_OUTCOME_COUNTS})
SELECT 'booking' AS outcome, bookings AS event_count, count(*) AS search_count
FROM searches GROUP BY bookings
UNION ALL
SELECT 'click', click_count, count(*) FROM searches GROUP BY click_count
"""

POSITION_COUNTS = f"SELECT position, {EVENT_COUNTS} FROM search_log GROUP BY position"

POSITION_BIAS = f"""
SELECT (random_bool = 1) IS TRUE AS is_random, position, count(*) AS impressions, {RATE_PERCENTAGES}
FROM search_log GROUP BY is_random, position
"""

BOX_PLOT_STATS = f"""
WITH measured AS {unpivot_sql("search_log", BOX_PLOT_COLUMNS)},
boxes AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
        quantile_cont(value, 0.75) AS q3, 1.5 * (q3 - q1) + 1e-9 AS reach
    FROM measured GROUP BY column_name)
SELECT column_name, count(value) AS value_count, q1, q2, q3,
    min(value) FILTER (value BETWEEN q1 - reach AND q3 + reach) AS low_whisker,
    max(value) FILTER (value BETWEEN q1 - reach AND q3 + reach) AS high_whisker,
    count(*) FILTER (value < q1 - reach OR value > q3 + reach) AS outlier_count
FROM measured JOIN boxes USING (column_name) GROUP BY column_name, q1, q2, q3
"""

_NUMERIC_COLUMNS = [
    name
    for name in SEARCH_LOG_SCHEMA.names
    if name not in ("row_id", "srch_id", "date_time")
]
_NUMERIC_VALUES_CTE = f"""
WITH numbers AS MATERIALIZED (SELECT {", ".join(map(from_minimum, _NUMERIC_COLUMNS))} FROM search_log)
"""

COLUMN_CORRELATIONS = _NUMERIC_VALUES_CTE + " UNION ALL ".join(f"""
    SELECT '{_NUMERIC_COLUMNS[i]}' AS col_a, col_b, count(a + b) AS pair_count,
        CASE WHEN min(a + 0 * b) < max(a + 0 * b) AND min(b + 0 * a) < max(b + 0 * a)
            THEN corr(a, b) END AS correlation
    FROM (
        SELECT {_NUMERIC_COLUMNS[i]} AS a, unnest({_NUMERIC_COLUMNS[:i]}) AS col_b,
            unnest([{", ".join(_NUMERIC_COLUMNS[:i])}]) AS b
        FROM numbers)
    GROUP BY col_b""" for i in range(1, len(_NUMERIC_COLUMNS)))

PRICE_HISTOGRAM = """
SELECT bin_no::INTEGER AS bin_no, 50e0 * bin_no AS low_edge, 50e0 * (bin_no + 1) AS high_edge,
    count(price_usd) AS row_count
FROM range(10) AS bins(bin_no) LEFT JOIN search_log
    ON price_usd >= 50 * bin_no
    AND (price_usd < 50 * (bin_no + 1) OR bin_no = 9 AND price_usd = 500)
GROUP BY bins.bin_no
"""

CLICK_HISTOGRAM = " UNION ALL ".join(
    f"""
    SELECT '{cohort}' AS cohort, {bin_no} AS bin_no, {low}::DOUBLE AS low_edge,
        {high}::DOUBLE AS high_edge, count(*) AS row_count
    FROM search_log WHERE click_bool = {flag} AND click_bool BETWEEN {low} AND {high}"""
    for cohort, flag in (("clicked", 1), ("unclicked", 0))
    for bin_no, (low, high) in enumerate(((0, 0.45), (0.45, 0.55), (0.55, 1)))
)

GAP_HISTOGRAMS = " UNION ALL ".join(
    f"""
    SELECT '{cohort}' AS cohort, '{measure}' AS measure, bin_no::INTEGER AS bin_no,
        bin_no / {bins_per_unit} AS low_edge, count(gap) AS row_count
    FROM range({num_bins}) AS bins(bin_no)
    LEFT JOIN (SELECT round({diff_expr}, 9) AS gap FROM {nan_to_null_sql("search_log")} WHERE {cohort_filter})
        ON gap >= bin_no / {bins_per_unit} AND (gap < (bin_no + 1) / {bins_per_unit}
            OR bin_no + 1 = {num_bins} AND gap = {num_bins} / {bins_per_unit})
    GROUP BY bins.bin_no"""
    for cohort, cohort_filter in (
        ("booked", "booking_bool = 1"),
        ("clicked_only", "click_bool = 1 AND booking_bool = 0"),
    )
    for measure, diff_expr, num_bins, bins_per_unit in (
        ("starrating_diff", STAR_RATING_DIFF, 6, 1),
        ("usd_diff", UNBOUNDED_PRICE_DIFF, 12, 10),
    )
)

HOTEL_RATE_QUARTILES = f"""
WITH rates AS ({HOTEL_RATES})
SELECT column_name, {FIVE_NUMBER_SUMMARY}
FROM {unpivot_sql("rates", ("booked_percentage", "clicked_percentage"))} GROUP BY column_name
"""

HOTEL_OVERLAP = """
SELECT prop_id, count(*) AS scoring_rows, prop_id IN (SELECT prop_id FROM search_log) AS in_training
FROM scoring_log GROUP BY prop_id
"""
