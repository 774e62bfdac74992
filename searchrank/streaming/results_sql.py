"""DuckDB batch queries that compute the streaming jobs' final tables from the full input."""

from searchrank.plans.common_sql import (
    BOOKING_COUNT,
    EVENT_COUNTS,
    LABEL,
    RATE_PERCENTAGES,
    search_ndcg_sql,
)
from searchrank.plans.evaluation_sql import RANKING_ORDER, TRIAL_ROWS
from searchrank.plans.ingest_sql import INGESTED_LOG, VALIDATED_LOG_LINES
from searchrank.plans.submissions_sql import RANKS_BY_SAVED_RANKER

FILE_INGEST_STATS = f"""
SELECT file_name, count(*) FILTER (status = 'good') AS good_rows,
    count(*) FILTER (status = 'skipped') AS skipped_lines,
    count(*) - good_rows - skipped_lines AS broken_lines,
    {BOOKING_COUNT} AS bookings, max(date_time) AS latest_time
FROM ({VALIDATED_LOG_LINES}) LEFT JOIN ({INGESTED_LOG}) USING (line_no, file_name) GROUP BY file_name
"""

HOTEL_COUNTS = f"""
SELECT prop_id, count(*) AS impressions, {EVENT_COUNTS}, {RATE_PERCENTAGES}
FROM search_log GROUP BY prop_id
"""

DAILY_POSITIONS = f"""
SELECT date_time::DATE AS search_date, position, count(*) AS impressions, {EVENT_COUNTS}
FROM search_log WHERE date_time IS NOT NULL GROUP BY search_date, position
"""

SEARCH_OUTCOMES = f"""
SELECT srch_id, min(date_time) AS search_time, count(DISTINCT prop_id) AS hotel_count,
    count(*) AS row_count, {EVENT_COUNTS},
    CASE bookings WHEN 0 THEN 'unbooked' WHEN 1 THEN 'booked' ELSE 'multiple' END AS search_class
FROM search_log GROUP BY srch_id
"""

TOP_HOTELS_BY_RANKER = f"""
SELECT srch_id,
    row_number() OVER (PARTITION BY srch_id ORDER BY best DESC, prop_id)::INTEGER AS rank_no,
    prop_id, best AS prediction
FROM (
    SELECT srch_id, prop_id, max(prediction) AS best
    FROM ({RANKS_BY_SAVED_RANKER}) GROUP BY srch_id, prop_id)
QUALIFY rank_no <= 5
"""

NDCG_BY_TRIAL_AND_SEARCH = f"""
WITH labelled AS (SELECT *, {LABEL} AS label FROM ({TRIAL_ROWS}))
SELECT trial, srch_id, count(*) AS row_count, count(prediction) AS scored_rows, ndcg
FROM labelled JOIN {search_ndcg_sql("labelled", "trial, srch_id", RANKING_ORDER)} USING (trial, srch_id)
GROUP BY trial, srch_id, ndcg
"""
