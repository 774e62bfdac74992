"""DuckDB SQL that fully recomputes the tables produced by the incremental merge jobs."""

from searchrank.plans.common_sql import EVENT_COUNTS, RATE_PERCENTAGES, nan_to_null_sql
from searchrank.plans.ingest_sql import INGESTED_LOG

_LOG_VERSIONS = f"""
SELECT * EXCLUDE (row_id), 'search_log' AS origin, row_id AS sequence_no
FROM {nan_to_null_sql("search_log")}
UNION ALL
SELECT * EXCLUDE (line_no, file_name), 'log_lines', line_no FROM ({INGESTED_LOG})
"""

MERGED_HOTEL_RATES = f"""
SELECT prop_id, count(*) AS impressions, {EVENT_COUNTS}, {RATE_PERCENTAGES},
    CASE WHEN bool_and(origin = 'log_lines') THEN 'inserted'
        WHEN bool_and(origin = 'search_log') THEN 'unchanged' ELSE 'updated' END AS merge_action
FROM ({_LOG_VERSIONS}) GROUP BY prop_id
"""

LATEST_LOG_VERSIONS = f"""
SELECT * EXCLUDE (sequence_no), count(*) OVER (PARTITION BY srch_id, prop_id) AS version_count
FROM ({_LOG_VERSIONS})
QUALIFY row_number() OVER (
    PARTITION BY srch_id, prop_id ORDER BY origin = 'log_lines' DESC, sequence_no DESC) = 1
"""
