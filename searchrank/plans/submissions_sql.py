"""DuckDB SQL for the rankings that need no training."""

from searchrank.plans.common_sql import FEATURE_ARRAY, add_prediction_sql
from searchrank.plans.evaluation_sql import RANKING_ORDER
from searchrank.plans.exports_sql import PREDICTION_LINES
from searchrank.plans.features_sql import FROZEN_SCORING_TABLE, HOTEL_RATES
from searchrank.plans.ingest_sql import SAVED_SCORES

TOP_HOTELS_BY_BOOKING_RATE = f"""
SELECT srch_id,
    row_number() OVER (PARTITION BY srch_id ORDER BY rate DESC, prop_id)::INTEGER AS rank_no,
    prop_id, rate AS booked_percentage
FROM (
    SELECT DISTINCT srch_id, prop_id, coalesce(booked_percentage, 1.92) AS rate
    FROM scoring_log LEFT JOIN ({HOTEL_RATES}) USING (prop_id))
QUALIFY rank_no <= 5
"""

_RANKED_COLUMNS = f"""row_id, srch_id, prop_id, prediction,
    row_number() OVER (PARTITION BY srch_id ORDER BY {RANKING_ORDER})::INTEGER AS rank_no"""

RANKS_BY_SAVED_SCORES = f"""
SELECT {_RANKED_COLUMNS}
FROM (SELECT *, row_number() OVER (ORDER BY row_id) AS place FROM scoring_log)
LEFT JOIN (SELECT *, row_number() OVER (ORDER BY line_no) AS place FROM ({SAVED_SCORES}))
    USING (place)
"""

RANKS_BY_EXPORTED_SCORES = f"""
SELECT {_RANKED_COLUMNS} FROM (SELECT * REPLACE (line_text::DOUBLE AS prediction) FROM ({PREDICTION_LINES}))
"""

RANKS_BY_SAVED_RANKER = f"""
WITH vectors AS MATERIALIZED (
    SELECT row_id, srch_id, prop_id, {FEATURE_ARRAY} AS features FROM ({FROZEN_SCORING_TABLE}))
SELECT {_RANKED_COLUMNS} FROM {add_prediction_sql("vectors", "row_id")}
"""
