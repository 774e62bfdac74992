"""DuckDB SQL for the exported scores. Ranking text exports use a round-trip check instead."""

from searchrank.plans.common_sql import FEATURE_ARRAY, add_prediction_sql
from searchrank.plans.features_sql import SCORING_TABLE

PREDICTION_LINES = f"""
WITH vectors AS MATERIALIZED (
    SELECT row_id, srch_id, prop_id, {FEATURE_ARRAY} AS features FROM ({SCORING_TABLE}))
SELECT row_id, row_number() OVER (ORDER BY row_id) AS line_no, srch_id, prop_id, prediction,
    printf('%.6f', prediction) AS line_text
FROM {add_prediction_sql("vectors", "row_id")}
"""
