"""DuckDB SQL for the evaluation metrics of trials and baselines."""

from searchrank.plans.common_sql import (
    LABEL,
    LABEL_BOOKED_10,
    RATE_PERCENTAGES,
    POSITION_GRADE,
    finite_or_null_sql,
    search_ndcg_sql,
    search_splits_sql,
)

RANKING_ORDER = "prediction DESC NULLS LAST, prop_id, row_id"

TRIAL_ROWS = f"""
SELECT trial, row_id, srch_id, prop_id, position, booking_bool, click_bool, prediction
FROM search_log JOIN (SELECT DISTINCT trial, srch_id FROM trial_scores) USING (srch_id)
LEFT JOIN (
    SELECT trial, srch_id, prop_id, max({finite_or_null_sql("prediction")}) AS prediction
    FROM trial_scores GROUP BY trial, srch_id, prop_id) USING (trial, srch_id, prop_id)
"""

_DISTINCT_TRIALS = "(SELECT DISTINCT trial FROM trial_scores)"


def _trial_mean_ndcg_sql(label_expr: str) -> str:
    labelled_rows = f"(SELECT *, {label_expr} AS label FROM ({TRIAL_ROWS}))"
    return f"""
    SELECT trial, count(ndcg) AS search_count, avg(ndcg) AS mean_ndcg
    FROM {_DISTINCT_TRIALS} LEFT JOIN {search_ndcg_sql(labelled_rows, "trial, srch_id", RANKING_ORDER)} USING (trial)
    GROUP BY trial"""


TRIAL_NDCG = _trial_mean_ndcg_sql(LABEL)

PAIRED_TRIAL_NDCG = f"""
WITH labelled AS (SELECT *, {LABEL} AS label FROM ({TRIAL_ROWS})),
quality AS {search_ndcg_sql("labelled", "trial, srch_id", RANKING_ORDER)},
paired AS (
    SELECT a.trial AS trial_a, b.trial AS trial_b, a.ndcg AS a, b.ndcg AS b
    FROM quality a JOIN quality b USING (srch_id))
SELECT trial_a, trial_b, count(a) AS search_count, avg(a) AS ndcg_a, avg(b) AS ndcg_b,
    avg(a - b) AS mean_diff, stddev_samp(a - b) / sqrt(count(a)) AS std_error,
    count(*) FILTER (a - b > 1e-9) AS wins_a, count(*) FILTER (a - b < -1e-9) AS wins_b
FROM {_DISTINCT_TRIALS} x(trial_a) JOIN {_DISTINCT_TRIALS} y(trial_b) ON trial_a < trial_b
LEFT JOIN paired USING (trial_a, trial_b)
GROUP BY trial_a, trial_b
"""

NDCG_BY_LABEL_SCHEME = " UNION ALL ".join(
    f"SELECT trial, '{scheme}' AS scheme, search_count, mean_ndcg FROM ({_trial_mean_ndcg_sql(label_expr)})"
    for scheme, label_expr in (
        ("booked_5", LABEL),
        ("booked_10", LABEL_BOOKED_10),
        ("with_position", f"{LABEL} + {POSITION_GRADE}"),
    )
)

TRIAL_R2 = f"""
SELECT trial, count(label) AS row_count,
    CASE WHEN min(label) < max(label)
        THEN 1 - sum(pow(label - prediction, 2)) / (count(label) * var_pop(label)) END AS r2
FROM {_DISTINCT_TRIALS}
LEFT JOIN (SELECT *, {LABEL} AS label FROM ({TRIAL_ROWS}) WHERE prediction IS NOT NULL)
    USING (trial)
GROUP BY trial
"""

RANDOM_ORDER_NDCG = f"""
SELECT count(*) AS search_count, count(*) FILTER (ideal_dcg = 0) AS searches_without_gain,
    avg(random_ndcg) AS random_ndcg
FROM {search_ndcg_sql(f"(SELECT *, {LABEL} AS label FROM search_log)", "srch_id", "row_id")}
"""


def _rate_predictions_sql(source_filter: str) -> str:
    return f"""(
        SELECT *, {LABEL} AS label, coalesce(booked_percentage, 1.92) AS prediction
        FROM sided
        LEFT JOIN (SELECT prop_id, {RATE_PERCENTAGES} FROM sided WHERE {source_filter} GROUP BY prop_id)
            USING (prop_id)
        WHERE side = 'valid')"""


NDCG_BY_RATE_SOURCE = f"""
WITH sided AS (SELECT * FROM search_log JOIN {search_splits_sql("search_log")} USING (srch_id))
SELECT 'all' AS rates_from, count(*) AS search_count, avg(ndcg) AS mean_ndcg
FROM {search_ndcg_sql(_rate_predictions_sql("true"), "srch_id", RANKING_ORDER)}
UNION ALL
SELECT 'train', count(*), avg(ndcg)
FROM {search_ndcg_sql(_rate_predictions_sql("side = 'train'"), "srch_id", RANKING_ORDER)}
"""
