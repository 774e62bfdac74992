"""DuckDB SQL for the jobs that inspect and evaluate the saved ranker."""

from searchrank.plans.common_sql import (
    FEATURE_ARRAY,
    leaf_values_sql,
    search_ndcg_sql,
    search_splits_sql,
    add_prediction_sql,
)
from searchrank.plans.features_sql import TRAINING_TABLE
from searchrank.plans.ingest_sql import RANKING_RECORDS

FEATURE_IMPORTANCES = """
SELECT *, row_number() OVER (ORDER BY importance DESC, feature_index)::INTEGER AS rank_no
FROM (
    SELECT feature_name, feature_index, count(node_id) AS split_count,
        coalesce(sum(gain) / nullif(sum(sum(gain)) OVER (), 0), 0) AS importance
    FROM feature_names LEFT JOIN (FROM ranker_nodes WHERE NOT is_leaf) USING (feature_index)
    GROUP BY feature_name, feature_index)
"""

EARLY_STOPPING_CURVE = f"""
WITH RECURSIVE records AS MATERIALIZED ({RANKING_RECORDS}),
held_out AS MATERIALIZED (
    SELECT * FROM records JOIN {search_splits_sql("records")} USING (srch_id) WHERE side = 'valid'),
staged AS (
    SELECT *, sum(leaf_value) OVER (PARTITION BY line_no ORDER BY tree_no) AS prediction
    FROM (
        SELECT line_no, srch_id, label, tree_no, leaf_value::DECIMAL(38, 20) AS leaf_value
        FROM held_out JOIN {leaf_values_sql("held_out", "line_no")} USING (line_no))),
history AS MATERIALIZED (
    SELECT tree_no, coalesce(avg(ndcg), 0) AS valid_ndcg
    FROM (SELECT DISTINCT tree_no FROM ranker_nodes)
    LEFT JOIN {search_ndcg_sql("staged", "tree_no, srch_id", "prediction DESC, line_no")}
        USING (tree_no)
    GROUP BY tree_no),
curve AS (
    SELECT tree_no, valid_ndcg, tree_no AS best_tree_no, valid_ndcg AS best_ndcg
    FROM history WHERE tree_no = 1
    UNION ALL
    SELECT history.tree_no, history.valid_ndcg,
        CASE WHEN history.valid_ndcg > best_ndcg + 1e-12 THEN history.tree_no ELSE best_tree_no END,
        CASE WHEN history.valid_ndcg > best_ndcg + 1e-12 THEN history.valid_ndcg ELSE best_ndcg END
    FROM curve JOIN history ON history.tree_no = curve.tree_no + 1)
SELECT tree_no, valid_ndcg, best_tree_no,
    tree_no = coalesce(
        min(tree_no) FILTER (tree_no - best_tree_no = 10) OVER (), max(tree_no) OVER ()) AS is_stop
FROM curve
"""

MONTHLY_BACKTEST = f"""
WITH vectors AS MATERIALIZED (
    SELECT *, score AS label, {FEATURE_ARRAY} AS features
    FROM ({TRAINING_TABLE}) JOIN (SELECT row_id, date_time FROM search_log) USING (row_id)),
scored AS {add_prediction_sql("vectors", "row_id")},
months AS (
    SELECT srch_id, coalesce(month(min(date_time)), 0)::INTEGER AS month
    FROM vectors GROUP BY srch_id)
SELECT month, count(*) AS search_count, avg(model.ndcg) AS model_ndcg,
    avg(shown.ndcg) AS shown_ndcg, avg(shown.random_ndcg) AS random_ndcg
FROM months
JOIN {search_ndcg_sql("scored", "srch_id", "prediction DESC, prop_id, row_id")} AS model USING (srch_id)
JOIN {search_ndcg_sql("vectors", "srch_id", "position, prop_id, row_id")} AS shown USING (srch_id)
GROUP BY month
"""

LAMBDA_GRADIENTS = f"""
WITH records AS MATERIALIZED ({RANKING_RECORDS}),
ranked AS MATERIALIZED (
    SELECT line_no, srch_id, label, prediction,
        row_number() OVER (PARTITION BY srch_id ORDER BY prediction DESC, line_no) AS rank_no,
        CASE WHEN rank_no <= 5 THEN 1 / log2(rank_no + 1) ELSE 0 END AS discount
    FROM {add_prediction_sql("records", "line_no")}),
pairs AS (
    SELECT better.line_no AS better_line, worse.line_no AS worse_line,
        1 / (1 + exp(least(better.prediction - worse.prediction, 700))) AS rho,
        (pow(2, better.label) - pow(2, worse.label)) * abs(better.discount - worse.discount)
            / ideal_dcg AS delta
    FROM ranked AS better JOIN ranked AS worse USING (srch_id)
    JOIN {search_ndcg_sql("records", "srch_id", "line_no")} USING (srch_id)
    WHERE better.label > worse.label),
terms AS (
    SELECT better_line AS line_no, rho * delta AS push, rho * (1 - rho) * delta AS weight FROM pairs
    UNION ALL
    SELECT worse_line, -rho * delta, rho * (1 - rho) * delta FROM pairs)
SELECT line_no, srch_id, label, prediction, coalesce(sum(push), 0) AS lambda_value,
    coalesce(sum(weight), 0) AS weight
FROM ranked LEFT JOIN terms USING (line_no) GROUP BY line_no, srch_id, label, prediction
"""
