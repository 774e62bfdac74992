"""DuckDB SQL for scoring ranking text records with the saved ranker."""

from searchrank.plans.common_sql import search_ndcg_sql, add_prediction_sql
from searchrank.plans.ingest_sql import RANKING_RECORDS

SCORED_RANKING_RECORDS = f"""
WITH records AS MATERIALIZED ({RANKING_RECORDS}),
scored AS MATERIALIZED {add_prediction_sql("records", "line_no")},
quality AS {search_ndcg_sql("scored", "srch_id", "prediction DESC, line_no")}
SELECT line_no, row_number() OVER (ORDER BY line_no) AS score_no, srch_id, label, prediction,
    row_number() OVER (PARTITION BY srch_id ORDER BY prediction DESC, line_no)::INTEGER AS rank_no,
    (SELECT avg(ndcg) FROM quality) AS model_ndcg,
    (SELECT avg(random_ndcg) FROM quality) AS random_ndcg
FROM scored
"""
