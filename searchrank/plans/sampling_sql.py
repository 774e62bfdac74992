"""DuckDB SQL for the deterministic search holdout split."""

from searchrank.plans.common_sql import search_splits_sql

SEARCH_HOLDOUT = f"""
SELECT row_id, srch_id, prop_id, search_no, side
FROM search_log JOIN {search_splits_sql("search_log")} USING (srch_id)
"""
