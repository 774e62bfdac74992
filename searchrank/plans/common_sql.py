"""DuckDB SQL fragments shared by several queries.

The queries favour readability over performance and share no logic with the Spark jobs.
"""

from searchrank.schema import DOUBLE, FEATURE_COLUMNS, TABLE_SCHEMAS

LABEL = "CASE WHEN booking_bool = 1 THEN 5 WHEN click_bool = 1 THEN 1 ELSE 0 END"
LABEL_BOOKED_10 = (
    "CASE WHEN booking_bool = 1 THEN 10 WHEN click_bool = 1 THEN 1 ELSE 0 END"
)
POSITION_GRADE = """CASE WHEN position = 1 THEN 5 WHEN position = 2 THEN 4
    WHEN position BETWEEN 3 AND 5 THEN 3 WHEN position BETWEEN 6 AND 10 THEN 2 ELSE 1 END"""

BOOKING_COUNT = "count(*) FILTER (booking_bool = 1)"
CLICK_COUNT = "count(*) FILTER (click_bool = 1)"
EVENT_COUNTS = f"{BOOKING_COUNT} AS bookings, {CLICK_COUNT} AS click_count"
RATE_PERCENTAGES = f"""100e0 * {BOOKING_COUNT} / count(*) AS booked_percentage,
    100e0 * {CLICK_COUNT} / count(*) AS clicked_percentage"""
FIVE_NUMBER_SUMMARY = """count(value) AS value_count, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value"""

STAR_RATING_DIFF = "coalesce(abs(visitor_hist_starrating - prop_starrating), 6)"
UNBOUNDED_PRICE_DIFF = """CASE
    WHEN (visitor_hist_adr_usd >= 0 AND price_usd >= 0) IS NOT TRUE THEN 1.1
    WHEN visitor_hist_adr_usd = price_usd AND (price_usd = 0 OR isinf(price_usd)) THEN 1.1
    WHEN visitor_hist_adr_usd = 0 OR price_usd = 0 THEN 'inf'::DOUBLE
    ELSE abs(log10(visitor_hist_adr_usd) - log10(price_usd)) END"""
COMPETITOR_MEAN = (
    f"coalesce(list_avg([{', '.join(f'comp{n}_rate' for n in range(1, 9))}]), 0)"
)

FEATURE_ARRAY = (
    f"[{', '.join(f'coalesce({name}, 0)::DOUBLE' for name in FEATURE_COLUMNS)}]"
)
DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def finite_or_null_sql(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def from_minimum(name: str) -> str:
    """Return an expression that subtracts a column's minimum from its finite values.

    This is needed because ``corr`` loses precision on large ids.
    """
    finite_expr = finite_or_null_sql(f"{name}::DOUBLE")
    return f"{finite_expr} - min({finite_expr}) OVER () AS {name}"


def nan_to_null_sql(table: str) -> str:
    """Return a subquery that replaces NaN with null in the input table."""
    double_columns = (
        field.name for field in TABLE_SCHEMAS[table] if field.dataType == DOUBLE
    )
    replacements = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in double_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def unpivot_sql(table: str, columns: list[str] | tuple[str, ...]) -> str:
    """Return a subquery that unpivots to ``(column_name, value)``, nulling non-finite values."""
    selects = (
        f"SELECT '{name}' AS column_name, {finite_or_null_sql(f'{name}::DOUBLE')} AS value FROM {table}"
        for name in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def search_splits_sql(table: str) -> str:
    """Return a subquery with the train/validation split as ``(srch_id, search_no, side)``."""
    return f"""(
        SELECT srch_id, row_number() OVER (ORDER BY srch_id) AS search_no,
            CASE WHEN search_no > 1 AND search_no % 9 = 1 THEN 'valid' ELSE 'train' END AS side
        FROM (SELECT DISTINCT srch_id FROM {table}))"""


def search_ndcg_sql(relation: str, group_by: str, order_by: str) -> str:
    """Return a subquery that computes NDCG@5 per group.

    ``ndcg`` ranks rows by ``order_by``; ``random_ndcg`` is the expected value for a random order.
    """
    return f"""(
        SELECT {group_by}, sum(gain / log2(ideal_rank + 1)) FILTER (ideal_rank <= 5) AS ideal_dcg,
            coalesce(sum(gain / log2(rank_no + 1)) FILTER (rank_no <= 5) / nullif(ideal_dcg, 0), 0)
                AS ndcg,
            coalesce(avg(gain) * sum(1 / log2(rank_no + 1)) FILTER (rank_no <= 5)
                / nullif(ideal_dcg, 0), 0) AS random_ndcg
        FROM (
            SELECT {group_by}, pow(2, label) - 1 AS gain,
                row_number() OVER (PARTITION BY {group_by} ORDER BY {order_by}) AS rank_no,
                row_number() OVER (PARTITION BY {group_by} ORDER BY label DESC) AS ideal_rank
            FROM {relation})
        GROUP BY {group_by})"""


def leaf_values_sql(relation: str, key: str) -> str:
    """Return a subquery with the saved ranker's ``(key, tree_no, leaf_value)`` per row and tree.

    ``relation`` must have a ``features`` column.
    """
    return f"""(
        WITH RECURSIVE walk AS (
            SELECT {key}, unnest((
                SELECT list(node_id) FROM ranker_nodes WHERE node_id NOT IN (
                    SELECT unnest([left_id, right_id]) FROM ranker_nodes WHERE NOT is_leaf)
                )) AS node_id
            FROM {relation}
            UNION ALL
            SELECT {key}, if(features[feature_index] <= threshold, left_id, right_id)
            FROM walk JOIN ranker_nodes USING (node_id) JOIN {relation} USING ({key})
            WHERE NOT is_leaf)
        SELECT {key}, tree_no, leaf_value
        FROM walk JOIN ranker_nodes USING (node_id) WHERE is_leaf)"""


def add_prediction_sql(relation: str, key: str) -> str:
    """Return a subquery that adds the saved ranker's ``prediction`` to ``relation``."""
    return f"""(
        SELECT * FROM {relation} JOIN (
            SELECT {key}, list_sum(list(leaf_value ORDER BY tree_no)) AS prediction
            FROM {leaf_values_sql(relation, key)} GROUP BY {key}) USING ({key}))"""
