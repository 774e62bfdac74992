"""DuckDB SQL for the results of the ingest jobs."""

from searchrank.plans.common_sql import DECIMAL, finite
from searchrank.schema import SEARCH_LOG

_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "timestamp_ntz": "TIMESTAMP",
}
_FIELDS = [
    (field.name, f"fields[{place}]", _TYPES[field.dataType.simpleString()])
    for place, field in enumerate(SEARCH_LOG.fields[1:], 1)
]
_NULLS = "('', 'NULL', 'nan')"
_CONTENT = "trim(split_part(line_text, '#', 1), ' ' || chr(9) || chr(13))"


def _fits(field: str, kind: str) -> str:
    value = f"try_cast({field} AS {kind})"
    if kind == "DOUBLE":
        decimal = f"regexp_full_match({field}, '{DECIMAL}') AND isfinite({value})"
        return f"{field} IN ('inf', '-inf') OR {decimal}"
    if kind == "TIMESTAMP":
        spelled_alike = f"strftime({value}, '%Y-%m-%d %H:%M:%S') = {field}"
        return f"{spelled_alike} AND year({value}) BETWEEN 1 AND 9999"
    return f"regexp_full_match({field}, '-?[0-9]+') AND {value} IS NOT NULL"


_MISFITS = " ".join(
    f"WHEN {field} NOT IN {_NULLS} AND ({_fits(field, kind)}) IS NOT TRUE THEN '{name}'"
    for name, field, kind in _FIELDS
)
_ABSENCES = " ".join(
    f"WHEN {field} IN {_NULLS} THEN '{name}'"
    for name, field, _ in _FIELDS
    if name in ("srch_id", "prop_id", "position", "click_bool", "booking_bool")
)
_TYPED = ", ".join(
    f"try_cast(nullif({field}, 'nan') AS {kind}) AS {name}"
    for name, field, kind in _FIELDS
)

JUDGED_LOG_LINES = f"""
SELECT *, CASE {_MISFITS} END AS misfit, CASE {_ABSENCES} END AS absent,
    CASE WHEN content = '' OR fields[1] = 'srch_id' THEN 'skipped'
        WHEN len(fields) != 54 THEN 'field_count'
        WHEN misfit IS NOT NULL THEN 'bad_value'
        WHEN absent IS NOT NULL THEN 'missing_required'
        ELSE 'good' END AS status
FROM (
    SELECT *, regexp_replace(line_text, '\\r\\z', '') AS content, split(content, ',') AS fields
    FROM log_lines)
"""

DELIVERED_LOG = f"""
SELECT line_no, file_name, {_TYPED} FROM ({JUDGED_LOG_LINES}) WHERE status = 'good'
"""

REJECTED_LOG_LINES = f"""
SELECT line_no, file_name, status AS reason,
    CASE WHEN status != 'field_count' THEN coalesce(misfit, absent) END AS column_name, line_text
FROM ({JUDGED_LOG_LINES}) WHERE status NOT IN ('good', 'skipped')
"""

_JUDGED_RANKING_LINES = f"""
SELECT line_no, line_text,
    try_cast(tokens[2][5:] AS BIGINT) AS srch_id, try_cast(tokens[1] AS INTEGER) AS label,
    [coalesce(numbers[list_position(indexes, i)], 0) FOR i IN range(1, 26)] AS features,
    (regexp_full_match(tokens[1], '[0-9]{{1,2}}')
        AND regexp_full_match(tokens[2], 'qid:[0-9]{{1,18}}')
        AND len([t FOR t IN pairs IF regexp_full_match(t, '-?[0-9]+:{DECIMAL}')]) = len(pairs)
        AND len([v FOR v IN numbers IF isfinite(v)]) = len(pairs)
        AND indexes = [i FOR i IN range(1, 26) IF list_contains(indexes, i)]) IS TRUE AS is_record
FROM (
    SELECT *, [try_cast(split_part(t, ':', 1) AS BIGINT) FOR t IN pairs] AS indexes,
        [try_cast(split_part(t, ':', 2) AS DOUBLE) FOR t IN pairs] AS numbers
    FROM (
        SELECT *, regexp_split_to_array({_CONTENT}, '[ \\t\\r]+') AS tokens, tokens[3:] AS pairs
        FROM ranking_lines WHERE {_CONTENT} != ''))
"""

RANKING_RECORDS = f"""
SELECT line_no, srch_id, label, features FROM ({_JUDGED_RANKING_LINES}) WHERE is_record
"""

RANKING_RUNS = f"""
SELECT line_no, srch_id, count(*) FILTER (starts_run) OVER (ORDER BY line_no) AS run_no,
    CASE WHEN run_no > 1 AND run_no % 9 = 1 THEN 'valid' ELSE 'train' END AS side, line_text
FROM (
    SELECT *, srch_id IS DISTINCT FROM lag(srch_id) OVER (ORDER BY line_no) AS starts_run
    FROM ({_JUDGED_RANKING_LINES}) WHERE is_record)
"""

SAVED_SCORES = f"""
SELECT line_no, CASE WHEN content IN ('inf', '-inf') THEN content::DOUBLE
    WHEN regexp_full_match(content, '{DECIMAL}') THEN {finite("try_cast(content AS DOUBLE)")}
    END AS prediction
FROM (SELECT line_no, {_CONTENT} AS content FROM score_lines) WHERE content != ''
"""

HANDOVER_COUNTS = f"""
WITH scores AS ({SAVED_SCORES})
SELECT (SELECT count(*) FROM scoring_log) AS scoring_rows,
    (SELECT count(*) FROM scores) AS score_count,
    (SELECT count(*) FROM scores WHERE isfinite(prediction) IS NOT TRUE) AS non_finite_scores,
    (SELECT count(*) FROM scoring_log) = (SELECT count(*) FROM scores) AS counts_match,
    count(*) FILTER (is_record) AS record_count, count(*) FILTER (NOT is_record) AS broken_lines,
    count(DISTINCT srch_id) FILTER (is_record) AS search_count, broken_lines = 0 AS text_parses
FROM ({_JUDGED_RANKING_LINES})
"""
