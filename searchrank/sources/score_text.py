"""Read and write score files: one score per line, matched to table rows by position, not by key."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchrank.cluster import run_together
from searchrank.functions.fragments import finite_or_null, evaluate_once, text
from searchrank.operators.ordering import number_rows, number_runs
from searchrank.sources.spelling import (
    DECIMAL_PATTERN,
    INFINITY_PATTERN,
    anchor_pattern,
)
from searchrank.sources.text_files import read_lines, write_lines


def parse_scores(lines_df: DataFrame) -> DataFrame:
    """Return ``(line_no, prediction)`` for each line that is not empty or a comment.

    Non-numeric lines parse to null so that subsequent scores stay aligned with their rows.
    """
    prediction_expr = f"""CASE
        WHEN content RLIKE {text(anchor_pattern(DECIMAL_PATTERN))} THEN {finite_or_null("double(content)")}
        WHEN content RLIKE {text(anchor_pattern(INFINITY_PATTERN))} THEN double(content)
    END"""
    content_expr = evaluate_once(r"btrim(substring_index(line_text, '#', 1), ' \t\r')")
    stripped_df = lines_df.selectExpr("line_no", f"{content_expr} AS content").filter(
        "content != ''"
    )
    return stripped_df.selectExpr("line_no", f"{prediction_expr} AS prediction")


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read scores from the text files at ``path``, numbered and sorted in file order."""
    return parse_scores(read_lines(spark, path))


def format_score(score_col: str = "prediction") -> Column:
    """Format a score with six decimals and no exponent, rounding half to even like C's ``%f``."""
    return F.replace(F.format_number(score_col, 6), F.lit(","))


def write_predictions(df: DataFrame, path: str) -> None:
    """Write each ``prediction`` in row order, committing the output only if every row has one."""

    def validate_score_count(lines_df: DataFrame) -> None:
        scores_df = lines_df.filter("line_text != ''")
        written_count, expected_count = run_together(
            df.sparkSession, scores_df.count, df.count
        )
        if written_count != expected_count:
            raise ValueError(
                f"{path} has {written_count} scores for {expected_count} rows"
            )

    write_lines(
        df.select(format_score().alias("line_text")), path, validate_score_count
    )


def _get_last_score_no(numbered_df: DataFrame) -> int:
    """Return the row count of a DataFrame sorted by ``score_no``, read from its last partition."""
    return max(
        (row.score_no for row in numbered_df.select("score_no").tail(1)), default=0
    )


def attach_predictions(
    df: DataFrame,
    scores_df: DataFrame,
    in_file_order: bool = False,
    check_counts: Callable[[int, int], None] | None = None,
) -> DataFrame:
    """Join the n-th row by ``row_id`` to the n-th score by ``line_no``, adding n as ``score_no``.

    Rows beyond the last score get null, and extra scores are ignored. ``check_counts`` is called
    with the row count and the score count. Set ``in_file_order`` to skip sorting scores that are
    already in file order, such as those from ``read_predictions``.
    """

    def add_score_numbers() -> DataFrame:
        if in_file_order:
            return number_runs(scores_df, "line_no", "score_no")
        return number_rows(scores_df, ["line_no"], "score_no")

    numbered_df, numbered_scores_df = run_together(
        df.sparkSession,
        lambda: number_rows(df, ["row_id"], "score_no"),
        add_score_numbers,
    )
    if check_counts:
        check_counts(
            _get_last_score_no(numbered_df), _get_last_score_no(numbered_scores_df)
        )
    return numbered_df.join(
        numbered_scores_df.select("score_no", "prediction"), "score_no", "left"
    )
