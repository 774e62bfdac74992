"""Impression outcomes and the relevance labels derived from them for model training."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# SQL predicate for each outcome cohort that a log row can belong to.
OUTCOMES = {
    "booked": "booking_bool = 1",
    "unbooked": "booking_bool = 0",
    "clicked": "click_bool = 1",
    "unclicked": "click_bool = 0",
    "clicked_only": "click_bool = 1 AND booking_bool = 0",
}

# (first position, last position, grade) for each position bucket. All other positions get grade 1.
POSITION_GRADES = ((1, 1, 5), (2, 2, 4), (3, 5, 3), (6, 10, 2))


def has_outcome(outcome: str) -> Column:
    if outcome not in OUTCOMES:
        raise ValueError(
            f"unknown outcome {outcome!r}; choose from {', '.join(OUTCOMES)}"
        )
    return F.expr(OUTCOMES[outcome])


def relevance_label(booked_grade: int = 5) -> Column:
    """Return ``booked_grade`` for a booking, 1 for a click without a booking, otherwise 0."""
    return (
        F.when(has_outcome("booked"), booked_grade)
        .when(has_outcome("clicked"), 1)
        .otherwise(0)
    )


def position_grade(position_col: str = "position") -> Column:
    """Map the hotel's display position to a grade from 5 (top of the page) down to 1."""
    bucket_grades = (
        F.when(F.col(position_col).between(first, last), grade)
        for first, last, grade in POSITION_GRADES
    )
    return F.coalesce(*bucket_grades, F.lit(1))


def combined_label(relevance: Column, position_col: str = "position") -> Column:
    """Add the position grade to ``relevance`` so the label also reflects the logged ranking."""
    return relevance + position_grade(position_col)
