"""Per-impression feature expressions. They take column names and assume NaN was replaced by null."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchrank.functions.fragments import double, quoted
from searchrank.schema import COMPETITOR_RATE_COLUMNS

# Fill values for differences that cannot be computed, set just above the typical range.
DEFAULT_STARRATING_DIFF = 6.0
DEFAULT_USD_DIFF = 1.1


def finite_or_default(value: Column, default: float | None = None) -> Column:
    """Return ``value`` if it is finite, or ``default`` if it is null, NaN or infinite."""
    return F.when(F.abs(value) < math.inf, value).otherwise(default)


def starrating_diff(
    hist_rating_col: str = "visitor_hist_starrating",
    rating_col: str = "prop_starrating",
    default: float = DEFAULT_STARRATING_DIFF,
) -> Column:
    """Return the absolute difference between the visitor's historical and the hotel's star rating."""
    return F.coalesce(F.abs(F.col(hist_rating_col) - F.col(rating_col)), F.lit(default))


def usd_diff(
    hist_price_col: str = "visitor_hist_adr_usd",
    price_col: str = "price_usd",
    default: float = DEFAULT_USD_DIFF,
) -> Column:
    """Return the absolute log10 difference between the visitor's historical and the offered price.

    Infinite if exactly one price is 0; ``default`` if both are, or if either is null or negative.
    """
    log_diff = F.abs(_log10(hist_price_col) - _log10(price_col))
    return F.coalesce(F.nanvl(log_diff, F.lit(default)), F.lit(default))


def _log10(col_name: str) -> Column:
    # Spark returns null for log10(0), which would be indistinguishable from a missing value.
    return F.when(F.col(col_name) == 0, -math.inf).otherwise(F.log10(col_name))


def ad_vs_real(
    rating_col: str = "prop_starrating", review_col: str = "prop_review_score"
) -> Column:
    """Return the advertised star rating minus the guest review score."""
    return F.col(rating_col) - F.col(review_col)


def competitor_mean(
    columns: Sequence[str] = COMPETITOR_RATE_COLUMNS, default: float = 0.0
) -> Column:
    """Return the mean of the non-null values in ``columns``, or ``default`` if all are null."""
    sum_expr = " + ".join(f"coalesce({quoted(name)}, 0)" for name in columns)
    count_expr = " + ".join(f"double({quoted(name)} IS NOT NULL)" for name in columns)
    return F.expr(f"coalesce(try_divide({sum_expr}, {count_expr}), {double(default)})")


def search_month(timestamp_col: str = "date_time") -> Column:
    """Extract the month (1-12) from a naive timestamp or string, ignoring the session time zone."""
    return F.month(F.col(timestamp_col).try_cast("timestamp_ntz"))


def feature_cross(major_col: str, minor_col: str, minor_max: int | None) -> Column:
    """Cross two count columns into one feature: ``major_col * minor_max + minor_col``."""
    return F.col(major_col) * F.lit(minor_max).cast("bigint") + F.col(minor_col)


def same_country_flag(
    visitor_country_col: str = "visitor_location_country_id",
    hotel_country_col: str = "prop_country_id",
) -> Column:
    """Return 1 if both countries are non-null and equal, otherwise 0."""
    return F.when(F.col(visitor_country_col) == F.col(hotel_country_col), 1).otherwise(
        0
    )


def feature_array(columns: Sequence[str]) -> Column:
    """Assemble ``columns`` into an array of doubles for model input, filling nulls with 0."""
    return F.expr(
        f"array({', '.join(f'coalesce(double({quoted(name)}), 0D)' for name in columns)})"
    )
