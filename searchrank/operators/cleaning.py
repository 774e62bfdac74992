"""Handle missing values, infinities and price outliers."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchrank.functions.fragments import double, finite_or_null, quoted
from searchrank.operators.quantiles import quantiles
from searchrank.operators.reshape import get_float_columns

# Prices above this threshold (USD) are treated as logging errors.
PRICE_LIMIT = 50_000.0


def _transform_columns(
    df: DataFrame, columns: Sequence[str], build_expr: Callable[[str], str]
) -> DataFrame:
    """Replace each of ``columns`` with the SQL expression returned by ``build_expr(name)``."""
    return df.selectExpr(
        *(
            f"{build_expr(name)} AS {quoted(name)}" if name in columns else quoted(name)
            for name in df.columns
        )
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark treats NaN as a number larger than all others."""
    return fill_constant(df, dict.fromkeys(get_float_columns(df)))


def replace_non_finite(
    df: DataFrame, fill_values: Mapping[str, float] | None = None
) -> DataFrame:
    """Replace NaN and infinities with null, then fill the columns listed in ``fill_values``."""
    finite_df = _transform_columns(
        df, get_float_columns(df), lambda name: finite_or_null(quoted(name))
    )
    return fill_constant(finite_df, fill_values) if fill_values else finite_df


def fill_constant(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Cast the given columns to double and fill null and NaN. A fill value of None means null."""

    def build_fill_expr(name: str) -> str:
        nan_as_null = f"nanvl(double({quoted(name)}), NULL)"
        return (
            nan_as_null
            if fill_values[name] is None
            else f"coalesce({nan_as_null}, {double(fill_values[name])})"
        )

    return _transform_columns(df, list(fill_values), build_fill_expr)


def impute_quantile(df: DataFrame, probabilities: Mapping[str, float]) -> DataFrame:
    """Impute missing values in each given column with an exact quantile of its finite values."""
    column_quantiles = quantiles(
        df, {name: [probability] for name, probability in probabilities.items()}
    )
    return fill_constant(
        df, {name: result.values[0] for name, result in column_quantiles.items()}
    )


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return impute_quantile(df, dict.fromkeys(columns, 0.5))


def is_price_outlier(limit: float = PRICE_LIMIT) -> Column:
    """Return whether the price is strictly above ``limit``. Missing prices give false, not null."""
    return F.expr(
        f"coalesce(price_usd > {double(limit)} AND NOT isnan(price_usd), false)"
    )


def drop_price_outliers(log_df: DataFrame, limit: float = PRICE_LIMIT) -> DataFrame:
    return log_df.filter(~is_price_outlier(limit))
