"""Feature pipelines that build training and scoring tables from a raw search log."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchrank.cluster import materialize, run_together
from searchrank.functions import features
from searchrank.functions.labels import relevance_label
from searchrank.operators.cleaning import (
    PRICE_LIMIT,
    fill_constant,
    impute_quantile,
    is_price_outlier,
    nan_to_null,
    drop_price_outliers,
    replace_non_finite,
)
from searchrank.operators.quantiles import quantiles
from searchrank.operators.rates import (
    AVERAGE_RATES,
    join_hotel_rates,
    compute_hotel_rates,
    join_rate_lookup,
)
from searchrank.operators.sampling import group_holdout_split
from searchrank.schema import (
    BIGINT,
    COMPETITOR_COLUMNS,
    COMPETITOR_RATE_COLUMNS,
    DOUBLE,
    FEATURE_COLUMNS,
    INT,
    ROW_KEYS,
    SEARCH_LOG_SCHEMA,
    build_schema,
)

# Impute missing scores with the worst case: zero review stars and the lowest observed affinity.
WORST_CASE_FILLS = {"prop_review_score": 0.0, "srch_query_affinity_score": -326.5675}

# Columns imputed from their own distribution, mapped to the quantile to use.
FILL_QUANTILES = {
    "orig_destination_distance": 0.75,
    "prop_location_score2": 0.5,
    "visitor_hist_starrating": 0.5,
    "visitor_hist_adr_usd": 0.5,
}

_PASSTHROUGH_FIELDS = [
    field
    for field in SEARCH_LOG_SCHEMA
    if field.name in (*ROW_KEYS, *FEATURE_COLUMNS, "position")
]
_DERIVED_FIELDS = build_schema(
    starrating_diff=DOUBLE,
    usd_diff=DOUBLE,
    ad_vs_real=DOUBLE,
    booked_percentage=DOUBLE,
    clicked_percentage=DOUBLE,
    avg_comp_rate=DOUBLE,
    roomcount_bookwindow=BIGINT,
    adultcount_childrencount=BIGINT,
    bool_same_country=INT,
    score=INT,
)
TRAINING_SCHEMA = StructType([*_PASSTHROUGH_FIELDS, *_DERIVED_FIELDS])
SCORING_SCHEMA = StructType(
    [f for f in TRAINING_SCHEMA if f.name not in ("position", "score")]
)

STATISTICS_SCHEMA = build_schema(
    distance_q75=DOUBLE,
    location_score2_median=DOUBLE,
    hist_starrating_median=DOUBLE,
    hist_adr_usd_median=DOUBLE,
    max_booking_window=INT,
    max_children_count=INT,
)


class LogStatistics(NamedTuple):
    """All statistics fitted on a log for feature engineering, except hotel rates.

    A field is None if its source column has no values.
    """

    distance_q75: float | None
    location_score2_median: float | None
    hist_starrating_median: float | None
    hist_adr_usd_median: float | None
    max_booking_window: int | None
    max_children_count: int | None

    @property
    def fills(self) -> dict[str, float | None]:
        return dict(zip(FILL_QUANTILES, self[: len(FILL_QUANTILES)]))


def fit_statistics(
    log_df: DataFrame, price_limit: float = PRICE_LIMIT
) -> LogStatistics:
    """Compute imputation values from all rows, and maxima excluding price outliers."""
    cross_columns = ("srch_booking_window", "srch_children_count")
    is_inlier = ~is_price_outlier(price_limit)
    masked_columns = (
        F.when(is_inlier, log_df[name]).alias(name) for name in cross_columns
    )
    input_df = log_df.select(*FILL_QUANTILES, *masked_columns)
    probabilities = FILL_QUANTILES | dict.fromkeys(cross_columns, 1.0)
    column_quantiles = quantiles(
        input_df, {name: [probability] for name, probability in probabilities.items()}
    )
    values = {name: result.values[0] for name, result in column_quantiles.items()}
    maxima = (
        None if values[name] is None else int(values[name]) for name in cross_columns
    )
    return LogStatistics(*(values[name] for name in FILL_QUANTILES), *maxima)


def cleaned_log(log_df: DataFrame) -> DataFrame:
    """Impute missing values, then drop price outliers. All columns are preserved."""
    imputed_df = impute_quantile(
        fill_constant(nan_to_null(log_df), WORST_CASE_FILLS), FILL_QUANTILES
    )
    return drop_price_outliers(imputed_df)


def _derive_features(
    with_rates_df: DataFrame, statistics: LogStatistics, columns: Sequence[str]
) -> DataFrame:
    """Impute missing values and derive row-level features for a log joined with hotel rates."""
    competitor_null_fills = dict.fromkeys(COMPETITOR_RATE_COLUMNS)
    imputed_df = fill_constant(
        with_rates_df, WORST_CASE_FILLS | statistics.fills | competitor_null_fills
    )
    features_df = imputed_df.withColumns(
        {
            "starrating_diff": features.starrating_diff(),
            "usd_diff": features.finite_or_default(
                features.usd_diff(), features.DEFAULT_USD_DIFF
            ),
            "ad_vs_real": features.ad_vs_real(),
            "avg_comp_rate": F.nanvl(features.competitor_mean(), F.lit(0.0)),
            "roomcount_bookwindow": features.feature_cross(
                "srch_room_count", "srch_booking_window", statistics.max_booking_window
            ),
            "adultcount_childrencount": features.feature_cross(
                "srch_adults_count",
                "srch_children_count",
                statistics.max_children_count,
            ),
            "bool_same_country": features.same_country_flag(),
        }
    )
    return replace_non_finite(features_df.selectExpr(*columns))


def build_training_table(
    log_df: DataFrame,
    keep: Sequence[str] = (),
    booked_grade: int = 5,
    price_limit: float = PRICE_LIMIT,
) -> DataFrame:
    """Build features and a relevance ``score`` from a labelled log, excluding price outliers.

    Hotel rates are computed from the same rows, so they leak each row's own outcome. Use
    ``build_holdout_table`` to evaluate a model on held-out searches. Log columns listed in ``keep``
    are passed through.
    """
    statistics, with_rates_df = run_together(
        log_df.sparkSession,
        lambda: fit_statistics(log_df, price_limit),
        lambda: join_hotel_rates(drop_price_outliers(log_df, price_limit)),
    )
    labelled_df = with_rates_df.withColumn(
        "score", relevance_label(booked_grade=booked_grade)
    )
    return _derive_features(labelled_df, statistics, (*TRAINING_SCHEMA.names, *keep))


def build_holdout_table(log_df: DataFrame) -> DataFrame:
    """Build the training table with a ``side`` column, fitting hotel rates on 'train' only."""

    def join_train_split_rates() -> DataFrame:
        split_df = group_holdout_split(log_df)
        rates_df = materialize(compute_hotel_rates(split_df.filter("side = 'train'")))
        return join_rate_lookup(drop_price_outliers(split_df), rates_df)

    statistics, with_rates_df = run_together(
        log_df.sparkSession, lambda: fit_statistics(log_df), join_train_split_rates
    )
    labelled_df = with_rates_df.withColumn("score", relevance_label())
    return _derive_features(labelled_df, statistics, (*TRAINING_SCHEMA.names, "side"))


def build_scoring_table(log_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Build features for an unlabelled log from its own statistics and the rates in ``lookup_df``.

    Price outliers are dropped, as in training.
    """
    statistics, with_rates_df = run_together(
        log_df.sparkSession,
        lambda: fit_statistics(log_df),
        lambda: join_rate_lookup(drop_price_outliers(log_df), lookup_df),
    )
    return _derive_features(with_rates_df, statistics, SCORING_SCHEMA.names)


def build_frozen_scoring_table(
    log_df: DataFrame,
    lookup_df: DataFrame,
    statistics: LogStatistics,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build features for every row independently, using values fitted at training time."""
    return _derive_features(
        join_rate_lookup(log_df, lookup_df), statistics, (*SCORING_SCHEMA.names, *keep)
    )


def with_history_diffs(log_df: DataFrame) -> DataFrame:
    """Add star rating and price differences from the visitor's history, without imputation.

    ``usd_diff`` may be infinite.
    """
    return nan_to_null(log_df).withColumns(
        {"starrating_diff": features.starrating_diff(), "usd_diff": features.usd_diff()}
    )


def clean_log_with_constants(log_df: DataFrame) -> DataFrame:
    """Impute missing scores with constants and drop the distance column. Nothing is fitted."""
    fill_values = WORST_CASE_FILLS | {"prop_location_score2": 0.0}
    return fill_constant(
        nan_to_null(log_df.drop("orig_destination_distance")), fill_values
    )


def build_basic_feature_table(log_df: DataFrame) -> DataFrame:
    """Add history differences and hotel rates, and replace competitor columns with a mean rate."""
    with_diffs_df = with_history_diffs(log_df)
    with_rates_df = join_hotel_rates(
        with_diffs_df, eventless=dict.fromkeys(AVERAGE_RATES, 0.0)
    )
    passthrough_columns = [
        name for name in with_diffs_df.columns if name not in COMPETITOR_COLUMNS
    ]
    features_df = with_rates_df.withColumn("avg_comp_rate", features.competitor_mean())
    return nan_to_null(
        features_df.selectExpr(*passthrough_columns, *AVERAGE_RATES, "avg_comp_rate")
    )


def build_plain_regression_table(log_df: DataFrame) -> DataFrame:
    """Add history differences, the search month and a ``score`` with a booked grade of 10.

    Non-finite values become null. Only ``usd_diff`` is imputed, with 0.
    """
    features_df = with_history_diffs(
        log_df.drop(*COMPETITOR_COLUMNS, "gross_bookings_usd")
    ).withColumns(
        {"month": features.search_month(), "score": relevance_label(booked_grade=10)}
    )
    return replace_non_finite(features_df.drop("date_time"), {"usd_diff": 0.0})


def assemble_features_and_label(
    df: DataFrame, feature_names: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Assemble the ``features`` array and rename ``score``, if present, to ``label``.

    Features are resolved by name, so column order does not matter. Keys and other non-feature
    columns are preserved.
    """
    assembled_df = df.withColumn(
        "features", features.feature_array(feature_names)
    ).drop(*FEATURE_COLUMNS)
    return assembled_df.withColumnRenamed("score", "label")


def check_feature_columns(*dfs: DataFrame) -> None:
    """Raise ValueError unless each DataFrame has exactly the model's feature columns, in order."""
    for df in dfs:
        actual_columns = tuple(df.drop(*ROW_KEYS, "position", "score", "side").columns)
        if actual_columns != FEATURE_COLUMNS:
            raise ValueError(
                f"expected the features {FEATURE_COLUMNS}, found {actual_columns}"
            )
