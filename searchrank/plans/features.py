"""Jobs that build the cleaned log, the feature tables and the fitted statistics they use."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from searchrank.cluster import materialize, run_together, spread
from searchrank.operators import feature_tables
from searchrank.operators.cleaning import PRICE_LIMIT, is_price_outlier
from searchrank.operators.feature_tables import (
    STATISTICS_SCHEMA,
    LogStatistics,
    fit_statistics,
)
from searchrank.operators.rates import RATES_SCHEMA, compute_hotel_rates
from searchrank.operators.reshape import create_local_dataframe
from searchrank.operators.sampling import SEARCHES_PER_CLASS, sample_balanced_searches
from searchrank.schema import ROW_KEYS
from searchrank.sources.csv_files import read_csv, write_csv
from searchrank.sources.output import OutputStore
from searchrank.sources.tables import read_table

RATE_LOOKUP_FILE = "hotel_rates.csv"


def clean_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute the log's missing values with constants and quantiles, then drop price outliers."""
    return feature_tables.cleaned_log(read_table(spark, input_dir, "search_log"))


def _load_or_fit_statistics(
    input_dir: str, output: OutputStore, log_name: str
) -> DataFrame:
    """Load a log's statistics from ``output``, fitting and saving them first if missing."""

    def fit() -> DataFrame:
        statistics = fit_statistics(read_table(output.spark, input_dir, log_name))
        return create_local_dataframe(output.spark, [statistics], STATISTICS_SCHEMA)

    return output.stage(f"{log_name}_statistics", fit)


def fitted_statistics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the imputation values and maxima used to build features, for both logs.

    Scoring jobs with the same ``output_dir`` reuse the labelled log's statistics.
    """
    output = OutputStore(spark, output_dir)

    def load_tagged_stats(name: str) -> DataFrame:
        return _load_or_fit_statistics(input_dir, output, name).selectExpr(
            f"'{name}' AS log_name", "*"
        )

    stats_dfs = run_together(
        spark,
        lambda: load_tagged_stats("search_log"),
        lambda: load_tagged_stats("scoring_log"),
    )
    return DataFrame.unionByName(*stats_dfs)


def hotel_rate_lookup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each hotel's booked and clicked percentages from the raw log for use at scoring time."""
    rates_df = compute_hotel_rates(read_table(spark, input_dir, "search_log"))
    return write_csv(rates_df, OutputStore(spark, output_dir).path(RATE_LOOKUP_FILE))


def load_or_compute_rate_lookup(input_dir: str, output: OutputStore) -> DataFrame:
    """Load the hotel rates from ``output``, computing and saving them first if missing."""
    if output.has(RATE_LOOKUP_FILE):
        return read_csv(output.spark, output.path(RATE_LOOKUP_FILE), RATES_SCHEMA)
    return hotel_rate_lookup(output.spark, input_dir, output.folder)


def build_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    mode: Literal["train", "scoring"],
) -> DataFrame:
    """Write the feature table for the labelled or unlabelled log as CSV and read it back."""
    output = OutputStore(spark, output_dir)
    if mode == "train":
        log_df = read_table(spark, input_dir, "search_log")
        features_df = feature_tables.build_training_table(log_df)
    elif mode == "scoring":
        log_df = read_table(spark, input_dir, "scoring_log")
        features_df = feature_tables.build_scoring_table(
            log_df, load_or_compute_rate_lookup(input_dir, output)
        )
    else:
        raise ValueError(f"unknown mode {mode!r}; choose train or scoring")
    feature_tables.check_feature_columns(features_df)
    return write_csv(spread(features_df, log_df), output.path(f"{mode}_features.csv"))


def train_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the training table: impute the labelled log, drop outliers, add features and labels."""
    return build_features(spark, input_dir, output_dir, "train")


def configured_training_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sample_size: int | None = SEARCHES_PER_CLASS,
    booked_grade: int = 10,
    price_limit: float = PRICE_LIMIT,
) -> DataFrame:
    """Build the training table from a balanced sample, with a custom booked grade and price limit.

    ``sample_size`` is the number of searches per class; None uses the full log. Retained rows are
    written as CSV. The result also includes the keys of rows over the price limit, and an
    ``is_kept`` flag to distinguish the two.
    """
    log_df = read_table(spark, input_dir, "search_log")
    sampled_df = (
        log_df
        if sample_size is None
        else materialize(sample_balanced_searches(log_df, sample_size))
    )
    features_df = feature_tables.build_training_table(
        sampled_df, booked_grade=booked_grade, price_limit=price_limit
    )
    retained_df = write_csv(
        features_df, OutputStore(spark, output_dir).path("train_features.csv")
    )
    outliers_df = sampled_df.filter(is_price_outlier(price_limit)).selectExpr(
        *ROW_KEYS, "false AS is_kept"
    )
    return retained_df.selectExpr("*", "true AS is_kept").unionByName(
        outliers_df, allowMissingColumns=True
    )


def scoring_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the scoring table from the unlabelled log, using the saved hotel rate lookup.

    Reads the lookup that ``hotel_rate_lookup`` wrote to ``output_dir``, or builds it if missing.
    """
    return build_features(spark, input_dir, output_dir, "scoring")


def load_or_fit_training_artifacts(
    input_dir: str, output: OutputStore
) -> tuple[DataFrame, LogStatistics]:
    """Load hotel rates and statistics from ``output``, fitting on the labelled log if missing."""
    rates_df, [stats_row] = run_together(
        output.spark,
        lambda: load_or_compute_rate_lookup(input_dir, output),
        lambda: _load_or_fit_statistics(input_dir, output, "search_log").collect(),
    )
    return rates_df, LogStatistics(**stats_row.asDict())


def scoring_features_frozen(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build features for every unlabelled row using artifacts saved at training time.

    No rows are dropped, so every hotel can be ranked. If ``output_dir`` already holds the artifacts
    from an earlier run, or from the ``fitted_statistics`` and ``hotel_rate_lookup`` jobs, they are
    reused without reading the labelled log.
    """
    rates_df, statistics = load_or_fit_training_artifacts(
        input_dir, OutputStore(spark, output_dir)
    )
    log_df = read_table(spark, input_dir, "scoring_log")
    return feature_tables.build_frozen_scoring_table(log_df, rates_df, statistics)


def holdout_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the training table with a validation split whose outcomes are excluded from hotel rates."""
    return feature_tables.build_holdout_table(
        read_table(spark, input_dir, "search_log")
    )


def balanced_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sample_size: int = SEARCHES_PER_CLASS,
) -> DataFrame:
    """Build a small training table from equal numbers of booked and unbooked searches."""
    output = OutputStore(spark, output_dir)
    log_df = read_table(spark, input_dir, "search_log")
    balanced_df = spread(sample_balanced_searches(log_df, sample_size), log_df)
    imputed_df = write_csv(
        feature_tables.clean_log_with_constants(balanced_df),
        output.path("balanced_filled_log.csv"),
    )
    features_df = feature_tables.build_basic_feature_table(imputed_df)
    return write_csv(features_df, output.path("balanced_features.csv"))


def regression_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the unimputed log for plain regression models and report columns that have nulls."""
    features_df = feature_tables.build_plain_regression_table(
        read_table(spark, input_dir, "search_log")
    )
    [null_flags] = features_df.selectExpr(
        *(f"any({name} IS NULL)" for name in features_df.columns)
    ).collect()
    columns_with_nulls = [
        name for name, has_nulls in zip(features_df.columns, null_flags) if has_nulls
    ]
    OutputStore(spark, output_dir).report("remaining_nulls", columns=columns_with_nulls)
    return features_df


def feature_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the training table as row keys, a label and an assembled feature vector."""
    train_df = feature_tables.build_training_table(
        read_table(spark, input_dir, "search_log")
    )
    vectors_df = feature_tables.assemble_features_and_label(train_df)
    return vectors_df.selectExpr(*ROW_KEYS, "double(label) AS label", "features")
