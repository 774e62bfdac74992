"""Data quality checks on the raw logs and feature tables, to run before model training."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchrank.cluster import materialize, run_together
from searchrank.operators import profiling
from searchrank.operators.cleaning import is_price_outlier
from searchrank.plans import inputs
from searchrank.schema import FEATURE_COLUMNS
from searchrank.sources.tables import read_table

LOG_TABLES = ("search_log", "scoring_log")


def _union_with_source_column(
    name: str, dfs_by_source: dict[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames, adding each one's source key as a leading column called ``name``."""
    tagged_dfs = (
        df.select(F.lit(source).alias(name), "*")
        for source, df in dfs_by_source.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def _build_feature_tables(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    train_df, scoring_df = run_together(
        spark,
        lambda: inputs.load_training_rows(spark, input_dir),
        lambda: inputs.load_scoring_rows(spark, input_dir),
    )
    return {"train": train_df, "scoring": scoring_df}


def log_row_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows, searches, hotels and rows with suspect prices in both logs."""
    counts_by_log = {
        name: read_table(spark, input_dir, name).agg(
            F.count("*").alias("row_count"),
            F.count_distinct("srch_id").alias("search_count"),
            F.count_distinct("prop_id").alias("hotel_count"),
            F.count_if(F.col("prop_log_historical_price") == 0).alias(
                "zero_history_rows"
            ),
            F.count_if(is_price_outlier()).alias("outlier_rows"),
        )
        for name in LOG_TABLES
    }
    return _union_with_source_column("log_name", counts_by_log)


def missing_value_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count missing and infinite values in every column of both logs."""
    audits = {
        name: profiling.null_audit(read_table(spark, input_dir, name))
        for name in LOG_TABLES
    }
    return _union_with_source_column("log_name", audits)


def missingness_signal(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare booking and click rates between rows with and without a value, per log column."""
    log_df = read_table(spark, input_dir, "search_log")
    return profiling.outcomes_by_missingness(log_df.drop("gross_bookings_usd"))


def feature_finite_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that every feature value in the training and scoring tables is finite."""
    tables = _build_feature_tables(spark, input_dir)
    audits = {
        name: profiling.finite_audit(df, FEATURE_COLUMNS) for name, df in tables.items()
    }
    return _union_with_source_column("dataset", audits)


def feature_column_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact quartiles, minimum and maximum of every feature in the training table."""
    train_df = inputs.load_training_rows(spark, input_dir, spread_out=True)
    stats_df = profiling.column_stats(
        materialize(train_df.select(*FEATURE_COLUMNS)), FEATURE_COLUMNS
    )
    return stats_df.withColumnRenamed("column_name", "feature_name")


def feature_label_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correlate each feature with the relevance label to identify the strongest predictors."""
    train_df = inputs.load_training_rows(spark, input_dir)
    label_corr_df = profiling.correlations(
        train_df, [*FEATURE_COLUMNS, "score"]
    ).filter("col_a = 'score'")
    return label_corr_df.selectExpr(
        "col_b AS feature_name", "pair_count", "correlation"
    )


def train_scoring_shift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each feature between the training and scoring tables to detect training-serving skew.

    ``mean_shift`` is the difference in means, in units of the training standard deviation.
    """
    train_stats_df, scoring_stats_df = (
        profiling.column_spread(df, FEATURE_COLUMNS).toDF(
            "feature_name", f"{name}_mean", f"{name}_stddev"
        )
        for name, df in _build_feature_tables(spark, input_dir).items()
    )
    return train_stats_df.join(scoring_stats_df, "feature_name").selectExpr(
        "*", "try_divide(scoring_mean - train_mean, train_stddev) AS mean_shift"
    )
