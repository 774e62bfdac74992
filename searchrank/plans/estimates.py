"""Sketch-based approximations that accept a bounded error in exchange for a single log scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchrank.functions.labels import has_outcome
from searchrank.operators import sketches
from searchrank.operators.feature_tables import FILL_QUANTILES
from searchrank.operators.profiling import QUARTILES, box_plot_stats
from searchrank.operators.reshape import create_local_dataframe
from searchrank.sources.tables import read_table


def approx_fill_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the quantiles used to impute missing values, with a rank error of at most 0.1%."""
    probabilities = {
        name: [probability] for name, probability in FILL_QUANTILES.items()
    }
    estimates = sketches.approx_quantiles(
        read_table(spark, input_dir, "search_log"), probabilities
    )
    return create_local_dataframe(
        spark,
        [
            (name, FILL_QUANTILES[name], count, *values)
            for name, (count, values) in estimates.items()
        ],
        "column_name string, probability double, value_count bigint, fill_value double",
    )


def approx_boxplot_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile every numeric log column with approximate quartiles, whiskers and outlier counts."""
    log_df = read_table(spark, input_dir, "search_log")
    numeric_columns = [
        name
        for name in log_df.columns
        if name != "date_time" and not name.endswith("_id")
    ]
    return box_plot_stats(
        log_df,
        sketches.approx_quantiles(log_df, dict.fromkeys(numeric_columns, QUARTILES)),
    )


def approx_distinct_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct searches, booked searches and hotels per site."""
    booked_search_id = F.when(has_outcome("booked"), F.col("srch_id"))
    return (
        read_table(spark, input_dir, "search_log")
        .groupBy("site_id")
        .agg(
            F.count("*").alias("row_count"),
            sketches.approx_distinct("srch_id").alias("search_estimate"),
            sketches.approx_distinct(booked_search_id).alias("booked_search_estimate"),
            sketches.approx_distinct("prop_id").alias("hotel_estimate"),
        )
    )


def approx_hotel_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate how many hotels appear in both logs and how many are new at scoring time."""
    labelled_df = read_table(spark, input_dir, "search_log")
    unlabelled_df = read_table(spark, input_dir, "scoring_log")
    return sketches.approx_overlap(labelled_df, unlabelled_df, "prop_id").selectExpr(
        "in_left AS train_hotels",
        "in_right AS scoring_hotels",
        "in_both AS shared_hotels",
        "in_right - in_both AS new_hotels",
    )


def approx_frequent_hotels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find hotels that account for at least 0.2% of log rows, with estimated impression counts."""
    frequent_df = sketches.approx_frequent_items(
        read_table(spark, input_dir, "search_log"), "prop_id"
    )
    return frequent_df.withColumnRenamed("estimate", "impression_estimate")
