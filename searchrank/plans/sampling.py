"""Class balancing and validation splits for the search log."""

from pyspark.sql import DataFrame, SparkSession

from searchrank.cluster import spread
from searchrank.operators.cleaning import drop_price_outliers
from searchrank.operators.sampling import (
    SEARCHES_PER_CLASS,
    sample_balanced_searches,
    downsample_majority,
    assign_random_split,
    assign_search_splits,
)
from searchrank.operators.skew import skew_aware_join
from searchrank.schema import ROW_KEYS
from searchrank.sources.csv_files import write_csv
from searchrank.sources.output import OutputStore
from searchrank.sources.tables import read_table


def balanced_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sample_size: int = SEARCHES_PER_CLASS,
) -> DataFrame:
    """Write a sample of complete searches, half with exactly one booking and half with none."""
    log_df = read_table(spark, input_dir, "search_log")
    balanced_df = spread(sample_balanced_searches(log_df, sample_size), log_df)
    return write_csv(
        balanced_df, OutputStore(spark, output_dir).path("balanced_log.csv")
    )


def downsample_unbooked(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Balance the log at row level: keep all booked rows and sample as many unbooked rows."""
    sampled_df = downsample_majority(read_table(spark, input_dir, "search_log"))
    class_sizes = dict(sampled_df.groupBy("booking_bool").count().collect())
    output = OutputStore(spark, output_dir)
    output.report(
        "class_sizes", booked=class_sizes.get(1, 0), unbooked=class_sizes.get(0, 0)
    )
    return sampled_df


def random_row_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split the rows of the training table reproducibly into 67% 'train' and 33% 'test'."""
    keys_df = drop_price_outliers(read_table(spark, input_dir, "search_log")).select(
        *ROW_KEYS
    )
    return keys_df.withColumn("side", assign_random_split(keys_df))


def search_holdout_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hold out all rows of every ninth search in the log for validation."""
    keys_df = read_table(spark, input_dir, "search_log").select(*ROW_KEYS)
    return skew_aware_join(keys_df, assign_search_splits(keys_df), ["srch_id"]).select(
        *ROW_KEYS, "search_no", "side"
    )
