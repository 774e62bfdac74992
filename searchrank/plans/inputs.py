"""Loaders for derived inputs shared by many jobs, computed from the input tables and not saved."""

from pyspark.sql import DataFrame, SparkSession

from searchrank.cluster import materialize, spread
from searchrank.functions.labels import relevance_label
from searchrank.models.trees import TreeEnsemble
from searchrank.operators.feature_tables import (
    build_holdout_table,
    build_scoring_table,
    build_training_table,
)
from searchrank.operators.rates import compute_hotel_rates
from searchrank.operators.sampling import group_holdout_split
from searchrank.schema import ROW_KEYS
from searchrank.sources.ranking_text import read_records
from searchrank.sources.tables import read_table


def load_labelled_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the key columns and relevance ``label`` of each row in the search log."""
    log_df = read_table(spark, input_dir, "search_log")
    return log_df.select(*ROW_KEYS, relevance_label().alias("label"))


def load_hotel_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    return materialize(compute_hotel_rates(read_table(spark, input_dir, "search_log")))


def load_training_rows(
    spark: SparkSession, input_dir: str, spread_out: bool = False
) -> DataFrame:
    log_df = read_table(spark, input_dir, "search_log")
    training_df = build_training_table(log_df)
    return spread(training_df, log_df) if spread_out else training_df


def load_holdout_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    log_df = read_table(spark, input_dir, "search_log")
    return materialize(spread(build_holdout_table(log_df), log_df))


def load_scoring_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    return build_scoring_table(
        read_table(spark, input_dir, "scoring_log"), load_hotel_rates(spark, input_dir)
    )


def load_ranking_records(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_records(spread(read_table(spark, input_dir, "ranking_lines")))


def to_ranker_rows(records_df: DataFrame) -> DataFrame:
    """Map ranking records to the log's keys, with ``line_no`` as ``row_id`` and a null ``prop_id``."""
    return records_df.selectExpr(
        "line_no AS row_id", "srch_id", "bigint(NULL) AS prop_id", "label", "features"
    )


def load_split_ranking_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the ranking records and assign every ninth search to the 'valid' split."""
    return group_holdout_split(
        to_ranker_rows(materialize(load_ranking_records(spark, input_dir)))
    )


def load_saved_ranker(spark: SparkSession, input_dir: str) -> TreeEnsemble:
    return TreeEnsemble.from_table(read_table(spark, input_dir, "ranker_nodes"))
