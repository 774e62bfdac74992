"""Running outcome counts for keys whose cardinality is low enough for Spark's state store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from searchrank.operators.rates import aggregate_outcome_counts, add_rate_percentages
from searchrank.sources.output import OutputStore
from searchrank.sources.tables import read_table_stream
from searchrank.sources.versioned import KeyedTable
from searchrank.streaming.batches import FILES_PER_BATCH, process_available_batches


def _upsert_running_totals(
    totals_df: DataFrame, keys: Sequence[str], output: OutputStore, table_name: str
) -> DataFrame:
    table = KeyedTable(output.spark, output.path(table_name), totals_df.schema, keys)
    process_available_batches(totals_df, output, table_name, table.upsert)
    return table.read()


def stream_hotel_rates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each hotel's counts and rates as log rows arrive."""
    log_df = read_table_stream(spark, input_dir, "search_log", files_per_batch)
    rates_df = add_rate_percentages(aggregate_outcome_counts(log_df, ["prop_id"]))
    return _upsert_running_totals(
        rates_df, ["prop_id"], OutputStore(spark, output_dir), "hotel_rates"
    )


def stream_daily_positions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count impressions, bookings and clicks per event date and position, including late rows."""
    log_df = read_table_stream(spark, input_dir, "search_log", files_per_batch)
    dated_df = log_df.filter("date_time IS NOT NULL").selectExpr(
        "*", "date(date_time) AS search_date"
    )
    keys = ["search_date", "position"]
    counts_df = aggregate_outcome_counts(dated_df, keys)
    return _upsert_running_totals(
        counts_df, keys, OutputStore(spark, output_dir), "daily_positions"
    )
