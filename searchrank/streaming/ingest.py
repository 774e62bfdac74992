"""Streaming ingestion of raw log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchrank.cluster import run_together
from searchrank.sources import log_text
from searchrank.sources.output import OutputStore
from searchrank.sources.tables import read_table_stream
from searchrank.sources.versioned import AppendTable
from searchrank.streaming.batches import FILES_PER_BATCH, process_available_batches

_LINE_COUNT_CONDITIONS = {
    "good_rows": "status = 'good'",
    "skipped_lines": "status = 'skipped'",
    "broken_lines": "status NOT IN ('good', 'skipped')",
    "bookings": "status = 'good' AND booking_bool = 1",
}


def _aggregate_file_stats(judged: DataFrame) -> DataFrame:
    grouped_by_file = log_text.with_typed_fields(judged).groupBy("file_name")
    return grouped_by_file.agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in _LINE_COUNT_CONDITIONS.items()
        ),
        F.expr("max(if(status = 'good', date_time, NULL)) AS latest_time"),
    )


def stream_log_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append incoming CSV lines to the typed log or quarantine table and return per-file stats."""
    output = OutputStore(spark, output_dir)
    validated_df = log_text.judge_lines(
        read_table_stream(spark, input_dir, "log_lines", files_per_batch)
    )
    log_table, quarantine_table, stats_table = (
        AppendTable(spark, output.path(name), transform(validated_df).schema)
        for name, transform in (
            ("delivered_log", log_text.good_rows),
            ("log_quarantine", log_text.rejected_lines),
            ("file_tallies", _aggregate_file_stats),
        )
    )

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        run_together(
            spark,
            lambda: log_table.append(batch_id, log_text.good_rows(batch_df)),
            lambda: quarantine_table.append(
                batch_id, log_text.rejected_lines(batch_df)
            ),
            lambda: stats_table.append(batch_id, _aggregate_file_stats(batch_df)),
        )

    process_available_batches(validated_df, output, "log_ingest", write_batch)
    totals = (F.sum(name).alias(name) for name in _LINE_COUNT_CONDITIONS)
    latest_time = F.max("latest_time").alias("latest_time")
    return stats_table.read().groupBy("file_name").agg(*totals, latest_time)
