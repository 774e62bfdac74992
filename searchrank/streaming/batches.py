"""Helpers for running a stream in checkpointed micro-batches."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchrank.session import session_settings
from searchrank.sources.output import OutputStore
from searchrank.sources.versioned import AppendTable, KeyedTable

FILES_PER_BATCH = 1000

_STATE_STORE_CONF = {
    # Keep unbounded state on disk, where a batch reads and writes only the keys it updates.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count, which is only a metric, costs a disk read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With this format, a stream-stream join needs one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def process_available_batches(
    stream_df: DataFrame,
    output: OutputStore,
    checkpoint_name: str,
    batch_handler: Callable[[int, DataFrame], object],
    output_mode: Literal["update", "append"] = "update",
    large_state: bool = False,
) -> None:
    """Call ``batch_handler`` with the ID and the new or updated rows of each available batch.

    After a failure the last batch is replayed with the same ID, so the handler must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize once: each action would recompute the batch, and state is only committed if
        # at least one action runs.
        batch_df.persist().count()
        try:
            batch_handler(batch_id, batch_df)
        finally:
            batch_df.unpersist()

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", output.path(f"checkpoints/{checkpoint_name}"))
        .trigger(availableNow=True)
    )
    with session_settings(output.spark, _STATE_STORE_CONF if large_state else {}):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_search_results(
    partial_aggs_table: AppendTable,
    results_table: KeyedTable,
    output: OutputStore,
    checkpoint_name: str,
    merge_partial_aggs: Callable[[DataFrame], DataFrame],
    emit_condition: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Upsert results for searches with new partial aggregates and return the full results table.

    Each batch contributes only a few partial aggregate rows per search, regardless of its size. The
    state store accumulates them by search, and ``merge_partial_aggs`` receives all of them for the
    updated searches only. If ``emit_condition`` is given, a search is held in state but not emitted
    until one of its rows satisfies it.
    """
    state_df = (
        partial_aggs_table.stream()
        .groupBy("srch_id")
        .agg(F.collect_list(F.struct("*")).alias("all"))
    )
    if emit_condition:
        state_df = state_df.filter(F.exists("all", emit_condition))

    def upsert_batch(batch_id: int, updated_df: DataFrame) -> None:
        results_table.upsert(
            batch_id, merge_partial_aggs(updated_df.select(F.inline("all")))
        )

    process_available_batches(
        state_df, output, checkpoint_name, upsert_batch, large_state=True
    )
    return results_table.read()
