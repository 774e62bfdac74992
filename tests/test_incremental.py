"""Tests that streaming and merge results are unaffected by batching, replays and restarts."""

import math
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from searchrank import streaming
from searchrank.operators.reshape import create_local_dataframe
from searchrank.plans import merges
from searchrank.schema import BIGINT, STRING, build_schema
from searchrank.session import session_settings
from searchrank.sources.versioned import AppendTable, KeyedTable
from tests.support import write_table

INJECTED_FAILURE_MESSAGE = "stopped on purpose"

STREAMED_TABLES = {
    streaming.stream_log_ingest: ["log_lines"],
    streaming.stream_hotel_rates: ["search_log"],
    streaming.stream_daily_positions: ["search_log"],
    streaming.stream_search_outcomes: ["search_log"],
    streaming.stream_scoring_features: ["scoring_log"],
    streaming.stream_top5_ranking: ["scoring_log"],
    streaming.stream_trial_ndcg: ["search_log", "trial_scores"],
}


def prepare_incremental_inputs(
    source_dir: str, target_dir: Path, incremental_tables: list[str]
) -> dict[str, pa.Table]:
    """Copy the inputs, leaving ``incremental_tables`` as empty directories; return their rows."""
    shutil.copytree(
        source_dir,
        target_dir,
        ignore=lambda *_: [f"{name}.parquet" for name in incremental_tables],
    )
    for name in incremental_tables:
        (target_dir / f"{name}.parquet").mkdir()
    return {
        name: pq.read_table(f"{source_dir}/{name}.parquet")
        for name in incremental_tables
    }


def inject_write_failure(monkeypatch, failing_batch_id: int, after_write: bool) -> None:
    original_append = AppendTable.append

    def failing_append(table, batch_id, df):
        if batch_id != failing_batch_id or after_write:
            original_append(table, batch_id, df)
        if batch_id == failing_batch_id:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    monkeypatch.setattr(AppendTable, "append", failing_append)


def test_trial_ndcg_handles_null_keys_duplicates_and_unmatched_rows(spark, tmp_path):
    impressions = [
        (1, 1, 1, 0),
        (2, 1, 2, 1),
        (2, 1, 2, 1),
        (3, 1, None, 0),
        (4, None, 1, 1),
    ]
    impressions += [(None, 2, 1, 1), (5, 3, 1, 0)]
    scores = [
        ("a", 1, 2, 0.1),
        ("a", 1, 2, 0.9),
        ("a", 1, 1, 0.5),
        ("b", 1, 2, math.nan),
    ]
    scores += [
        ("a", None, 1, 1.0),
        ("a", 2, 1, 1.0),
        ("a", 3, None, 1.0),
        ("a", 4, 1, 1.0),
    ]
    for name, columns, rows in (
        ("search_log", ("row_id", "srch_id", "prop_id", "click_bool"), impressions),
        (
            "trial_scores",
            ("trial", "srch_id", "prop_id", "prediction"),
            [*scores, (None, 1, 9, 1)],
        ),
    ):
        write_table(tmp_path, name, (dict(zip(columns, row)) for row in rows))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        result_df = streaming.stream_trial_ndcg(spark, str(tmp_path))
    assert sorted(map(tuple, result_df.collect())) == [
        ("a", 1, 4, 3, pytest.approx(1.0)),
        ("a", 3, 1, 0, 0.0),
        ("b", 1, 4, 0, pytest.approx(0.5)),
    ]


def test_keyed_table_stores_deltas_and_periodic_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "FIRST_SNAPSHOT", 4)
    schema = build_schema(key=BIGINT, value=STRING)
    expected = {}
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    assert table.read().isEmpty()
    for batch_id, keys in enumerate([(1, 2, 3), (2,), (2, 4), (), (5,), (1, 5)]):
        changes = {key: f"batch {batch_id}" if key != 4 else None for key in keys}
        table.upsert(batch_id, create_local_dataframe(spark, changes.items(), schema))
        table.upsert(batch_id, create_local_dataframe(spark, [(1, "replayed")], schema))
        expected |= changes
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    assert [table.batches.read([batch_id]).count() for batch_id in range(6)] == [
        3,
        1,
        2,
        0,
        5,
        2,
    ]
    with pytest.raises(ValueError, match="expects batch 6"):
        table.upsert(9, table.read())
