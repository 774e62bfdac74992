"""Test helpers for comparing tables, running DuckDB queries and reading job output."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from searchrank.schema import TABLE_SCHEMAS
from searchrank.session import session_settings


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run DuckDB SQL with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(sql))


def run_sql_to_pandas(data_dir: str | Path, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    scalar_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in scalar_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)

    for name in actual.column_names:
        actual_col, expected_col = (
            table[name].combine_chunks() for table in (actual, expected)
        )
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths() == expected_col.value_lengths(), name
            actual_col, expected_col = actual_col.flatten(), expected_col.flatten()
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), name
            actual_col, expected_col = (
                array.to_numpy(zero_copy_only=False)
                for array in (actual_col, expected_col)
            )
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def to_arrow_table(name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of input table ``name``; missing columns are null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(TABLE_SCHEMAS[name]))


def write_table(data_dir: Path, name: str, records: Iterable[Mapping]) -> None:
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(name, records), data_dir / f"{name}.parquet")


def make_line_records(lines: Sequence[str]) -> list[dict]:
    return [
        {"line_no": line_no, "line_text": line} for line_no, line in enumerate(lines, 1)
    ]


def read_output_lines(output_dir: Path, header: str | None = None) -> list[str]:
    """Read all part files in name order, checking and dropping each file's ``header`` if given."""
    lines = []
    for part_file in sorted(output_dir.glob("part-*")):
        part_lines = part_file.read_bytes().decode().split("\n")[:-1]
        if header is not None:
            assert part_lines.pop(0) == header
        lines += part_lines
    return lines


def read_report(output_dir: Path, name: str) -> dict:
    return json.loads((output_dir / "reports" / f"{name}.json").read_text())


def assert_submission(output_dir: Path, ranked_pdf: pd.DataFrame) -> None:
    """Assert that each search is ranked by descending prediction and written in that order."""
    sorted_pdf = ranked_pdf.sort_values(
        ["srch_id", "prediction", "prop_id", "row_id"],
        ascending=[True, False, True, True],
    )
    assert (
        sorted_pdf.rank_no.tolist()
        == (sorted_pdf.groupby("srch_id").cumcount() + 1).tolist()
    )
    expected = [
        f"{search_id},{hotel_id}"
        for search_id, hotel_id in zip(sorted_pdf.srch_id, sorted_pdf.prop_id)
    ]
    assert (
        read_output_lines(output_dir / "submission.csv", header="srch_id,prop_id")
        == expected
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every query run in the block, including checkpoints.

    The yielded list is populated when the block exits.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        count = status_store.executionsCount()
        return (
            status_store.executionsList(count - 1, 1).head().executionId()
            if count
            else -1
        )

    previous_id = get_latest_execution_id()
    # Disable AQE because adaptive plans list their operators twice and out of order.
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield plans
    executions = map(
        status_store.execution, range(previous_id + 1, get_latest_execution_id() + 1)
    )
    plans += [
        entry.get().physicalPlanDescription()
        for entry in executions
        if entry.isDefined()
    ]
