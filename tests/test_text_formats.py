"""Test input parsing, output formatting and lossless round trips for text and CSV files."""

import gzip
import math
from datetime import datetime
from itertools import product

import pytest

from searchrank.operators.reshape import create_local_dataframe
from searchrank.plans import features
from searchrank.plans.features_sql import SCORING_TABLE, TRAINING_TABLE
from searchrank.schema import BIGINT, DOUBLE, build_schema
from searchrank.sources.csv_files import read_csv, write_csv
from searchrank.sources.score_text import format_score
from searchrank.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    run_sql,
)

RECORD_SCHEMA = "srch_id bigint, label int, features array<double>"
REQUIRED_FIELD_VALUES = {
    "srch_id": 1,
    "prop_id": 2,
    "position": 3,
    "click_bool": 0,
    "booking_bool": 0,
}


def parse_record(line: str) -> tuple[int, int, list[float]]:
    label, qid, *pairs = line.split(" ")
    values = {
        int(index): float(value) for index, value in (pair.split(":") for pair in pairs)
    }
    assert list(values) == sorted(values) and all(values.values())
    return (
        int(label),
        int(qid.removeprefix("qid:")),
        [values.get(index, 0.0) for index in range(1, 26)],
    )


def test_score_format_matches_printf(spark):
    scores = [0.2578125, 0.2734375, -1e-9, 1234567.5, 1e20, 0.0000015]
    lines_df = create_local_dataframe(spark, zip(scores), "prediction double").select(
        format_score()
    )
    assert [line for (line,) in lines_df.collect()] == [
        f"{score:f}" for score in scores
    ]


def test_training_csv_reads_identically_in_reference_engine(spark, odd_dir, tmp_path):
    features_df = features.train_features(spark, odd_dir, str(tmp_path))
    part_files_glob = f"{tmp_path}/train_features.csv/*.csv"
    read_csv_sql = f"FROM read_csv('{part_files_glob}', header=true, columns={dict(features_df.dtypes)})"
    assert_same_rows(run_sql(odd_dir, read_csv_sql), run_sql(odd_dir, TRAINING_TABLE))


def test_csv_round_trips_special_values_and_never_overwrites(spark, tmp_path):
    records = [
        (1, math.nan, datetime(2024, 3, 31, 2, 30)),
        (2, -math.inf, datetime(2024, 12, 31, 23, 59, 59, 123456)),
        (3, math.inf, datetime(1500, 1, 1)),
        (2**63 - 1, None, None),
    ]
    df = create_local_dataframe(spark, records, "id bigint, x double, at timestamp_ntz")
    path = str(tmp_path / "table.csv")
    assert_same_rows(write_csv(df, path), df)
    with pytest.raises(FileExistsError):
        write_csv(df.limit(1), path)
    assert_same_rows(read_csv(spark, path, df.schema), df)


def test_read_csv_resolves_columns_by_header_and_drops_index_column(spark, tmp_path):
    path = tmp_path / "indexed.csv"
    path.write_text(",price,id\n0,NULL,7\n1,inf,8\n2,,9\n")
    df = read_csv(spark, str(path), build_schema(id=BIGINT, price=DOUBLE))
    assert [tuple(row) for row in df.collect()] == [(7, None), (8, math.inf), (9, None)]
    with pytest.raises(ValueError, match="lacks the columns stars"):
        read_csv(spark, str(path), build_schema(stars=DOUBLE))


def test_csv_round_trips_strings(spark, tmp_path):
    texts = [
        " a ",
        "end\r",
        "two\r\nlines\n",
        'a "b", c\\',
        "\t",
        "",
        None,
        "NULL",
        "#é",
    ]
    df = create_local_dataframe(
        spark, enumerate(texts), "line_no bigint, line_text string"
    )
    assert_same_rows(write_csv(df, str(tmp_path / "lines.csv")), df)
