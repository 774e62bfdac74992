"""Tests for the command-line interface."""

import pytest

from searchrank.catalog import JOBS
from searchrank.cli import main
from searchrank.plans.features_sql import SCORING_TABLE
from tests.support import read_output_lines


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["no_such_job"], "there is no job"),
        (["log_preview", "--set", "colour=red"], "no parameter colour; it has: rows"),
        (["log_preview", "--set", "rows"], "expected NAME=VALUE"),
        (["log_preview", "--output", "out"], "stores nothing"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--input", "tables"])
    assert complaint in capsys.readouterr().err


def test_run_prints_result_or_saves_csv(spark, tiny_dir, tmp_path, capsys):
    main(["run", "class_counts", "--input", tiny_dir])
    assert "booking_bool" in capsys.readouterr().out
    main(
        [
            "run",
            "class_counts",
            "--input",
            tiny_dir,
            "--save",
            str(tmp_path / "counts.csv"),
        ]
    )
    assert (
        len(
            read_output_lines(
                tmp_path / "counts.csv", header="flag,flag_value,row_count"
            )
        )
        == 4
    )
