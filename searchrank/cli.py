"""Command-line interface to list jobs, import input tables, and run jobs on tables or files."""

import argparse
import ast
import dataclasses
import inspect
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from searchrank.catalog import FILE_COMMANDS, JOBS, Job, get_job_summary
from searchrank.files import publishing
from searchrank.plans.ingest import import_files
from searchrank.schema import TABLE_SCHEMAS
from searchrank.session import build_session
from searchrank.sources.csv_files import write_csv


def _assignment(argument: str) -> tuple[str, str]:
    name, separator, value = argument.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {argument!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    spark_parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)

    parser = argparse.ArgumentParser(prog="searchrank", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    import_parser = commands.add_parser(
        "import", parents=[spark_parser], help="store files as an input table"
    )
    import_parser.add_argument("table", choices=TABLE_SCHEMAS)
    import_parser.add_argument(
        "source", help="a CSV or text file, a folder of them, or a pattern"
    )
    import_parser.add_argument(
        "--into", required=True, metavar="DIR", help="folder of input tables"
    )

    run_parser = commands.add_parser("run", parents=[spark_parser], help="run a job")
    run_parser.add_argument("job", help="a name from the list command")
    run_parser.add_argument(
        "--input", required=True, metavar="DIR", help="folder of input tables"
    )
    run_parser.add_argument(
        "--output", metavar="DIR", help="folder for what the job stores"
    )
    run_parser.add_argument(
        "--save", metavar="PATH", help="write the result: CSV if *.csv, else Parquet"
    )
    run_parser.add_argument(
        "--set", help="a parameter of the job or of its model", **key_value_kwargs
    )

    for name, job in FILE_COMMANDS.items():
        file_parser = commands.add_parser(
            name, parents=[spark_parser], help=get_job_summary(job)
        )
        for path_param in _get_path_parameters(job):
            file_parser.add_argument(path_param)
        file_parser.add_argument(
            "--output", required=True, metavar="DIR", help="folder for results"
        )
        file_parser.add_argument(
            "--set", help="a parameter of the model", **key_value_kwargs
        )
    return parser


def _get_path_parameters(job: Job) -> list[str]:
    return [
        name for name in inspect.signature(job).parameters if name.endswith("_path")
    ]


def _parse_literal(value: str) -> object:
    try:
        return ast.literal_eval(
            value.capitalize() if value in ("true", "false") else value
        )
    except (ValueError, SyntaxError):
        return value


def build_job_arguments(
    job: Job, output_dir: str | None, overrides: dict[str, str]
) -> dict[str, object]:
    """Build the keyword arguments for ``job``, merging model overrides into its default settings."""
    parameters = dict(inspect.signature(job).parameters)
    kwargs = {name: _parse_literal(value) for name, value in overrides.items()}
    if output_dir:
        if "output_dir" not in parameters:
            raise ValueError(
                f"{job.__name__} stores nothing; use --save to keep its result"
            )
        kwargs["output_dir"] = output_dir

    job_params = set(parameters) - {
        "spark",
        "input_dir",
        "settings",
        *_get_path_parameters(job),
    }
    default_settings = (
        parameters["settings"].default if "settings" in parameters else None
    )
    model_params = (
        {field.name for field in dataclasses.fields(default_settings)}
        if default_settings
        else set()
    )
    if unknown_params := kwargs.keys() - job_params - model_params:
        choices = (
            ", ".join(sorted((job_params | model_params) - {"output_dir"})) or "none"
        )
        raise ValueError(
            f"{job.__name__} has no parameter {min(unknown_params)}; it has: {choices}"
        )
    if default_settings:
        model_overrides = {
            name: kwargs.pop(name) for name in model_params & kwargs.keys()
        }
        kwargs["settings"] = dataclasses.replace(default_settings, **model_overrides)
    return kwargs


def _output_result(result: DataFrame, path: str | None) -> None:
    if path is None:
        result.show()
    elif path.endswith(".csv"):
        write_csv(result, path)
    else:
        with publishing(result.sparkSession, path) as staging_path:
            result.write.parquet(staging_path)


def _run_job(
    parser: argparse.ArgumentParser,
    args: argparse.Namespace,
    job: Job,
    input_paths: Sequence[str],
) -> DataFrame:
    try:
        job_kwargs = build_job_arguments(job, args.output, dict(args.set))
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    return job(build_session(args.master, dict(args.conf)), *input_paths, **job_kwargs)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("searchrank").setLevel(logging.INFO)

    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:30}{get_job_summary(job)}")
    elif args.command == "import":
        spark = build_session(args.master, dict(args.conf))
        imported_df = import_files(spark, args.table, args.source, args.into)
        print(f"imported {imported_df.count()} rows as {args.table}")
    elif args.command in FILE_COMMANDS:
        job = FILE_COMMANDS[args.command]
        _run_job(
            parser,
            args,
            job,
            [getattr(args, name) for name in _get_path_parameters(job)],
        ).show()
    elif args.job in jobs:
        _output_result(_run_job(parser, args, jobs[args.job], [args.input]), args.save)
    else:
        parser.error(f"there is no job {args.job}; see the list command")
