"""Readers for the Parquet input tables, each a file or directory ``<input_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from searchrank.files import escape_glob
from searchrank.schema import TABLE_SCHEMAS


def get_table_path(base_dir: str, table_name: str) -> str:
    return f"{str(base_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(input_dir, table_name)
    )


def read_table_stream(
    spark: SparkSession, input_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table's existing and newly added Parquet files as a stream."""
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    escaped_dir = escape_glob(str(input_dir))
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(get_table_path(escaped_dir, f"{{{table_name}}}"))
