"""Read and write CSV files with a header, used to exchange tables with other tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from searchrank.files import publishing

_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {
    **_WRITE_OPTIONS,
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "nullValue": "NULL",
    "nanValue": "nan",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of ``schema`` by header name, failing on malformed values.

    Extra columns, such as the unnamed index column that pandas writes, are dropped.
    """
    header = spark.read.csv(path, header=True).columns
    if missing_columns := [name for name in schema.names if name not in header]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    column_types = {field.name: field.dataType for field in schema}
    file_schema = StructType(
        [StructField(name, column_types.get(name, StringType())) for name in header]
    )
    return (
        spark.read.options(**_READ_OPTIONS)
        .csv(path, schema=file_schema)
        .select(schema.names)
    )


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV part files, each with a header, and return the data read back."""
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    formatted_df = df.withColumns(
        {name: df[name].cast("string") for name in timestamp_columns}
    )
    with publishing(df.sparkSession, path) as staging_path:
        formatted_df.write.options(**_WRITE_OPTIONS).csv(staging_path)
    reader = df.sparkSession.read.options(**_READ_OPTIONS)
    if any(dtype == "string" for _, dtype in df.dtypes):
        # Strings may contain newlines or the literal "NULL", so read only empty fields as null.
        reader = reader.options(multiLine="true", lineSep="\n", nullValue="\0")
    return reader.csv(path, schema=df.schema)


def write_submission(sorted_df: DataFrame, path: str) -> None:
    """Write ``srch_id,prop_id`` of rows that are sorted by search, each one's best hotel first."""
    write_csv(sorted_df.select("srch_id", "prop_id"), path)
