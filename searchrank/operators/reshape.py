"""Helpers for unpivoting wide tables and creating small DataFrames from local results."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from searchrank.functions.fragments import double_array, is_finite


def get_float_columns(df: DataFrame) -> list[str]:
    """Return the names of the floating-point columns, which can hold NaN and infinity."""
    return [name for name, dtype in df.dtypes if dtype in ("double", "float")]


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local records, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def unpivot_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one ``(column_no, value)`` row per finite value; ``column_no`` indexes ``columns``."""
    long_df = df.selectExpr(
        f"posexplode({double_array(columns)}) AS (column_no, value)"
    )
    return long_df.where(is_finite("value"))
