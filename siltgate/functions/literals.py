"""Convert small Python values to columns and DataFrames that evaluate without a Python worker."""

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import DataType, StructType


def typed_literal(value: Any, data_type: str | DataType) -> Column:
    """Convert a list, dict or None to a literal column of the given SQL type."""
    if value is None:
        return lit(None).cast(data_type)
    json_str = json.dumps(value, default=datetime.isoformat)
    return from_json(lit(json_str), data_type, {"mode": "FAILFAST"})


def sql_literal(value: Any) -> str:
    """Format a string, number, date, datetime, boolean or None as a Spark SQL literal."""
    match value:
        case None:
            return "NULL"
        case str():
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        case datetime():
            return f"TIMESTAMP '{value}'"
        case date():
            return f"DATE '{value}'"
        case float():
            return f"double('{value}')"
    return str(value)


def sql_identifier(column: str) -> str:
    """Quote a column name or nested field path as a Spark SQL identifier."""
    return ".".join(f"`{part}`" for part in column.split("."))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from rows already on the driver, such as one row per batch."""
    rows_array = typed_literal(list(rows), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(rows_array))


def to_struct_type(schema: str | StructType) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    null_struct = lit(None).cast(to_struct_type(schema)).alias("row")
    return spark.range(1).select(null_struct).select("row.*").limit(0)


def schema_to_ddl(df: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL string that a Spark reader accepts."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
