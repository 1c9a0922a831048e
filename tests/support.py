"""Test helpers for building small DataFrames and comparing results regardless of row order."""

import re
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from siltgate.functions.times import parse_batch_name
from siltgate.queries.inputs import TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(number: int) -> datetime:
    """Return midnight on the given day of March 2025."""
    return datetime(2025, 3, number)


def folder_of(number: int) -> str:
    """Return the batch folder name for ``day(number)``."""
    return f"{day(number):%Y%m%d%H%M%S}"


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a DDL schema such as ``id bigint, name string``."""
    fields = dict(column.split() for column in schema.split(","))
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows],
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in fields.items()}),
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_landing_df(
    spark: SparkSession, batches: dict[tuple[int, str], list[tuple]]
) -> DataFrame:
    """Build a landing DataFrame from ``{(day, load type): [(id, name, age), ...]}``."""
    rows = [
        (*person, parse_batch_name(folder_of(day_num)), load_type, folder_of(day_num))
        for (day_num, load_type), people in batches.items()
        for person in people
    ]
    return make_df(spark, rows, TABLES["landing_rows"])


def make_people(ids: Iterable[int], age: int = 30) -> list[tuple]:
    """Return one valid ``(id, name, age)`` row per id."""
    return [(person_id, "Ann", age) for person_id in ids]


def bag(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, rounding floats and converting lists to tuples."""

    def normalize(value):
        if isinstance(value, float):
            return round(value, 9)
        return (
            tuple(map(normalize, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(normalize, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir``; return column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def get_final_plan(rows: DataFrame, mode: str = "simple") -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    rows.collect()
    with redirect_stdout(StringIO()) as output:
        rows.explain(mode)
    return output.getvalue().split("== Initial Plan ==")[0]


def exchanged_rows(rows: DataFrame) -> float:
    """Return the number of rows the query shuffles or broadcasts."""
    counts = re.findall(
        r"QueryStage .*rowCount=([0-9.E+]+)", get_final_plan(rows, "formatted")
    )
    return sum(map(float, counts))
