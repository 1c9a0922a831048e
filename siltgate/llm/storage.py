"""Helpers for materializing the corpus operators' intermediate tables."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from siltgate.session import get_shared_dir
from siltgate.sources.location import Location

MAX_BROADCAST_ROWS = 2_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield the URI of a temporary folder in shared storage, and delete the folder on exit."""
    with Location(spark, get_shared_dir(spark)).staging() as folder:
        yield folder.uri


def store(df: DataFrame, folder: str = "") -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage so that it survives executor loss."""
    spark = df.sparkSession
    path = f"{folder or get_shared_dir(spark)}/{_generate_unique_name()}"
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def store_bucketed(df: DataFrame, key: str, folder: str = "") -> DataFrame:
    """Like ``store``, but bucketed by ``key`` to avoid a shuffle when grouping or joining on it.

    Each task writes one file per bucket it has rows for, so the input should be small or already
    partitioned by the key.
    """
    spark = df.sparkSession
    table_name = _generate_unique_name()
    path = f"{folder or get_shared_dir(spark)}/{table_name}"
    writer = df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key)
    # These rows are large and unique, so dictionary encoding would only add overhead.
    writer = writer.option("parquet.enable.dictionary", False)
    with _shuffle_cleanup_enabled(spark):
        writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")
    bucketed_df = spark.table(table_name)
    # Bucketing metadata requires a catalog table. The DataFrame keeps it and the files after DROP.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count bound ``max_rows`` allows it."""
    return broadcast(df) if max_rows <= MAX_BROADCAST_ROWS else df


def _generate_unique_name() -> str:
    return f"siltgate_{uuid.uuid4().hex}"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after writes, limiting disk use to one step."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
