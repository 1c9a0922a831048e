"""Skew-resistant joins and row expansion for data with hot keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence


def join_per_key(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup with one row per key, using null-safe equality.

    ``lookup_df`` is usually aggregated by the same keys. A plain equi-join would then run in the
    aggregation's stage, where adaptive query execution cannot split a skewed partition. Null-safe
    keys force a separate shuffle on both sides, so the hot key is spread over many tasks, or
    ``lookup_df`` is broadcast if its runtime size allows. For the same reason, two consecutive
    joins of this kind must use different join keys.
    """
    key_aliases = {key: f"_key_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    if condition is not None:
        conditions.append(condition)
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases), reduce(and_, conditions), how
    )
    return joined_df.drop(*key_aliases.values())


def drop_superseded(
    df: DataFrame, updates: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Drop the rows whose key appears in ``updates`` with a higher ``version_col``."""
    latest_versions = updates.groupBy(*keys).agg(F.max(version_col).alias("_newest"))
    # Add the hash as a join key so that another join on the same keys cannot share this stage.
    join_inputs = (
        side.withColumn("_hash", F.hash(*keys)) for side in (df, latest_versions)
    )
    is_older = col(version_col) < col("_newest")
    return join_per_key(*join_inputs, [*keys, "_hash"], "left_anti", is_older).drop(
        "_hash"
    )


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Rows with more than ``chunk`` copies are split into chunks and repartitioned across tasks.
    """
    copies = col(count_col)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunked_df = (
        df.filter(copies > chunk)
        .withColumn("_made", explode(sequence(lit(0), copies - 1, lit(chunk))))
        .repartition(num_partitions, *df.columns, "_made")
        .withColumn(count_col, least(copies - col("_made"), lit(chunk)))
        .drop("_made")
    )
    return (
        df.filter(copies.between(1, chunk))
        .unionByName(chunked_df)
        .withColumn(count_col, explode(sequence(lit(1), copies)))
        .drop(count_col)
    )
