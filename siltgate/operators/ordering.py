"""Global row numbers and running totals without a single-partition window.

The table is range-partitioned, sorted and materialized. Only one total per partition is collected
to the driver, and each row is then offset by the sum of the preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from siltgate.functions.literals import typed_literal
from siltgate.session import pin

# monotonically_increasing_id() stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Prepend a column of consecutive, 1-based row numbers ordered by ``order_by``."""
    sorted_df, offset = _range_partition_with_offsets(df, order_by, lit(1))
    return sorted_df.select(
        (offset + col("_position") + 1).alias(output_col), *df.columns
    )


def add_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` up to and including the current row."""
    sorted_df, offset = _range_partition_with_offsets(df, order_by, col(value_col))
    local_running_total = F.sum(value_col).over(
        Window.partitionBy("_range").orderBy("_position")
    )
    return sorted_df.select(
        *df.columns, (offset + local_running_total).alias(output_col)
    )


def _range_partition_with_offsets(
    df: DataFrame, order_by: Sequence[str | Column], value: Column
) -> tuple[DataFrame, Column]:
    """Return the sorted rows and an expression for the sum of ``value`` over preceding partitions.

    Adds ``_range`` (the partition ID) and ``_position`` (the row's index within its partition).
    """
    # Break ties by source partition ID so rows with equal sort keys can span range partitions.
    sorted_df = pin(
        df.withColumn("_source", spark_partition_id())
        .orderBy(*order_by, "_source")
        .select(
            *df.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().bitwiseAND(_POSITION_MASK).alias("_position"),
        )
    )
    partition_totals = dict(sorted_df.groupBy("_range").agg(F.sum(value)).collect())
    ordered_totals = (
        partition_totals.get(i, 0) for i in range(max(partition_totals, default=0))
    )
    offsets = typed_literal(
        list(accumulate(ordered_totals, initial=0)), "array<bigint>"
    )
    return sorted_df, get(offsets, col("_range"))
