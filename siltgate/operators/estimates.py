"""Sketch- and sample-based estimates whose memory use and shuffle size do not grow with the data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    rand,
    row_number,
    spark_partition_id,
    to_date,
    trunc,
)

from siltgate.batches import BATCH_COLUMNS
from siltgate.functions.times import seconds_between
from siltgate.operators.landing import aggregate_per_batch, with_batch_details
from siltgate.operators.rules import Rule, is_invalid

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14

# A top-k sketch tracking n items has an error below 2.5 / n of the row count. Spark caps n at a million.
_LEAST_TRACKED, _MOST_TRACKED = 5_000, 1_000_000

# Top-k sketches are large, so they are pre-aggregated into this many groups before the final merge.
_MERGE_GROUPS = 256


def estimate_distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each batch's row count and its approximate per-batch and cumulative distinct key counts."""
    # This unpartitioned window only processes one sketch per batch.
    cumulative_sketch = hll_union_agg("_sketch").over(Window.orderBy("folder"))
    sketch = hll_sketch_agg(key, _HLL_BITS)
    return aggregate_per_batch(
        df, count("*").alias("row_count"), sketch.alias("_sketch")
    ).select(
        *BATCH_COLUMNS,
        "row_count",
        hll_sketch_estimate("_sketch").alias("batch_ids"),
        hll_sketch_estimate(cumulative_sketch).alias("ids_so_far"),
    )


def estimate_version_lifetimes(
    history_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate lifetime percentiles of closed versions, grouped by start week."""
    lifetime = seconds_between(col("start_at"), col("end_at"))
    quantiles = percentile_approx(
        lifetime, [percentile / 100 for percentile in percentiles], 1_000
    )
    return (
        history_df.filter(col("end_at") > col("start_at"))
        .groupBy(trunc(to_date("start_at"), "week").alias("start_week"))
        .agg(
            count("*").alias("versions"),
            *(
                quantiles[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Estimate the counts of each column's non-null values that occur in at least ``share`` of rows.

    Values with a frequency as low as 75% of ``share`` may also be returned; the sketch is sized so
    that this margin covers its error. Raises ``ValueError`` if ``share`` is above 1 or too small
    for the largest supported sketch.
    """
    if not 10 / _MOST_TRACKED <= share <= 1:
        raise ValueError(
            f"The share must be from {10 / _MOST_TRACKED} to 1, not {share}"
        )
    max_items_tracked = max(_LEAST_TRACKED, round(10 / share))
    min_share = 0.75 * share
    strings_df = df.select(*(col(name).cast("string") for name in columns))
    sketches_df = (
        strings_df.unpivot([], None, "column_name", "value")
        .withColumn("_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("column_name", "_group")
        .agg(
            count("*").alias("_rows"),
            expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "_sketch"
            ),
        )
        .groupBy("column_name")
        .agg(
            F.sum("_rows").alias("_rows"),
            expr(f"approx_top_k_combine(_sketch, {max_items_tracked})").alias(
                "_sketch"
            ),
        )
    )
    top_k = expr(f"approx_top_k_estimate(_sketch, {math.ceil(2 / min_share)})")
    return (
        sketches_df.select("column_name", "_rows", inline(top_k))
        .filter(col("item").isNotNull() & (col("count") >= col("_rows") * min_share))
        .select(
            "column_name",
            col("item").alias("frequent_value"),
            col("count").alias("estimated_rows"),
        )
    )


def estimate_invalid_rate(
    df: DataFrame, rules: Sequence[Rule], sample_size: int, seed: int = 0
) -> DataFrame:
    """Estimate each batch's invalid rate from a uniform sample of ``sample_size`` rows (all if fewer).

    Uses bottom-k sampling: each row gets a random number and the lowest numbers form the sample.
    Only candidate rows are shuffled, and only sampled rows are validated.
    """
    batch_sizes = [
        row.asDict()
        for row in aggregate_per_batch(df, count("*").alias("total_rows")).collect()
    ]
    # Oversample by twelve standard deviations so that, in practice, there are always enough candidates.
    expected_candidates = (6 + math.sqrt(sample_size + 36)) ** 2
    sample_window = Window.partitionBy(*BATCH_COLUMNS).orderBy("_draw")
    return (
        with_batch_details(df, batch_sizes, "total_rows bigint")
        .withColumn("_draw", rand(seed))
        .filter(col("_draw") * col("total_rows") < expected_candidates)
        .withColumn("_rank", row_number().over(sample_window))
        .filter(col("_rank") <= sample_size)
        .groupBy(*BATCH_COLUMNS, "total_rows")
        .agg(
            count("*").alias("sample_rows"),
            (count_if(is_invalid(rules)) / count("*")).alias("estimated_rate"),
        )
    )
