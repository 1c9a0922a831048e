"""Data quality gate that rejects batches with too many invalid rows or duplicate merge keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from siltgate.batches import BATCH_COLUMNS, FULL, Batch, BatchCounts, Status
from siltgate.operators.landing import filter_batch_folders, aggregate_per_batch
from siltgate.operators.rules import Rule, is_invalid
from siltgate.session import small_tasks

# Maximum fraction of invalid rows a batch can contain and still be loaded.
DEFAULT_THRESHOLD = 0.10


def invalid_rate() -> Column:
    """Return ``invalid_rows / total_rows``, or 0.0 when there are no rows."""
    return coalesce(try_divide("invalid_rows", "total_rows"), lit(0.0))


def validity_counts(rules: Sequence[Rule]) -> list[Column]:
    """Return aggregate expressions for ``total_rows`` and ``invalid_rows``."""
    return [
        count("*").alias("total_rows"),
        count_if(is_invalid(rules)).alias("invalid_rows"),
    ]


def aggregate_batch_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute ``total_rows`` and ``invalid_rows`` per batch, excluding non-batch folders."""
    return aggregate_per_batch(df, *validity_counts(rules))


def collect_batch_counts(
    df: DataFrame, rules: Sequence[Rule]
) -> dict[Batch, BatchCounts]:
    """Collect each batch's row counts to the driver, in load order."""
    counts_by_batch = {
        Batch(row.folder, row.load_type): BatchCounts(row.total_rows, row.invalid_rows)
        for row in aggregate_batch_counts(df, rules).collect()
    }
    return dict(sorted(counts_by_batch.items()))


def list_passing_batches(
    df: DataFrame, rules: Sequence[Rule], threshold: float
) -> list[Batch]:
    """Return the batches whose invalid rate is within the threshold, in load order."""
    return [
        batch
        for batch, counts in collect_batch_counts(df, rules).items()
        if counts.passes(threshold)
    ]


def gate_decisions(
    counts_df: DataFrame, expected_df: DataFrame, threshold: float
) -> DataFrame:
    """Return the gate decision for each batch, including expected batches with no rows."""
    totals_df = (
        counts_df.unionByName(
            expected_df.select(*BATCH_COLUMNS), allowMissingColumns=True
        )
        .groupBy(*BATCH_COLUMNS)
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("total_rows", "invalid_rows")
            )
        )
    )
    return totals_df.select(
        *BATCH_COLUMNS,
        "total_rows",
        (col("total_rows") - col("invalid_rows")).alias("valid_rows"),
        col("invalid_rows").alias("quarantined_rows"),
        invalid_rate().alias("quarantine_rate"),
        (invalid_rate() > threshold).alias("stopped"),
    )


def threshold_sweep(
    counts_df: DataFrame, threshold_percents: Sequence[int]
) -> DataFrame:
    """Count the batches and valid rows each candidate threshold would block, per load type."""
    is_blocked = col("invalid_rows") * 100 > col("threshold_percent") * col(
        "total_rows"
    )
    blocked_valid_rows = when(
        is_blocked, col("total_rows") - col("invalid_rows")
    ).otherwise(0)
    return (
        counts_df.withColumn(
            "threshold_percent", explode(lit(list(threshold_percents)))
        )
        .groupBy("load_type", "threshold_percent")
        .agg(
            count("*").alias("batches"),
            count_if(is_blocked).alias("stopped_batches"),
            F.sum(blocked_valid_rows).alias("valid_rows_held"),
        )
    )


def evaluate_batches(
    df: DataFrame, rules: Sequence[Rule], keys: Sequence[str], threshold: float
) -> DataFrame:
    """Determine the load status each batch would receive, in a single scan.

    Returns ``status``, ``total_rows``, ``invalid_rows`` and ``fired`` (one violation count per
    rule). Only valid rows in merge batches are grouped by key; all other rows are reduced by
    partial aggregation before the shuffle.
    """
    merge_key = when((col("load_type") != FULL) & ~is_invalid(rules), struct(*keys))
    violations = {f"_fired_{i}": rule.fires() for i, rule in enumerate(rules)}
    key_counts_df = df.groupBy(*BATCH_COLUMNS, merge_key.alias("_key")).agg(
        *validity_counts(rules),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    )
    totals_df = aggregate_per_batch(
        key_counts_df,
        bool_or(col("_key").isNotNull() & (col("total_rows") > 1)).alias("_repeats"),
        F.sum("total_rows").alias("total_rows"),
        F.sum("invalid_rows").alias("invalid_rows"),
        array(*map(F.sum, violations)).cast("array<bigint>").alias("fired"),
    )
    status = (
        when(invalid_rate() > threshold, Status.OVER_THRESHOLD.value)
        .when(col("_repeats"), Status.REPEATED_IDS.value)
        .otherwise(Status.LOADED.value)
    )
    return totals_df.select(
        *BATCH_COLUMNS, status.alias("status"), "total_rows", "invalid_rows", "fired"
    )


def find_ambiguous_merges(df: DataFrame, keys: Sequence[str]) -> set[Batch]:
    """Return the batches that contain duplicate keys, excluding full loads."""
    duplicates_df = (
        df.filter(col("load_type") != FULL)
        .groupBy(*BATCH_COLUMNS, *keys)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > 1)
    )
    with small_tasks(df.sparkSession):
        return {
            Batch(*row)
            for row in duplicates_df.select("folder", "load_type").distinct().collect()
        }


def find_duplicate_keys(
    valid_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return each batch's duplicate keys with counts of rows, distinct variants and target rows."""
    key_counts_df = (
        valid_df.groupBy(*BATCH_COLUMNS, *keys, *value_cols)
        .agg(count("*").alias("_copies"))
        .groupBy(*BATCH_COLUMNS, *keys)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("variants"))
    )
    duplicates_df = filter_batch_folders(key_counts_df, having=col("row_count") > 1)
    target_counts_df = target_df.groupBy(*keys).agg(count("*").alias("bronze_rows"))
    return duplicates_df.join(target_counts_df, list(keys), "left").select(
        *duplicates_df.columns, zeroifnull("bronze_rows").alias("bronze_rows")
    )


def audit_folders(
    clean_df: DataFrame,
    errors_df: DataFrame,
    rules: Sequence[Rule],
    keys: Sequence[str],
) -> DataFrame:
    """Report counts and status (ready, stopped or merge would fail) per replicated folder."""
    key_counts_df = clean_df.groupBy("folder", *keys).agg(
        *validity_counts(rules), bool_or(col("load_type") == FULL).alias("_full")
    )
    grouped_by_folder = key_counts_df.unionByName(
        errors_df.groupBy("folder").agg(count("*").alias("_errors")),
        allowMissingColumns=True,
    ).groupBy("folder")
    totals_df = grouped_by_folder.agg(
        zeroifnull(F.sum("total_rows")).alias("clean_rows"),
        zeroifnull(F.sum("_errors")).alias("error_records"),
        count_if(col("total_rows") > 1).alias("repeated_ids"),
        zeroifnull(F.sum("invalid_rows")).alias("invalid_rows"),
        bool_or("_full").alias("_full"),
    )
    status = (
        when(col("clean_rows") == 0, "stopped")
        .when((col("repeated_ids") > 0) & ~col("_full"), "merge_would_fail")
        .otherwise("ready")
    )
    return totals_df.withColumn("status", status).drop("_full")
