"""Queries that read, audit and maintain the silver history table (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession

from siltgate.operators import periods
from siltgate.operators.compare import reconcile
from siltgate.operators.identity import (
    find_connected_components,
    find_key_change_edges,
    with_group_id,
)
from siltgate.operators.summaries import get_most_changed_keys
from siltgate.plans.retention import erase_departed
from siltgate.queries.inputs import KEYS, TIE_BREAK, VALUES, create_site, read_table
from siltgate.session import pin


def silver_as_of(
    spark: SparkSession, data_dir: str, timestamp: str = "2025-02-01 00:00:00"
) -> DataFrame:
    """Return each id's record as of the given timestamp.

    If versions overlap, the one with the latest start time is used.
    """
    history = read_table(spark, data_dir, "silver_base")
    return periods.as_of(history, KEYS, TIE_BREAK, timestamp).select(
        *KEYS, *VALUES, "start_at"
    )


def silver_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of versions opened, versions closed and ids active at end of day."""
    return periods.compute_daily_counts(
        read_table(spark, data_dir, "silver_base"), KEYS
    )


def silver_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids whose history has overlaps, gaps, empty versions or multiple open versions."""
    return periods.find_integrity_violations(
        read_table(spark, data_dir, "silver_base"), KEYS
    )


def silver_compact(spark: SparkSession, data_dir: str, target: str = "") -> DataFrame:
    """Write and return a compacted history, merging identical versions split by reloads."""
    return pin(
        periods.compact_history(read_table(spark, data_dir, "silver_base")), target
    )


def bronze_silver_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids whose open silver versions do not match the bronze table."""
    bronze = read_table(spark, data_dir, "bronze_base")
    return reconcile(bronze, read_table(spark, data_dir, "silver_base"), KEYS, VALUES)


def silver_churn(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Return the ids whose records change most often."""
    return get_most_changed_keys(
        read_table(spark, data_dir, "silver_base"), "id", VALUES, top
    )


def rekeyed_id_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids that belong to the same person so that their histories can be combined.

    A key change is inferred when a version ends exactly when a version with the same values starts
    under another id.
    """
    edges = find_key_change_edges(
        read_table(spark, data_dir, "silver_base"), "id", VALUES
    )
    return find_connected_components(edges).withColumnRenamed("member", "id")


def united_person_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with one id per person, merging versions split by a key change."""
    history = read_table(spark, data_dir, "silver_base")
    grouped = with_group_id(
        history,
        find_connected_components(find_key_change_edges(history, "id", VALUES)),
        "id",
    )
    return periods.compact_history(
        grouped.select("group_id", *VALUES, "start_at", "end_at")
    )


def erase_departed_persons(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-02-01 00:00:00"
) -> DataFrame:
    """Purge ids deleted at or before the cutoff and return their purged version and error counts.

    The silver and quarantine tables are rewritten without them. Exported files are not modified.
    """
    site = create_site(spark, data_dir, "bronze_base", "silver_base", "quarantine_log")
    return erase_departed(site, cutoff)
