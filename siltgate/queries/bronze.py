"""Merge, overwrite and change feed queries for the current-state (bronze) table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from siltgate.batches import FULL, PARTIAL
from siltgate.functions.times import format_batch_name
from siltgate.operators import compare, feed, gate
from siltgate.operators.landing import filter_batch_folders
from siltgate.operators.rules import valid_rows
from siltgate.plans.ingest import ingest
from siltgate.queries.inputs import (
    KEYS,
    RULES,
    TIE_BREAK,
    VALUES,
    read_landing_area,
    landing_rows,
    create_site,
    get_latest_batch,
    read_table,
    refusal_logged,
)
from siltgate.session import pin
from siltgate.settings import Layout


def _get_latest_batch_changes(
    spark: SparkSession, data_dir: str, load_type: str
) -> DataFrame:
    site = create_site(spark, data_dir, "bronze_base")
    batch_df, _ = get_latest_batch(read_landing_area(spark, data_dir, load_type))
    with refusal_logged():
        site.bronze.load(
            valid_rows(batch_df, RULES),
            gate.list_passing_batches(batch_df, RULES, site.threshold),
        )
    return site.bronze.changes()


def change_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed from merging the latest partial batch.

    Matched rows produce a preimage and a postimage; unmatched rows produce an insert.
    """
    return _get_latest_batch_changes(spark, data_dir, PARTIAL)


def change_feed_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest full batch's change feed: all old rows deleted, all new rows inserted."""
    return _get_latest_batch_changes(spark, data_dir, FULL)


def merge_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in each batch's valid rows, which would make a merge ambiguous."""
    valid_df = valid_rows(landing_rows(spark, data_dir), RULES)
    return gate.find_duplicate_keys(
        valid_df, read_table(spark, data_dir, "bronze_base"), KEYS, VALUES
    )


def merge_latest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest row per id from all partial batches and return the current state.

    Use this to recover from rejected merges. Duplicate ids are allowed, late-arriving rows never
    replace newer ones, and the quality gate is bypassed.
    """
    site = create_site(spark, data_dir, "bronze_base")
    updates_df = valid_rows(
        filter_batch_folders(read_landing_area(spark, data_dir, PARTIAL)), RULES
    )
    site.bronze.upsert_latest(updates_df, ["batch_ts", *TIE_BREAK])
    return site.bronze.read()


def bronze_schema_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state after a full load overwrites its rows and applies the newer schema.

    The latest extract is loaded. If it is rejected, existing rows have nulls in the new columns.
    """
    site = create_site(spark, data_dir, "bronze_base", layout=Layout(schema=None))
    extracts_df = read_table(spark, data_dir, "landing_wide")
    latest_df = extracts_df.filter(
        col("batch_ts") == extracts_df.agg(F.max("batch_ts")).scalar()
    )
    batch_columns = {
        "load_type": lit(FULL),
        "folder": format_batch_name(col("batch_ts")),
    }
    site.landing.write(latest_df.withColumns(batch_columns))
    with refusal_logged():
        ingest(site, FULL)
    return site.bronze.read().unionByName(
        extracts_df.limit(0), allowMissingColumns=True
    )


def bronze_restore(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2025-03-15 09:00:00",
    target: str = "",
) -> DataFrame:
    """Rebuild and persist a point-in-time snapshot of the table using only its change feed."""
    changes_df = read_table(spark, data_dir, "bronze_feed")
    return pin(
        feed.snapshot_as_of(changes_df, [*KEYS, *VALUES, "batch_ts"], as_of), target
    )


def feed_net_changes(
    spark: SparkSession,
    data_dir: str,
    after: str = "2025-03-05",
    until: str = "2025-03-17",
) -> DataFrame:
    """Return the net change per id over a time range, omitting changes that cancel out.

    The range covers commits from ``after`` (exclusive) to ``until`` (inclusive).
    """
    changes_df = read_table(spark, data_dir, "bronze_feed")
    return feed.net_changes(changes_df, KEYS, VALUES, TIE_BREAK, after, until)


def feed_real_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count effective changes, no-op rewrites and stale overwrites of newer rows per commit."""
    return feed.count_effective_changes(
        read_table(spark, data_dir, "bronze_feed"), KEYS, VALUES, TIE_BREAK
    )


def feed_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unpaired images and unknown removals per commit to verify a feed before a restore."""
    return feed.find_feed_anomalies(
        read_table(spark, data_dir, "bronze_feed"), KEYS, [*VALUES, "batch_ts"]
    )


def full_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids added, removed or changed between consecutive accepted full batches."""
    landing_df = read_landing_area(spark, data_dir, FULL)
    accepted = gate.list_passing_batches(landing_df, RULES, gate.DEFAULT_THRESHOLD)
    return compare.snapshot_diff(
        valid_rows(landing_df, RULES), accepted, KEYS, VALUES, TIE_BREAK
    )


def full_load_loss_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids the latest full batch would drop, each marked as absent or quarantined."""
    batch_df, latest_batch = get_latest_batch(read_landing_area(spark, data_dir, FULL))
    lost_keys_df = compare.find_keys_lost_on_overwrite(
        read_table(spark, data_dir, "bronze_base"), batch_df, RULES, KEYS
    )
    return lost_keys_df if latest_batch else lost_keys_df.limit(0)


def shipped_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits with missing, duplicated or altered rows in an external change feed."""
    changes_df = read_table(spark, data_dir, "shipped_feed")
    anomalies_df = feed.find_feed_anomalies(changes_df, KEYS, [*VALUES, "batch_ts"])
    return anomalies_df.filter("unpaired_images + unknown_removals > 0")
