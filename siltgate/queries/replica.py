"""Replica jobs that run on the exported clean and quarantine folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from siltgate.batches import FULL, PARTIAL, Status
from siltgate.operators.compare import count_occurrences_by_side, summarize_table_diff
from siltgate.operators.gate import audit_folders
from siltgate.operators.transfer import audit_transfers
from siltgate.plans import jobs, replay
from siltgate.plans.loading import commit_batches, plan_loads
from siltgate.plans.report import compute_health_totals, summarize_stored_batches
from siltgate.queries.inputs import (
    KEYS,
    RULES,
    VALUES,
    create_site,
    get_latest_batch,
    read_table,
    refusal_logged,
)
from siltgate.queries.loads import create_site_after_backlog
from siltgate.session import run_concurrently
from siltgate.site import Site


def create_site_with_outbox(
    spark: SparkSession, data_dir: str, *seed_tables: str, trusted: bool = True
) -> Site:
    """Create a site whose outbox has all exported clean and quarantine folders but no manifests."""
    site = create_site(spark, data_dir, *seed_tables, trusted_outbox=trusted)
    clean = read_table(spark, data_dir, "replica_clean")
    errors = read_table(spark, data_dir, "replica_errors")
    run_concurrently(
        spark,
        lambda: site.outbox.clean.write(clean),
        lambda: site.outbox.quarantine.write(errors),
    )
    return site


def replica_full_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the replica's bronze table with the latest full batch and return the history.

    The primary site has already validated the rows, so all of them are loaded.
    """
    site = create_site_with_outbox(spark, data_dir, "bronze_base", "silver_base")
    with refusal_logged():
        jobs.run_replica_job(site, FULL)
    return site.silver.read()


def replica_partial_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest clean folder into the replica and return the health totals."""
    site = create_site_with_outbox(
        spark, data_dir, "bronze_base", "silver_base", "quarantine_log"
    )
    with refusal_logged():
        jobs.run_replica_job(site, PARTIAL)
    return compute_health_totals(site)


def replica_catchup_job(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay the last ``num_batches`` partial batches on the replica and return the history.

    Batches are merged oldest first and the history is updated once. If a batch contains duplicate
    ids, the job aborts before that update.
    """
    site = create_site_with_outbox(spark, data_dir, "bronze_base", "silver_base")
    pending_batches = site.outbox.clean.batches(PARTIAL)[-num_batches:]
    with refusal_logged():
        jobs.run_catch_up_job(site, [batch.folder for batch in pending_batches])
    return site.silver.read()


def replica_named_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the oldest error-free partial batch by name and return the bronze table."""
    site = create_site_with_outbox(spark, data_dir, "bronze_base")
    error_folders = {batch.folder for batch in site.outbox.quarantine.batches()}
    selected = [
        b for b in site.outbox.clean.batches(PARTIAL) if b.folder not in error_folders
    ][:1]
    with refusal_logged():
        replay.replay(site, PARTIAL, [batch.folder for batch in selected])
    return site.bronze.read()


def replica_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a replica from the replicated folders alone and return its bronze table."""
    site = create_site_with_outbox(spark, data_dir)
    replay.replay_all(site)
    return site.bronze.read()


def replica_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted replay and summarize the stored data per batch.

    The result has one row per applied batch, with its operations and errors counted exactly once.
    """
    site = create_site_with_outbox(spark, data_dir, "bronze_base")
    pending_batches, _ = plan_loads(site)
    # Simulate a first attempt that commits half the batches and stops before writing their errors.
    commit_batches(site, pending_batches[: len(pending_batches) // 2])
    replay.replay_all(site)
    batch_statuses = dict.fromkeys(site.bronze.loads(), Status.LOADED)
    return summarize_stored_batches(site, batch_statuses).drop("status")


def replica_quarantine_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the replicated error records twice and return the quarantine table.

    Batches are identified by folder rather than content, so identical records are all preserved.
    """
    site = create_site(spark, data_dir, "quarantine_log", trusted_outbox=True)
    site.outbox.quarantine.write(read_table(spark, data_dir, "replica_errors"))
    replay.sync_quarantine(site)
    replay.sync_quarantine(site)
    return site.quarantine.read()


def replica_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which replicated batches are ready for failover, were aborted, or would fail."""
    clean = read_table(spark, data_dir, "replica_clean")
    return audit_folders(
        clean, read_table(spark, data_dir, "replica_errors"), RULES, KEYS
    )


def replica_transfer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both sites' file listings to flag batches complete and safe to replay on failover."""
    return audit_transfers(read_table(spark, data_dir, "replica_files"))


def replica_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that would differ after a fallback to the latest replicated full batch.

    Rows are compared by id, name, age and occurrence count.
    """
    full_rows = read_table(spark, data_dir, "replica_clean").filter(
        col("load_type") == FULL
    )
    latest_batch, _ = get_latest_batch(full_rows)
    return (
        count_occurrences_by_side(
            read_table(spark, data_dir, "bronze_base"), latest_batch, [*KEYS, *VALUES]
        )
        .filter(col("left_copies") != col("right_copies"))
        .withColumnsRenamed(
            {"left_copies": "bronze_copies", "right_copies": "replica_copies"}
        )
    )


def primary_to_replica_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches on the primary, replay them on a replica and compare the sites row by row.

    This is the disaster recovery drill: the replica reads only the outbox, and all rows must match.
    """
    primary = create_site_after_backlog(spark, data_dir)
    replica = create_site(spark, data_dir, outbox=primary.outbox.root.uri)
    replay.replay_all(replica)

    def compare_tables(
        table_name: str, primary_df: DataFrame, replica_df: DataFrame
    ) -> DataFrame:
        return summarize_table_diff(primary_df, replica_df).select(
            lit(table_name).alias("store"),
            col("left_rows").alias("primary_rows"),
            col("right_rows").alias("replica_rows"),
            "differing_rows",
        )

    return compare_tables(
        "bronze", primary.bronze.read(), replica.bronze.read()
    ).unionByName(
        compare_tables(
            "quarantine", primary.quarantine.read(), replica.quarantine.read()
        )
    )
