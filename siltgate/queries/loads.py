"""Queries that run the primary site's load jobs on the exported landing rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from siltgate.batches import FULL, PARTIAL
from siltgate.errors import QualityGateError
from siltgate.functions.literals import create_literal_df
from siltgate.operators import ledger
from siltgate.operators.gate import DEFAULT_THRESHOLD, collect_batch_counts
from siltgate.operators.landing import list_batches
from siltgate.operators.quarantine import RunContext
from siltgate.operators.summaries import count_rows_by_store, combine_totals
from siltgate.plans import ingest, jobs, recovery
from siltgate.queries.inputs import (
    KEYS,
    RULES,
    TIE_BREAK,
    VALUES,
    read_landing_area,
    landing_rows,
    create_site,
    read_table,
    refusal_logged,
)
from siltgate.site import Site


def _create_site_with_landing(
    spark: SparkSession, data_dir: str, load_type: str, *seed_tables: str
) -> Site:
    """Create a primary site with all folders of one landing area, including non-batch folders."""
    site = create_site(spark, data_dir, *seed_tables)
    site.landing.write(read_landing_area(spark, data_dir, load_type))
    return site


def _history_after_job(spark: SparkSession, data_dir: str, load_type: str) -> DataFrame:
    site = _create_site_with_landing(
        spark, data_dir, load_type, "bronze_base", "silver_base"
    )
    with refusal_logged():
        jobs.run_load_job(
            site, load_type, context=_build_run_context(spark, f"{load_type}_load_job")
        )
    return site.silver.read()


def _state_after_ingest(
    spark: SparkSession, data_dir: str, load_type: str
) -> DataFrame:
    site = _create_site_with_landing(spark, data_dir, load_type, "bronze_base")
    with refusal_logged():
        ingest.ingest(
            site,
            load_type,
            context=_build_run_context(spark, f"ingest_{load_type}_batch"),
        )
    return site.bronze.read()


def _build_run_context(spark: SparkSession, job_name: str) -> RunContext:
    return RunContext(script_path=job_name, run_id=spark.sparkContext.applicationId)


def create_site_after_backlog(
    spark: SparkSession, data_dir: str, *seed_tables: str
) -> Site:
    """Create a primary site and ingest the entire backlog of landing batches."""
    site = create_site(spark, data_dir, *seed_tables)
    site.landing.write(landing_rows(spark, data_dir))
    ingest.ingest_backlog(site, _build_run_context(spark, "ingest_backlog"))
    return site


def full_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after the weekly job overwrites bronze with the latest full batch.

    Persons who are missing from the batch, or whose values differ, have their version closed at the
    batch timestamp. If the batch fails the quality gate, the history is unchanged.
    """
    return _history_after_job(spark, data_dir, FULL)


def partial_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after the six-hourly job upserts the latest partial batch.

    Only persons in the batch can get a new version. If the batch has too many invalid rows or
    contains duplicate ids, the history is unchanged.
    """
    return _history_after_job(spark, data_dir, PARTIAL)


def ingest_full_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest full batch and return the bronze table, without updating the history.

    Valid rows, including duplicates, overwrite the table unless the batch fails the quality gate.
    """
    return _state_after_ingest(spark, data_dir, FULL)


def ingest_partial_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest partial batch and return the bronze table, without updating the history.

    Every existing row with a matching id is updated, new ids are inserted, and no rows are deleted.
    """
    return _state_after_ingest(spark, data_dir, PARTIAL)


def ingest_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all pending batches in chronological order and return the bronze table.

    Each accepted batch gets its own commit. Rejected batches are quarantined, logged and skipped.
    """
    return create_site_after_backlog(spark, data_dir, "bronze_base").bronze.read()


def outage_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missed batches after later ones have been loaded, and return each batch's outcome.

    The site first ingests the batches listed in ``load_runs``. Recovery then discovers the
    remaining batches and leaves the table as if none had been missed.
    """
    site = create_site(spark, data_dir)
    landed_batches = site.landing.write(landing_rows(spark, data_dir))
    processed_batches = set(list_batches(read_table(spark, data_dir, "load_runs")))
    ingest.ingest_batches(
        site, [batch for batch in landed_batches if batch in processed_batches]
    )
    return recovery.recover(site, _build_run_context(spark, "outage_recovery_job"))


def stacked_loads_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history in one run after multiple loads, preserving every intermediate state.

    Each load has its own commit in the change feed, so deferring the history update loses no data.
    """
    site = create_site_after_backlog(spark, data_dir)
    with refusal_logged():
        jobs.update_history(site)
    return site.silver.read()


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pending batch's status, rejected rows, operation counts and resulting table size.

    This is a dry run: the counts match those from loading the backlog, but nothing is stored.
    """
    bronze_df = read_table(spark, data_dir, "bronze_base")
    landing_df = landing_rows(spark, data_dir)
    return ledger.build_load_ledger(
        bronze_df, landing_df, RULES, KEYS, DEFAULT_THRESHOLD
    )


def scorecard_after_each_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running history and quarantine totals reported after each scheduled run.

    The tables start empty. A rejected batch adds its errors but leaves the history unchanged.
    """
    landing_df = landing_rows(spark, data_dir)
    return ledger.compute_running_totals(
        landing_df, RULES, KEYS, VALUES, TIE_BREAK, DEFAULT_THRESHOLD
    )


def ingest_gate_abort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job on the last batch that fails the quality gate and return row counts per store.

    Shows that errors are quarantined while nothing is written to the clean folder, the change feed
    or the bronze table. The result is empty if every batch passes.
    """
    site = create_site(spark, data_dir, "bronze_base", "quarantine_log")
    landing_df = landing_rows(spark, data_dir)
    counts = collect_batch_counts(landing_df, RULES)
    last_failing = [
        batch for batch in counts if not counts[batch].passes(site.threshold)
    ][-1:]
    site.landing.write(landing_df, last_failing)
    gate_failures = []
    for batch in last_failing:
        try:
            ingest.ingest_batch(
                site, batch, _build_run_context(spark, "ingest_gate_abort")
            )
            jobs.update_and_report(site)
        except QualityGateError as exc:
            gate_failures.append({**exc.batch._asdict(), **vars(exc.counts)})
    stores = {
        "quarantine_folder_rows": site.outbox.quarantine.read(),
        "quarantine_table_rows": site.quarantine.read(),
        "clean_rows": site.outbox.clean.read(),
        "feed_rows": site.bronze.changes(),
        "bronze_rows": site.bronze.read(),
    }
    gate_failures_df = create_literal_df(
        spark,
        gate_failures,
        "load_type string, folder string, total_rows bigint, invalid_rows bigint",
    )
    row_counts = (df.agg(count("*").alias(name)) for name, df in stores.items())
    return combine_totals(gate_failures_df, *row_counts).filter(
        col("folder").isNotNull()
    )


def ingest_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per store after a partial load is interrupted and restarted.

    The restart is idempotent: the counts match those of a single uninterrupted run.
    """
    site = _create_site_with_landing(
        spark, data_dir, PARTIAL, "bronze_base", "quarantine_log"
    )
    with refusal_logged():
        # Simulate a first attempt that stops after writing to the quarantine table.
        batch = site.landing.find(PARTIAL)
        ingest.validate_and_quarantine(site, site.landing.read([batch]), [batch])
        ingest.ingest(site, PARTIAL)
    return count_rows_by_store(
        {
            "quarantine": site.quarantine.read(),
            "clean": site.outbox.clean.read(),
            "bronze": site.bronze.read(),
            "feed": site.bronze.changes(),
        }
    )
