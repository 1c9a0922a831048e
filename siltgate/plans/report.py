"""Health reporting for a site's stored tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, zeroifnull

from siltgate.batches import BATCH_COLUMNS, Batch, Status
from siltgate.errors import TableNotFoundError
from siltgate.functions.changes import operation_counts
from siltgate.functions.literals import create_literal_df
from siltgate.operators import summaries
from siltgate.operators.ledger import build_load_ledger
from siltgate.plans.loading import find_superseded_batches, list_pending_batches
from siltgate.site import Site


def compute_health_totals(site: Site) -> DataFrame:
    """Return the five health totals as a single row. Missing tables are treated as empty."""
    tables = (site.bronze, site.silver, site.quarantine)
    return summaries.combine_totals(*(table.totals() for table in tables))


def build_scorecard(site: Site) -> DataFrame:
    """Return the five health totals with one row per metric."""
    return summaries.format_scorecard(compute_health_totals(site))


def report(site: Site) -> dict[str, DataFrame]:
    """Return the report sections by title, as lazily evaluated DataFrames sorted for display."""
    if not site.bronze.exists():
        raise TableNotFoundError(
            f"There is no current-state table at {site.bronze.root}"
        )
    errors_df = site.quarantine.read()
    return {
        "Current state": site.bronze.read().orderBy(*site.layout.keys),
        "History": site.silver.read().orderBy(*site.layout.keys, "start_at"),
        "Errors by rule": summaries.count_errors_by_rule(errors_df),
        "Errors by run": summaries.count_errors_by_run(errors_df),
        "Operation log": site.operation_log.read().orderBy("source_batch", "logged_at"),
        "Scorecard": build_scorecard(site),
    }


def preview_backlog(site: Site) -> DataFrame:
    """Preview the effect of each pending batch in load order, without writing anything."""
    pending = list_pending_batches(site)
    layout = site.layout
    bronze_df = site.bronze.read()
    landing_df = site.landing.read(pending)
    superseded = find_superseded_batches(site, pending)
    ledger_df = build_load_ledger(
        bronze_df, landing_df, layout.rules, layout.keys, site.threshold, superseded
    )
    return ledger_df.orderBy("folder", "load_type")


def summarize_stored_batches(site: Site, outcomes: Mapping[Batch, Status]) -> DataFrame:
    """Return each batch's status with its stored insert, update, delete and error counts."""
    load_versions = site.bronze.loads()
    batches_df = create_literal_df(
        site.spark,
        (
            {
                **batch._asdict(),
                "status": status,
                "commit_version": load_versions.get(batch),
            }
            for batch, status in outcomes.items()
        ),
        "load_type string, folder string, status string, commit_version bigint",
    )
    operation_counts_df = (
        site.bronze.changes().groupBy("commit_version").agg(*operation_counts())
    )
    error_counts_df = (
        site.quarantine.read(with_folder=True)
        .groupBy("folder")
        .agg(count("*").alias("error_records"))
    )
    count_columns = ("inserts", "updates", "deletes", "error_records")
    return (
        batches_df.join(operation_counts_df, "commit_version", "left")
        .join(error_counts_df, "folder", "left")
        .select(
            *BATCH_COLUMNS,
            "status",
            *(zeroifnull(name).alias(name) for name in count_columns),
        )
    )
