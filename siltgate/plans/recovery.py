"""Outage recovery: backfill missed batches and reconcile their row counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, when

from siltgate.batches import BATCH_COLUMNS, Batch, Status
from siltgate.functions.literals import create_literal_df
from siltgate.operators.gate import aggregate_batch_counts
from siltgate.operators.landing import drop_superseded_rows
from siltgate.operators.quarantine import NO_CONTEXT, RunContext
from siltgate.plans.ingest import ingest_batches
from siltgate.plans.loading import list_pending_batches
from siltgate.site import Site

_ACCEPTED_STATUSES = (Status.LOADED, Status.SUPERSEDED)


def find_missed_batches(site: Site) -> list[Batch]:
    """Return the landing batches that no run has loaded or rejected."""
    rejected = {
        batch
        for batch, entry in site.outbox.last_sendings().items()
        if not entry.is_load
    }
    return [batch for batch in list_pending_batches(site) if batch not in rejected]


def recover(site: Site, context: RunContext = NO_CONTEXT) -> DataFrame:
    """Backfill missed batches as if they had been loaded on time, and return a per-batch report.

    The valid rows of an ``accepted`` batch count as ``recovered_rows`` if they are now in the
    table, and as ``superseded_rows`` if a later batch has replaced them.
    """
    outcomes = ingest_batches(site, find_missed_batches(site), context)
    accepted = [
        batch for batch, status in outcomes.items() if status in _ACCEPTED_STATUSES
    ]
    batches = sorted({*accepted, *site.bronze.loads()})
    effective_batches = batches[
        max((i for i, batch in enumerate(batches) if batch.is_full), default=0) :
    ]

    status_rows = (
        {**batch._asdict(), "status": "accepted" if batch in accepted else status}
        for batch, status in outcomes.items()
    )
    count_columns = dict.fromkeys(
        ("total_rows", "invalid_rows", "recovered_rows"), lit(0)
    )
    metrics_df = create_literal_df(
        site.spark, status_rows, "load_type string, folder string, status string"
    )
    metrics_df = metrics_df.withColumns(count_columns)
    if outcomes:
        batch_counts_df = aggregate_batch_counts(
            site.landing.read(outcomes), site.layout.rules
        )
        metrics_df = metrics_df.unionByName(batch_counts_df, allowMissingColumns=True)
    if accepted:
        clean_df = site.outbox.clean.read(effective_batches)
        recovered_df = drop_superseded_rows(
            clean_df, effective_batches, accepted, site.layout.keys
        )
        recovered_counts_df = recovered_df.groupBy(*BATCH_COLUMNS).agg(
            count("*").alias("recovered_rows")
        )
        metrics_df = metrics_df.unionByName(
            recovered_counts_df, allowMissingColumns=True
        )

    total, invalid, recovered = map(F.sum, count_columns)
    status, valid = F.max("status"), total - invalid
    return metrics_df.groupBy(*BATCH_COLUMNS).agg(
        status.alias("status"),
        invalid.alias("invalid_rows"),
        (when(status == "accepted", valid).otherwise(0) - recovered).alias(
            "superseded_rows"
        ),
        recovered.alias("recovered_rows"),
        lit(site.bronze.totals().first().bronze_rows)
        .cast("bigint")
        .alias("bronze_rows"),
    )
