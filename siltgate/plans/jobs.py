"""End-to-end scheduled jobs: load batches, update the history and report health totals.

An exception in any step aborts the job, so the history is never updated after a rejected load.
"""

import logging
from collections.abc import Sequence

from siltgate.batches import PARTIAL
from siltgate.operators.quarantine import NO_CONTEXT, RunContext
from siltgate.plans.ingest import ingest
from siltgate.plans.replay import replay
from siltgate.plans.report import compute_health_totals
from siltgate.site import Site
from siltgate.streaming.history import consume_feed

log = logging.getLogger(__name__)


def run_load_job(
    site: Site, load_type: str, batch_name: str = "", context: RunContext = NO_CONTEXT
) -> dict[str, int]:
    """Run the primary site's weekly full or six-hourly partial load and return health totals."""
    ingest(site, load_type, batch_name, context)
    return update_and_report(site)


def run_replica_job(site: Site, load_type: str, batch_name: str = "") -> dict[str, int]:
    """Run the replica's equivalent of ``run_load_job`` and return health totals."""
    replay(site, load_type, [batch_name])
    return update_and_report(site)


def run_catch_up_job(site: Site, batch_names: Sequence[str]) -> dict[str, int]:
    """Merge missed batches at the replica in the given order, then update the history once."""
    replay(site, PARTIAL, batch_names)
    return update_and_report(site)


def update_history(site: Site, full_refresh: bool = False) -> None:
    """Apply new commits from the current-state table to the history and the operation log.

    Every commit is processed, so the result is the same whether this runs after each load or after
    several. A column dropped by a full load stays in the history and is null from then on.
    """
    feed = site.bronze.feed()
    columns = site.bronze.columns()
    for field in () if full_refresh else site.silver.value_fields():
        if field.name not in columns:
            columns.append(field.name)
            feed = feed.with_column(field)
    spec = site.layout.history_spec(columns)
    stores = (site.silver, site.operation_log, site.checkpoints)
    consume_feed(
        feed, spec, *stores, full_refresh, state_partitions=site.state_partitions
    )


def update_and_report(site: Site) -> dict[str, int]:
    """Update the history, then log and return the health totals. Every job ends with this step."""
    update_history(site)
    totals = compute_health_totals(site).first().asDict()
    log.info("Scorecard: %s", totals)
    return totals
