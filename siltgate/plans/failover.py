"""Fail over to the replica, even while the primary site's folders are still being replicated."""

from siltgate.batches import Batch, Status
from siltgate.plans.loading import commit_batches, plan_loads
from siltgate.plans.replay import log_replica_outcomes, sync_quarantine
from siltgate.site import Site


def fail_over(site: Site) -> dict[Batch, Status]:
    """Load as many batches as possible while keeping the replica at a past state of the primary.

    Only batches whose folders match their manifest are processed. After an ``incomplete`` batch,
    fully transferred merge batches are ``held_back``, since they would be applied out of order; a
    complete full load supersedes the gap. Rerun as more files arrive.
    """
    outbox = site.outbox
    pending_transfers, outcomes = plan_loads(site)
    latest_transfers = outbox.last_sendings()
    complete_batches = {
        batch
        for batch, transfer in latest_transfers.items()
        if outbox.has_arrived(transfer)
    }
    for batch in {*outbox.batches(), *latest_transfers} - complete_batches:
        if outcomes.get(batch) != Status.ALREADY_LOADED:
            outcomes[batch] = Status.INCOMPLETE

    ready_transfers, after_gap = [], False
    for transfer in pending_transfers:
        batch = transfer.batch
        if not outbox.rows_of(transfer) or (
            transfer == latest_transfers[batch] and batch not in complete_batches
        ):
            after_gap, status = True, Status.INCOMPLETE
        elif after_gap and not batch.is_full:
            status = Status.HELD_BACK
        else:
            after_gap, status = False, Status.LOADED
            ready_transfers.append(transfer)
        if batch:
            outcomes[batch] = status

    commit_batches(site, ready_transfers)
    sync_quarantine(site, complete_batches)
    return log_replica_outcomes(outcomes)
