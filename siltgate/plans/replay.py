"""Replay replicated folders into the replica's current-state and quarantine tables.

The primary site has already validated these rows, so no rules or quality gate are applied here.
"""

from collections.abc import Collection, Sequence

from pyspark.sql.functions import lit

from siltgate.batches import FULL, PARTIAL, Batch, Status, validate_load_type
from siltgate.errors import BatchNotFoundError, DuplicateKeysError
from siltgate.plans.loading import commit_batches, log_outcomes, plan_loads
from siltgate.site import Site


def replay(
    site: Site, load_type: str, batch_names: Sequence[str] = ("",)
) -> dict[Batch, Status]:
    """Load clean folders in the given order and append their errors to the quarantine table.

    A blank name selects the latest batch. Any batch can be merged, but only a full batch can
    overwrite the table. An already loaded batch is skipped unless the primary site has since
    reloaded it.

    Raises:
        BatchNotFoundError: A batch does not exist. Nothing was loaded.
        IncompleteBatchError: A batch is still being copied. Nothing was loaded.
        DuplicateKeysError: A merge was rejected. Only the batches before it were loaded.
    """
    validate_load_type(load_type)
    available = site.outbox.clean.batches(FULL if load_type == FULL else None)
    sources = [
        batch
        for name in batch_names
        for batch in _resolve_batch(site, available, name.strip())
    ]
    site.outbox.require_whole(sources)
    clean_df = site.outbox.clean.read(set(sources)).withColumn(
        "load_type", lit(load_type)
    )
    batches = [Batch(source.folder, load_type) for source in sources]
    latest_entries = site.outbox.last_sendings()
    revisions = {
        batch: latest_entries[source].edition
        for batch, source in zip(batches, sources, strict=True)
    }
    try:
        outcomes = site.bronze.load(clean_df, batches, revisions)
    except DuplicateKeysError as error:
        _sync_batch_errors(site, batches[: batches.index(error.batch)])
        raise
    _sync_batch_errors(site, batches)
    return log_outcomes(outcomes)


def replay_all(site: Site) -> dict[Batch, Status]:
    """Replay all of the primary site's loads in their original order, storing each error once.

    Use this to bootstrap a new replica or resume an interrupted replay.

    Raises:
        IncompleteBatchError: A required folder or manifest is missing or still being copied.
            Nothing was loaded; use ``fail_over`` to load the batches that are safe to apply.
    """
    outbox = site.outbox
    without_manifest = set(outbox.batches()) - set(outbox.last_sendings())
    error_batches = _find_pending_error_batches(site)
    outbox.require_whole(sorted({*without_manifest, *error_batches}))
    pending, skipped = plan_loads(site)
    outcomes = commit_batches(site, pending)
    sync_quarantine(site, error_batches)
    for batch, status in skipped.items():
        if batch in error_batches or status in (Status.REPEATED_IDS, Status.SUPERSEDED):
            outcomes.setdefault(batch, status)
    return log_replica_outcomes(outcomes)


def sync_quarantine(
    site: Site, batches: Collection[Batch] | None = None
) -> list[Batch]:
    """Load new or republished quarantine folders into the table and return their batches.

    A batch that failed the quality gate has no clean folder, but its errors are still synced.
    """
    pending = {
        batch: manifest
        for batch, manifest in _find_pending_error_batches(site).items()
        if batches is None or batch in batches
    }
    if pending:
        site.outbox.require_whole(pending)
        site.quarantine.put(site.outbox.quarantine.read(pending), pending)
    return list(pending)


def log_replica_outcomes(outcomes: dict[Batch, Status]) -> dict[Batch, Status]:
    """Log and return outcomes chronologically, reporting quality gate failures as ``stopped``."""
    status_map = {Status.OVER_THRESHOLD: Status.STOPPED}
    return log_outcomes(
        {batch: status_map.get(s, s) for batch, s in sorted(outcomes.items())}
    )


def _find_pending_error_batches(site: Site) -> dict[Batch, int | None]:
    """Map each batch with unsynced errors, in a manifest or a folder, to its manifest number."""
    latest_entries = site.outbox.last_sendings()
    stored = site.quarantine.batches()
    expected = (
        batch
        for batch, entry in latest_entries.items()
        if entry.holds and entry.holds["quarantine"]
    )
    manifests = {
        batch: latest_entries[batch].manifest if batch in latest_entries else None
        for batch in sorted({*expected, *site.outbox.quarantine.batches()})
    }
    return {
        batch: manifest
        for batch, manifest in manifests.items()
        if (batch, manifest) not in stored.items()
    }


def _resolve_batch(site: Site, available: list[Batch], name: str) -> list[Batch]:
    """Resolve a name, preferring a partial batch. If blank, use the latest folder of any type."""
    folder = name or max((batch.folder for batch in available), default="")
    if name and Batch(name, PARTIAL) in available:
        return [Batch(name, PARTIAL)]
    if matches := [batch for batch in available if batch.folder == folder]:
        return matches
    raise BatchNotFoundError(
        f"No batch {name or 'folder'} to replay in {site.outbox.clean.root}"
    )


def _sync_batch_errors(site: Site, batches: Sequence[Batch]) -> None:
    folders = {batch.folder for batch in batches}
    sync_quarantine(
        site, [b for b in site.outbox.quarantine.batches() if b.folder in folders]
    )
