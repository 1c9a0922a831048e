"""Shared logic for loading clean folders in outbox manifest order.

The primary site and the replica apply the same entries with the same logic, so they converge.
"""

import logging
from collections.abc import Iterator, Sequence

from siltgate.batches import Batch, Status
from siltgate.errors import IncompleteBatchError
from siltgate.operators.gate import find_ambiguous_merges
from siltgate.site import Site
from siltgate.sources.batch_folders import BatchFolders
from siltgate.sources.outbox import ManifestEntry

log = logging.getLogger(__name__)


def list_pending_batches(site: Site) -> list[Batch]:
    """Return the landing batches that have never been loaded, regardless of age."""
    loaded = site.bronze.loads()
    return [batch for batch in site.landing.batches() if batch not in loaded]


def find_superseded_batches(site: Site, batches: Sequence[Batch]) -> list[Batch]:
    """Return the batches older than the full batch that last overwrote the table."""
    load_versions = site.bronze.loads()
    last_overwrite = max(
        (batch for batch in load_versions if batch.is_full),
        key=load_versions.get,
        default=None,
    )
    return [batch for batch in batches if last_overwrite and batch < last_overwrite]


def find_duplicate_key_batches(site: Site, batches: Sequence[Batch]) -> set[Batch]:
    """Return the partial batches whose clean folder contains duplicate keys."""
    clean_folders, rejected = site.outbox.clean, set()
    for batch_group in clean_folders.series(
        [batch for batch in batches if not batch.is_full]
    ):
        rejected |= find_ambiguous_merges(
            clean_folders.read(batch_group), site.layout.keys
        )
    return rejected


def plan_loads(site: Site) -> tuple[list[ManifestEntry], dict[Batch, Status]]:
    """Return the pending manifest entries in load order, and the status of all other entries.

    Entries before the table's last overwrite are skipped. Once a load is pending, all later loads
    are too, including any already committed out of order, so that their rows are not reverted.
    """
    outbox = site.outbox
    commits = site.bronze.commits()
    entries = outbox.sendings()
    load_keys = [(entry.batch, entry.edition) for entry in entries]
    last_overwrite = max(
        (load_key for load_key in commits if load_key[0].is_full),
        key=commits.get,
        default=None,
    )
    start = load_keys.index(last_overwrite) if last_overwrite in load_keys else 0

    unvalidated = [
        e for e in entries[start:] if not (e.status or (e.batch, e.edition) in commits)
    ]
    rejected = find_duplicate_key_batches(
        site, [e.batch for e in unvalidated if outbox.rows_of(e)]
    )

    pending, outcomes, latest_version = [], {}, -1
    for index, (entry, load_key) in enumerate(zip(entries, load_keys, strict=True)):
        if not entry.is_load or entry.batch in rejected:
            outcomes[entry.batch] = entry.status or Status.REPEATED_IDS
        elif index < start:
            was_loaded = load_key in commits
            outcomes[entry.batch] = (
                Status.ALREADY_LOADED if was_loaded else Status.SUPERSEDED
            )
        elif not pending and commits.get(load_key, -1) > latest_version:
            outcomes[entry.batch], latest_version = (
                Status.ALREADY_LOADED,
                commits[load_key],
            )
        else:
            pending.append(entry)
    outcomes.pop(None, None)
    return pending, outcomes


def commit_batches(site: Site, entries: Sequence[ManifestEntry]) -> dict[Batch, Status]:
    """Load the manifest entries in order, with one commit per entry.

    Raises:
        IncompleteBatchError: A folder or manifest is missing or incomplete. Nothing was loaded.
    """
    for folders, revisions in list(_group_loadable_batches(site, entries)):
        for batch_group in folders.series(list(revisions)):
            site.bronze.commit(folders.read(batch_group), batch_group, revisions)
    return {entry.batch: Status.LOADED for entry in entries}


def log_outcomes(outcomes: dict[Batch, Status]) -> dict[Batch, Status]:
    """Log and return the outcomes, using a warning for each batch that is not loaded."""
    for batch, status in outcomes.items():
        is_loaded = status in (Status.LOADED, Status.ALREADY_LOADED)
        log.log(
            logging.INFO if is_loaded else logging.WARNING,
            "Batch %s: %s",
            batch,
            status,
        )
    return outcomes


def _group_loadable_batches(
    site: Site, entries: Sequence[ManifestEntry]
) -> Iterator[tuple[BatchFolders, dict[Batch, int]]]:
    """Group consecutive entries that one query can load: same source and no duplicate batches."""
    current_folders, revisions = None, {}
    for entry in entries:
        if not (folders := site.outbox.rows_of(entry)):
            missing = entry.batch or f"manifest {entry.manifest}"
            raise IncompleteBatchError(
                f"Not all of {missing} has reached {site.outbox.root}"
            )
        if revisions and (folders is not current_folders or entry.batch in revisions):
            yield current_folders, revisions
            revisions = {}
        current_folders, revisions[entry.batch] = folders, entry.edition
    if revisions:
        yield current_folders, revisions
