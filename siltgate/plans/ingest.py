"""Primary-site ingestion from landing folders into the current-state table.

Each batch is validated and its errors are quarantined. If it passes the quality gate, its valid
rows are staged in a clean folder and loaded from there. A single batch and an entire backlog need
the same small number of Spark jobs.
"""

import hashlib
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from siltgate.batches import Batch, BatchCounts, Status, validate_load_type
from siltgate.errors import QualityGateError, DuplicateKeysError
from siltgate.functions.times import current_batch_name, is_batch_name
from siltgate.operators.landing import list_batches, with_batch_timestamp
from siltgate.operators.profile import count_rule_failures, build_rule_report
from siltgate.operators.quarantine import (
    NO_CONTEXT,
    RunContext,
    build_ad_hoc_records,
    build_batch_records,
)
from siltgate.operators.rules import invalid_rows, is_invalid, valid_rows, with_errors
from siltgate.plans.loading import (
    commit_batches,
    log_outcomes,
    plan_loads,
    find_duplicate_key_batches,
    find_superseded_batches,
    list_pending_batches,
)
from siltgate.site import Site
from siltgate.sources.batch_folders import require_no_batch_columns
from siltgate.sources.outbox import ManifestEntry

log = logging.getLogger(__name__)


def publish(site: Site, df: DataFrame) -> list[Batch]:
    """Write rows to their landing folders, deriving the batch timestamp from the folder name."""
    return site.landing.write(with_batch_timestamp(df, list_batches(df)))


def publish_batch(
    site: Site, df: DataFrame, load_type: str, batch_name: str = ""
) -> Batch:
    """Write rows to one landing folder. A blank batch name defaults to the current timestamp."""
    validate_load_type(load_type)
    require_no_batch_columns(df.columns)
    batch = Batch(batch_name.strip() or current_batch_name(), load_type)
    if not is_batch_name(batch.folder):
        raise ValueError(
            f"A batch is named by its time as yyyyMMddHHmmss, not {batch_name!r}"
        )
    batch_df = df.withColumns(
        {name: lit(value) for name, value in batch._asdict().items()}
    )
    site.landing.write(with_batch_timestamp(batch_df, [batch]), [batch])
    log.info("Batch %s: published", batch)
    return batch


def ingest(
    site: Site,
    load_type: str,
    batch_name: str = "",
    context: RunContext = NO_CONTEXT,
    reload: bool = False,
) -> dict[Batch, Status]:
    """Load the named landing batch, or the latest one of this load type if the name is blank.

    An already loaded batch is skipped unless ``reload`` is set, e.g. after an upstream correction.
    A reload revalidates the batch and creates a new commit, which the replica also applies.

    Raises:
        BatchNotFoundError: The batch does not exist.
        IncompleteBatchError: The batch folder is still being written.
        QualityGateError: Too many rows are invalid. Only their errors were stored.
        DuplicateKeysError: The batch needs to be merged but contains duplicate keys.
    """
    validate_load_type(load_type)
    return ingest_batch(site, site.landing.find(load_type, batch_name), context, reload)


def ingest_batch(
    site: Site, batch: Batch, context: RunContext = NO_CONTEXT, reload: bool = False
) -> dict[Batch, Status]:
    """Validate, stage and commit a single batch; see ``ingest``."""
    revision = _get_next_revisions(site).get(batch, 0)
    if revision and not reload:
        return log_outcomes({batch: Status.ALREADY_LOADED})
    site.landing.require_written([batch])
    if revision:
        site.outbox.keep_edition(batch)
    counts, statuses = _validate_and_stage(site, [batch], context)
    site.outbox.write_manifest(
        [
            ManifestEntry(
                batch, statuses[batch], revision, _validation_fingerprint(site, batch)
            )
        ]
    )
    if statuses[batch] == Status.OVER_THRESHOLD:
        raise QualityGateError(batch, counts[batch], site.threshold)
    if statuses[batch] == Status.REPEATED_IDS:
        raise DuplicateKeysError(batch)
    site.bronze.commit(site.outbox.clean.read([batch]), [batch], {batch: revision})
    return log_outcomes(statuses)


def ingest_backlog(site: Site, context: RunContext = NO_CONTEXT) -> dict[Batch, Status]:
    """Ingest all pending batches; see ``ingest_batches``."""
    return ingest_batches(site, list_pending_batches(site), context)


def ingest_batches(
    site: Site, batches: Sequence[Batch], context: RunContext = NO_CONTEXT
) -> dict[Batch, Status]:
    """Validate pending batches, quarantine errors, commit each accepted batch and log outcomes.

    The result matches loading the batches in chronological order: already loaded batches that are
    newer than a late batch are merged again after it, and a batch older than the last overwrite is
    marked ``superseded``. A batch that was not loaded keeps its status and is not revalidated until
    its files, the rules or the threshold change.
    """
    site.landing.require_written(batches)
    fingerprints = {
        batch: _validation_fingerprint(site, batch) for batch in sorted(batches)
    }
    outcomes = {
        batch: entry.status
        for batch, entry in site.outbox.last_sendings().items()
        if not entry.is_load and entry.checked == fingerprints.get(batch)
    }
    if unvalidated := [batch for batch in fingerprints if batch not in outcomes]:
        statuses = _validate_and_stage(site, unvalidated, context)[1]
        accepted = [batch for batch in unvalidated if statuses[batch] == Status.LOADED]
        statuses |= dict.fromkeys(
            find_superseded_batches(site, accepted), Status.SUPERSEDED
        )
        entries = [
            ManifestEntry(batch, statuses[batch], 0, fingerprints[batch])
            for batch in unvalidated
        ]
        entries += _find_merges_to_replay(site, [e.batch for e in entries if e.is_load])
        site.outbox.write_manifest(sorted(entries, key=lambda entry: entry.batch))
        outcomes |= statuses
    commit_batches(site, plan_loads(site)[0])
    return log_outcomes({batch: outcomes[batch] for batch in fingerprints})


def validate_and_quarantine(
    site: Site,
    df: DataFrame,
    batches: Sequence[Batch],
    context: RunContext = NO_CONTEXT,
) -> dict[Batch, BatchCounts]:
    """Validate rows, log per-rule results, quarantine errors and return row counts per batch."""
    rules = site.layout.rules
    # Filter the invalid rows once and reuse them for the counts, samples and quarantine records.
    with site.root.holding() as materialize:
        invalid_df = materialize(df.filter(is_invalid(rules)))
        errors_df = with_errors(invalid_df, rules)
        counts = dict.fromkeys(batches, BatchCounts())
        for row in build_rule_report(
            count_rule_failures(df, rules, invalid_df), errors_df, rules
        ).collect():
            log.info("Rule profile: %s", json.dumps(row.asDict(recursive=True)))
            batch = Batch(row.folder, row.load_type)
            counts[batch] = BatchCounts(row.element_count, row.invalid_rows)
        # Include batches corrected since an earlier attempt so their stale errors are cleared.
        affected = [
            batch
            for batch in batches
            if counts[batch].invalid_rows
            or site.outbox.quarantine.location(batch).exists()
        ]
        quarantine(
            site, build_batch_records(errors_df, site.layout.payload, context), affected
        )
    return counts


def quarantine(
    site: Site, records_df: DataFrame, batches: Sequence[Batch] | None = None
) -> None:
    """Write error records to per-batch quarantine folders, then load them into the table."""
    written = site.outbox.quarantine.write(records_df, batches)
    if written:
        site.quarantine.put(
            site.outbox.quarantine.read(written), dict.fromkeys(written)
        )


def validate_table(site: Site, df: DataFrame, context: RunContext = NO_CONTEXT) -> None:
    """Validate rows outside any batch and append errors directly to the quarantine table."""
    invalid_df = invalid_rows(df, site.layout.rules)
    if not invalid_df.isEmpty():
        site.quarantine.append(
            build_ad_hoc_records(invalid_df, site.layout.payload, context)
        )


def _validate_and_stage(
    site: Site, batches: Sequence[Batch], context: RunContext
) -> tuple[dict[Batch, BatchCounts], dict[Batch, Status]]:
    """Quarantine errors, write clean folders, and return each batch's counts and status."""
    counts, passed = {}, []
    for batch_group in site.landing.series(batches):
        landing_df = site.landing.read(batch_group)
        counts |= validate_and_quarantine(site, landing_df, batch_group, context)
        within_threshold = [
            batch for batch in batch_group if counts[batch].passes(site.threshold)
        ]
        passed += site.outbox.clean.write(
            valid_rows(landing_df, site.layout.rules), within_threshold
        )
    for batch in batches:
        log.info("Batch %s: %s", batch, counts[batch])
        if batch.is_full and (
            dropped_columns := site.landing.undeclared_columns(batch)
        ):
            log.warning(
                "Batch %s: the layout leaves out its columns %s", batch, dropped_columns
            )
    return counts, {
        **dict.fromkeys(batches, Status.OVER_THRESHOLD),
        **dict.fromkeys(passed, Status.LOADED),
        **dict.fromkeys(find_duplicate_key_batches(site, passed), Status.REPEATED_IDS),
    }


def _validation_fingerprint(site: Site, batch: Batch) -> str:
    """Hash the inputs that determine a batch's validation result: files, rules and threshold."""
    rules = [rule.to_dict() for rule in site.layout.rules]
    hash_inputs = [site.landing.location(batch).contents(), rules, site.threshold]
    return hashlib.sha256(json.dumps(hash_inputs, default=str).encode()).hexdigest()[
        :16
    ]


def _get_next_revisions(site: Site) -> dict[Batch, int]:
    return {batch: revision + 1 for batch, revision in sorted(site.bronze.commits())}


def _find_merges_to_replay(
    site: Site, late_batches: Sequence[Batch]
) -> list[ManifestEntry]:
    """Return merges since the last overwrite to reapply so late batches do not revert them."""
    load_versions = site.bronze.loads()
    next_revisions = _get_next_revisions(site)
    overwrite_version = max(
        (version for batch, version in load_versions.items() if batch.is_full),
        default=-1,
    )
    return [
        entry._replace(edition=next_revisions[entry.batch])
        for entry in site.outbox.sendings()
        if load_versions.get(entry.batch, -1) > overwrite_version
        and entry.edition == next_revisions[entry.batch] - 1
        and any(batch < entry.batch for batch in late_batches)
    ]
