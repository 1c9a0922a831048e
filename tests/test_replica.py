"""Tests for replaying replicated folders, including partially copied ones."""

import shutil
from pathlib import Path

import pytest

from siltgate import Settings, Site
from siltgate.errors import IncompleteBatchError, BatchNotFoundError, DuplicateKeysError
from siltgate.plans import jobs
from siltgate.plans.failover import fail_over
from siltgate.plans.ingest import ingest_backlog, publish
from siltgate.plans.replay import replay, replay_all
from siltgate.sources.outbox import ManifestEntry
from tests.support import day, folder_of, make_landing_df, make_people

NULL_NAME_ROW = (77, None, 1)

# Failover statuses for the second run's batches while the first run is incomplete.
STATUSES_AFTER_GAP = ["held_back", "repeated_ids", "held_back", "stopped"]

# Batches the primary site ingests over two runs. Each batch sets age to its day number.
RUNS = [
    {
        (1, "full"): [*make_people(range(9), age=1), NULL_NAME_ROW],
        (2, "partial"): [*make_people(range(9), age=2), NULL_NAME_ROW],
    },
    {
        (3, "partial"): make_people([0], age=3),
        (4, "partial"): make_people([0, 0], age=4),
        (5, "partial"): make_people([0], age=5),
        (6, "partial"): [NULL_NAME_ROW],
    },
]


@pytest.fixture(scope="module")
def sent(spark, tmp_path_factory) -> Path:
    """Ingest ``RUNS`` at a primary site and return its outbox path."""
    root = tmp_path_factory.mktemp("primary")
    primary = Site(spark, Settings(str(root)))
    for batches in RUNS:
        publish(primary, make_landing_df(spark, batches))
        ingest_backlog(primary)
    return root / "outbox"


@pytest.fixture
def replica(spark, tmp_path):
    return Site(spark, Settings(str(tmp_path)))


@pytest.fixture
def replicate(sent, tmp_path):
    """Return a function that copies the outbox to the replica, with optional fault injection.

    Files whose path contains ``affected`` are passed to ``fault``, or skipped if it is None.
    """

    def copy_outbox(affected="nothing", fault=None):
        for file in sent.rglob("[!.]*"):
            relative_path = file.relative_to(sent)
            copy_fn = fault if affected in str(relative_path) else shutil.copyfile
            if file.is_file() and copy_fn:
                target = tmp_path / "outbox" / relative_path
                target.parent.mkdir(parents=True, exist_ok=True)
                copy_fn(file, target)

    return copy_outbox


def cut_short(file, target):
    """Write a truncated copy to simulate an incomplete transfer."""
    target.write_bytes(file.read_bytes()[:20])


def not_yet_renamed(file, target):
    shutil.copyfile(file, f"{target}._COPYING_")


def read_first_person_age(site):
    return site.bronze.read().filter("id = 0").first().age


def test_replay_defaults_to_latest_clean_folder(replica, replicate):
    replicate()

    replay(replica, "partial")

    assert replica.bronze.read().collect() == [(0, "Ann", 5, day(5))]
    assert not replica.quarantine.exists()


def test_catch_up_records_intermediate_versions(replica, replicate):
    replicate()
    jobs.run_replica_job(replica, "full", f"  {folder_of(1)} ")

    totals = jobs.run_catch_up_job(
        replica, [folder_of(day_number) for day_number in (2, 3, 5)]
    )

    versions_df = replica.silver.read().filter("id = 0").select("age", "end_at")
    assert sorted(versions_df.collect()) == [
        (1, day(2)),
        (2, day(3)),
        (3, day(5)),
        (5, None),
    ]
    assert totals["total_errors"] == 2


def test_rejected_merge_aborts_catch_up_before_history_update(replica, replicate):
    replicate()

    with pytest.raises(DuplicateKeysError):
        jobs.run_catch_up_job(
            replica, [folder_of(day_number) for day_number in (2, 4, 5)]
        )

    assert read_first_person_age(replica) == 2
    assert replica.quarantine.read().count() == 1
    assert not replica.silver.exists()


@pytest.mark.parametrize(("load_type", "days"), [("partial", [2, 6]), ("full", [2])])
def test_replay_loads_nothing_if_a_requested_batch_is_missing(
    replica, replicate, load_type, days
):
    replicate()

    with pytest.raises(BatchNotFoundError):
        replay(replica, load_type, [folder_of(day_number) for day_number in days])

    assert not replica.bronze.exists()


def test_replay_all_includes_stopped_batches_and_is_idempotent(replica, replicate):
    replicate()

    statuses = replay_all(replica)
    rerun_statuses = replay_all(replica)

    assert list(statuses.values()) == [
        *["loaded"] * 3,
        "repeated_ids",
        "loaded",
        "stopped",
    ]
    assert list(rerun_statuses.values()) == ["repeated_ids"]
    assert replica.quarantine.read().count() == 3


def test_replay_rejects_partially_copied_batch(replica, replicate):
    replicate(f"clean/partial/{folder_of(5)}", not_yet_renamed)

    with pytest.raises(IncompleteBatchError, match=folder_of(5)):
        replay(replica, "partial")
    with pytest.raises(IncompleteBatchError):
        replay_all(replica)

    assert not replica.bronze.exists()


@pytest.mark.parametrize(
    "affected", [folder_of(3), "0000000000.json", "0000000001.json", ".json"]
)
def test_replay_all_fails_until_missing_folder_or_manifest_arrives(
    replica, replicate, affected
):
    replicate(affected)

    with pytest.raises(IncompleteBatchError):
        replay_all(replica)
    assert not replica.bronze.exists()

    replicate()
    replay_all(replica)
    assert read_first_person_age(replica) == 5


@pytest.mark.parametrize(
    ("affected", "fault"),
    [
        (f"clean/partial/{folder_of(2)}", cut_short),
        (f"clean/partial/{folder_of(2)}/part", None),
        (f"quarantine/partial/{folder_of(2)}", None),
        (folder_of(2), None),
    ],
    ids=[
        "file cut short",
        "only the success marker",
        "errors missing",
        "nothing of the batch",
    ],
)
def test_failover_stops_at_gap_and_resumes_once_it_is_filled(
    replica, replicate, affected, fault
):
    replicate(affected, fault)

    statuses = fail_over(replica)

    assert list(statuses.values()) == ["loaded", "incomplete", *STATUSES_AFTER_GAP]
    assert (read_first_person_age(replica), replica.quarantine.read().count()) == (1, 2)

    replicate()
    fail_over(replica)

    assert (read_first_person_age(replica), replica.quarantine.read().count()) == (5, 3)


@pytest.mark.parametrize("fault", [cut_short, None])
def test_failover_does_not_load_batches_with_missing_or_truncated_manifest(
    replica, replicate, fault
):
    replicate("0000000000.json", fault)

    statuses = fail_over(replica)

    assert list(statuses.values()) == [*["incomplete"] * 2, *STATUSES_AFTER_GAP]
    assert not replica.bronze.exists()


def test_complete_full_batch_supersedes_earlier_missing_batch(spark, site, tmp_path):
    batches = {
        (1, "partial"): make_people([1]),
        (2, "full"): make_people([2]),
        (3, "partial"): make_people([3]),
    }
    site.outbox.write_manifest(
        map(ManifestEntry, site.outbox.clean.write(make_landing_df(spark, batches)))
    )
    replica = Site(spark, Settings(str(tmp_path / "replica")))
    outboxes = (tmp_path / "primary" / "outbox", tmp_path / "replica" / "outbox")

    shutil.copytree(*outboxes, ignore=shutil.ignore_patterns(folder_of(1)))
    assert list(fail_over(replica).values()) == ["incomplete", "loaded", "loaded"]

    shutil.copytree(*outboxes, dirs_exist_ok=True)
    assert list(fail_over(replica).values()) == [
        "superseded",
        "already_loaded",
        "already_loaded",
    ]
    assert {row.id for row in replica.bronze.read().collect()} == {2, 3}
