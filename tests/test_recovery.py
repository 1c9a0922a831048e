"""Tests for missed and corrected batches, and out-of-order outbox delivery to a replica."""

import random
import shutil
from contextlib import suppress
from pathlib import Path

import pytest

from siltgate import Settings, Site
from siltgate.errors import QualityGateError, IncompleteBatchError
from siltgate.plans import jobs
from siltgate.plans.failover import fail_over
from siltgate.plans.ingest import ingest, ingest_backlog, publish
from siltgate.plans.recovery import recover
from siltgate.plans.replay import replay, replay_all
from siltgate.plans.report import preview_backlog
from siltgate.queries.inputs_sql import SENT_AT_PRIMARY, SENT_AT_REPLICA
from siltgate.queries.loads import create_site_after_backlog
from siltgate.queries.replica import create_site_with_outbox
from tests.support import bag, day, folder_of, make_landing_df, make_people, run_sql

NULL_NAME_ROW = (77, None, 1)


def publish_batches(site, batches):
    publish(site, make_landing_df(site.spark, batches))


def read_ages_by_id(site):
    return dict(site.bronze.read().select("id", "age").collect())


def contents(site):
    return bag(site.bronze.read()), bag(site.quarantine.read())


def test_superseded_batches_are_reported_and_their_errors_quarantined(site, replica):
    older_batches = {
        (1, "partial"): [*make_people(range(10, 19)), NULL_NAME_ROW],
        (2, "partial"): make_people([2]),
    }
    publish_batches(site, older_batches | {(3, "full"): make_people([1])})
    ingest(site, "full")
    preview_statuses = [row.status for row in preview_backlog(site).collect()]

    assert list(ingest_backlog(site).values()) == preview_statuses == ["superseded"] * 2
    replay_all(replica)
    assert (read_ages_by_id(site), site.quarantine.read().count()) == ({1: 30}, 1)
    assert contents(replica) == contents(site)

    ingest(site, "partial", folder_of(2))
    replay_all(replica)
    assert read_ages_by_id(replica) == read_ages_by_id(site) == {1: 30, 2: 30}


def test_recovery_backfills_history_without_overwriting_newer_rows(site, replica):
    batches = {
        (1, "partial"): make_people([9], age=1),
        (2, "full"): make_people([1, 2], age=2),
        (3, "partial"): make_people([1, 2, 3], age=3),
        (4, "partial"): [NULL_NAME_ROW],
        (5, "partial"): make_people([1], age=5),
    }
    publish_batches(site, batches)
    ingest(site, "full")
    jobs.run_load_job(site, "partial")
    replay_all(replica)

    report_df = recover(site).orderBy("folder").drop("load_type", "folder")

    assert report_df.collect() == [
        ("accepted", 0, 1, 0, 3),
        ("accepted", 0, 1, 2, 3),
        ("over_threshold", 1, 0, 0, 3),
    ]
    states_before = site.bronze.state(), site.quarantine.state()
    assert (
        recover(site).isEmpty()
        and (site.bronze.state(), site.quarantine.state()) == states_before
    )
    replay_all(replica)
    assert read_ages_by_id(replica) == read_ages_by_id(site) == {1: 5, 2: 3, 3: 3}
    jobs.update_history(site)
    versions_df = site.silver.read().filter("id = 1").select("age", "end_at")
    assert sorted(versions_df.collect()) == [(2, day(3)), (3, day(5)), (5, None)]


def test_corrected_batch_requires_reload_and_retries_are_idempotent(site, replica):
    publish_batches(site, {(1, "partial"): make_people([1], age=32)})
    ingest(site, "partial")
    replay(replica, "partial")
    publish_batches(site, {(1, "partial"): make_people([1], age=99)})

    assert list(ingest(site, "partial").values()) == ["already_loaded"]
    assert list(ingest(site, "partial", reload=True).values()) == ["loaded"]
    for _ in range(2):
        ingest(site, "partial")
        replay(replica, "partial")

    assert read_ages_by_id(replica) == read_ages_by_id(site) == {1: 99}
    assert replica.bronze.changes().count() == site.bronze.changes().count() == 3


@pytest.fixture(scope="module")
def eventful(spark, tmp_path_factory):
    """Build a primary that missed a batch, reloaded another and rejected a second correction."""
    site = Site(spark, Settings(str(tmp_path_factory.mktemp("primary"))))
    publish_batches(site, {(1, "full"): [*make_people(range(9), age=1), NULL_NAME_ROW]})
    publish_batches(
        site,
        {
            (2, "partial"): make_people([1, 2], age=2),
            (3, "partial"): make_people([1, 30], age=3),
        },
    )
    ingest(site, "full")
    ingest(site, "partial")
    publish_batches(site, {(3, "partial"): make_people([1, 31], age=4)})
    ingest(site, "partial", reload=True)
    ingest_backlog(site)
    publish_batches(site, {(3, "partial"): [NULL_NAME_ROW]})
    with pytest.raises(QualityGateError):
        ingest(site, "partial", reload=True)
    assert {1: 4, 2: 2, 30: 3, 31: 4}.items() <= read_ages_by_id(site).items()
    return site


@pytest.mark.parametrize("job", [replay_all, fail_over])
@pytest.mark.parametrize("seed", range(2))
def test_replica_converges_regardless_of_file_arrival_order(
    eventful, tmp_path, job, seed
):
    outbox = Path(eventful.outbox.root.uri.removeprefix("file:"))
    files = sorted(file for file in outbox.rglob("[!.]*") if file.is_file())
    replica = Site(eventful.spark, Settings(str(tmp_path)))

    for file in random.Random(seed).sample(files, len(files)):
        target = tmp_path / "outbox" / file.relative_to(outbox)
        target.parent.mkdir(parents=True, exist_ok=True)
        shutil.copyfile(file, target)
        with suppress(IncompleteBatchError):
            job(replica)

    assert contents(replica) == contents(eventful)


def test_every_loadable_sample_batch_is_committed_at_both_sites(
    spark, sample_tables, tmp_path
):
    primary = create_site_after_backlog(spark, sample_tables)
    exported_outbox_replica = create_site_with_outbox(spark, sample_tables)
    shared_outbox_replica = Site(
        spark, Settings(str(tmp_path), outbox=primary.outbox.root.uri)
    )
    replay_all(exported_outbox_replica)
    replay_all(shared_outbox_replica)

    ctes_by_site = {
        primary: SENT_AT_PRIMARY,
        shared_outbox_replica: SENT_AT_PRIMARY,
        exported_outbox_replica: SENT_AT_REPLICA,
    }
    for site, sent_cte in ctes_by_site.items():
        loadable_sql = (
            f"WITH {sent_cte} SELECT DISTINCT folder, load_type FROM sent ORDER BY ALL"
        )
        batches = run_sql(sample_tables, loadable_sql)[1]
        assert site.bronze.loads() == {
            batch: version for version, batch in enumerate(batches)
        }
        assert site.bronze.changes().select("commit_version").distinct().count() == len(
            batches
        )
