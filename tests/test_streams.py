"""Streaming tests for crash recovery, restarts and out-of-order data."""

import os
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from siltgate import Batch, Layout, Settings, Site, schemas
from siltgate.errors import StaleCheckpointError
from siltgate.operators.history import feed_spec
from siltgate.plans import jobs
from siltgate.plans.ingest import publish
from siltgate.queries import history_sql, streams_sql
from siltgate.sources.feed import ChangeFeed, read_file_stream
from siltgate.sources.tables import StagedVersion, Table
from siltgate.streaming.changes import Mirror, UpdateAudit
from siltgate.streaming.history import consume_feed
from siltgate.streaming.landing import deduplicate_stream, route_rows
from tests import models
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import (
    make_arrow_table,
    bag,
    day,
    folder_of,
    make_df,
    make_landing_df,
    run_sql,
)

FEED = generate_edge_case_tables(seed=4)["bronze_feed"]

# The latest commits arrive first, and earlier commits are split across two micro-batches.
MICRO_BATCHES = [
    [row for row in FEED if row[5] >= 20],
    [row for row in FEED[::2] if row[5] < 20],
    [row for row in FEED[1::2] if row[5] < 20],
]


@pytest.fixture(scope="module")
def expected(tmp_path_factory):
    """Return a function that computes expected rows by running SQL over the full change feed."""
    tables = write_tables(tmp_path_factory.mktemp("feed"), {"bronze_feed": FEED})
    return lambda sql: bag(run_sql(tables, sql)[1])


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes inbox files, each with an mtime a year before the previous one."""
    (tmp_path / "inbox").mkdir()
    years = count(50, -1)

    def write_batch(rows, schema=schemas.CHANGE_FEED):
        year = next(years)
        path = tmp_path / "inbox" / f"{year}.parquet"
        pq.write_table(make_arrow_table(rows, schema), path)
        os.utime(path, (0, year * 365 * 86_400))

    return write_batch


@pytest.fixture
def with_a_crash(monkeypatch, deliver):
    """Return a function that runs a job per micro-batch, failing the second run right after it commits."""
    original_commit = StagedVersion.commit

    def commit_then_fail(staged_version, **state_updates):
        original_commit(staged_version, **state_updates)
        raise InterruptedError("Died after writing")

    def run(job, micro_batches=MICRO_BATCHES, schema=schemas.CHANGE_FEED):
        first_batch, second_batch, third_batch = micro_batches
        deliver(first_batch, schema)
        job()
        deliver(second_batch, schema)
        with monkeypatch.context() as patcher:
            patcher.setattr(StagedVersion, "commit", commit_then_fail)
            with pytest.raises(StreamingQueryException, match="Died after writing"):
                job()
        deliver(third_batch, schema)
        job()

    return run


def test_history_and_operation_log_recover_from_crash(
    site, folder, with_a_crash, expected
):
    spec = feed_spec(["id"], ["name", "age"], ["age", "name"])
    tables = (site.silver, site.operation_log)

    def run_stream():
        consume_feed(ChangeFeed(folder / "inbox"), spec, *tables, site.checkpoints)

    with_a_crash(run_stream)
    states = [table.state() for table in tables]
    run_stream()

    assert [table.state() for table in tables] == states
    assert bag(site.silver.read()) == bag(models.history(FEED))
    assert bag(site.operation_log.read()) == expected(history_sql.OPERATION_LOG_STREAM)


@pytest.mark.parametrize("snapshot_after", [1, 32])
def test_mirror_recovers_from_crash(folder, with_a_crash, expected, snapshot_after):
    mirror = Mirror(folder / "mirror", ["id"], snapshot_after=snapshot_after)

    with_a_crash(
        lambda: mirror.follow(
            ChangeFeed(folder / "inbox").stream(), folder / "progress"
        )
    )

    assert bag(mirror.read()) == expected(streams_sql.STREAM_BRONZE_MIRROR)


def test_pre_and_post_images_are_paired_across_micro_batches(
    folder, with_a_crash, expected
):
    audit = UpdateAudit(folder / "audit", ["id"], ["name", "age"])

    with_a_crash(
        lambda: audit.follow(ChangeFeed(folder / "inbox").stream(), folder / "progress")
    )

    assert bag(audit.read()) == expected(streams_sql.STREAM_UPDATE_PAIRS)


def test_rows_are_deduplicated_across_restarts(folder, with_a_crash):
    old_row = (1, "Ann", 1, day(1))
    null_row = (None, None, None, None)
    new_row = (1, "Ann", 1, day(9))
    first_seen = Table(folder / "first_seen", schemas.LANDING)
    stream_df = read_file_stream(folder / "inbox", schemas.LANDING)

    with_a_crash(
        lambda: deduplicate_stream(stream_df, first_seen, folder / "progress"),
        [[old_row, old_row, null_row], [new_row, null_row], [old_row, new_row]],
        schemas.LANDING,
    )

    assert bag(first_seen.read()) == bag([old_row, null_row, new_row])
    with pytest.raises(StaleCheckpointError):
        deduplicate_stream(stream_df, first_seen, folder / "another checkpoint")


def test_landing_batches_are_routed_exactly_once(spark, site, folder):
    clean_dir = folder / "clean"
    errors_dir = folder / "errors"
    incoming_batches = [
        {(1, "full"): [(1, "Ann", 1), (None, None, 1)]},
        {(2, "partial"): [(2, "Bo", 2)]},
    ]

    for batches in incoming_batches:
        publish(site, make_landing_df(spark, batches))
        route_rows(
            site.landing.stream(),
            site.layout.rules,
            clean_dir,
            errors_dir,
            site.checkpoints,
        )

    assert bag(spark.read.parquet(clean_dir.uri)) == bag(site.landing.read().dropna())
    assert bag(spark.read.parquet(errors_dir.uri).select("rule_name", "folder")) == bag(
        [("id_not_null", folder_of(1)), ("name_not_null", folder_of(1))]
    )


def test_recreated_table_requires_full_refresh(spark, site, folder):
    site.bronze.create(make_df(spark, [(1, "Old", 1, day(1))], schemas.LANDING))
    jobs.update_history(site)
    site = Site(spark, Settings(site.root.uri, bronze=(folder / "recreated").uri))
    site.bronze.create(make_df(spark, [(2, "New", 2, day(2))] * 2, schemas.LANDING))

    with pytest.raises(StaleCheckpointError, match="full refresh"):
        jobs.update_history(site)
    assert site.silver.read().collect() == [(1, "Old", 1, day(1), None)]

    jobs.update_history(site, full_refresh=True)
    assert site.silver.read().collect() == [(2, "New", 2, day(2), None)]
    assert [row.inserts for row in site.operation_log.read().collect()] == [2]


def test_history_is_initialized_from_adopted_table(spark, site, folder):
    make_df(spark, [(1, "Ann", 1, day(1))], schemas.LANDING).write.parquet(
        (folder / "old").uri
    )
    site.bronze.adopt((folder / "old").uri)

    jobs.update_history(site)

    assert site.silver.read().collect() == [(1, "Ann", 1, day(1), None)]


def test_history_can_be_sequenced_by_batch_timestamp(spark, folder):
    layout = Layout(
        sequence_by="batch_ts", delete_when="change_type = 'delete' OR age < 0"
    )
    site = Site(spark, Settings(folder.uri, layout=layout, state_partitions=3))
    incoming_batches = [
        [(1, "Ann", 1, day(1)), (2, "Bo", 1, day(1))],
        [(1, "Ann", 3, day(3)), (2, "Bo", -1, day(3))],
        [(1, "Ann", 2, day(2))],
    ]

    for batch_day, records in enumerate(incoming_batches, 11):
        batch = Batch(folder_of(batch_day), "partial")
        batch_columns = {name: lit(value) for name, value in batch._asdict().items()}
        site.bronze.load(
            make_df(spark, records, schemas.LANDING).withColumns(batch_columns), [batch]
        )
        jobs.update_history(site)

    assert sorted(site.silver.read().drop("name").collect()) == [
        (1, 1, day(1), day(2)),
        (1, 2, day(2), day(3)),
        (1, 3, day(3), None),
        (2, 1, day(1), day(3)),
    ]
    state_dir = (
        site.checkpoints / site.silver.state()["checkpoint"] / "operation_log/state/0"
    )
    assert [name for name in state_dir.names() if name.isdigit()] == ["0", "1", "2"]
