"""Tests for each ingestion step at the primary site and the state persisted on failure."""

import json
import logging
from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, udf

from siltgate import Batch, Layout, Rule, RunContext, Settings, Site, Status
from siltgate.errors import (
    QualityGateError,
    IncompleteBatchError,
    SchemaMismatchError,
    BatchNotFoundError,
    TableNotFoundError,
    DuplicateKeysError,
)
from siltgate.plans import jobs
from siltgate.plans.ingest import (
    validate_table,
    ingest,
    ingest_backlog,
    publish,
    publish_batch,
)
from siltgate.plans.replay import replay_all
from siltgate.plans.report import preview_backlog, report, summarize_stored_batches
from siltgate.sources.bronze import BronzeTable
from siltgate.sources.outbox import Outbox
from siltgate.sources.quarantine import QuarantineTable
from tests.support import bag, day, folder_of, make_landing_df, make_people

# Synthetic row that violates the name and age rules.
INVALID_ROW = (77, 'B"0', None)


def publish_batches(site, batches):
    publish(site, make_landing_df(site.spark, batches))


def sizes(site):
    """Return row counts: quarantine folders and table, clean folders, change feed, bronze."""
    outbox, bronze = site.outbox, site.bronze
    dfs = [outbox.quarantine.read(), site.quarantine.read(), outbox.clean.read()]
    return [df.count() for df in (*dfs, bronze.changes(), bronze.read())]


def test_latest_batch_is_profiled_quarantined_with_lineage_and_loaded(site, caplog):
    publish_batches(
        site,
        {
            (1, "full"): make_people([50]),
            (2, "full"): [*make_people(range(9)), INVALID_ROW],
        },
    )

    with caplog.at_level(logging.INFO, "siltgate"):
        statuses = ingest(site, "full", context=RunContext("/jobs/weekly", run_id="r1"))

    assert statuses == {Batch(folder_of(2), "full"): Status.LOADED}
    assert sizes(site) == [2, 2, 9, 9, 9]
    lineage = ('{"id":77,"name":"B\\"0"}', day(2), "weekly", "N/A", "r1", "full")
    assert bag(site.quarantine.read().drop("error_message")) == bag(
        [("age_not_null", "age", *lineage), ("name_format", "name", *lineage)]
    )
    log_entries = [
        json.loads(record.args[0])
        for record in caplog.records
        if "profile" in record.msg
    ]
    profile = {entry["rule_name"]: entry for entry in log_entries}
    assert profile["id_not_null"]["unexpected_list"] == []
    assert profile["age_not_null"]["unexpected_list"] == [None]
    assert profile["name_format"]["unexpected_percent"] == 10.0
    assert profile["name_format"]["partial_unexpected_counts"] == [
        {"value": 'B"0', "count": 1}
    ]


def test_valid_batch_creates_no_quarantine(site):
    publish_batches(site, {(1, "partial"): make_people([1])})

    ingest(site, "partial")
    validate_table(site, site.bronze.read())

    assert not site.quarantine.root.exists()
    assert not site.outbox.quarantine.root.exists()


def test_empty_full_batch_passes_quality_gate_and_truncates_table(site):
    publish_batches(site, {(1, "full"): make_people([1])})
    ingest(site, "full")

    publish_batch(site, site.bronze.read().limit(0), "full", folder_of(2))
    ingest(site, "full")

    assert sizes(site) == [0, 0, 1, 2, 0]


@pytest.mark.parametrize("inside", ["", "_temporary"])
def test_in_progress_write_is_not_treated_as_empty_batch(site, inside):
    (site.landing.location(Batch(folder_of(1), "full")) / inside).make_folder()

    with pytest.raises(IncompleteBatchError):
        ingest(site, "full")
    with pytest.raises(IncompleteBatchError):
        ingest_backlog(site)


def test_replica_replays_batches_in_load_order(site, replica):
    publish_batches(
        site,
        {
            (1, "partial"): make_people([1], age=1),
            (2, "partial"): make_people([1], age=2),
        },
    )
    ingest(site, "partial")
    ingest(site, "partial", folder_of(1))

    replay_all(replica)

    assert (
        bag(replica.bronze.read())
        == bag(site.bronze.read())
        == bag([(1, "Ann", 1, day(1))])
    )


def test_quality_gate_failure_keeps_errors_at_both_sites_until_corrected(site, replica):
    publish_batches(site, {(1, "full"): [*make_people(range(8)), INVALID_ROW]})

    with pytest.raises(QualityGateError, match=r"1 of 9 rows \(11.11%\).* 10.00%"):
        jobs.run_load_job(site, "full")
    replay_all(replica)
    assert sizes(site) == sizes(replica) == [2, 2, 0, 0, 0]
    assert not site.silver.exists()

    publish_batches(site, {(1, "full"): make_people(range(8))})
    ingest(site, "full")
    replay_all(replica)
    assert sizes(site) == sizes(replica) == [0, 0, 8, 8, 8]


def test_rejected_merge_writes_clean_folder_but_does_not_commit(site):
    publish_batches(site, {(1, "partial"): make_people([1, 1])})

    with pytest.raises(DuplicateKeysError):
        ingest(site, "partial")

    assert sizes(site) == [0, 0, 2, 0, 0]


def test_invalid_arguments_and_missing_inputs_raise(site):
    with pytest.raises(ValueError, match="load type"):
        ingest(site, "weekly")
    with pytest.raises(ValueError, match="yyyyMMddHHmmss"):
        publish_batch(site, site.bronze.read(), "full", "yesterday")
    with pytest.raises(BatchNotFoundError):
        ingest(site, "full")
    with pytest.raises(TableNotFoundError):
        jobs.update_history(site)
    with pytest.raises(TableNotFoundError):
        report(site)


@pytest.mark.parametrize(
    "step",
    [(QuarantineTable, "put"), (Outbox, "write_manifest"), (BronzeTable, "commit")],
    ids=str,
)
def test_retry_after_interrupted_load_is_idempotent(site, monkeypatch, step):
    def simulate_crash(*_):
        raise InterruptedError

    publish_batches(site, {(1, "full"): [*make_people(range(9)), INVALID_ROW]})
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(*step, simulate_crash)
        ingest(site, "full")

    ingest(site, "full")
    ingest(site, "full")

    assert sizes(site) == [2, 2, 9, 9, 9]


def test_task_retries_do_not_drop_or_duplicate_rows(spark, tmp_path):
    @udf("boolean")
    def passes_on_second_attempt(_):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This task is lost")
        return True

    rules = [Rule("flaky", "id", passes_on_second_attempt), *Layout().rules]
    site = Site(spark, Settings(str(tmp_path), layout=replace(Layout(), rules=rules)))
    publish_batches(site, {(1, "full"): [*make_people(range(9)), INVALID_ROW]})

    ingest(site, "full")

    assert sizes(site) == [2, 2, 9, 9, 9]


def test_backlog_ingestion_matches_preview_and_stores_errors_once(site):
    publish_batches(
        site,
        {
            (1, "full"): [*make_people(range(9)), INVALID_ROW],
            (2, "partial"): [INVALID_ROW],
            (3, "partial"): make_people([1, 1]),
            (4, "partial"): make_people([8, 9], age=31),
        },
    )
    summary_columns = ["folder", "status", "inserts", "updates", "deletes"]
    preview_rows = preview_backlog(site).select(*summary_columns).collect()

    statuses = ingest_backlog(site)
    rerun_statuses = ingest_backlog(site)

    assert list(statuses.values()) == [
        "loaded",
        "over_threshold",
        "repeated_ids",
        "loaded",
    ]
    assert list(rerun_statuses.values()) == ["over_threshold", "repeated_ids"]
    assert bag(
        summarize_stored_batches(site, statuses).select(*summary_columns)
    ) == bag(preview_rows)
    assert sizes(site) == [4, 4, 13, 12, 10]


def test_schema_is_inferred_per_batch_when_not_declared(spark, tmp_path):
    site = Site(spark, Settings(str(tmp_path), layout=Layout(schema=None)))
    publish_batches(site, {(1, "full"): make_people([1, 2])})
    jobs.run_load_job(site, "full")
    for day_number, load_type, new_columns in (
        (2, "full", ["email"]),
        (3, "partial", ["email", "phone"]),
    ):
        landing_df = make_landing_df(
            spark, {(day_number, load_type): make_people([day_number])}
        )
        publish(site, landing_df.withColumns(dict.fromkeys(new_columns, lit("new"))))

    ingest_backlog(site)
    jobs.update_history(site)

    assert bag(site.silver.read()) == bag(
        [
            (1, "Ann", 30, None, day(1), day(2)),
            (2, "Ann", 30, None, day(1), day(2)),
            (2, "Ann", 30, "new", day(2), None),
            (3, "Ann", 30, "new", day(3), None),
        ]
    )


def test_history_retains_column_dropped_by_full_load(spark, site):
    landing_df = make_landing_df(
        spark, {(1, "full"): make_people([1]), (2, "full"): make_people([1])}
    )

    for day_number, source_df in ((1, landing_df), (2, landing_df.drop("age"))):
        site.bronze.load(source_df, [Batch(folder_of(day_number), "full")])
        jobs.update_history(site)

    assert bag(site.silver.read()) == bag(
        [(1, "Ann", 30, day(1), day(2)), (1, "Ann", None, day(2), None)]
    )


def test_source_column_is_never_silently_dropped(spark, site, tmp_path, caplog):
    batch = Batch(folder_of(1), "full")
    source_df = make_landing_df(spark, {(1, "full"): make_people([1])}).drop(
        "load_type"
    )
    inferred_schema_site = Site(
        spark, Settings(str(tmp_path / "inferring"), layout=Layout(schema=None))
    )
    for target_site in (site, inferred_schema_site):
        source_df.write.parquet(target_site.landing.location(batch).uri)

    with pytest.raises(SchemaMismatchError, match="folder"):
        ingest(inferred_schema_site, "full")
    with pytest.raises(SchemaMismatchError, match="folder"):
        publish_batch(site, source_df, "full")
    ingest(site, "full")

    assert "leaves out its columns ['folder']" in caplog.text


def test_rejected_batch_is_revalidated_only_after_a_change(spark, site):
    publish_batches(
        site,
        {
            (1, "full"): [*make_people(range(9)), INVALID_ROW],
            (2, "partial"): [*make_people([1]), INVALID_ROW],
        },
    )
    ingest_backlog(site)
    states_before = site.quarantine.state(), site.outbox.sendings()
    files_before = set(site.quarantine.read().inputFiles())

    ingest_backlog(site)
    assert (site.quarantine.state(), site.outbox.sendings()) == states_before

    lenient_site = Site(spark, Settings(site.root.uri, threshold=0.5))
    assert list(ingest_backlog(lenient_site).values()) == ["loaded"]
    assert len(files_before & set(site.quarantine.read().inputFiles())) == 1
