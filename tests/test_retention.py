"""Tests for purging the records of deleted persons and querying a site's tables by name."""

import shutil
from pathlib import Path

from siltgate.plans import jobs
from siltgate.plans.ingest import ingest, ingest_backlog, publish
from siltgate.plans.retention import erase_departed
from siltgate.plans.views import TableNames, register_views, run_sql
from tests.support import day, make_landing_df, make_people


def test_latest_table_versions_are_self_contained_and_exclude_erased_ids(spark, site):
    active_people = make_people(range(10, 30))
    batches = {
        (1, "full"): [
            *active_people,
            *make_people([1, 2]),
            (1, None, 5),
            (None, "Ann", 5),
        ],
        (3, "full"): [*active_people, *make_people([2]), (2, None, 5)],
        (5, "full"): active_people,
    }
    publish(site, make_landing_df(spark, batches))
    ingest_backlog(site)
    jobs.update_history(site)

    assert erase_departed(site, day(3)).collect() == [(1, day(3), 1, 1)]
    assert erase_departed(site, day(3)).isEmpty()

    for table in (site.silver, site.quarantine):
        for old_version_dir in sorted(
            Path(table.root.uri.removeprefix("file:")).glob("v*")
        )[:-1]:
            shutil.rmtree(old_version_dir)
    remaining_df = spark.read.schema("id bigint, row_payload string").parquet(
        site.silver.root.uri, site.quarantine.root.uri, recursiveFileLookup=True
    )
    assert remaining_df.filter("id = 2").count() > 0
    assert remaining_df.filter(
        "id = 1 OR get_json_object(row_payload, '$.id') = 1"
    ).isEmpty()
    assert site.quarantine.read().count() == 2

    publish(site, make_landing_df(spark, {(2, "partial"): make_people([2], age=31)}))
    ingest(site, "partial")
    jobs.update_history(site)
    versions_df = site.silver.read().filter("id < 10").select("start_at", "age")
    assert sorted(versions_df.collect()) == [(day(1), 30), (day(2), 31), (day(3), 30)]


def test_two_sites_are_queried_by_name_and_missing_tables_are_empty(
    spark, site, replica
):
    publish(site, make_landing_df(spark, {(1, "full"): make_people([1, 2])}))
    ingest(site, "full")
    register_views(replica, TableNames.prefixed("replica_"))
    view_names = ("bronze", "quarantine", "replica_bronze")
    count_subqueries = (f"(SELECT count(*) FROM {name})" for name in view_names)

    assert run_sql(site, f"SELECT {', '.join(count_subqueries)}").first() == (2, 0, 0)
