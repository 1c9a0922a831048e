"""Tests for the bronze current-state table and its change feed."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from siltgate import Batch, Status, schemas
from siltgate.errors import SchemaMismatchError, DuplicateKeysError
from siltgate.operators.feed import find_feed_anomalies, snapshot_as_of
from siltgate.operators.landing import list_batches
from siltgate.operators.merge import count_load_operations
from siltgate.sources.bronze import BronzeTable
from tests import models
from tests.support import bag, day, folder_of, make_df, make_landing_df, make_people

INITIAL_ROWS = [
    (1, "Ann", 1, day(1)),
    (1, "Ann", 1, day(1)),
    (1, "Bo", 2, day(1)),
    (2, "Cy", 3, day(1)),
]
LOAD_TYPES = [
    "partial",
    "partial",
    "full",
    "full",
    "partial",
    "partial",
    "partial",
    "partial",
]


@pytest.fixture
def bronze(spark, folder):
    make_df(spark, INITIAL_ROWS, schemas.LANDING).write.parquet((folder / "start").uri)
    table = BronzeTable(folder / "bronze", ["id"], snapshot_after=2)
    table.adopt((folder / "start").uri)
    return table


def load(table, landing_df):
    return table.load(landing_df, list_batches(landing_df))


def generate_random_batches(seed):
    """Generate random batches over a small id range. Full batches may contain duplicate ids."""
    rng = random.Random(seed)
    return {
        (day_num, load_type): [
            (person_id, "Ann", rng.randrange(3))
            for person_id in (rng.choices if load_type == "full" else rng.sample)(
                range(8), k=5
            )
        ]
        for day_num, load_type in enumerate(LOAD_TYPES, 2)
    }


def compute_expected(rows_by_batch):
    """Compute the final table and complete change feed using the reference implementation."""
    table, feed = INITIAL_ROWS, []
    for version, ((day_num, load_type), people) in enumerate(rows_by_batch.items()):
        rows = [(*person, day(day_num)) for person in people]
        table, changes = models.load(table, rows, load_type == "full")
        feed += [(*change, version, day(day_num)) for change in changes]
    return table, feed


@pytest.mark.parametrize("at_once", [1, 3, 8])
def test_table_and_feed_are_independent_of_batch_grouping(spark, bronze, at_once):
    rows_by_batch = generate_random_batches(seed=at_once)
    landing_df = make_landing_df(spark, rows_by_batch)
    batches = list_batches(landing_df)

    for offset in range(0, len(batches), at_once):
        bronze.load(landing_df, batches[offset : offset + at_once])

    expected_rows, expected_feed = compute_expected(rows_by_batch)
    assert bag(bronze.read()) == bag(expected_rows)
    assert bronze.totals().first().bronze_rows == len(expected_rows)
    assert bag(bronze.changes().drop("commit_timestamp")) == bag(expected_feed)


def test_read_does_not_scan_historical_changes(spark, site):
    rows_by_batch = {
        (day_num, "full"): make_people(range(100), age=day_num) for day_num in (1, 2, 3)
    }
    load(
        site.bronze,
        make_landing_df(
            spark, rows_by_batch | {(4, "partial"): make_people([0, 1, 200])}
        ),
    )

    files = site.bronze.read().inputFiles()

    assert site.bronze.changes().count() == 505
    assert spark.read.parquet(*files).count() == 105


def test_operation_counts_match_expected_feed(spark, bronze):
    rows_by_batch = generate_random_batches(seed=5)
    landing_df = make_landing_df(spark, rows_by_batch)

    counts_df = count_load_operations(
        bronze.read(), landing_df, list_batches(landing_df), ["id"]
    )

    expected = Counter(
        (version, op) for *_, op, version, _ in compute_expected(rows_by_batch)[1]
    )
    assert sorted(counts_df.collect()) == [(-1, len(INITIAL_ROWS), 0, 0)] + [
        (
            i,
            expected[i, "insert"],
            expected[i, "update_postimage"],
            expected[i, "delete"],
        )
        for i in range(len(rows_by_batch))
    ]


def test_feed_has_no_anomalies_and_reconstructs_table(spark, site):
    load(site.bronze, make_landing_df(spark, generate_random_batches(seed=6)))
    feed_df = site.bronze.changes()
    columns = site.bronze.columns()

    assert bag(snapshot_as_of(feed_df, columns, "9999-01-01")) == bag(
        site.bronze.read()
    )
    assert {
        row[2:] for row in find_feed_anomalies(feed_df, ["id"], columns[1:]).collect()
    } == {(0, 0)}


def test_load_skips_already_loaded_batch(spark, bronze):
    landing_df = make_landing_df(spark, {(2, "partial"): make_people([7])})
    load(bronze, landing_df)

    assert load(bronze, landing_df) == {
        Batch(folder_of(2), "partial"): Status.ALREADY_LOADED
    }
    assert bronze.changes().count() == 1


def test_duplicate_merge_key_aborts_remaining_batches(spark, bronze):
    ids_by_day = {2: [7], 3: [8, 8], 4: [9]}
    landing_df = make_landing_df(
        spark,
        {
            (day_num, "partial"): make_people(ids_by_day[day_num])
            for day_num in ids_by_day
        },
    )

    with pytest.raises(DuplicateKeysError, match=folder_of(3)):
        load(bronze, landing_df)
    assert {row.id for row in bronze.read().collect()} == {1, 2, 7}

    statuses = load(bronze, landing_df.filter("id != 8"))
    assert list(statuses.values()) == [Status.ALREADY_LOADED, Status.LOADED]
    assert {row.id for row in bronze.read().collect()} == {1, 2, 7, 9}


def test_schema_evolves_only_on_full_load(spark, bronze):
    def make_df_with_email(batches):
        return make_landing_df(spark, batches).withColumn("email", lit("a@b"))

    load(bronze, make_df_with_email({(2, "partial"): make_people([7])}))
    assert "email" not in bronze.columns()

    load(
        bronze,
        make_df_with_email(
            {(3, "partial"): make_people([8]), (4, "full"): make_people([9])}
        ),
    )
    assert bronze.read().collect() == [(9, "Ann", 30, day(4), "a@b")]
    assert bronze.changes().filter("email IS NOT NULL").count() == 1

    with pytest.raises(SchemaMismatchError, match="email"):
        load(bronze, make_landing_df(spark, {(5, "partial"): make_people([9])}))


def test_full_load_with_column_type_change_starts_new_feed(spark, bronze):
    load(bronze, make_landing_df(spark, {(2, "partial"): make_people([7])}))
    old_feed = bronze.feed()

    load(
        bronze,
        make_landing_df(spark, {(3, "full"): make_people([9])}).withColumn(
            "name", lit(1.5)
        ),
    )

    assert bronze.feed().identity != old_feed.identity
    assert bronze.changes().select("name", "change_type").collect() == [(1.5, "insert")]


def test_upsert_keeps_latest_row_and_is_idempotent(spark, bronze):
    rows = [(2, "Di", 1, day(3)), (2, "Late", 9, day(2)), (3, "Ed", 1, day(1))]
    updates_df = make_df(spark, rows, schemas.LANDING)

    for _ in range(2):
        bronze.upsert_latest(updates_df, ["batch_ts", "age", "name"])

    assert bag(bronze.read()) == bag([INITIAL_ROWS[2], rows[0], rows[2]])
    assert bronze.totals().first().bronze_rows == 3
    assert bronze.changes().filter("commit_version = 1").count() == 0
