"""Tests for discovering, reading and writing timestamped batch folders."""

import pytest
from pyspark.sql.functions import lit

from siltgate import Batch, schemas
from siltgate.errors import BatchNotFoundError
from siltgate.sources.batch_folders import BatchFolders
from tests.support import bag, day, folder_of, make_landing_df, make_people


@pytest.fixture
def folders(folder):
    return BatchFolders(folder / "a place", schemas.LANDING)


def test_round_trip_preserves_rows_and_batch_metadata(spark, folders):
    landing_df = make_landing_df(
        spark,
        {
            (1, "full"): [(1, "", None), (1, "", None)],
            (1, "partial"): [(None, None, None)],
            (2, "partial"): make_people([2]),
            (2, "re/sent *"): make_people([3]),
        },
    )

    written_batches = folders.write(landing_df)

    assert written_batches == folders.batches()
    assert bag(folders.read()) == bag(landing_df)
    assert (
        spark.read.parquet(folders.location(written_batches[0]).uri).columns
        == landing_df.columns[:4]
    )


def test_read_latest_ignores_invalid_folder_names(spark, folders):
    folders.write(
        make_landing_df(
            spark, {(1, "full"): make_people([1]), (2, "full"): make_people([2])}
        )
    )
    for invalid_name in ("backup", "9", "20251399000000", f"{folder_of(3)}.copying"):
        folders.location(Batch(invalid_name, "full")).make_folder()

    assert folders.read_latest("full").collect() == [
        (2, "Ann", 30, day(2), "full", folder_of(2))
    ]
    assert folders.find("full", f" {folder_of(1)}\n") == Batch(folder_of(1), "full")


@pytest.mark.parametrize(
    ("load_type", "name"), [("partial", ""), ("full", folder_of(9))]
)
def test_find_raises_for_missing_batch(spark, folders, load_type, name):
    folders.write(make_landing_df(spark, {(1, "full"): make_people([1])}))

    with pytest.raises(BatchNotFoundError):
        folders.find(load_type, name)


def test_rewriting_batch_overwrites_only_its_folder(spark, folders):
    folders.write(
        make_landing_df(
            spark, {(1, "full"): make_people([1]), (2, "full"): make_people([2, 3])}
        )
    )
    folders.write(make_landing_df(spark, {(2, "full"): make_people([4])}))

    assert bag(folders.read().select("id")) == bag([(1,), (4,)])


def test_write_skips_rows_with_invalid_folder_names(spark, folders):
    landing_df = make_landing_df(spark, {(1, "full"): make_people([1])}).withColumn(
        "folder", lit("../not/a/time!")
    )

    assert folders.write(landing_df) == []
    assert folders.root.names() == []


def test_write_creates_folder_for_explicit_empty_batch(spark, folders):
    batches = [Batch(folder_of(1), "full"), Batch(folder_of(2), "full")]

    folders.write(
        make_landing_df(
            spark, {(1, "full"): make_people([1]), (3, "full"): make_people([3])}
        ),
        batches,
    )

    assert folders.batches() == batches
    assert folders.read_latest("full").count() == 0


def test_load_type_path_can_be_overridden(spark, folder):
    folders = BatchFolders(
        folder / "usual", schemas.LANDING, {"full": (folder / "weekly").uri}
    )

    folders.write(
        make_landing_df(spark, {(1, "full"): make_people([1])}),
        [Batch(folder_of(1), "full")],
    )

    assert folder.names() == ["weekly"]
    assert folders.read_latest("full").count() == 1


def test_reads_timezone_aware_utc_timestamps(spark, folders):
    source_df = spark.sql(
        "SELECT 1 id, 'Ann' name, 30 age, TIMESTAMP '2025-03-01 00:00:00Z' batch_ts"
    )
    source_df.write.parquet(folders.location(Batch(folder_of(1), "full")).uri)

    assert folders.read_latest("full").first()[:4] == (1, "Ann", 30, day(1))
