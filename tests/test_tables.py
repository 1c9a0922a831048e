"""Tests for table reads and atomic commits."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from siltgate.errors import ConcurrentWriteError
from siltgate.sources.tables import Table
from tests.support import bag


@pytest.fixture
def table(folder):
    return Table(folder / "table", "id bigint")


def test_missing_table_reads_as_empty(table):
    assert not table.exists()
    assert table.read().dtypes == [("id", "bigint")]
    assert table.read().count() == 0


def test_join_with_missing_table_is_optimized_away(spark, table):
    unmatched_df = spark.range(3).join(table.read(), "id", "left_anti")

    assert "Join" not in unmatched_df._jdf.queryExecution().optimizedPlan().toString()


def test_append_then_overwrite_from_same_table(spark, table):
    table.append(spark.range(2), note="kept")
    table.append(spark.range(3))
    table.overwrite(table.read().filter("id > 0"))

    assert bag(table.read()) == bag([(1,), (1,), (2,)])
    assert table.state()["note"] == "kept"


def test_failed_write_is_rolled_back(spark, table):
    table.append(spark.range(2))
    original_listing = table.root.names()

    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.overwrite(
            spark.range(3, numPartitions=1).select(expr("1 DIV (id - 2) AS id"))
        )

    assert table.root.names() == original_listing
    assert table.read().count() == 2


def test_conflicting_concurrent_commit_is_rejected(spark, table):
    with pytest.raises(ConcurrentWriteError), table.draft(
        table.state()
    ) as staged_version:
        part = staged_version.write(spark.range(5))
        table.append(spark.range(1))
        staged_version.commit(parts=[part])

    assert table.read().count() == 1
