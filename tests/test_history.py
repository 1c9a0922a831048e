"""Tests for full and incremental builds of the SCD Type 2 history."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr

from siltgate import HistorySpec, schemas
from siltgate.operators.history import build_annotated_history, build_history, feed_spec
from siltgate.operators.timeline import Timeline
from siltgate.sources.silver import SilverTable
from tests import models
from tests.awkward_tables import generate_edge_case_tables
from tests.support import bag, make_df

TABLES = generate_edge_case_tables(seed=2)
FEED = TABLES["bronze_feed"]

ALL_TRACKED = feed_spec(["id"], ["name", "age"], tie_break=["age", "name"])
AGE_UNTRACKED = replace(ALL_TRACKED, tracked=["name"], untracked=["age"])

DAY_OF_YEAR_EXPR = "dayofyear(commit_batch_ts)"

parametrize_specs = pytest.mark.parametrize(
    "spec", [ALL_TRACKED, AGE_UNTRACKED], ids=["all", "name"]
)


def filter_by_batch_time_rank(feed, ranks):
    """Return the feed rows whose commit batch timestamp has a zero-based dense rank in ``ranks``."""
    batch_times = sorted({row[-1] for row in feed})
    return [row for row in feed if batch_times.index(row[-1]) in ranks]


@parametrize_specs
@pytest.mark.parametrize(
    "busy", [None, "if(id % 2 = 0, month(commit_batch_ts), NULL)", DAY_OF_YEAR_EXPR]
)
def test_history_is_independent_of_time_bucketing(spark, spec, busy):
    timeline = Timeline(spec.keys, spec.sequence, expr(busy) if busy else None)

    history_df = build_history(
        make_df(spark, FEED, schemas.CHANGE_FEED), spec, timeline
    )

    assert bag(history_df) == bag(models.history(FEED, track_age=not spec.untracked))


def test_version_numbers_continue_across_time_buckets(spark):
    feed_df = make_df(spark, FEED, schemas.CHANGE_FEED)
    bucketed_timeline = Timeline(
        ALL_TRACKED.keys, ALL_TRACKED.sequence, expr(DAY_OF_YEAR_EXPR)
    )

    expected_df = build_annotated_history(feed_df, ALL_TRACKED)

    assert bag(build_annotated_history(feed_df, ALL_TRACKED, bucketed_timeline)) == bag(
        expected_df
    )


@parametrize_specs
@pytest.mark.parametrize(
    "deliveries",
    [
        [
            filter_by_batch_time_rank(FEED, ranks)
            for ranks in ([0, 1], [2], [3, 4], [5, 7], [8], [6])
        ],
        [
            filter_by_batch_time_rank(FEED, ranks)
            for ranks in ([0, 1, 4], [3, 6], [5, 8], [7], [2])
        ],
        [FEED[::2], [], FEED[1::2], random.Random(0).sample(FEED, 50)],
    ],
    ids=["one commit late", "every delivery late", "commits split and repeated"],
)
def test_incremental_update_handles_out_of_order_changes(
    spark, folder, spec, deliveries
):
    initial_rows = TABLES["silver_base"]
    make_df(spark, initial_rows, schemas.HISTORY).write.parquet((folder / "start").uri)
    silver = SilverTable(folder / "silver", snapshot_after=2)
    silver.adopt((folder / "start").uri)

    for changes in deliveries:
        silver.apply(make_df(spark, changes, schemas.CHANGE_FEED), spec)

    expected = models.history(FEED, initial_rows, track_age=not spec.untracked)
    active_count = sum(version[-1] is None for version in expected)
    assert bag(silver.read()) == bag(expected)
    assert silver.totals().first() == (active_count, len(expected) - active_count)


def test_incremental_update_writes_only_changed_versions(spark, folder):
    spec = HistorySpec(keys=["id"], sequence=["step"], tracked=["value"])
    silver = SilverTable(folder / "silver")
    silver.apply(spark.range(100).selectExpr("id", "1 AS step", "0 AS value"), spec)

    silver.apply(
        spark.range(10).selectExpr("id", "2 AS step", "nullif(0, id) AS value"), spec
    )

    latest_layer = silver.root / silver.state()["layers"][-1]["part"]
    written_df = spark.read.parquet(latest_layer.uri).select(*spec.columns)
    assert bag(written_df) == bag([(0, 0, 1, 2), (0, None, 2, None)])
    assert silver.read().count() == 101


@pytest.mark.parametrize(
    "time",
    ["n - 10", "n + 0.5", "date_from_unix_date(int(n))", "timestamp_micros(n - 10)"],
)
def test_late_event_rebuilds_only_affected_key(spark, folder, time):
    spec = HistorySpec(keys=["key"], sequence=["time"], tracked=["n"])
    events_df = (
        spark.range(20_000)
        .toDF("n")
        .selectExpr("n % 5000 AS key", "n", f"{time} AS time")
    )
    silver = SilverTable(folder / "silver")
    # The second late event is older than other keys' events, but is the latest for its own key.
    is_late = col("n").isin(10_017, 15_003)
    silver.apply(events_df.filter(~is_late), spec)

    silver.apply(events_df.filter(is_late), spec)

    latest_layer = silver.root / silver.state()["layers"][-1]["part"]
    written_values = sorted(
        row.n for row in spark.read.parquet(latest_layer.uri).collect()
    )
    assert written_values == [17, 5_017, 10_003, 10_017, 15_003, 15_017]
    assert bag(silver.read()) == bag(build_history(events_df, spec))
