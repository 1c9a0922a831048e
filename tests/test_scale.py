"""Query plan tests for large, skewed tables where one key has a third of the rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    input_file_name,
    lit,
    spark_partition_id,
)

from siltgate import Batch, HistorySpec
from siltgate.operators.history import build_history, extend_history, to_events
from siltgate.operators.merge import compute_load_changes
from siltgate.operators.ordering import add_row_numbers, add_running_total
from siltgate.operators.skew import drop_superseded, repeat_rows
from siltgate.operators.timeline import Timeline
from siltgate.queries import checks, silver
from siltgate.session import pin
from siltgate.sources.bronze import BronzeTable
from siltgate.sources.feed import read_file_stream
from siltgate.sources.location import Location
from siltgate.sources.tables import Table
from siltgate.streaming.changes import Mirror
from siltgate.streaming.landing import deduplicate_stream
from tests.support import exchanged_rows, get_final_plan, folder_of

NUM_ROWS = 300_000
SKEWED_KEY_EXPR = "if(id % 3 = 0, 0, id) AS key"
PARTIAL_BATCH = Batch(folder_of(1), "partial")


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that treats the test data as too large to broadcast or process in one task."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.files.minPartitionNum": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def skewed(large):
    return large.range(NUM_ROWS, numPartitions=16).selectExpr(
        SKEWED_KEY_EXPR, "xxhash64(id) AS value"
    )


def get_max_partition_share(rows):
    """Return the fraction of rows in the largest partition, forcing evaluation of all columns."""
    partition_stats_df = rows.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash("*"))
    )
    sizes = [size for _, size, _ in partition_stats_df.collect()]
    return max(sizes) / sum(sizes)


def make_merge_batch(session, num_rows, batch=PARTIAL_BATCH):
    df = session.range(num_rows).selectExpr("id AS key", "id AS value")
    return df.withColumns({name: lit(value) for name, value in batch._asdict().items()})


class RecordingMaterializer(list):
    """Materializes DataFrames as a job would and records the originals for plan inspection."""

    def __call__(self, rows):
        self.append(rows)
        return pin(rows)


def test_merge_joins_target_once_and_distributes_skewed_key(large, skewed):
    target_df = pin(skewed)
    materializer = RecordingMaterializer()

    changes_df = compute_load_changes(
        target_df,
        make_merge_batch(large, NUM_ROWS),
        [PARTIAL_BATCH],
        ["key"],
        hold=materializer,
    )

    (matched_df,) = materializer
    assert get_max_partition_share(matched_df) < 0.1
    assert get_final_plan(matched_df.groupBy().max()).count("FileScan") == 1
    assert not set(changes_df.inputFiles()) & set(target_df.inputFiles())


def test_subsequent_merge_distributes_skewed_key(large, skewed, tmp_path):
    folder = Location(large, str(tmp_path))
    skewed.write.parquet((folder / "start").uri)
    bronze = BronzeTable(folder / "bronze", ["key"])
    bronze.adopt((folder / "start").uri)
    next_batch = Batch(folder_of(2), "partial")
    bronze.load(make_merge_batch(large, NUM_ROWS).filter("key > 0"), [PARTIAL_BATCH])

    bronze.load(make_merge_batch(large, NUM_ROWS, next_batch), [next_batch])

    rows_per_file_df = (
        bronze.changes()
        .filter("commit_version = 1")
        .groupBy("_metadata.file_path")
        .count()
    )
    sizes = [size for _, size in rows_per_file_df.collect()]
    assert max(sizes) / sum(sizes) < 0.1


def test_drop_superseded_distributes_skewed_key(large, skewed):
    updates_df = large.range(NUM_ROWS).selectExpr("id AS key", "id % 2 AS version")

    current_df = drop_superseded(
        skewed.withColumn("version", lit(0)), updates_df, ["key"], "version"
    )

    assert get_max_partition_share(current_df) < 0.1


def test_small_merge_does_not_shuffle_target(spark):
    target_df = spark.range(3_000_000).selectExpr("id AS key", "id AS value")
    materializer = RecordingMaterializer()

    changes_df = compute_load_changes(
        target_df,
        pin(make_merge_batch(spark, 10)),
        [PARTIAL_BATCH],
        ["key"],
        hold=materializer,
    )

    assert 0 < sum(map(exchanged_rows, [*materializer, changes_df])) < 100


def build_history_update(open_df, keys):
    """Return the matched and changed versions after updating the first ``keys`` keys."""
    spec = HistorySpec(["key"], ["at"], ["value"])
    open_versions_df = open_df.selectExpr("*", "0 AS start_at", "int(NULL) AS end_at")
    changes_df = open_df.sparkSession.range(keys).selectExpr(
        "id AS key", "-id AS value", "1 AS at"
    )
    events_df = pin(to_events(changes_df, spec))
    materializer = RecordingMaterializer()
    changed_versions_df = extend_history(
        open_versions_df, events_df, spec, simultaneous=True, hold=materializer
    )
    return *materializer, changed_versions_df


def test_small_history_update_does_not_shuffle_open_versions(spark):
    open_df = spark.range(3_000_000).selectExpr("id AS key", "id AS value")

    assert 0 < sum(map(exchanged_rows, build_history_update(open_df, keys=10))) < 100


def test_history_update_joins_target_once_and_distributes_skewed_key(skewed):
    target_df = pin(skewed)

    matched_df, changed_versions_df = build_history_update(target_df, keys=NUM_ROWS)

    assert get_max_partition_share(matched_df) < 0.1
    assert set(target_df.inputFiles()) <= set(matched_df.inputFiles()) - set(
        changed_versions_df.inputFiles()
    )


@pytest.mark.parametrize(
    "time",
    [
        "TIMESTAMP_NTZ '2025-03-01' + id * INTERVAL 1 SECOND",
        "TIMESTAMP_NTZ '2025-03-01' + id * INTERVAL 100 MICROSECONDS",
        "TIMESTAMP '2000-03-01' + id * INTERVAL 1 HOUR",
        "id",
        "id / 1e9",
    ],
    ids=["seconds apart", "within a minute", "over decades", "numbered", "fractions"],
)
def test_history_detects_and_distributes_skewed_key(large, time):
    events_df = large.range(NUM_ROWS, numPartitions=16).selectExpr(
        SKEWED_KEY_EXPR, "id AS value", f"{time} AS at"
    )
    timeline = Timeline.of(events_df, ["key"], ["at"], busy_rows=10_000)

    history_df = build_history(
        events_df, HistorySpec(["key"], ["at"], ["value"]), timeline
    )

    assert get_max_partition_share(history_df) < 0.1
    assert events_df.select(timeline.slice_no).distinct().count() < 1_000
    skewed_key_df = history_df.filter("key = 0").withColumn("id", col("value") + 3)
    end_match_counts_df = skewed_key_df.groupBy(col("end_at") == expr(time)).count()
    assert dict(end_match_counts_df.collect()) == {True: NUM_ROWS // 3 - 1, None: 1}


def test_mirror_read_shuffles_only_keys_from_later_micro_batches(spark, folder):
    mirror = Mirror(folder / "mirror", ["key"], "key bigint")
    for version, num_rows in enumerate([NUM_ROWS, 5]):
        cdc_exprs = ("'insert' AS change_type", f"{version}L AS commit_version")
        changes_df = spark.range(num_rows).selectExpr("id AS key", *cdc_exprs)
        changes_df.write.parquet((folder / "inbox").uri, mode="append")
        mirror.follow(
            read_file_stream(folder / "inbox", changes_df.schema), folder / "progress"
        )

    count_df = mirror.read().groupBy().count()

    assert count_df.first() == (NUM_ROWS,)
    assert exchanged_rows(count_df) < 100


def test_small_micro_batch_reads_only_matching_days_without_shuffling_them(
    spark, folder, monkeypatch
):
    batch_ts_expr = "TIMESTAMP_NTZ '2025-03-01' + id % 10 * INTERVAL 1 DAY AS batch_ts"
    df = spark.range(NUM_ROWS).selectExpr("id", batch_ts_expr)
    first_seen = Table(folder / "first_seen", df.schema)
    metrics = []
    original_append = first_seen.append

    def append_with_metrics(new_df, **metadata):
        if first_seen.exists():
            metrics.append(exchanged_rows(new_df))
            metrics.append(spark.read.parquet(*new_df.inputFiles()).count())
        original_append(new_df, **metadata)

    monkeypatch.setattr(first_seen, "append", append_with_metrics)
    for batch_df in (df.filter("id != 19"), df.filter("id IN (0, 9, 19)")):
        batch_df.write.parquet((folder / "inbox").uri, mode="append")
        stream_df = read_file_stream(folder / "inbox", df.schema)
        deduplicate_stream(stream_df, first_seen, folder / "progress")

    rows_exchanged, rows_read = metrics
    assert rows_exchanged < 100 and rows_read < NUM_ROWS / 5 + 100
    assert first_seen.read().count() == NUM_ROWS


def test_duplicate_rows_are_numbered_across_tasks(skewed):
    numbered_df = add_row_numbers(skewed.select("key"), ["key"], "line_no")

    keys = [row.key for row in numbered_df.orderBy("line_no").collect()]
    assert keys == sorted(
        0 if row_id % 3 == 0 else row_id for row_id in range(NUM_ROWS)
    )
    stats_df = numbered_df.agg(
        F.min("line_no"), F.max("line_no"), count_distinct("line_no")
    )
    assert stats_df.first() == (1, NUM_ROWS, NUM_ROWS)
    assert (
        numbered_df.filter("key = 0").select(input_file_name()).distinct().count() > 5
    )


def test_running_total_accumulates_across_range_partitions(large):
    totals_df = add_running_total(
        large.range(1_000).repartition(5), ["id"], "id", "total"
    )

    assert all(
        total == row_id * (row_id + 1) // 2 for row_id, total in totals_df.collect()
    )


def test_repeat_rows_distributes_large_counts_across_tasks(large):
    counts_df = large.range(-1, 4).selectExpr("id", "if(id = 3, 100001, id) AS copies")

    repeated_df = repeat_rows(counts_df, "copies", chunk=500)

    assert dict(repeated_df.groupBy("id").count().collect()) == {1: 1, 2: 2, 3: 100_001}
    assert get_max_partition_share(repeated_df) < 0.1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_tables):
    as_of_plan = get_final_plan(silver.silver_as_of(spark, sample_tables))
    null_id_df = checks.rows_failing_rule(spark, sample_tables, "id_not_null")
    null_id_plan = get_final_plan(null_id_df.select("age"))

    assert "PushedFilters: [IsNotNull(start_at), LessThanOrEqual(start_at" in as_of_plan
    assert (
        "PushedFilters: [IsNull(id)], ReadSchema: struct<id:bigint,age:bigint>"
        in null_id_plan
    )


def test_top_values_apply_partial_limit_before_shuffle(spark, sample_tables):
    assert "row_number(), 5, Partial" in get_final_plan(
        checks.rule_top_values(spark, sample_tables)
    )
