"""Tests that per-task memory stays bounded as tables grow. All test data is synthetic."""

import pyarrow as pa
from pyspark.sql.functions import bool_or, col, count, lit, spark_partition_id

from siltgate import Batch
from siltgate.operators.gate import find_ambiguous_merges
from siltgate.operators.history import feed_spec
from siltgate.session import pin
from siltgate.sources.feed import ChangeFeed
from siltgate.streaming.history import consume_feed
from tests.support import bag, folder_of, make_landing_df, make_people


def measure_max_stage_tasks(spark, job_group, action):
    """Run an action and return its result and the maximum task count across its stages."""
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return result, max(stage.numTasks for stage in stages if stage)


def test_partitioned_write_starts_before_task_consumes_all_input(
    spark, folder, tmp_path
):
    def generate_batches(_):
        ids = pa.array(range(100_000))
        for _ in range(30):
            write_started = any(tmp_path.rglob("part-*"))
            yield pa.record_batch(
                {"id": ids, "begun": pa.repeat(write_started, len(ids))}
            )

    df = spark.range(1, numPartitions=1).mapInArrow(
        generate_batches, "id bigint, begun boolean"
    )

    (folder / "rows").write_apart(df, col("id") % 2)

    grouped_by_partition = spark.read.parquet((folder / "rows").uri).groupBy("_part")
    totals_df = grouped_by_partition.agg(count("*"), bool_or("begun"))
    assert sorted(totals_df.collect()) == [(0, 1_500_000, True), (1, 1_500_000, True)]


def test_history_reads_millions_of_duplicate_changes_in_multiple_tasks(
    site, folder, monkeypatch
):
    timestamp_columns = ("batch_ts", "commit_timestamp", "commit_batch_ts")
    changes_df = site.spark.range(4_500_000, numPartitions=1).selectExpr(
        *("1L AS id", "'Ann' AS name", "30L AS age"),
        *("'insert' AS change_type", "0L AS commit_version"),
        *(f"TIMESTAMP_NTZ '2025-03-01' AS {column}" for column in timestamp_columns),
    )
    (folder / "feed").write_apart(changes_df, lit("past"))
    partition_sizes = []

    def record_partition_sizes(batch_df, *_, **__):
        partition_sizes.extend(
            size for _, size in batch_df.groupBy(spark_partition_id()).count().collect()
        )

    monkeypatch.setattr(site.silver, "apply", record_partition_sizes)
    stores = (site.silver, site.operation_log, site.checkpoints)
    consume_feed(
        ChangeFeed(folder / "feed"), feed_spec(["id"], ["name", "age"]), *stores
    )

    assert sum(partition_sizes) == 4_500_000
    assert max(partition_sizes) <= 2_000_000


def test_duplicate_key_check_parallelism_scales_with_file_count(spark):
    batches = {
        (1, "partial"): make_people(range(400)),
        (2, "partial"): make_people([*range(400), 7]),
    }
    landing_df = pin(make_landing_df(spark, batches).repartition(40))

    ambiguous_batches, num_tasks = measure_max_stage_tasks(
        spark, "repeated keys", lambda: find_ambiguous_merges(landing_df, ["id"])
    )

    assert ambiguous_batches == {Batch(folder_of(2), "partial")}
    assert num_tasks >= 10


def test_merge_parallelism_scales_with_target_file_count(spark, site, folder):
    target_df = make_landing_df(spark, {(1, "full"): make_people(range(400))}).drop(
        "load_type", "folder"
    )
    target_df.repartition(40).write.parquet((folder / "start").uri)
    site.bronze.adopt((folder / "start").uri)
    updates_df = make_landing_df(spark, {(2, "partial"): make_people([7], 31)})
    batch = Batch(folder_of(2), "partial")

    _, num_tasks = measure_max_stage_tasks(
        spark, "merge", lambda: site.bronze.commit(updates_df, [batch], {batch: 0})
    )

    assert bag(site.bronze.read().select("age")) == {(30,): 399, (31,): 1}
    assert num_tasks >= 10
