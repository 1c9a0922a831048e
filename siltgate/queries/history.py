"""Streaming and batch queries that build the SCD Type 2 history and the operation log."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from siltgate.operators.feed import summarize_commits
from siltgate.operators.history import (
    HistorySpec,
    build_annotated_history,
    build_history,
    feed_spec,
    build_history_from_extracts,
    row_timestamp_spec,
)
from siltgate.plans import jobs
from siltgate.queries.inputs import (
    KEYS,
    TIE_BREAK,
    VALUES,
    Inbox,
    create_site,
    read_table,
    refusal_logged,
)
from siltgate.session import pin
from siltgate.settings import Layout, Settings
from siltgate.site import Site
from siltgate.sources.feed import ChangeFeed
from siltgate.streaming.history import consume_feed, start_operation_log

_SIMULATED_CRASH_MESSAGE = "Stopping on purpose, to rehearse a restart"


def _consume_inbox(
    site: Site, inbox: Inbox, after_delivery: Callable[[], None] | None = None
) -> None:
    consume_feed(
        ChangeFeed(inbox.files),
        feed_spec(KEYS, VALUES, TIE_BREAK),
        site.silver,
        site.operation_log,
        site.checkpoints,
        after_delivery=after_delivery,
    )


def _simulate_crash() -> None:
    raise InterruptedError(_SIMULATED_CRASH_MESSAGE)


def silver_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history built by streaming the change feed, with late commits correctly ordered.

    The feed arrives in three deliveries. The run after each one also updates the operation log.
    """
    site = create_site(spark, data_dir)
    inbox = Inbox.of_feed(spark, data_dir, deliveries=3)
    for _ in inbox.deliveries():
        _consume_inbox(site, inbox)
    return site.silver.read()


def silver_row_stamp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored history of a site that sequences changes by row timestamp.

    Deletes and pre-images carry the old row's timestamp, so later deliveries revise stored versions.
    """
    site = create_site(spark, data_dir, layout=Layout(sequence_by="batch_ts"))
    inbox = Inbox.of_feed(spark, data_dir, deliveries=3)
    feed = ChangeFeed(inbox.files)
    spec = site.layout.history_spec([*KEYS, *VALUES])
    for _ in inbox.deliveries():
        consume_feed(feed, spec, site.silver, site.operation_log, site.checkpoints)
    return site.silver.read()


def silver_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to an existing history across a simulated crash and restart."""
    site = create_site(spark, data_dir, "silver_base")
    inbox = Inbox.of_feed(spark, data_dir)
    deliveries = inbox.deliveries()
    next(deliveries)
    try:
        # Crash after the first delivery is written but before Spark commits the checkpoint.
        _consume_inbox(site, inbox, after_delivery=_simulate_crash)
    except StreamingQueryException as exc:
        if _SIMULATED_CRASH_MESSAGE not in str(exc):
            raise
    for _ in deliveries:
        _consume_inbox(site, inbox)
    return site.silver.read()


def silver_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history with a full refresh after its source bronze table is recreated.

    An incremental run rejects the new table. The full refresh discards all existing versions and
    starts each new version at its row timestamp.
    """
    original_site = create_site(spark, data_dir, "bronze_base", "silver_base")
    jobs.update_history(original_site)
    site = Site(
        spark,
        Settings(original_site.root.uri, bronze=(original_site.root / "recreated").uri),
    )
    site.bronze.create(read_table(spark, data_dir, "bronze_base"))
    with refusal_logged():
        jobs.update_history(site)
    jobs.update_history(site, full_refresh=True)
    return site.silver.read()


def operation_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts, updates and deletes per commit and source batch over several streaming runs.

    The source batch comes from the row's batch timestamp, so a commit's deletes are attributed to
    the batches that wrote the deleted rows.
    """
    site = create_site(spark, data_dir)
    inbox = Inbox.of_feed(spark, data_dir)
    for _ in inbox.deliveries():
        start_operation_log(
            inbox.stream(), site.operation_log, site.checkpoints
        ).awaitTermination()
    return site.operation_log.read()


def oplog_by_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commit's operation counts, resulting table row count and late-arrival flag."""
    return summarize_commits(read_table(spark, data_dir, "bronze_feed"))


def scd2_backfill(spark: SparkSession, data_dir: str, target: str = "") -> DataFrame:
    """Backfill and store the full history in one run, with version numbers and close reasons."""
    feed_df = read_table(spark, data_dir, "bronze_feed")
    return pin(
        build_annotated_history(feed_df, feed_spec(KEYS, VALUES, TIE_BREAK)), target
    )


def scd2_row_sequenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history sequenced by row timestamp, treating every pre-image as a delete."""
    feed_df = read_table(spark, data_dir, "bronze_feed")
    return build_history(feed_df, row_timestamp_spec(KEYS, VALUES, TIE_BREAK))


def scd2_untracked_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history that tracks only ``name``; ``age`` is overwritten in place in each version."""
    spec = feed_spec(KEYS, ["name"], TIE_BREAK, untracked=["age"])
    return build_history(read_table(spark, data_dir, "bronze_feed"), spec)


def scd2_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history keyed by site and id from full extracts, excluding the noisy ``last_seen``.

    Extracts have no deletes: a version ends at the first extract that changes or omits its key.
    """
    return build_history_from_extracts(
        read_table(spark, data_dir, "landing_wide"),
        keys=["site", "id"],
        tracked=["name", "age", "email"],
        tie_break=["age", "name", "email"],
        time="batch_ts",
    )


def scd2_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history of each user's latest event type, treating error events as deletes."""
    spec = HistorySpec(
        keys=["user_id"],
        sequence=["ts"],
        tracked=["event_type"],
        precedence=["event_id", "event_type"],
        removal="event_type = 'error'",
    )
    return build_history(read_table(spark, data_dir, "events"), spec)
