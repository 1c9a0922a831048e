"""Streaming jobs, each restarted from its checkpoint after every input delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from siltgate import schemas
from siltgate.batches import BATCH_COLUMNS
from siltgate.operators.gate import DEFAULT_THRESHOLD
from siltgate.queries.inputs import (
    KEYS,
    LANDED_COLUMNS,
    RULES,
    TABLES,
    VALUES,
    Inbox,
    new_scratch_location,
)
from siltgate.sources.tables import Table
from siltgate.streaming.changes import Mirror, UpdateAudit, log_changes
from siltgate.streaming.landing import (
    deduplicate_stream,
    route_rows,
    monitor_invalid_rate,
)


def stream_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed to a log exactly once, adding each row's source batch."""
    root = new_scratch_location(spark)
    inbox = Inbox.of_feed(spark, data_dir)
    for _ in inbox.deliveries():
        log_changes(inbox.stream(), root / "log", root / "checkpoint")
    log_schema = f"{schemas.CHANGE_FEED}, source_batch string"
    return spark.read.schema(log_schema).parquet((root / "log").uri)


def stream_bronze_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the bronze table by applying its change feed, including deletes."""
    root = new_scratch_location(spark)
    inbox = Inbox.of_feed(spark, data_dir)
    mirror = Mirror(root / "mirror", KEYS)
    for _ in inbox.deliveries():
        mirror.follow(inbox.stream(), root / "checkpoint")
    return mirror.read()


def stream_update_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail from the feed's preimages and postimages, skipping no-op updates."""
    root = new_scratch_location(spark)
    inbox = Inbox.of_feed(spark, data_dir)
    audit = UpdateAudit(root / "audit", KEYS, VALUES)
    for _ in inbox.deliveries():
        audit.follow(inbox.stream(), root / "checkpoint")
    return audit.read()


def stream_validate_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landing stream and return the union of the clean and quarantine outputs."""
    root = new_scratch_location(spark)
    inbox = Inbox.of_landing(spark, data_dir)
    for _ in inbox.deliveries():
        route_rows(
            inbox.stream(),
            RULES,
            root / "clean",
            root / "quarantine",
            root / "checkpoints",
        )

    def read_output(route: str) -> DataFrame:
        reader = spark.read.schema(f"rule_name string, {TABLES['landing_rows']}")
        df = reader.parquet((root / route).uri)
        return df.select(lit(route).alias("route"), "rule_name", *LANDED_COLUMNS)

    return read_output("clean").unionByName(read_output("quarantine"))


def stream_invalid_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the invalid rate per 24-hour window (6-hour slide) and flag threshold breaches."""
    root = new_scratch_location(spark)
    inbox = Inbox.of_landing(spark, data_dir)
    rates = Table(root / "rates", schemas.INVALID_RATES)
    for _ in inbox.deliveries():
        monitor_invalid_rate(
            inbox.stream(), RULES, DEFAULT_THRESHOLD, rates, root / "checkpoint"
        )
    return rates.read()


def stream_dedup_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the landing stream within and across batches."""
    root = new_scratch_location(spark)
    inbox = Inbox.of_landing(spark, data_dir)
    deduplicated = Table(root / "first_seen", schemas.LANDING)
    for _ in inbox.deliveries():
        deduplicate_stream(
            inbox.stream().drop(*BATCH_COLUMNS), deduplicated, root / "checkpoint"
        )
    return deduplicated.read()
