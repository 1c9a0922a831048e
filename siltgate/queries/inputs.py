"""Helpers to read exported input tables, seed sites from them and simulate file arrival."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from siltgate import schemas
from siltgate.batches import BATCH_COLUMNS, Batch
from siltgate.errors import InputRejectedError
from siltgate.operators.landing import is_in_batches, list_batches
from siltgate.session import run_concurrently, new_scratch_path
from siltgate.settings import PERSONS, Settings
from siltgate.site import Site
from siltgate.sources.feed import read_file_stream
from siltgate.sources.location import Location

log = logging.getLogger(__name__)

KEYS = PERSONS.keys
RULES = PERSONS.rules
TIE_BREAK = PERSONS.tie_break
VALUES = ("name", "age")
LANDED_COLUMNS = (*BATCH_COLUMNS, *KEYS, *VALUES, "batch_ts")

_LANDING_WITH_BATCH_SCHEMA = f"{schemas.LANDING}, load_type string, folder string"

TABLES = {
    # Rows from all files in both landing areas, and the scheduler's log of load attempts.
    "landing_rows": _LANDING_WITH_BATCH_SCHEMA,
    "load_runs": (
        "run_no bigint, started_at timestamp_ntz, load_type string, folder string, "
        "script_path string, job_id string, run_id string"
    ),
    # Full extracts with a newer schema, in which person ids are scoped to each site.
    "landing_wide": f"{schemas.LANDING}, site string, email string, last_seen timestamp_ntz",
    # A site's tables before a job runs, and the change feed of a bronze (current-state) table.
    "bronze_base": schemas.LANDING,
    "silver_base": schemas.HISTORY,
    "quarantine_log": schemas.QUARANTINE,
    "bronze_feed": schemas.CHANGE_FEED,
    # A copy of another table's change feed, as received.
    "shipped_feed": schemas.CHANGE_FEED,
    # The clean and quarantine folders received by a replica.
    "replica_clean": _LANDING_WITH_BATCH_SCHEMA,
    "replica_errors": f"{schemas.QUARANTINE}, folder string",
    # File listings of those folders from both the primary and the replica.
    "replica_files": (
        "file_no bigint, area string, folder string, file_name string, "
        "bytes_sent bigint, bytes_arrived bigint"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an exported table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an exported table, inferring its schema if ``TABLES`` does not declare one."""
    reader = spark.read.schema(TABLES[name]) if name in TABLES else spark.read
    return reader.parquet(table_path(data_dir, name))


def landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows from all folders of both landing areas."""
    return read_table(spark, data_dir, "landing_rows")


def read_landing_area(spark: SparkSession, data_dir: str, load_type: str) -> DataFrame:
    """Read the landing rows from all folders of one load type."""
    return landing_rows(spark, data_dir).filter(col("load_type") == load_type)


def get_latest_batch(rows: DataFrame) -> tuple[DataFrame, list[Batch]]:
    """Return the rows of the last batch in load order and a list of that batch (empty if none)."""
    latest = list_batches(rows)[-1:]
    return rows.filter(is_in_batches(latest)), latest


def new_scratch_location(spark: SparkSession) -> Location:
    """Return a new scratch location for one query's files."""
    return Location(spark, new_scratch_path(spark))


def create_site(
    spark: SparkSession, data_dir: str, *seed_tables: str, **settings: Any
) -> Site:
    """Create a site in a new scratch folder, seeded with only the named exported tables."""
    site = Site(spark, Settings(new_scratch_path(spark), **settings))
    seeders = {
        "bronze_base": lambda path: site.bronze.adopt(path, schemas.LANDING),
        "silver_base": lambda path: site.silver.adopt(path, schemas.HISTORY),
        "quarantine_log": site.quarantine.adopt,
    }
    for name in seed_tables:
        seeders[name](table_path(data_dir, name))
    return site


@contextmanager
def refusal_logged() -> Iterator[None]:
    """Log and suppress ``InputRejectedError`` so the query can still return the stored data."""
    try:
        yield
    except InputRejectedError as exc:
        log.warning("%s", exc)


class Inbox:
    """A folder that receives an exported table, unmodified, in several simulated deliveries.

    Args:
        rows: The table to deliver.
        order: Column that determines arrival order, with one value per batch or commit.
        deliveries: Number of contiguous ranges of ``order`` values to split the table into.
        time: Optional event-time column. If any ``order`` values arrive late according to it,
            the final delivery starts at the last such value.
    """

    def __init__(self, rows: DataFrame, order: str, deliveries: int, time: str = ""):
        root = new_scratch_location(rows.sparkSession)
        self._arrived = root / "inbox"
        self._waiting = [root / "waiting" / str(i) for i in range(deliveries)]
        self._schema = rows.schema
        self.files = self._arrived / "*"

        max_times = sorted(rows.groupBy(order).agg(F.max(time or order)).collect())
        order_values = [value for value, _ in max_times]
        late_indices = [
            i for i in range(1, len(max_times)) if max_times[i][1] < max_times[i - 1][1]
        ]
        last_start = (
            late_indices[-1]
            if late_indices
            else len(order_values) * (deliveries - 1) // deliveries
        )
        offsets = [last_start * i // (deliveries - 1) for i in range(deliveries)]
        writes = []
        for staging_dir, (start, stop) in zip(
            self._waiting, pairwise([*offsets, None]), strict=True
        ):
            delivery_df = rows.filter(col(order).isin(order_values[start:stop]))
            writes.append(partial(delivery_df.write.parquet, staging_dir.uri))
        run_concurrently(rows.sparkSession, *writes)
        self._arrived.make_folder()

    @classmethod
    def of_feed(
        cls, spark: SparkSession, data_dir: str, deliveries: int = 2
    ) -> "Inbox":
        """Create an inbox for the change feed in commit order, with late data after newer data."""
        feed_df = read_table(spark, data_dir, "bronze_feed")
        return cls(feed_df, "commit_version", deliveries, time="commit_batch_ts")

    @classmethod
    def of_landing(
        cls, spark: SparkSession, data_dir: str, deliveries: int = 2
    ) -> "Inbox":
        """Create an inbox for the landing rows in folder order."""
        return cls(landing_rows(spark, data_dir), "folder", deliveries)

    def deliveries(self) -> Iterator[int]:
        """Move one staged delivery into the inbox per iteration and yield its index."""
        for index, staging_dir in enumerate(self._waiting):
            staging_dir.move_to(self._arrived / str(index))
            yield index

    def stream(self) -> DataFrame:
        """Read the inbox as a streaming DataFrame."""
        return read_file_stream(self.files, self._schema)
