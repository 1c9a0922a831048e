"""Stream a change feed into the SCD Type 2 history and the operation log."""

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from siltgate.errors import StaleCheckpointError
from siltgate.operators.feed import operation_log
from siltgate.operators.history import HistorySpec
from siltgate.session import small_tasks
from siltgate.sources.feed import ChangeFeed
from siltgate.sources.location import Location
from siltgate.sources.silver import SilverTable
from siltgate.sources.tables import Table
from siltgate.streaming.runner import (
    STATE_PARTITIONS,
    run_streams,
    start_foreach_batch,
    start_aggregate_stream,
)


def start_operation_log(
    changes: DataFrame,
    log: Table,
    checkpoint: Location,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Start the operation log query. It has no watermark, so late rows are never dropped."""
    return start_aggregate_stream(
        operation_log(changes), log, checkpoint, state_partitions=state_partitions
    )


def consume_feed(
    feed: ChangeFeed,
    spec: HistorySpec,
    silver: SilverTable,
    log: Table,
    checkpoint_root: Location,
    full_refresh: bool = False,
    after_delivery: Callable[[], None] | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> None:
    """Apply the feed's unprocessed commits to the history and the operation log.

    Args:
        feed: The source change feed. A history is bound to the first feed it consumes.
        spec: Defines how change rows map to row versions.
        silver: The history table. An adopted history is extended rather than replaced.
        log: The operation log table.
        checkpoint_root: Parent directory for the streaming checkpoints.
        full_refresh: Discard the history and log, and reprocess the feed with a new checkpoint.
        after_delivery: Called after each micro-batch is committed to the history, before Spark
            records it in the checkpoint.
        state_partitions: Number of state store partitions for the log's counts. Applies only to a
            new checkpoint.

    Raises:
        StaleCheckpointError: The source table was recreated and ``full_refresh`` is not set.
    """
    state = silver.state()
    binding = {
        "source": feed.identity,
        "checkpoint": uuid.uuid4().hex,
        "progress": None,
    }
    if full_refresh or not state:
        if log.exists():
            log.remember(parts=[])
        silver.restart(feed.opening, spec, **binding)
    elif "source" not in state:
        silver.remember(**binding)
    elif state["source"] == feed.identity:
        binding = state
    else:
        raise StaleCheckpointError(
            f"The history in {silver.root} follows another table than the one in {feed.files}. "
            "If that table was recreated, run a full refresh."
        )

    def process_batch(batch_df: DataFrame, **progress: Any) -> None:
        silver.apply(batch_df, spec, **progress)
        if after_delivery:
            after_delivery()

    checkpoint = checkpoint_root / binding["checkpoint"]
    changes = feed.stream()
    # A streaming query keeps the session config it was started with.
    with small_tasks(changes.sparkSession):
        run_streams(
            lambda: start_operation_log(
                changes, log, checkpoint / "operation_log", state_partitions
            ),
            lambda: start_foreach_batch(
                changes.filter(spec.relevant),
                silver,
                checkpoint / "history",
                process_batch,
            ),
        )
