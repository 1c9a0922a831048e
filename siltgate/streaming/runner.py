"""Helpers for running streaming queries to completion with exactly-once table writes."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from siltgate.errors import StaleCheckpointError
from siltgate.sources.location import Location
from siltgate.sources.tables import Table, VersionedTable

# Counts are partially aggregated before the shuffle, so state scales with groups rather than rows.
STATE_PARTITIONS = 4


def _start(writer: DataStreamWriter, checkpoint: Location) -> StreamingQuery:
    return (
        writer.option("checkpointLocation", checkpoint.uri)
        .trigger(availableNow=True)
        .start()
    )


def start_append_stream(
    stream: DataFrame, target: Location, checkpoint: Location
) -> StreamingQuery:
    """Append a stream to a Parquet directory. Spark's file sink guarantees exactly-once writes."""
    return _start(
        stream.writeStream.format("parquet").option("path", target.uri), checkpoint
    )


def start_foreach_batch(
    stream: DataFrame,
    table: VersionedTable,
    checkpoint: Location,
    handler: Callable[..., None],
) -> StreamingQuery:
    """Process each micro-batch exactly once with ``handler(batch_df, **progress)``.

    ``handler`` must store ``progress`` in the table's state in the same commit as its rows, so that
    a micro-batch replayed by Spark after a crash is detected and skipped.
    """
    progress = table.state().get("progress")
    if progress and progress["stream"] != _read_stream_id(checkpoint):
        raise StaleCheckpointError(
            f"{table.root} was not filled by the stream in {checkpoint}"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not progress or batch_id > progress["delivery"]:
            handler(
                batch_df,
                progress={"stream": _read_stream_id(checkpoint), "delivery": batch_id},
            )

    return _start(stream.writeStream.foreachBatch(process_batch), checkpoint)


def start_aggregate_stream(
    agg_df: DataFrame,
    table: Table,
    checkpoint: Location,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Overwrite ``table`` with the full aggregate on each micro-batch, applying ``transform``."""
    writer = _with_isolated_session(agg_df, state_partitions).writeStream.outputMode(
        "complete"
    )
    return _start(
        writer.foreachBatch(lambda df, _: table.overwrite(transform(df))), checkpoint
    )


def run_streams(*start_fns: Callable[[], StreamingQuery]) -> None:
    """Start several streaming queries and wait for all. If one fails, the others are stopped."""
    queries: list[StreamingQuery] = []
    try:
        for start_fn in start_fns:
            queries.append(start_fn())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _read_stream_id(checkpoint: Location) -> str | None:
    """Return the query ID from the checkpoint metadata, or None if there is no metadata yet."""
    metadata = checkpoint / "metadata"
    return metadata.read_json()["id"] if metadata.exists() else None


def _with_isolated_session(stream: DataFrame, shuffle_partitions: int) -> DataFrame:
    """Rebind the stream to a new session with the same config but its own shuffle partitions."""
    spark = stream.sparkSession
    view_name = f"siltgate_{uuid.uuid4().hex}"
    isolated = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            isolated.conf.set(key, value)
    isolated.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
    stream.createGlobalTempView(view_name)
    try:
        return isolated.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
