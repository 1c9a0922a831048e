"""Streaming jobs for landing data: rule-based routing, quality monitoring, and deduplication."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_date, window

from siltgate.operators.compare import find_new_rows
from siltgate.operators.gate import invalid_rate, validity_counts
from siltgate.operators.rules import Rule, invalid_rows, valid_rows, explode_violations
from siltgate.operators.skew import join_per_key
from siltgate.sources.location import Location
from siltgate.sources.tables import Table
from siltgate.streaming.runner import (
    STATE_PARTITIONS,
    run_streams,
    start_append_stream,
    start_foreach_batch,
    start_aggregate_stream,
)


def route_rows(
    df: DataFrame,
    rules: Sequence[Rule],
    clean: Location,
    errors: Location,
    checkpoint_root: Location,
) -> None:
    """Append new valid rows to ``clean``, and one row per rule violation to ``errors``."""
    run_streams(
        lambda: start_append_stream(
            valid_rows(df, rules), clean, checkpoint_root / "clean"
        ),
        lambda: start_append_stream(
            explode_violations(invalid_rows(df, rules)),
            errors,
            checkpoint_root / "errors",
        ),
    )


def monitor_invalid_rate(
    df: DataFrame,
    rules: Sequence[Rule],
    threshold: float,
    target: Table,
    checkpoint: Location,
    slide_hours: int = 6,
    slides_per_window: int = 4,
    state_partitions: int = STATE_PARTITIONS,
) -> None:
    """Maintain the invalid rate and an ``alert`` flag for each sliding window over ``batch_ts``.

    Each window spans ``slides_per_window * slide_hours`` hours. The stream counts each row once in
    a tumbling window of ``slide_hours``, and those few counts are rolled up into sliding windows.
    There is no watermark, so late rows are included.
    """
    slide = f"{slide_hours} hours"
    duration = f"{slide_hours * slides_per_window} hours"

    def compute_window_rates(slide_counts: DataFrame) -> DataFrame:
        return (
            slide_counts.select("total_rows", "invalid_rows", "window.start")
            .groupBy(window("start", duration, slide))
            .agg(*(F.sum(name).alias(name) for name in ("total_rows", "invalid_rows")))
            .select(
                col("window.start").alias("window_start"),
                col("window.end").alias("window_end"),
                "total_rows",
                "invalid_rows",
                invalid_rate().alias("invalid_rate"),
                (invalid_rate() > threshold).alias("alert"),
            )
        )

    slide_counts = df.groupBy(window("batch_ts", slide)).agg(*validity_counts(rules))
    start_aggregate_stream(
        slide_counts, target, checkpoint, compute_window_rates, state_partitions
    ).awaitTermination()


def deduplicate_stream(df: DataFrame, target: Table, checkpoint: Location) -> None:
    """Append each distinct row to ``target`` once, no matter how late its duplicates arrive.

    Rows are deduplicated against the target table itself, which avoids an unbounded state store.
    The table is partitioned by the date of ``batch_ts``. Each micro-batch reads only the matching
    partitions, and a small micro-batch never shuffles their rows.
    """
    date_col = coalesce(to_date("batch_ts").cast("string"), lit("none"))

    def process_batch(batch_df: DataFrame, **progress: Any) -> None:
        dates = [row[0] for row in batch_df.select(date_col).distinct().collect()]
        stored_df = target.read(dates)
        duplicates = join_per_key(
            stored_df, batch_df.distinct(), batch_df.columns, "left_semi"
        )
        target.append(find_new_rows(batch_df, duplicates), label=date_col, **progress)

    start_foreach_batch(df, target, checkpoint, process_batch).awaitTermination()
