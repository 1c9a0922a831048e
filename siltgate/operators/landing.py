"""Filter and list landing batches, identified by the ``load_type`` and ``folder`` columns.

Only a few batches arrive per day, regardless of their size. A list of batches, or a DataFrame with
one row per batch, is therefore small enough to collect, broadcast or sort in a single task.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    greatest,
    lag,
    lit,
    percentile,
    try_element_at,
    when,
)

from siltgate.batches import BATCH_COLUMNS, Batch
from siltgate.functions.literals import typed_literal, create_literal_df
from siltgate.functions.times import (
    batch_time,
    is_batch_folder,
    parse_batch_name,
    seconds_between,
)
from siltgate.operators.rules import Rule, valid_rows
from siltgate.operators.skew import drop_superseded


def filter_batch_folders(df: DataFrame, having: Column | None = None) -> DataFrame:
    """Drop rows whose folder name is not a valid batch timestamp.

    ``having`` is an additional predicate, evaluated first. If it references an aggregate, the
    optimizer cannot push the folder check down to the scan, so the check runs once per group
    instead of once per row.
    """
    folder = col("folder") if having is None else when(having, col("folder"))
    return df.filter(is_batch_folder(folder))


def aggregate_per_batch(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per batch, excluding non-batch folders."""
    totals_df = df.groupBy(*BATCH_COLUMNS).agg(*aggregates, count("*").alias("_rows"))
    return filter_batch_folders(totals_df, having=col("_rows") > 0).drop("_rows")


def list_batches(df: DataFrame) -> list[Batch]:
    """Return the distinct batches in ``df``, in load order."""
    return sorted(
        Batch(row.folder, row.load_type) for row in aggregate_per_batch(df).collect()
    )


def is_in_batches(batches: Collection[Batch]) -> Column:
    """Return a predicate that matches the given batches and can be pushed down to the scan."""
    predicate = lit(False)
    for load_type in sorted({batch.load_type for batch in batches}):
        folders = [batch.folder for batch in batches if batch.load_type == load_type]
        predicate |= (col("load_type") == load_type) & col("folder").isin(folders)
    return predicate


def batch_label() -> Column:
    """Return the column expression equivalent to ``Batch.label``."""
    return concat(F.hex("folder"), lit("-"), F.hex("load_type"))


def with_batch_details(
    df: DataFrame, details: Sequence[Mapping], schema: str
) -> DataFrame:
    """Add the ``schema`` columns from one mapping per batch, dropping batches with no mapping."""
    if len(details) == 1:
        batch = Batch(details[0]["folder"], details[0]["load_type"])
        details_struct = typed_literal(details[0], f"struct<{schema}>").alias(
            "_details"
        )
        return (
            df.filter(is_in_batches([batch]))
            .select("*", details_struct)
            .select(*df.columns, "_details.*")
        )
    details_df = create_literal_df(
        df.sparkSession, details, f"load_type string, folder string, {schema}"
    )
    return df.join(broadcast(details_df), list(BATCH_COLUMNS))


def with_load_order(df: DataFrame, batches: Sequence[Batch]) -> DataFrame:
    """Filter to the given batches and add their position in the load order.

    ``_turn`` is the zero-based batch index. ``_cleared`` is the index of the next full batch, which
    overwrites all existing rows, or null if there is none.
    """
    details, next_full_index = [], None
    for batch_index, batch in reversed(list(enumerate(batches))):
        details.append(
            {**batch._asdict(), "_turn": batch_index, "_cleared": next_full_index}
        )
        next_full_index = batch_index if batch.is_full else next_full_index
    return with_batch_details(df, details, "_turn int, _cleared int")


def with_batch_timestamp(df: DataFrame, batches: Sequence[Batch]) -> DataFrame:
    """Filter to the given batches and set ``batch_ts`` to the timestamp in the folder name."""
    timestamps = [
        {**batch._asdict(), "batch_ts": parse_batch_name(batch.folder)}
        for batch in batches
    ]
    return with_batch_details(df.drop("batch_ts"), timestamps, "batch_ts timestamp_ntz")


def build_batch_catalog(df: DataFrame) -> DataFrame:
    """List each folder's timestamp, row count and late row count; flag the latest per load type."""
    folder_time = batch_time(col("folder"))
    late_count = when(col("batch_ts") < folder_time, col("count")).otherwise(0)
    latest_time = F.max("folder_time").over(Window.partitionBy("load_type"))
    return (
        df.groupBy(*BATCH_COLUMNS, "batch_ts")
        .count()
        .groupBy(*BATCH_COLUMNS, folder_time.alias("folder_time"))
        .agg(F.sum("count").alias("row_count"), F.sum(late_count).alias("late_rows"))
        .withColumn(
            "is_latest", coalesce(col("folder_time") == latest_time, lit(False))
        )
    )


def detect_arrival_anomalies(
    df: DataFrame,
    period_hours: Mapping[str, int],
    lookback: int = 5,
    factor: float = 2.0,
) -> DataFrame:
    """Count the scheduled batches missing before each batch and flag row count anomalies.

    Row-level rules detect neither problem, and a truncated full batch deletes every key it omits.
    A row count is anomalous if it differs by more than ``factor`` times from the median of the
    previous ``lookback`` batches of its load type. ``period_hours`` sets the expected interval per
    load type; unscheduled load types never report missing batches.
    """
    window = Window.partitionBy("load_type").orderBy("folder")
    folder_time = batch_time(col("folder"))
    period = try_element_at(
        typed_literal(dict(period_hours), "map<string, bigint>"), "load_type"
    )
    elapsed_periods = F.round(
        seconds_between(lag(folder_time).over(window), folder_time) / (period * 3600)
    )
    row_count = col("row_count")
    median_count = col("usual_rows")
    is_outlier = (row_count > median_count * factor) | (
        row_count * factor < median_count
    )
    return (
        aggregate_per_batch(df, count("*").alias("row_count"))
        .withColumns(
            {
                "missed_before": greatest(elapsed_periods.cast("bigint") - 1, lit(0)),
                "usual_rows": percentile(row_count, 0.5).over(
                    window.rowsBetween(-lookback, -1)
                ),
            }
        )
        .withColumn("odd_size", is_outlier.eqNullSafe(True))
    )


def find_lost_updates(
    df: DataFrame,
    processed_batches: Collection[Batch],
    rules: Sequence[Rule],
    keys: Sequence[str],
) -> DataFrame:
    """Return valid rows from unprocessed batches that no later processed batch superseded."""
    timestamped_df = df.withColumn("_time", col("folder").try_cast("bigint"))
    is_processed = is_in_batches(processed_batches)
    unprocessed_df = valid_rows(
        filter_batch_folders(timestamped_df.filter(~is_processed)), rules
    )
    processed_df = valid_rows(timestamped_df.filter(is_processed), rules)
    return drop_superseded(unprocessed_df, processed_df, keys, "_time").drop("_time")


def drop_superseded_rows(
    df: DataFrame,
    batches: Sequence[Batch],
    selected_batches: Collection[Batch],
    keys: Sequence[str],
) -> DataFrame:
    """Return rows from ``selected_batches`` whose key does not appear later in ``batches``."""
    loads_df = with_load_order(df, batches)
    return drop_superseded(
        loads_df.filter(is_in_batches(selected_batches)), loads_df, keys, "_turn"
    ).select(df.columns)
