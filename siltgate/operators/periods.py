"""Queries over the validity periods of a history table, which may overlap, repeat or be empty.

A version is valid over ``[start_at, end_at)``, or indefinitely if ``end_at`` is null. Overlaps are
resolved with a running maximum per key, which avoids self-joining the versions.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    lead,
    length,
    lit,
    nullif,
    sequence,
    stack,
    struct,
    to_date,
    when,
    zeroifnull,
)

from siltgate.functions.times import epoch_micros, timestamp_ntz_literal
from siltgate.operators.skew import join_per_key
from siltgate.operators.timeline import HOT_KEY_ROWS, Timeline
from siltgate.session import pin

# Sentinel end date for open versions; later than any date with a four-digit year.
_OPEN_END_DATE = "20000-01-01"

# Offset added to epoch microseconds to keep them non-negative.
_ORIGIN_MICROS = 1 << 62


def _end() -> Column:
    return coalesce("end_at", timestamp_ntz_literal(_OPEN_END_DATE))


def _has_positive_duration() -> Column:
    return _end() > col("start_at")


def as_of(
    history: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    timestamp: str | datetime,
) -> DataFrame:
    """Return each key's version at ``timestamp``, preferring latest start, then greatest values."""
    as_of_ts = timestamp_ntz_literal(timestamp)
    is_active = (col("start_at") <= as_of_ts) & (
        col("end_at").isNull() | (col("end_at") > as_of_ts)
    )
    return (
        history.filter(is_active)
        .groupBy(*keys)
        .agg(F.max(struct("start_at", *value_cols)).alias("_version"))
        .select(*keys, "_version.*")
    )


def with_version_at(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    time_col: str,
    busy_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add a ``version`` struct (``start_at`` and values) by point-in-time join on ``time_col``.

    If several versions match, prefer the latest start, then the greatest values. The cost is linear
    even for a hot key with many overlapping versions. Each period is split at the timestamp that is
    a multiple of the highest power of two, so one segment runs to the end of an aligned time bucket
    and the other runs from the start of the next. Within a bucket, segments either only start or
    only end, so a forward or backward running maximum finds the best match. Each row probes one
    bucket for every bucket size that occurs for its key.
    """
    lookups = pin(df.select(*keys, time_col).dropna().distinct())
    first_micros = epoch_micros(col("start_at")) + _ORIGIN_MICROS
    last_micros = epoch_micros(_end()) + _ORIGIN_MICROS - 1
    lookup_ranges = lookups.groupBy(*keys).agg(
        F.min(time_col).alias("_from"), F.max(time_col).alias("_until")
    )
    in_range = (col("start_at") <= col("_until")) & (_end() > col("_from"))
    versions = pin(
        join_per_key(
            history.filter(_has_positive_duration()),
            lookup_ranges,
            keys,
            "left_semi",
            in_range,
        ).withColumn("_size", length(F.bin(first_micros.bitwiseXOR(last_micros))) - 1)
    )
    segments = versions.select(
        *keys,
        "_size",
        struct("start_at", *value_cols).alias("version"),
        explode(array(first_micros, last_micros)).alias("_instant"),
    )
    bucket_sizes = versions.groupBy(*keys).agg(collect_set("_size").alias("_sizes"))
    probes = join_per_key(lookups, bucket_sizes, keys, "inner").select(
        *keys,
        time_col,
        explode("_sizes").alias("_size"),
        (epoch_micros(col(time_col)) + _ORIGIN_MICROS).alias("_instant"),
    )

    bucket = call_function("shiftright", col("_instant"), col("_size"))
    sort_key = when(bucket.bitwiseAND(1) == 0, col("_instant")).otherwise(
        -col("_instant")
    )
    points = (
        segments.unionByName(probes, allowMissingColumns=True)
        .groupBy(*keys, "_size", bucket.alias("_cell"), sort_key.alias("_step"))
        .agg(F.max("version").alias("version"), F.max(time_col).alias(time_col))
    )
    matched_versions = (
        Timeline.of(points, [*keys, "_size", "_cell"], ["_step"], busy_rows)
        .max_so_far(points, col("version"), "_best")
        .filter(col(time_col).isNotNull())
        .groupBy(*keys, time_col)
        .agg(F.max("_best").alias("version"))
    )
    return join_per_key(df, matched_versions, [*keys, time_col])


def compact_history(history: DataFrame, busy_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Merge overlapping or adjacent versions with the same key and values, and drop empty ones."""
    group_cols = [
        name for name in history.columns if name not in ("start_at", "end_at")
    ]
    timeline = Timeline.of(history, group_cols, ["start_at"], busy_rows)
    periods = (
        history.filter(_has_positive_duration())
        .groupBy(*group_cols, "start_at")
        .agg(F.max(_end()).alias("_end"))
    )
    with_prior_end = timeline.max_before(periods, col("_end"), "_reach")
    starts_island = col("_reach").isNull() | (col("start_at") > col("_reach"))
    islands = timeline.max_so_far(
        with_prior_end, when(starts_island, col("start_at")), "_start"
    )
    return islands.groupBy(*group_cols, col("_start").alias("start_at")).agg(
        nullif(F.max("_end"), timestamp_ntz_literal(_OPEN_END_DATE)).alias("end_at")
    )


def find_integrity_violations(
    history: DataFrame, keys: Sequence[str], busy_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return the keys that have multiple open versions, or any empty versions, overlaps or gaps."""
    per_start = history.groupBy(*keys, "start_at").agg(
        count("*").alias("_versions"),
        count_if(col("end_at").isNull()).alias("_open"),
        count_if(_has_positive_duration()).alias("_lasting"),
        F.max(when(_has_positive_duration(), _end())).alias("_end"),
    )
    timeline = Timeline.of(history, keys, ["start_at"], busy_rows)
    has_duration = col("_lasting") > 0
    # When non-empty versions share a start time, all but one count as overlaps.
    same_start_overlaps = F.sum(greatest(col("_lasting") - 1, lit(0)))
    prior_overlaps = count_if(has_duration & (col("start_at") < col("_reach")))
    return (
        timeline.max_before(per_start, col("_end"), "_reach")
        .groupBy(*keys)
        .agg(
            F.sum("_versions").alias("versions"),
            F.sum("_open").alias("open_versions"),
            F.sum(col("_versions") - col("_lasting")).alias("empty_versions"),
            (same_start_overlaps + prior_overlaps).alias("overlap_count"),
            count_if(has_duration & (col("start_at") > col("_reach"))).alias(
                "gap_count"
            ),
        )
        .filter("open_versions > 1 OR empty_versions + overlap_count + gap_count > 0")
    )


def find_departed_keys(
    history: DataFrame,
    current_df: DataFrame,
    keys: Sequence[str],
    cutoff: str | datetime,
) -> DataFrame:
    """Return the keys absent from ``current_df`` whose versions had all ended by ``cutoff``."""
    return (
        history.select(*keys, "end_at")
        .unionByName(current_df.select(*keys), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.max(_end()).alias("left_at"), count("*").alias("versions"))
        .filter(col("left_at") <= timestamp_ntz_literal(cutoff))
    )


def compute_daily_counts(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count versions opened, versions closed and end-of-day active keys for every history day."""
    start_day = to_date("start_at")
    end_day = to_date("end_at")
    one, zero = lit(1), lit(0)
    version_events = history.select(
        stack(lit(2), start_day, one, zero, end_day, zero, one).alias(
            "day", "opened", "closed"
        )
    )

    # Build one date range per key and start day, trimmed to exclude days covered by earlier ranges.
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_from")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    date_ranges = (
        history.groupBy(*keys, start_day.alias("_from"))
        .agg(F.max(to_date(_end())).alias("_until"))
        .withColumn("_from", greatest("_from", F.max("_until").over(preceding_window)))
        .filter(col("_from") < col("_until"))
    )
    range_end = nullif(col("_until"), to_date(timestamp_ntz_literal(_OPEN_END_DATE)))
    active_deltas = date_ranges.select(
        stack(lit(2), col("_from"), one, range_end, -one).alias("day", "arrived")
    )

    # An unpartitioned window is safe here: there is at most one row per calendar day.
    day_window = Window.orderBy("day")
    event_days = (
        version_events.unionByName(active_deltas, allowMissingColumns=True)
        .filter(col("day").isNotNull())
        .groupBy("day")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("opened", "closed", "arrived")
            )
        )
        .withColumns(
            {
                "active_ids": F.sum("arrived").over(day_window),
                "_last_quiet": coalesce(
                    date_sub(lead("day").over(day_window), 1), "day"
                ),
            }
        )
    )
    all_days = event_days.withColumn(
        "calendar_day", explode(sequence("day", "_last_quiet"))
    )
    is_event_day = col("calendar_day") == col("day")
    return all_days.select(
        "calendar_day",
        *(
            when(is_event_day, col(name)).otherwise(0).alias(name)
            for name in ("opened", "closed")
        ),
        "active_ids",
    )
