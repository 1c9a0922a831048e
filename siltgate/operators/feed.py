"""Change data feed queries: operation counts, point-in-time snapshots, and net and effective changes."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from siltgate.functions.changes import (
    DELETE,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    has_change_type,
    has_known_change_type,
    is_new_image,
    is_old_image,
    operation_counts,
)
from siltgate.functions.times import (
    format_batch_name,
    current_utc_literal,
    timestamp_ntz_literal,
    to_second_index,
    from_second_index,
)
from siltgate.operators.skew import join_per_key, repeat_rows


def as_inserts(df: DataFrame, commit_version: int) -> DataFrame:
    """Convert rows not loaded by any batch into one commit of inserts, using each row's ``batch_ts``."""
    return df.withColumns(
        {
            "change_type": lit(INSERT),
            "commit_version": lit(commit_version).cast("bigint"),
            "commit_timestamp": current_utc_literal(),
            "commit_batch_ts": col("batch_ts").cast("timestamp_ntz"),
        }
    )


def operation_log(feed_df: DataFrame) -> DataFrame:
    """Count operations per commit and source batch. Also supports streaming DataFrames.

    A deleted row keeps its original ``batch_ts``, so deletes count under the batch that wrote it.
    """
    source_batch = format_batch_name(from_second_index(col("_second"))).alias(
        "source_batch"
    )
    return (
        feed_df.groupBy(
            "commit_version", to_second_index(col("batch_ts")).alias("_second")
        )
        .agg(*operation_counts(), F.max("commit_timestamp").alias("logged_at"))
        .select(source_batch, "inserts", "updates", "deletes", "logged_at")
    )


def summarize_commits(feed_df: DataFrame) -> DataFrame:
    """Return each commit's operation counts, resulting table row count and late-arrival flag."""
    # This unpartitioned window only processes one row per commit.
    commit_window = Window.orderBy("commit_version")
    return (
        feed_df.groupBy("commit_version")
        .agg(
            format_batch_name(F.max("commit_batch_ts")).alias("source_batch"),
            *operation_counts(),
            F.max("commit_timestamp").alias("logged_at"),
        )
        .withColumns(
            {
                "bronze_rows": F.sum(col("inserts") - col("deletes")).over(
                    commit_window
                ),
                "late": col("source_batch") < F.max("source_batch").over(commit_window),
            }
        )
    )


def snapshot_as_of(
    feed_df: DataFrame, columns: Sequence[str], timestamp: str | datetime
) -> DataFrame:
    """Reconstruct the table as of the last commit at or before ``timestamp``, including duplicates."""
    net_counts_df = (
        feed_df.filter(
            has_known_change_type()
            & (col("commit_timestamp") <= timestamp_ntz_literal(timestamp))
        )
        .groupBy(*columns)
        .agg(F.sum(when(is_new_image(), 1).otherwise(-1)).alias("_copies"))
    )
    return repeat_rows(net_counts_df, "_copies")


def find_feed_anomalies(
    feed_df: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Count the anomalies in each commit that indicate missing or duplicated change records.

    ``unpaired_images`` counts preimages and postimages with no match for the same key and commit.
    ``unknown_removals`` counts old images of rows that, according to the feed, were not in the table.
    """
    per_row_df = (
        feed_df.filter(has_known_change_type())
        .groupBy(*keys, *values, "commit_version")
        .agg(
            count_if(is_new_image()).alias("_entered"),
            count_if(is_old_image()).alias("_left"),
            (
                count_if(has_change_type(POSTIMAGE))
                - count_if(has_change_type(PREIMAGE))
            ).alias("_odd"),
        )
    )
    # Each window partition has one row per commit. Unmatched removals do not carry over to later
    # commits, so each commit counts only how far the running balance falls below its previous
    # minimum (or zero, whichever is lower).
    commit_window = Window.partitionBy(*keys, *values).orderBy("commit_version")
    balance = F.sum(col("_entered") - col("_left")).over(commit_window) - col(
        "_entered"
    )
    previous_min = F.min("_balance").over(
        commit_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    unknown_removals = greatest(least(previous_min, lit(0)) - col("_balance"), lit(0))
    per_key_df = (
        per_row_df.withColumn("_balance", balance)
        .withColumns(
            {"_unknown": unknown_removals, "_images": col("_entered") + col("_left")}
        )
        .groupBy(*keys, "commit_version")
        .agg(*(F.sum(name).alias(name) for name in ("_images", "_odd", "_unknown")))
    )
    return per_key_df.groupBy("commit_version").agg(
        F.sum("_images").alias("images"),
        F.sum(F.abs("_odd")).alias("unpaired_images"),
        F.sum("_unknown").alias("unknown_removals"),
    )


def get_latest_changes(feed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the new images from each key's latest commit, or one delete tombstone if it has none.

    This compacted feed is enough to replicate the table. It can be maintained incrementally:
    compacting a previous result together with more changes is equivalent to compacting the full feed.
    """
    images_df = feed_df.filter(has_known_change_type())
    latest_commits_df = images_df.groupBy(*keys).agg(
        F.max("commit_version").alias("_last"),
        F.max(when(is_new_image(), col("commit_version"))).alias("_last_written"),
    )
    key_exists = col("_last").eqNullSafe(col("_last_written"))
    upserts_df = join_per_key(
        images_df.filter(is_new_image()),
        latest_commits_df.filter(key_exists),
        keys,
        "left_semi",
        col("commit_version") == col("_last"),
    )
    deletes_df = latest_commits_df.filter(~key_exists).select(
        *keys, lit(DELETE).alias("change_type"), col("_last").alias("commit_version")
    )
    return upserts_df.unionByName(deletes_df, allowMissingColumns=True)


def old_and_new_columns(values: Sequence[str]) -> list[Column]:
    """Flatten the ``old`` and ``new`` structs into prefixed columns such as ``old_name``."""
    return [
        col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in values
    ]


def pair_update_images(
    before_df: DataFrame,
    after_df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Join preimages in ``before_df`` to postimages in ``after_df``, keeping pairs whose values differ.

    The inputs must be deduplicated. A merge sets all rows of a key to the same values, so this
    leaves one postimage per key and commit, even if the table has duplicate keys.
    """
    join_keys = ["commit_version", *keys]
    old_df = before_df.filter(has_change_type(PREIMAGE)).select(
        *join_keys, struct(*values).alias("old")
    )
    new_df = after_df.filter(has_change_type(POSTIMAGE)).select(
        *join_keys, struct(*values).alias("new")
    )
    paired_df = old_df.join(new_df, join_keys).filter(col("old") != col("new"))
    return paired_df.select(*join_keys, *old_and_new_columns(values))


def net_changes(
    feed_df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    tie_break: Sequence[str],
    after: str | datetime,
    until: str | datetime,
) -> DataFrame:
    """Return each key's net change over the commits in ``(after, until]``, omitting keys with none."""
    image = struct(*dict.fromkeys([*tie_break, *values]))

    def select_image(commit_rank: Column, condition: Column) -> Column:
        return F.max(struct(commit_rank, when(condition, image).alias("image")))[
            "image"
        ]

    commit_ts = col("commit_timestamp")
    paired_df = (
        feed_df.filter(
            has_known_change_type()
            & (commit_ts > timestamp_ntz_literal(after))
            & (commit_ts <= timestamp_ntz_literal(until))
        )
        .groupBy(*keys)
        .agg(
            select_image(bitwise_not("commit_version"), is_old_image()).alias("old"),
            select_image(col("commit_version"), is_new_image()).alias("new"),
        )
    )
    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return paired_df.filter(~old.eqNullSafe(new)).select(
        *keys, change_kind.alias("net_change"), *old_and_new_columns(values)
    )


def count_effective_changes(
    feed_df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    tie_break: Sequence[str],
) -> DataFrame:
    """Count the keys each commit added, removed, changed, rewrote unchanged or overwrote with stale data."""
    image = struct(*dict.fromkeys([*tie_break, *values, "batch_ts"]))
    paired_df = (
        feed_df.filter(has_known_change_type())
        .groupBy(*keys, "commit_version")
        .agg(
            F.max(when(is_old_image(), image)).alias("old"),
            F.max(when(is_new_image(), image)).alias("new"),
        )
    )
    old, new = col("old"), col("new")
    has_both_images = old.isNotNull() & new.isNotNull()
    return paired_df.groupBy("commit_version").agg(
        count_if(old.isNull()).alias("added"),
        count_if(new.isNull()).alias("removed"),
        *(
            count_if(has_both_images & ~old[name].eqNullSafe(new[name])).alias(
                f"{name}_changed"
            )
            for name in values
        ),
        count_if(old.dropFields("batch_ts") == new.dropFields("batch_ts")).alias(
            "unchanged"
        ),
        count_if(new["batch_ts"] < old["batch_ts"]).alias("stale"),
    )
