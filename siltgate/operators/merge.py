"""Compute the change feed produced by overwrites and upserts on a keyed table.

A sequence of loads runs as one query, so a backlog does not scan the target table once per batch.
Between overwrites, each upsert replaces the previous row for its key, and the next overwrite
deletes the last one. All change records are derived from this *update chain*.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from siltgate.batches import BATCH_COLUMNS, FULL, Batch
from siltgate.functions.changes import DELETE, INSERT, POSTIMAGE, PREIMAGE
from siltgate.functions.literals import typed_literal
from siltgate.functions.times import parse_batch_name
from siltgate.operators.landing import with_load_order
from siltgate.operators.skew import join_per_key
from siltgate.session import pin


def compute_load_changes(
    target_df: DataFrame,
    source_df: DataFrame,
    batches: Sequence[Batch],
    keys: Sequence[str],
    starting_version: int = 0,
    hold: Callable[[DataFrame], DataFrame] = pin,
) -> DataFrame:
    """Compute the changes from loading ``batches`` into ``target_df`` in order, one commit each.

    ``source_df`` has the target columns plus ``load_type`` and ``folder``. A full batch deletes
    every target row and inserts its own. Any other batch is an upsert and must have unique keys: it
    updates every matching target row, even if unchanged, and inserts the rest. The result has the
    target columns plus ``change_type``, ``commit_version`` and ``commit_batch_ts``.

    Merges read and join the target table once; ``hold`` materializes the matched rows.
    """
    base_df, upserts_df = _split_merge_inputs(target_df, source_df, batches)
    if all(batch.is_full for batch in batches):
        versions_df = base_df.withColumns(
            {"_first": lit(True), "_replaced": lit(None).cast("int")}
        )
    else:
        versions_df = _resolve_update_chains(base_df, upserts_df, batches, keys, hold)

    start_change = struct(
        when(col("_first"), INSERT).otherwise(POSTIMAGE).alias("change_type"), "_turn"
    )
    end_change = struct(
        when(col("_replaced").isNull(), DELETE)
        .otherwise(PREIMAGE)
        .alias("change_type"),
        coalesce("_replaced", "_cleared").alias("_turn"),
    )
    timestamps = typed_literal(
        [parse_batch_name(batch.folder) for batch in batches], "array<timestamp_ntz>"
    )
    return (
        versions_df.select(*target_df.columns, inline(array(start_change, end_change)))
        .filter("_turn IS NOT NULL")
        .select(
            *target_df.columns,
            "change_type",
            (col("_turn").cast("bigint") + starting_version).alias("commit_version"),
            get(timestamps, "_turn").alias("commit_batch_ts"),
        )
    )


def count_load_operations(
    target_df: DataFrame,
    source_df: DataFrame,
    batches: Sequence[Batch],
    keys: Sequence[str],
) -> DataFrame:
    """Count the ``inserts``, ``updates`` and ``deletes`` per batch index (``_turn``).

    The counts match ``compute_load_changes`` but need no join against the target: one aggregation
    finds each key's row count and the batches that upsert it. Existing target rows count as
    inserts at index -1.
    """
    base_df, upserts_df = _split_merge_inputs(
        target_df.select(*keys), source_df.select(*BATCH_COLUMNS, *keys), batches
    )
    key_stats_df = (
        base_df.select(*keys, "_cleared", coalesce("_turn", lit(-1)).alias("_since"))
        .unionByName(upserts_df, allowMissingColumns=True)
        .groupBy(*keys, "_cleared")
        .agg(
            greatest(count("_since"), lit(1)).alias("_copies"),
            F.min(coalesce("_since", "_turn")).alias("_inserted"),
            collect_list("_turn").alias("_merges"),
        )
    )
    batch_index = col("_turn")
    insert_index = col("_inserted")
    delete_index = col("_cleared")
    conditions = {
        "inserts": batch_index == insert_index,
        "updates": (batch_index != insert_index)
        & ~batch_index.eqNullSafe(delete_index),
        "deletes": batch_index == delete_index,
    }
    return (
        key_stats_df.withColumn(
            "_turn", explode(array_union("_merges", array(insert_index, delete_index)))
        )
        .filter(batch_index.isNotNull())
        .groupBy("_turn")
        .agg(
            *(
                _sum_copies_where(condition).alias(operation)
                for operation, condition in conditions.items()
            )
        )
    )


def compute_latest_wins_changes(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
) -> DataFrame:
    """Compute the changes that keep only the highest-``precedence`` target or source row per key.

    Unlike a merge, this allows duplicate keys on both sides and never lets a late-arriving row
    replace a newer one. No change is emitted when a key's only target row ranks highest.
    """
    ranking_cols = [
        *precedence,
        *(name for name in target_df.columns if name not in (*keys, *precedence)),
    ]
    sort_key = struct(*ranking_cols)
    changed_df = (
        target_df.withColumn("_stored", lit(True))
        .unionByName(source_df.select(*target_df.columns, lit(False).alias("_stored")))
        .groupBy(*keys)
        .agg(
            F.max(struct(sort_key.alias("row"), "_stored")).alias("_winner"),
            (count_if("_stored") == 1).alias("_single"),
        )
        .filter(~(col("_single") & col("_winner._stored")))
    )

    def get_change_type(update_type: str, fallback_type: str) -> Column:
        return (
            when(col("_single"), update_type)
            .otherwise(fallback_type)
            .alias("change_type")
        )

    replaced_df = join_per_key(
        target_df, changed_df.select(*keys, "_single"), keys, "inner"
    )
    return replaced_df.select(
        *target_df.columns, get_change_type(PREIMAGE, DELETE)
    ).unionByName(
        changed_df.select(*keys, "_winner.row.*", get_change_type(POSTIMAGE, INSERT))
    )


def _split_merge_inputs(
    target_df: DataFrame, source_df: DataFrame, batches: Sequence[Batch]
) -> tuple[DataFrame, DataFrame]:
    """Split the inputs into base rows (from the target or full batches) and upsert rows."""
    loads_df = with_load_order(source_df, batches)
    first_full_index = next(
        (i for i, batch in enumerate(batches) if batch.is_full), None
    )
    base_df = target_df.withColumns(
        {"_turn": lit(None).cast("int"), "_cleared": lit(first_full_index).cast("int")}
    )
    if first_full_index is not None:
        base_df = base_df.unionByName(
            loads_df.filter(col("load_type") == FULL).drop(*BATCH_COLUMNS)
        )
    return base_df, loads_df.filter(col("load_type") != FULL).drop(*BATCH_COLUMNS)


def _resolve_update_chains(
    base_df: DataFrame,
    upserts_df: DataFrame,
    batches: Sequence[Batch],
    keys: Sequence[str],
    hold: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return every row version affected by the loads.

    ``_first`` marks the start of an update chain. ``_replaced`` is the index of the batch that
    updates the row, if any.
    """
    join_keys = [*keys, "_cleared"]
    row_version = struct(
        "_turn",
        *(name for name in base_df.columns if name not in (*join_keys, "_turn")),
    )
    if len(batches) == 1:
        updates_df = upserts_df.select(*join_keys, array(row_version).alias("_chain"))
    else:
        # Keys are unique within a merge batch, so the list holds at most one element per batch.
        updates_df = upserts_df.groupBy(*join_keys).agg(
            sort_array(collect_list(row_version)).alias("_chain")
        )

    if any(batch.is_full for batch in batches):
        affected_df = join_per_key(base_df, updates_df, join_keys)
        existing_df = base_df
    else:
        # Only matched rows are needed, so small batches never shuffle the target table.
        affected_df = existing_df = hold(
            join_per_key(base_df, updates_df, join_keys, "inner")
        )
    chains_df = affected_df.select(
        *join_keys,
        concat(array(row_version), coalesce("_chain", array())).alias("_chain"),
    ).unionByName(
        join_per_key(
            updates_df,
            existing_df.select(*join_keys).distinct(),
            join_keys,
            "left_anti",
        )
    )

    return chains_df.select(
        "*", posexplode("_chain").alias("_position", "_link")
    ).select(
        *join_keys,
        "_link.*",
        (col("_position") == 0).alias("_first"),
        get("_chain", col("_position") + 1)["_turn"].alias("_replaced"),
    )


def _sum_copies_where(condition: Column) -> Column:
    return F.sum(when(condition, col("_copies")).otherwise(0))
