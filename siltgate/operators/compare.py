"""Compare tables and snapshots.

Both sides are unioned and aggregated instead of joined, so duplicate rows are combined before the
shuffle and keys duplicated on both sides cannot cause a join explosion.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    explode,
    get,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from siltgate.batches import Batch
from siltgate.functions.literals import typed_literal
from siltgate.operators.feed import old_and_new_columns
from siltgate.operators.landing import with_load_order
from siltgate.operators.rules import Rule, is_invalid


def count_occurrences_by_side(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count each distinct combination of ``columns`` as ``left_copies`` and ``right_copies``."""
    is_left = col("_left")
    return (
        left.select(*columns, lit(True).alias("_left"))
        .unionByName(right.select(*columns, lit(False).alias("_left")))
        .groupBy(*columns)
        .agg(
            count_if(is_left).alias("left_copies"),
            count_if(~is_left).alias("right_copies"),
        )
    )


def summarize_table_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row with both row counts and the number of rows unmatched on the other side."""
    unmatched_count = F.abs(col("left_copies") - col("right_copies"))
    return count_occurrences_by_side(left, right, left.columns).agg(
        zeroifnull(F.sum("left_copies")).alias("left_rows"),
        zeroifnull(F.sum("right_copies")).alias("right_rows"),
        zeroifnull(F.sum(unmatched_count)).alias("differing_rows"),
    )


def find_new_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``existing_df``, using null-safe equality."""
    return (
        count_occurrences_by_side(df, existing_df, df.columns)
        .filter(col("right_copies") == 0)
        .select(*df.columns)
    )


def filter_to_range_of(
    stored_df: DataFrame, incoming_df: DataFrame, column: str
) -> DataFrame:
    """Keep stored rows whose ``column`` is null or in the incoming range, to enable file skipping."""
    low, high = incoming_df.agg(
        *(agg_func(column).cast("string") for agg_func in (F.min, F.max))
    ).first()
    bounds = (
        lit(bound).cast(incoming_df.schema[column].dataType) for bound in (low, high)
    )
    return stored_df.filter(col(column).isNull() | col(column).between(*bounds))


def reconcile(
    bronze_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Return the keys whose open history versions and current state have different sets of values."""
    open_versions_df = history_df.filter(col("end_at").isNull())
    status = (
        when(col("open_versions") == 0, "missing_in_silver")
        .when(col("bronze_rows") == 0, "missing_in_bronze")
        .otherwise("different")
    )
    return (
        count_occurrences_by_side(bronze_df, open_versions_df, [*keys, *values])
        .groupBy(*keys)
        .agg(
            F.sum("left_copies").alias("bronze_rows"),
            F.sum("right_copies").alias("open_versions"),
            bool_or(least("left_copies", "right_copies") == 0).alias("_differs"),
        )
        .filter("_differs")
        .select(*keys, status.alias("status"), "bronze_rows", "open_versions")
    )


def snapshot_diff(
    df: DataFrame,
    snapshots: Sequence[Batch],
    keys: Sequence[str],
    values: Sequence[str],
    tie_break: Sequence[str],
) -> DataFrame:
    """Return the keys added, removed or changed between consecutive ``snapshots``."""
    # Each snapshot is compared twice: as the new side at its own index and the old side at the next.
    load_index = col("_turn")
    later_index = col("_later")
    image = struct(*dict.fromkeys([*tie_break, *values]))
    paired_df = (
        with_load_order(df, snapshots)
        .withColumn("_later", explode(array(load_index, load_index + 1)))
        .filter(later_index.between(1, len(snapshots) - 1))
        .groupBy(*keys, "_later")
        .agg(
            F.max(when(load_index < later_index, image)).alias("old"),
            F.max(when(load_index == later_index, image)).alias("new"),
        )
    )
    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    folders = typed_literal([batch.folder for batch in snapshots], "array<string>")
    return paired_df.filter(~old.eqNullSafe(new)).select(
        get(folders, later_index).alias("folder"),
        *keys,
        get(folders, later_index - 1).alias("previous_folder"),
        change_kind.alias("change_kind"),
        *old_and_new_columns(values),
    )


def find_keys_lost_on_overwrite(
    stored_df: DataFrame,
    batch_df: DataFrame,
    rules: Sequence[Rule],
    keys: Sequence[str],
) -> DataFrame:
    """Return the stored keys a full batch would drop because it has no rows or only invalid rows for them."""
    sorted_rules = sorted(rules, key=lambda rule: rule.name)
    incoming_df = batch_df.dropna(subset=list(keys)).select(
        *keys,
        is_invalid(rules).alias("_invalid"),
        *(rule.fires().alias(f"_fired_{i}") for i, rule in enumerate(sorted_rules)),
    )
    failed_rules = [
        when(bool_or(f"_fired_{i}"), rule.name) for i, rule in enumerate(sorted_rules)
    ]
    only_invalid = col("_only_invalid")
    return (
        stored_df.select(*keys, lit(True).alias("_stored"))
        .unionByName(incoming_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            count("_stored").alias("bronze_rows"),
            bool_and("_invalid").alias("_only_invalid"),
            array(*failed_rules).cast("array<string>").alias("_fired"),
        )
        .filter((col("bronze_rows") > 0) & (only_invalid.isNull() | only_invalid))
        .select(
            *keys,
            "bronze_rows",
            when(only_invalid, "quarantined").otherwise("absent").alias("reason"),
            array_compact("_fired").alias("failed_rules"),
        )
    )
