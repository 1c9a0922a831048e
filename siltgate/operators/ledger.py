"""Load metrics for a sequence of batches, computed in one query instead of one run per batch.

No tables are written, so these functions can also be used to dry-run a backlog.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, stack, zeroifnull

from siltgate.batches import BATCH_COLUMNS, Batch, Status
from siltgate.functions.literals import create_literal_df
from siltgate.operators.gate import evaluate_batches
from siltgate.operators.history import build_history_from_loads
from siltgate.operators.landing import with_load_order
from siltgate.operators.merge import count_load_operations
from siltgate.operators.rules import Rule, valid_rows

_DECISION_SCHEMA = (
    "load_type string, folder string, status string, total_rows bigint, invalid_rows bigint, "
    "fired array<bigint>, _turn int"
)


def build_load_ledger(
    target_df: DataFrame,
    source_df: DataFrame,
    rules: Sequence[Rule],
    keys: Sequence[str],
    threshold: float,
    superseded_batches: Collection[Batch] = (),
) -> DataFrame:
    """Report each batch's load status, operation counts and resulting target row count.

    ``superseded_batches`` are validated like any other batch but are not loaded.
    """
    decisions_df, loaded_batches = _plan_batch_loads(
        source_df, rules, keys, threshold, superseded_batches
    )
    operations_df = count_load_operations(
        target_df, valid_rows(source_df, rules), loaded_batches, keys
    )
    # Existing target rows belong to no batch, so they sort first and seed the running total.
    return (
        decisions_df.join(operations_df, "_turn", "full")
        .select(
            *BATCH_COLUMNS,
            "status",
            "total_rows",
            "invalid_rows",
            *(
                zeroifnull(name).alias(name)
                for name in ("inserts", "updates", "deletes")
            ),
            _cumulative_sum(col("inserts") - col("deletes")).alias("bronze_rows"),
        )
        .filter("folder IS NOT NULL")
    )


def compute_running_totals(
    source_df: DataFrame,
    rules: Sequence[Rule],
    keys: Sequence[str],
    tracked: Sequence[str],
    tie_break: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Compute the history and quarantine totals after each batch, starting from empty tables."""
    decisions_df, loaded_batches = _plan_batch_loads(source_df, rules, keys, threshold)
    loads_df = with_load_order(valid_rows(source_df, rules), loaded_batches)
    history_df = build_history_from_loads(
        loads_df, keys, tracked, tie_break, col("_turn"), col("_cleared")
    )
    interval_bounds = stack(
        lit(2), col("start_at"), lit(True), col("end_at"), lit(False)
    )
    version_counts_df = (
        history_df.select(interval_bounds.alias("_turn", "_opens"))
        .groupBy("_turn")
        .agg(
            count_if("_opens").alias("opened"), count_if(~col("_opens")).alias("closed")
        )
    )
    violation_totals = [_cumulative_sum(col("fired")[i]) for i in range(len(rules))]
    zero = lit(0).cast("bigint")
    return decisions_df.join(version_counts_df, "_turn", "left").select(
        *BATCH_COLUMNS,
        _cumulative_sum(col("opened") - col("closed")).alias("silver_active"),
        _cumulative_sum(col("closed")).alias("silver_closed"),
        sum(violation_totals, zero).alias("total_errors"),
        sum(((count > 0).cast("bigint") for count in violation_totals), zero).alias(
            "distinct_rules"
        ),
    )


def _plan_batch_loads(
    source_df: DataFrame,
    rules: Sequence[Rule],
    keys: Sequence[str],
    threshold: float,
    superseded_batches: Collection[Batch] = (),
) -> tuple[DataFrame, list[Batch]]:
    """Return each batch's gate decision and load index (``_turn``), and the batches to load."""
    decisions = {
        Batch(row.folder, row.load_type): row.asDict()
        for row in evaluate_batches(source_df, rules, keys, threshold).collect()
    }
    for batch, decision in decisions.items():
        if batch in superseded_batches and decision["status"] == Status.LOADED:
            decision["status"] = Status.SUPERSEDED
    loaded_batches = sorted(
        batch for batch in decisions if decisions[batch]["status"] == Status.LOADED
    )
    for batch_index, batch in enumerate(loaded_batches):
        decisions[batch]["_turn"] = batch_index
    return (
        create_literal_df(source_df.sparkSession, decisions.values(), _DECISION_SCHEMA),
        loaded_batches,
    )


def _cumulative_sum(count: Column) -> Column:
    """Return the running total in load order. The unpartitioned window has one row per batch."""
    return F.sum(zeroifnull(count)).over(Window.orderBy("folder", "load_type"))
