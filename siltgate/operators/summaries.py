"""Summary tables for the health report."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_count,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    grouping_id,
    inline,
    lit,
    nullif,
    row_number,
    sort_array,
    struct,
    to_date,
    when,
)

from siltgate.operators.ordering import add_row_numbers
from siltgate.operators.quarantine import NOT_AVAILABLE

# Scorecard metrics: maps each totals column to its title and description.
_METRICS = {
    "bronze_rows": ("Bronze active records", "Rows in the current-state table"),
    "silver_active": ("Silver active records", "History versions that are still open"),
    "silver_closed": ("Silver closed (historical)", "History versions that have ended"),
    "total_errors": ("Total quarantine errors", "One per rejected row and broken rule"),
    "distinct_rules": (
        "Distinct rules triggered",
        "Rules that rejected at least one row",
    ),
}


def count_rows_by_store(stores: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per named DataFrame, with columns ``store`` and ``row_count``."""
    counts = (
        df.agg(lit(name).alias("store"), count("*").alias("row_count"))
        for name, df in stores.items()
    )
    return reduce(DataFrame.unionByName, counts)


def combine_totals(*totals: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), totals
    )
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))


def format_scorecard(totals: DataFrame) -> DataFrame:
    """Unpivot a row of health totals into one row per metric, with its value and description."""
    metrics = [
        struct(
            lit(title).alias("metric"),
            col(column).alias("value"),
            lit(description).alias("description"),
        )
        for column, (title, description) in _METRICS.items()
    ]
    return totals.select(inline(array(*metrics)))


def count_errors_by_rule(quarantine: DataFrame) -> DataFrame:
    """Count errors per rule and column, sorted by descending count."""
    return (
        quarantine.groupBy("rule_name", "faulty_column")
        .agg(count("*").alias("error_count"))
        .orderBy(desc("error_count"), "rule_name", "faulty_column")
    )


def count_errors_by_run(quarantine: DataFrame) -> DataFrame:
    """Count errors and list the triggered rules per job run, sorted by first error time."""
    run_cols = ["pipeline_name", "run_id"]
    per_rule = quarantine.groupBy(*run_cols, "rule_name").agg(
        count("*").alias("_errors"), F.min("quarantine_timestamp").alias("_first")
    )
    return (
        per_rule.groupBy(*run_cols)
        .agg(
            F.sum("_errors").alias("total_errors"),
            sort_array(collect_list("rule_name")).alias("rules_triggered"),
            F.min("_first").alias("first_error_at"),
        )
        .orderBy("first_error_at", *run_cols)
    )


def compute_error_trend(quarantine: DataFrame) -> DataFrame:
    """Roll up error and run counts by day, load type and rule; ``level`` counts grouped columns."""
    rollup_cols = ["error_day", "load_type", "rule_name"]
    # Pre-aggregate per run so that the rollup does not copy every record to each level.
    per_run = (
        quarantine.withColumn("error_day", to_date("quarantine_timestamp"))
        .groupBy(*rollup_cols, "run_id")
        .count()
    )
    return (
        per_run.rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("level"),
            F.sum("count").alias("error_count"),
            count_distinct(nullif("run_id", lit(NOT_AVAILABLE))).alias("run_count"),
        )
        .select("level", *rollup_cols, "error_count", "run_count")
    )


def build_state_listing(
    bronze: DataFrame, keys: Sequence[str], tie_break_cols: Sequence[str]
) -> DataFrame:
    """Return the current state with row numbers in key order."""
    return add_row_numbers(bronze, [*keys, "batch_ts", *tie_break_cols], "line_no")


def build_history_listing(
    history: DataFrame, keys: Sequence[str], tie_break_cols: Sequence[str]
) -> DataFrame:
    """Return the history numbered by key and start time, with each version's status."""
    order_cols = [*keys, "start_at", asc_nulls_last("end_at"), *tie_break_cols]
    status = when(col("end_at").isNull(), "active").otherwise("closed")
    return add_row_numbers(history, order_cols, "line_no").withColumn("status", status)


def get_most_changed_keys(
    history: DataFrame, key: str, value_cols: Sequence[str], top_n: int
) -> DataFrame:
    """Return the ``top_n`` keys with the most distinct versions, breaking ties by ascending key."""
    order_cols = [desc("versions"), key]
    top_keys = (
        history.distinct()
        .groupBy(key)
        .agg(count("*").alias("versions"))
        .orderBy(*order_cols)
        .limit(top_n)
        .withColumn("churn_rank", row_number().over(Window.orderBy(*order_cols)))
    )
    # Distinct counts are expensive, so compute them only for the selected keys (at most top_n).
    return (
        history.join(broadcast(top_keys), key)
        .groupBy(key, "churn_rank", "versions")
        .agg(
            *(count_distinct(name).alias(f"{name}_count") for name in value_cols),
            F.min("start_at").alias("first_start"),
            F.max("start_at").alias("last_start"),
            bool_or(col("end_at").isNull()).alias("is_active"),
        )
    )
