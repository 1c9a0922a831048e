"""Compare batches with the current state using distribution drift and fitted range bounds."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    try_divide,
    when,
)

from siltgate.batches import BATCH_COLUMNS
from siltgate.functions.checks import in_range, length_in_range
from siltgate.operators.landing import aggregate_per_batch
from siltgate.operators.ordering import add_running_total
from siltgate.operators.rules import Rule

# Maps each range check to the expression it tests: the column's value or its length.
_MEASURES = {in_range: col, length_in_range: length}


def drift(df: DataFrame, baseline_df: DataFrame, band: Column, bands: int) -> DataFrame:
    """Return the total variation distance between each batch's histogram and the baseline's.

    ``band`` is each row's bin index, from 0 to ``bands`` - 1. The distance is null if the baseline
    is empty.
    """
    baseline_counts = dict(baseline_df.groupBy(band).count().collect())
    baseline_total = lit(sum(baseline_counts.values()))
    abs_diffs = (
        F.abs(
            count_if(col("_band") == band_index) / count("*")
            - try_divide(lit(baseline_counts.get(band_index, 0)), baseline_total)
        )
        for band_index in range(bands)
    )
    distance = sum(abs_diffs, lit(0.0)) / 2
    # Floating-point rounding can push the distance slightly above 1.
    capped = when(col("distance") > 1, 1.0).otherwise(col("distance"))
    return aggregate_per_batch(
        df.withColumn("_band", band),
        count("*").alias("row_count"),
        distance.alias("distance"),
    ).withColumn("distance", capped)


def fit_range_bounds(
    baseline_df: DataFrame, rules: Sequence[Rule], tail_divisor: int = 200
) -> list[Rule]:
    """Fit the bounds of integer range rules so that they exclude the baseline's outliers.

    The bounds are the exact k-th smallest and k-th largest values, where k is the number of values
    divided by ``tail_divisor``, rounded up. A rule with no values gets no bounds.
    """
    counts_df = (
        _unpivot_measures(baseline_df, rules)
        .dropna()
        .groupBy("feature", "value")
        .count()
    )
    ranked_df = add_running_total(counts_df, ["feature", "value"], "count", "_through")
    # One row per rule, so it is safe to broadcast.
    rank_ranges_df = ranked_df.groupBy("feature").agg(
        F.min(col("_through") - col("count")).alias("_before"),
        F.max("_through").alias("_last"),
        ceil(F.sum("count") / tail_divisor).alias("_k"),
    )

    def value_at(rank: Column) -> Column:
        return F.min(when(col("_through") >= rank, col("value")))

    bounds_df = (
        ranked_df.join(broadcast(rank_ranges_df), "feature")
        .groupBy("feature")
        .agg(
            value_at(col("_before") + col("_k")), value_at(col("_last") - col("_k") + 1)
        )
    )
    bounds_by_rule = {
        name: {"low": low, "high": high} for name, low, high in bounds_df.collect()
    }
    return [
        replace(rule, arguments=bounds_by_rule.get(rule.name, {})) for rule in rules
    ]


def count_range_outliers(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the bounds and the checked, below-range and above-range row counts per batch and rule."""

    def summarize_rule(rule: Rule) -> Column:
        value = _measure_column(rule)
        low, high = (
            _bound_literal(rule.arguments, bound_name) for bound_name in ("low", "high")
        )
        return struct(
            lit(rule.name).alias("feature"),
            low.alias("lower_bound"),
            high.alias("upper_bound"),
            count(value).alias("checked_rows"),
            count_if(value < low).alias("below_rows"),
            count_if(value > high).alias("above_rows"),
        )

    summaries_df = aggregate_per_batch(
        df, array(*map(summarize_rule, rules)).alias("_rules")
    )
    return summaries_df.select(*BATCH_COLUMNS, inline("_rules"))


def _measure_column(rule: Rule) -> Column:
    return _MEASURES[rule.check](rule.column)


def _bound_literal(arguments: Mapping, bound_name: str) -> Column:
    return lit(arguments.get(bound_name)).cast("bigint")


def _unpivot_measures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Unpivot to one row per input row and rule: ``feature`` (rule name) and the measured ``value``."""
    measures = [_measure_column(rule).cast("bigint").alias(rule.name) for rule in rules]
    return df.select(*measures).unpivot([], None, "feature", "value")
