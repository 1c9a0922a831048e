"""Analyze keys that repeatedly fail validation: failure streaks and risk in the next full load."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    max_by,
    row_number,
    when,
    zeroifnull,
)

from siltgate.batches import Batch
from siltgate.operators.landing import list_batches, with_load_order
from siltgate.operators.rules import Rule, is_invalid
from siltgate.session import pin


def failures_per_batch(
    df: DataFrame, batches: Sequence[Batch], rules: Sequence[Rule], keys: Sequence[str]
) -> DataFrame:
    """Return one row per key and batch (``_turn``), marked ``failed`` if any of its rows is invalid."""
    return (
        with_load_order(df.dropna(subset=list(keys)), batches)
        .groupBy(*keys, "_turn")
        .agg(bool_or(is_invalid(rules)).alias("failed"))
    )


def failure_streaks(
    df: DataFrame, rules: Sequence[Rule], keys: Sequence[str], min_failures: int = 2
) -> DataFrame:
    """Return the longest and current failure streaks of keys that failed at least ``min_failures`` times."""
    # The window only processes one row per key and batch, however many input rows the key has.
    load_order_window = Window.partitionBy(*keys).orderBy("_turn")
    last_success = F.max(when(~col("failed"), col("_seen"))).over(load_order_window)
    return (
        failures_per_batch(df, list_batches(df), rules, keys)
        .withColumn("_seen", row_number().over(load_order_window).cast("bigint"))
        .withColumn("_streak", col("_seen") - zeroifnull(last_success))
        .groupBy(*keys)
        .agg(
            count("*").alias("batches_seen"),
            count_if("failed").alias("batches_failed"),
            F.max("_streak").alias("longest_streak"),
            max_by("_streak", "_seen").alias("current_streak"),
        )
        .filter(col("batches_failed") >= min_failures)
    )


@dataclass(frozen=True)
class FailureModel:
    """A beta-binomial model: each key has its own failure rate, drawn from a common prior.

    A key's risk is its observed rate shrunk towards ``base_rate``, with the prior weighted as
    ``prior_batches`` pseudo-observations.
    """

    base_rate: float
    prior_batches: float

    @classmethod
    def fit(
        cls, key_stats_df: DataFrame, batches_col: str, failures_col: str
    ) -> "FailureModel":
        """Estimate the prior by the method of moments from one row per key."""
        n = col(batches_col).cast("double")
        f = col(failures_col).cast("double")
        sums = (zeroifnull(F.sum(term)) for term in (n, f, n * (n - 1), f * (f - 1)))
        trials, failures, pairs, failed_pairs = key_stats_df.agg(*sums).first()
        rate = (failures + 0.5) / (trials + 1)
        # Intraclass correlation: how much more often a key fails in both of two batches than by chance.
        correlation = (
            (failed_pairs / pairs - rate**2) / (rate * (1 - rate)) if pairs else 0.0
        )
        return cls(rate, 1 / min(max(correlation, 0.01), 0.99) - 1)

    def risk(self, batch_count: Column, failure_count: Column) -> Column:
        """Return the probability of failing in the next batch."""
        return (failure_count + self.base_rate * self.prior_batches) / (
            batch_count + self.prior_batches
        )


def failure_risk(
    df: DataFrame, rules: Sequence[Rule], keys: Sequence[str]
) -> DataFrame:
    """Score the failure risk of each key in the latest full batch, fitting on earlier folders only."""
    batches = list_batches(df)
    latest_full = max((batch for batch in batches if batch.is_full), default=None)
    earlier_batches = [
        batch for batch in batches if latest_full and batch.folder < latest_full.folder
    ]
    is_earlier = col("_turn") < len(earlier_batches)
    key_stats_df = pin(
        failures_per_batch(
            df, [*earlier_batches, latest_full] if latest_full else [], rules, keys
        )
        .groupBy(*keys)
        .agg(
            count_if(is_earlier).alias("earlier_batches"),
            count_if(is_earlier & col("failed")).alias("earlier_failures"),
            bool_or(when(~is_earlier, col("failed"))).alias("failed"),
        )
    )
    model = FailureModel.fit(key_stats_df, "earlier_batches", "earlier_failures")
    risk = model.risk(col("earlier_batches"), col("earlier_failures"))
    return key_stats_df.filter(col("failed").isNotNull()).withColumn("risk", risk)
