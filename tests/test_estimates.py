"""Tests for sketches and the risk model on inputs too large to store exactly or memorize."""

import pandas as pd
import pytest
from pyspark.sql.functions import expr, rand, when

from siltgate.operators.estimates import (
    estimate_distinct_keys,
    estimate_frequent_values,
)
from siltgate.operators.failures import failure_risk
from siltgate.operators.rules import PERSON_RULES

FIVE_BATCH_EXPRS = [
    "'full' AS load_type",
    "concat('2025030', id % 5 + 1, '000000') AS folder",
]


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC: the probability that a failing key outscores a passing one (ties count 0.5)."""
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_distinct_estimate_counts_recurring_keys_once(spark):
    df = spark.range(500_000).selectExpr(
        "id DIV 5 + id % 5 * 50000 AS key", *FIVE_BATCH_EXPRS
    )

    estimates = sorted(estimate_distinct_keys(df, "key").collect())

    assert [row.batch_ids for row in estimates] == pytest.approx(
        [100_000] * 5, rel=0.03
    )
    cumulative_counts = range(100_000, 300_001, 50_000)
    assert [row.ids_so_far for row in estimates] == pytest.approx(
        list(cumulative_counts), rel=0.03
    )


def test_sketch_scales_to_low_frequency_threshold_and_rejects_too_low(spark):
    df = spark.range(400_000).selectExpr("if(id % 10000 = 0, -1, id) AS key")

    assert [
        row.frequent_value
        for row in estimate_frequent_values(df, ["key"], 1e-4).collect()
    ] == ["-1"]
    with pytest.raises(ValueError, match="share"):
        estimate_frequent_values(df, ["key"], 1e-7)


def test_finds_frequent_value_in_high_cardinality_column(spark):
    value_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 500 = 1 THEN -2 WHEN id % 3 > 0 THEN id END"
    df = spark.range(400_000, numPartitions=7).selectExpr(f"{value_expr} AS value")

    (estimate,) = estimate_frequent_values(df, ["value"], share=0.005).collect()

    assert estimate.frequent_value == "-1"
    assert estimate.estimated_rows == pytest.approx(2_000, abs=200)


def test_risk_model_outperforms_baseline_on_holdout_batch(spark):
    # 10% of ids fail half the time and the rest rarely fail. Ids are randomly missing from batches.
    is_failure = rand(1) < when(expr("id DIV 5 % 10 = 0"), 0.5).otherwise(0.03)
    df = (
        spark.range(50_000, numPartitions=4)
        .withColumn("age", when(~is_failure, 30))
        .where(rand(2) < 0.6)
        .selectExpr("id DIV 5 AS id", "'Ann' AS name", "age", *FIVE_BATCH_EXPRS)
    )

    scored_pdf = failure_risk(df, PERSON_RULES, ["id"]).toPandas()

    labels = scored_pdf["failed"]
    risk = scored_pdf["risk"]
    baseline = (scored_pdf["earlier_failures"] / scored_pdf["earlier_batches"]).fillna(
        0
    )
    assert area_under_curve(risk, labels) > max(
        0.65, area_under_curve(baseline, labels)
    )
    assert ((risk - labels) ** 2).mean() < ((baseline - labels) ** 2).mean()
    assert risk.mean() == pytest.approx(labels.mean(), abs=0.015)
