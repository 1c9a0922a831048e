"""Approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from siltgate.operators import estimates
from siltgate.operators.rules import is_invalid
from siltgate.queries.inputs import RULES, landing_rows, read_table


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the per-batch and cumulative counts of distinct person ids."""
    return estimates.estimate_distinct_keys(landing_rows(spark, data_dir), "id")


def approx_version_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate version lifetimes (time until update or delete), grouped by start week."""
    return estimates.estimate_version_lifetimes(
        read_table(spark, data_dir, "silver_base")
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Estimate the most frequent ids and names in rejected rows, such as placeholder values."""
    rejected_df = landing_rows(spark, data_dir).filter(is_invalid(RULES))
    return estimates.estimate_frequent_values(rejected_df, ["id", "name"], share)


def sampled_gate_estimate(
    spark: SparkSession, data_dir: str, sample_size: int = 2000
) -> DataFrame:
    """Estimate each batch's invalid rate up front by validating only a random sample."""
    landing_df = landing_rows(spark, data_dir)
    return estimates.estimate_invalid_rate(landing_df, RULES, sample_size)
