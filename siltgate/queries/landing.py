"""Queries that catalog and profile landing batches and compare them with historical data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, length, when

from siltgate.batches import FULL, PARTIAL
from siltgate.functions.checks import in_range, length_in_range
from siltgate.operators import baselines, failures, profile
from siltgate.operators.landing import (
    detect_arrival_anomalies,
    build_batch_catalog,
    list_batches,
    find_lost_updates,
)
from siltgate.operators.rules import Rule
from siltgate.plans.ingest import publish
from siltgate.queries.inputs import (
    KEYS,
    LANDED_COLUMNS,
    RULES,
    read_landing_area,
    landing_rows,
    create_site,
    read_table,
    new_scratch_location,
)
from siltgate.sources.rule_files import load_rules, save_rules

SCHEDULE_HOURS = {FULL: 7 * 24, PARTIAL: 6}


def landing_batch_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog the landing folders, identifying batches, the latest batch and late row counts."""
    return build_batch_catalog(landing_rows(spark, data_dir))


def landing_arrival_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missed weekly and six-hourly deliveries and anomalous batch sizes."""
    return detect_arrival_anomalies(landing_rows(spark, data_dir), SCHEDULE_HOURS)


def read_latest_batch(
    spark: SparkSession, data_dir: str, load_type: str = FULL
) -> DataFrame:
    """Read the latest batch, found by listing the folders in its landing area."""
    landing = create_site(spark, data_dir).landing
    batches = landing.write(read_landing_area(spark, data_dir, load_type))
    return (landing.read_latest(load_type) if batches else landing.read([])).select(
        *LANDED_COLUMNS
    )


def publish_landing_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish incoming records as timestamped batch folders and read them back."""
    site = create_site(spark, data_dir)
    batches = publish(site, landing_rows(spark, data_dir))
    return site.landing.read(batches).select(*LANDED_COLUMNS)


def missed_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid rows from unprocessed batches that no later load has superseded.

    A scheduled run loads only the latest folder, so any older pending batches are missed.
    """
    processed_batches = list_batches(read_table(spark, data_dir, "load_runs"))
    return find_lost_updates(
        landing_rows(spark, data_dir), processed_batches, RULES, KEYS
    ).select(*LANDED_COLUMNS)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column per batch: null count, distinct count and min/max (length for names)."""
    measures = {"id": col("id"), "name": length("name"), "age": col("age")}
    return profile.profile_columns(landing_rows(spark, data_dir), measures)


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each batch's age distribution from the bronze table, from 0 to 1.

    A high distance indicates a batch that may contain bad data even if it passes every rule.
    """
    # Twelve 10-year buckets for ages 0-119, plus one each for higher, negative and null ages.
    age = col("age")
    age_bucket = (
        when(age >= 120, 12)
        .when(age < 0, 13)
        .when(age.isNull(), 14)
        .otherwise(floor(age / 10))
    )
    baseline_df = read_table(spark, data_dir, "bronze_base")
    return baselines.drift(
        landing_rows(spark, data_dir), baseline_df, age_bucket, bands=15
    )


def learned_range_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit age and name-length bounds on the bronze table and count the outliers in each batch.

    The bounds exclude the lowest and highest 0.5% of values. They are saved as rules, and the
    batches are checked against the reloaded copy.
    """
    candidates = [
        Rule("age", "age", in_range),
        Rule("name_length", "name", length_in_range),
    ]
    fitted_rules = baselines.fit_range_bounds(
        read_table(spark, data_dir, "bronze_base"), candidates
    )
    rules_file = new_scratch_location(spark) / "learned_rules.json"
    save_rules(rules_file, fitted_rules)
    return baselines.count_range_outliers(
        landing_rows(spark, data_dir), load_rules(rules_file)
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find persons whose rows repeatedly fail validation across batches and need an upstream fix."""
    return failures.failure_streaks(landing_rows(spark, data_dir), RULES, KEYS)


def failure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's predicted rejection risk and actual outcome in the latest full batch.

    A person rejected in a full batch is dropped from the bronze table, so high-risk records are
    worth fixing in advance. The model is fitted on earlier batches only.
    """
    return failures.failure_risk(landing_rows(spark, data_dir), RULES, KEYS)
