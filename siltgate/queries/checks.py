"""Row-level validation and quality gate queries over the landing data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from siltgate.batches import BATCH_COLUMNS
from siltgate.functions.checks import in_range, is_not_null, matches, not_after
from siltgate.operators import gate, profile
from siltgate.operators.landing import filter_batch_folders
from siltgate.operators.rules import (
    ERRORS,
    Rule,
    invalid_rows,
    filter_failing_rows,
    valid_rows,
    explode_violations,
    with_errors,
)
from siltgate.queries.inputs import (
    LANDED_COLUMNS,
    RULES,
    landing_rows,
    create_site,
    read_table,
)

CONTACT_RULES = (
    Rule("site_not_null", "site", is_not_null),
    Rule("age_in_range", "age", in_range, {"low": 0, "high": 120}),
    Rule("email_format", "email", matches, {"pattern": r"[^@\s]+@[^@\s]+"}),
    Rule("last_seen_not_future", "last_seen", not_after, {"other": "batch_ts"}),
)

CANDIDATE_PERCENTS = (0, 2, 5, 10, 15, 25, 50)


def check_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landing row with its failed rule names and a validity flag."""
    return with_errors(landing_rows(spark, data_dir), RULES).select(
        *LANDED_COLUMNS,
        col(ERRORS)["name"].alias("failed_rules"),
        (size(ERRORS) == 0).alias("is_valid"),
    )


def rows_failing_rule(
    spark: SparkSession, data_dir: str, rule_name: str = "name_format"
) -> DataFrame:
    """Return the landing rows that fail the given rule."""
    landing_df = landing_rows(spark, data_dir)
    return filter_failing_rows(landing_df, RULES, rule_name).select(*LANDED_COLUMNS)


def custom_rules(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = CONTACT_RULES
) -> DataFrame:
    """Apply custom rules to the extracts with the newer schema and return one row per violation."""
    extracts_df = read_table(spark, data_dir, "landing_wide")
    return explode_violations(invalid_rows(extracts_df, rules)).drop("error_message")


def split_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid rows of passing batches to clean folders for the replica and return them."""
    site = create_site(spark, data_dir)
    landing_df = landing_rows(spark, data_dir)
    passing_batches = gate.list_passing_batches(landing_df, RULES, site.threshold)
    site.outbox.clean.write(valid_rows(landing_df, RULES), passing_batches)
    return site.outbox.clean.read(passing_batches).select(*LANDED_COLUMNS)


def rule_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failing rows per batch and rule, including rules with no failures."""
    counts_df = profile.count_rule_failures(landing_rows(spark, data_dir), RULES)
    return profile.build_rule_profile(counts_df, RULES).drop("invalid_rows")


def rule_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent failing values per batch and rule."""
    invalid_df = filter_batch_folders(
        invalid_rows(landing_rows(spark, data_dir), RULES)
    )
    return profile.get_top_failing_values(invalid_df, RULES)


def rule_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to twenty sample failing values, and a short list of five, per batch and rule."""
    landing_df = landing_rows(spark, data_dir)
    report_df = profile.build_rule_report(
        profile.count_rule_failures(landing_df, RULES),
        invalid_rows(landing_df, RULES),
        RULES,
    )
    return report_df.select(
        *BATCH_COLUMNS,
        "rule_name",
        size("unexpected_list").alias("sample_size"),
        "unexpected_list",
        "partial_unexpected_list",
    )


def rule_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per combination of failed rules, showing why errors outnumber rejected rows."""
    landing_df = landing_rows(spark, data_dir)
    return profile.count_rule_combinations(landing_df, RULES, by="load_type")


def gate_by_batch(
    spark: SparkSession, data_dir: str, threshold: float = gate.DEFAULT_THRESHOLD
) -> DataFrame:
    """Return valid and quarantined row counts and the quality gate decision for each batch.

    Includes every batch that appears in the landing data or in ``load_runs``.
    """
    counts_df = gate.aggregate_batch_counts(landing_rows(spark, data_dir), RULES)
    runs_df = filter_batch_folders(read_table(spark, data_dir, "load_runs"))
    return gate.gate_decisions(counts_df, runs_df, threshold)


def gate_threshold_sweep(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = CANDIDATE_PERCENTS
) -> DataFrame:
    """Count the batches and valid rows that each candidate threshold would block."""
    return gate.threshold_sweep(
        gate.aggregate_batch_counts(landing_rows(spark, data_dir), RULES), percents
    )
