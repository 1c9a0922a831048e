"""Queries that write, analyze and repair quarantine records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from siltgate.operators import quarantine
from siltgate.operators.landing import filter_batch_folders
from siltgate.operators.periods import with_version_at
from siltgate.operators.rules import invalid_rows, valid_rows
from siltgate.plans import ingest
from siltgate.queries.inputs import (
    KEYS,
    RULES,
    TIE_BREAK,
    VALUES,
    landing_rows,
    create_site,
    read_table,
)
from siltgate.session import pin, new_scratch_path

_PAYLOAD_SCHEMA = "id bigint, name string, age bigint"
_PAYLOAD_KEY_SCHEMA = "id bigint"


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one record per invalid row and failed rule, with its batch's latest run."""
    site = create_site(spark, data_dir)
    invalid = filter_batch_folders(invalid_rows(landing_rows(spark, data_dir), RULES))
    invalid, context = quarantine.with_last_run(
        invalid, read_table(spark, data_dir, "load_runs")
    )
    ingest.quarantine(
        site, quarantine.build_batch_records(invalid, site.layout.payload, context)
    )
    return site.quarantine.read()


def quarantine_without_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the wide extracts outside a scheduled batch and return the quarantine table."""
    site = create_site(spark, data_dir)
    ingest.validate_table(site, read_table(spark, data_dir, "landing_wide"))
    return site.quarantine.read()


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse quarantine records back into typed rows, each with its list of failed rules."""
    return quarantine.get_rejected_rows(
        read_table(spark, data_dir, "quarantine_log"), _PAYLOAD_SCHEMA
    )


def quarantine_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each error to its id's history version as of the quarantine timestamp."""
    error_columns = ["rule_name", "row_payload", "quarantine_timestamp"]
    records = read_table(spark, data_dir, "quarantine_log").select(*error_columns)
    return with_version_at(
        quarantine.with_payload_fields(records, _PAYLOAD_KEY_SCHEMA),
        read_table(spark, data_dir, "silver_base"),
        KEYS,
        TIE_BREAK,
        "quarantine_timestamp",
    ).select(
        *error_columns,
        *KEYS,
        col("version.name").alias("known_name"),
        col("version.age").alias("known_age"),
        col("version.start_at").alias("known_since"),
    )


def quarantine_repair(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Repair rejected rows with values from the bronze table and revalidate them.

    Rows that now pass are written to the new folder ``target`` in the landing schema, with their
    original batch timestamp, so that they can be reloaded.
    """
    dedup_columns = ["quarantine_timestamp", "row_payload"]
    records = (
        read_table(spark, data_dir, "quarantine_log").select(*dedup_columns).distinct()
    )
    repair_results = pin(
        quarantine.repair_rejected_rows(
            quarantine.with_payload_fields(records, _PAYLOAD_SCHEMA),
            read_table(spark, data_dir, "bronze_base"),
            RULES,
            key="id",
            precedence=["batch_ts", *TIE_BREAK],
        )
    )
    repaired = repair_results.filter(col("status") == "repaired")
    landing = repaired.select(
        *KEYS, *VALUES, col("quarantine_timestamp").alias("batch_ts")
    )
    landing.write.parquet(target or new_scratch_path(spark))
    return repair_results


def quarantine_resolution_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag from each id's last error to its next valid row, or null if unresolved."""
    records = read_table(spark, data_dir, "quarantine_log")
    valid = valid_rows(landing_rows(spark, data_dir), RULES)
    return quarantine.compute_resolution_lag(
        quarantine.with_payload_fields(records, _PAYLOAD_KEY_SCHEMA), valid, KEYS
    )


def quarantine_retry_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates appended by retried runs and return the quarantine table.

    For each batch, keep all records from the run with the highest record count.
    """
    site = create_site(spark, data_dir, "quarantine_log")
    site.quarantine.rewrite(quarantine.without_retries)
    return site.quarantine.read()
