"""Queries for each section of the health report."""

from pyspark.sql import DataFrame, SparkSession

from siltgate.operators import summaries
from siltgate.operators.feed import operation_log
from siltgate.plans.report import build_scorecard
from siltgate.plans.views import run_sql
from siltgate.queries.inputs import KEYS, TIE_BREAK, create_site, read_table

# Example user query in Spark SQL: per-batch counts across a site's four tables.
BATCH_TRACE = """
WITH stamped AS (
    SELECT batch_ts AS time, 'current' AS trace FROM bronze
    UNION ALL SELECT stack(2, start_at, 'opened', end_at, 'closed') FROM silver
    UNION ALL SELECT quarantine_timestamp, 'error' FROM quarantine),
traces AS (
    SELECT translate(left(string(time), 19), '- :', '') AS source_batch, trace, count(*) AS n
    FROM stamped WHERE time IS NOT NULL GROUP BY time, trace
    UNION ALL
    SELECT source_batch, stack(3, 'insert', inserts, 'update', updates, 'delete', deletes)
    FROM operation_log)
SELECT source_batch,
    sum(if(trace = 'current', n, 0)) AS bronze_rows,
    sum(if(trace = 'opened', n, 0)) AS versions_opened,
    sum(if(trace = 'closed', n, 0)) AS versions_closed,
    sum(if(trace = 'error', n, 0)) AS error_records,
    sum(if(trace = 'insert', n, 0)) AS inserts,
    sum(if(trace = 'update', n, 0)) AS updates,
    sum(if(trace = 'delete', n, 0)) AS deletes
FROM traces GROUP BY source_batch"""


def health_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five summary metrics for the bronze, silver and quarantine tables."""
    return build_scorecard(
        create_site(spark, data_dir, "bronze_base", "silver_base", "quarantine_log")
    )


def scorecard_no_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard for a site with no rejected rows and therefore no quarantine table."""
    return build_scorecard(create_site(spark, data_dir, "bronze_base", "silver_base"))


def errors_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors by rule and column."""
    return summaries.count_errors_by_rule(read_table(spark, data_dir, "quarantine_log"))


def errors_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors by the job run that detected them."""
    return summaries.count_errors_by_run(read_table(spark, data_dir, "quarantine_log"))


def error_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors and affected runs by day, load type and rule, with rollup subtotals."""
    return summaries.compute_error_trend(read_table(spark, data_dir, "quarantine_log"))


def bronze_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all bronze rows in id order, with row numbers."""
    return summaries.build_state_listing(
        read_table(spark, data_dir, "bronze_base"), KEYS, TIE_BREAK
    )


def silver_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all history versions by id and start time, each marked active or closed."""
    return summaries.build_history_listing(
        read_table(spark, data_dir, "silver_base"), KEYS, TIE_BREAK
    )


def batch_trace_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-batch counts from the bronze, silver, quarantine and operation log tables.

    Runs a SQL statement that references the four tables only by name.
    """
    site = create_site(spark, data_dir, "bronze_base", "silver_base", "quarantine_log")
    site.operation_log.overwrite(
        operation_log(read_table(spark, data_dir, "bronze_feed"))
    )
    return run_sql(site, BATCH_TRACE)
