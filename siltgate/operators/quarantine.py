"""Build and process quarantine records, one per rejected row and failed rule."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    max_by,
    sort_array,
    struct,
    substring_index,
    when,
)

from siltgate.batches import BATCH_COLUMNS
from siltgate.functions.payload import from_payload, to_payload
from siltgate.functions.times import batch_time, current_utc_literal, seconds_between
from siltgate.operators.rules import ERRORS, Rule, is_invalid, explode_violations
from siltgate.operators.skew import join_per_key

NOT_AVAILABLE = "N/A"
UNKNOWN_LOAD_TYPE = "unknown"


@dataclass(frozen=True)
class RunContext:
    """The job run that found the errors. Each field is a string, a column or ``None``."""

    script_path: str | Column | None = None
    job_id: str | Column | None = None
    run_id: str | Column | None = None

    def lineage(self) -> list[Column]:
        """Return ``pipeline_name``, ``pipeline_id`` and ``run_id``, defaulting to ``N/A``."""

        def fill_missing(value: str | Column | None) -> Column:
            return coalesce(lit(value).cast("string"), lit(NOT_AVAILABLE))

        script_name = substring_index(lit(self.script_path).cast("string"), "/", -1)
        return [
            fill_missing(script_name).alias("pipeline_name"),
            fill_missing(self.job_id).alias("pipeline_id"),
            fill_missing(self.run_id).alias("run_id"),
        ]


NO_CONTEXT = RunContext()


def build_batch_records(
    invalid_df: DataFrame, payload_cols: Sequence[str], context: RunContext = NO_CONTEXT
) -> DataFrame:
    """Build quarantine records stamped with their batch time, with the batch columns appended."""
    return _build_records(
        invalid_df,
        payload_cols,
        batch_time(col("folder")),
        context,
        *map(col, BATCH_COLUMNS),
    )


def build_ad_hoc_records(
    invalid_df: DataFrame, payload_cols: Sequence[str], context: RunContext = NO_CONTEXT
) -> DataFrame:
    """Build quarantine records for rows outside any batch, stamped with the current UTC time."""
    load_type = lit(UNKNOWN_LOAD_TYPE).alias("load_type")
    return _build_records(
        invalid_df, payload_cols, current_utc_literal(), context, load_type
    )


def _build_records(
    invalid_df: DataFrame,
    payload_cols: Sequence[str],
    timestamp: Column,
    context: RunContext,
    *source_cols: Column
) -> DataFrame:
    annotated_df = invalid_df.select(
        ERRORS,
        to_payload(payload_cols).alias("row_payload"),
        timestamp.alias("quarantine_timestamp"),
        *context.lineage(),
        *source_cols,
    )
    return explode_violations(annotated_df)


def with_last_run(df: DataFrame, runs: DataFrame) -> tuple[DataFrame, RunContext]:
    """Join each row to its batch's latest run, and return the result with a matching context."""
    run_cols = ("script_path", "job_id", "run_id")
    latest_runs = runs.groupBy(*BATCH_COLUMNS).agg(
        max_by(struct(*run_cols), "run_no").alias("_run")
    )
    return join_per_key(df, latest_runs, BATCH_COLUMNS), RunContext(
        *(col("_run")[name] for name in run_cols)
    )


def with_payload_fields(records: DataFrame, schema: str) -> DataFrame:
    """Parse ``row_payload`` and add the fields in ``schema`` as typed columns."""
    # A generator parses the payload once; a filter pushed through a projection would reparse it.
    return records.select("*", inline(array(from_payload(col("row_payload"), schema))))


def get_rejected_rows(records: DataFrame, schema: str) -> DataFrame:
    """Return one typed row per payload and run, with its failed rules and rejection count."""
    group_cols = ["quarantine_timestamp", "run_id", "row_payload"]
    return (
        records.groupBy(*group_cols, "rule_name")
        .count()
        .groupBy(*group_cols)
        .agg(
            sort_array(collect_list("rule_name")).alias("failed_rules"),
            F.sum("count").alias("error_count"),
            F.max("count").alias("copies"),
        )
        .withColumn("_row", from_payload(col("row_payload"), schema))
        .select(*group_cols, "_row.*", "failed_rules", "error_count", "copies")
    )


def repair_rejected_rows(
    rejected_df: DataFrame,
    reference_df: DataFrame,
    rules: Sequence[Rule],
    key: str,
    precedence: Sequence[str],
) -> DataFrame:
    """Replace invalid values with those from the key's reference row, then revalidate.

    The reference row is the greatest when ordered by the ``precedence`` columns, and only those
    columns are repaired. ``status`` is ``no_id``, ``repaired`` or ``unrepaired``.
    """
    max_by_precedence = F.max(struct(*precedence)).alias("_donor")
    reference_per_key = (
        reference_df.dropna(subset=[key]).groupBy(key).agg(max_by_precedence)
    )
    reference_row = col("_donor")
    repaired_cols = {
        column: when(
            reference_row.isNotNull()
            & is_invalid([rule for rule in rules if rule.column == column]),
            reference_row[column],
        ).otherwise(col(column))
        for column in precedence
        if column in rejected_df.columns
    }
    status = (
        when(col(key).isNull(), "no_id")
        .when(is_invalid(rules), "unrepaired")
        .otherwise("repaired")
    )
    joined_df = join_per_key(rejected_df, reference_per_key, [key])
    return (
        joined_df.withColumns(repaired_cols).withColumn("status", status).drop("_donor")
    )


def compute_resolution_lag(
    records: DataFrame, valid_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each rejected key's error count and the lag from its last error to next valid row."""
    errors = (
        records.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            count("*").alias("error_count"),
            F.max("quarantine_timestamp").alias("last_error_at"),
        )
    )
    after_last_error = col("batch_ts") > col("last_error_at")
    later_rows = join_per_key(
        valid_df.select(*keys, "batch_ts"), errors, keys, "inner", after_last_error
    )
    return (
        errors.unionByName(later_rows, allowMissingColumns=True)
        .groupBy(*errors.columns)
        .agg(F.min("batch_ts").alias("resolved_at"))
        .withColumn(
            "lag_seconds", seconds_between(col("last_error_at"), col("resolved_at"))
        )
    )


def without_retries(records: DataFrame) -> DataFrame:
    """Deduplicate retries: per batch, keep the run with the most records, then the smallest ID."""
    batch_cols = ["quarantine_timestamp", "load_type"]
    selected_runs = (
        records.groupBy(*batch_cols, "run_id")
        .count()
        .groupBy(*batch_cols)
        .agg(F.min(struct(-col("count"), "run_id"))["run_id"].alias("run_id"))
    )
    return join_per_key(records, selected_runs, [*batch_cols, "run_id"], "left_semi")
