"""Per-batch data quality profiling: rule failure counts, top failing values and samples."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    flatten,
    get,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from siltgate.batches import BATCH_COLUMNS
from siltgate.operators.landing import aggregate_per_batch
from siltgate.operators.rules import (
    ERRORS,
    Rule,
    invalid_rows,
    is_invalid,
    explode_violations,
)

SAMPLE_SIZE = 20
SHORT_LIST_SIZE = 5


def count_rule_failures(
    df: DataFrame, rules: Sequence[Rule], invalid_df: DataFrame | None = None
) -> DataFrame:
    """Return ``total_rows``, ``invalid_rows`` and per-rule failure counts (``fired``) by batch.

    Pass ``invalid_df`` if the invalid rows are already available. ``df`` is then only counted, so
    none of its data columns are read.
    """
    flags = [is_invalid(rules).alias("_invalid")]
    flags += [rule.fires().alias(f"_fired_{i}") for i, rule in enumerate(rules)]
    row_marker = lit(True).alias("_counted")
    if invalid_df is None:
        flagged_df = df.select(*BATCH_COLUMNS, row_marker, *flags)
    else:
        flagged_df = df.select(*BATCH_COLUMNS, row_marker).unionByName(
            invalid_df.select(*BATCH_COLUMNS, *flags), allowMissingColumns=True
        )
    return aggregate_per_batch(
        flagged_df,
        count("_counted").alias("total_rows"),
        count_if("_invalid").alias("invalid_rows"),
        array(*(count_if(f"_fired_{i}") for i in range(len(rules))))
        .cast("array<bigint>")
        .alias("fired"),
    )


def build_rule_profile(counts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Expand ``count_rule_failures`` output to one row per batch and rule, keeping zero counts."""

    def lookup_by_rule(values: list[str]) -> Column:
        return get(lit(values).cast("array<string>"), col("_rule"))

    per_rule = counts.select(
        "*", posexplode("fired").alias("_rule", "unexpected_count")
    )
    return per_rule.select(
        *BATCH_COLUMNS,
        lookup_by_rule([rule.name for rule in rules]).alias("rule_name"),
        lookup_by_rule([rule.column for rule in rules]).alias("faulty_column"),
        col("total_rows").alias("element_count"),
        "unexpected_count",
        F.round(col("unexpected_count") * 100 / col("total_rows"), 4).alias(
            "unexpected_percent"
        ),
        lookup_by_rule([rule.failure_condition() for rule in rules]).alias(
            "unexpected_index_query"
        ),
        "invalid_rows",
    )


def get_top_failing_values(
    invalid_df: DataFrame, rules: Sequence[Rule], top_n: int = SHORT_LIST_SIZE
) -> DataFrame:
    """Return the most frequent failing values per batch and rule, cast to strings.

    Ties are broken by value. Spark applies the rank limit before the window's shuffle, so each task
    emits at most ``top_n`` values per batch and rule.
    """
    value = lit(None).cast("string")
    for column in sorted({rule.column for rule in rules}):
        value = when(
            col("faulty_column") == column, col(column).cast("string")
        ).otherwise(value)
    rank_window = Window.partitionBy(*BATCH_COLUMNS, "rule_name").orderBy(
        desc("value_count"), "bad_value"
    )
    return (
        explode_violations(invalid_df)
        .groupBy(*BATCH_COLUMNS, "rule_name", value.alias("bad_value"))
        .agg(count("*").alias("value_count"))
        .withColumn("value_rank", row_number().over(rank_window))
        .filter(col("value_rank") <= top_n)
        .select(*BATCH_COLUMNS, "rule_name", "value_rank", "bad_value", "value_count")
    )


def build_rule_report(
    counts: DataFrame, invalid_df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Extend ``build_rule_profile`` with sample failing values and counts of the most frequent.

    The samples list every distinct value once before repeating any, and never include a value more
    often than it failed.
    """
    ranked_value = struct("value_rank", "bad_value", "value_count")
    top_values = (
        get_top_failing_values(invalid_df, rules, SAMPLE_SIZE)
        .groupBy(*BATCH_COLUMNS, "rule_name")
        .agg(sort_array(collect_list(ranked_value)).alias("_top"))
    )
    values = coalesce("_top", array())
    samples = flatten(
        transform(
            sequence(lit(1), lit(SAMPLE_SIZE)),
            lambda min_count: F.filter(values, lambda v: v["value_count"] >= min_count)[
                "bad_value"
            ],
        )
    )
    most_frequent = transform(
        F.slice(values, 1, SHORT_LIST_SIZE),
        lambda v: struct(
            v["bad_value"].alias("value"), v["value_count"].alias("count")
        ),
    )
    return (
        build_rule_profile(counts, rules)
        .join(top_values, [*BATCH_COLUMNS, "rule_name"], "left")
        .withColumns(
            {
                "unexpected_list": F.slice(samples, 1, SAMPLE_SIZE),
                "partial_unexpected_list": F.slice(samples, 1, SHORT_LIST_SIZE),
                "partial_unexpected_counts": most_frequent,
            }
        )
        .drop("_top")
    )


def count_rule_combinations(df: DataFrame, rules: Sequence[Rule], by: str) -> DataFrame:
    """Return the count and share of invalid rows for each exact set of failed rules, per ``by``."""
    failed_rules = sort_array(col(ERRORS)["name"])
    total_invalid = F.sum("row_count").over(Window.partitionBy(by))
    return (
        invalid_rows(df, rules)
        .groupBy(
            by,
            array_join(failed_rules, ",").alias("rule_set"),
            size(ERRORS).alias("_rules"),
        )
        .agg(count("*").alias("row_count"))
        .select(
            by,
            "rule_set",
            "row_count",
            (col("row_count") * col("_rules")).alias("error_count"),
            (col("row_count") / total_invalid).alias("share"),
        )
    )


def profile_columns(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Compute null and exact distinct counts and an integer measure's range per batch and column.

    Each column is scanned and grouped by value separately. Multiple distinct counts in a single
    aggregation would expand every row once per column, with each copy carrying all their fields.
    """

    def profile_column(name: str, measure: Column) -> DataFrame:
        return aggregate_per_batch(
            df.groupBy(*BATCH_COLUMNS, name).agg(count("*").alias("_copies")),
            lit(name).alias("column_name"),
            F.sum("_copies").alias("row_count"),
            F.sum(when(col(name).isNull(), col("_copies")).otherwise(0)).alias(
                "null_count"
            ),
            count(name).alias("distinct_count"),
            F.min(measure).cast("bigint").alias("min_value"),
            F.max(measure).cast("bigint").alias("max_value"),
        )

    return reduce(
        DataFrame.unionByName, (profile_column(*item) for item in measures.items())
    )
