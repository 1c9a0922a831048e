"""Tests for queries with no exact SQL equivalent: estimates, samples and wall-clock timestamps."""

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest

from siltgate.queries import (
    bronze,
    bronze_sql,
    checks,
    checks_sql,
    estimates,
    estimates_sql,
    landing,
    landing_sql,
    quarantine,
    quarantine_sql,
)
from tests.support import bag, run_sql


def get_exact_rows(data_dir, sql):
    return run_sql(data_dir, sql)[1]


def utc_now():
    return datetime.now(UTC).replace(tzinfo=None)


@pytest.mark.parametrize(
    ("query", "sql", "clock"),
    [
        (bronze.change_feed_merge, bronze_sql.MERGE_IMAGES, "commit_timestamp"),
        (bronze.change_feed_overwrite, bronze_sql.OVERWRITE_IMAGES, "commit_timestamp"),
        (
            quarantine.quarantine_without_context,
            quarantine_sql.UNDATED_RECORDS,
            "quarantine_timestamp",
        ),
    ],
    ids=["merge", "overwrite", "check outside a batch"],
)
def test_all_rows_in_a_run_share_one_timestamp(spark, data_dir, query, sql, clock):
    started_at = utc_now()
    result_df = query(spark, data_dir)
    columns, expected = run_sql(data_dir, sql)

    metadata_rows = result_df.drop(*columns).distinct().collect()
    assert bag(result_df.select(*columns)) == bag(expected)
    assert len(metadata_rows) == min(len(expected), 1)
    assert all(
        None not in row and started_at <= row[clock] <= utc_now()
        for row in metadata_rows
    )


def test_rule_profile_has_exact_counts(spark, data_dir):
    profile_df = checks.rule_profile(spark, data_dir).drop("unexpected_index_query")

    assert bag(profile_df) == bag(
        get_exact_rows(data_dir, checks_sql.RULE_FAILURE_COUNTS)
    )


def test_samples_are_drawn_from_failing_values(spark, data_dir):
    failing_values = {
        row[:3]: Counter()
        for row in get_exact_rows(data_dir, checks_sql.RULE_FAILURE_COUNTS)
    }
    for *rule_key, value, count in get_exact_rows(
        data_dir, checks_sql.FAILING_VALUE_COUNTS
    ):
        failing_values[tuple(rule_key)][value] = count

    samples = checks.rule_samples(spark, data_dir).collect()

    assert sorted(row[:3] for row in samples) == sorted(failing_values)
    for row in samples:
        assert (
            row.sample_size
            == len(row.unexpected_list)
            == min(20, failing_values[row[:3]].total())
        )
        assert Counter(row.unexpected_list) <= failing_values[row[:3]]
        assert row.partial_unexpected_list == row.unexpected_list[:5]


def test_approx_distinct_ids_are_within_five_percent(spark, data_dir):
    actual = sorted(estimates.approx_distinct_ids(spark, data_dir).collect())
    expected = sorted(get_exact_rows(data_dir, estimates_sql.EXACT_DISTINCT_IDS))

    for approx_row, exact_row in zip(actual, expected, strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05)


def test_lifetime_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    actual = sorted(estimates.approx_version_lifetimes(spark, data_dir).collect())
    expected = sorted(get_exact_rows(data_dir, estimates_sql.SORTED_LIFETIMES))

    for row, (week, lifetimes) in zip(actual, expected, strict=True):
        n = len(lifetimes)
        assert row[:2] == (week, n)
        for percentile, estimate in zip((50, 90, 99), row[2:], strict=True):
            min_rank = max((percentile - 1) * n // 100, 1)
            max_rank = math.ceil((percentile + 1) * n / 100)
            assert lifetimes[min_rank - 1] <= estimate <= lifetimes[max_rank - 1]


def test_approx_frequent_values_include_all_frequent_and_no_rare_values(
    spark, data_dir
):
    exact_counts = {
        row[:2]: row[2]
        for row in get_exact_rows(data_dir, estimates_sql.REJECTED_VALUE_COUNTS)
    }
    rejected_count = sum(exact_counts.values()) / 2

    approx_counts = {
        row[:2]: row[2]
        for row in estimates.approx_frequent_values(spark, data_dir).collect()
    }

    frequent_keys = {
        key
        for key, n in exact_counts.items()
        if key[1] is not None and n >= 0.005 * rejected_count
    }
    assert frequent_keys <= set(approx_counts)
    for key, estimate in approx_counts.items():
        assert (
            exact_counts[key]
            >= 0.0025 * rejected_count
            >= abs(estimate - exact_counts[key])
        )


@pytest.mark.parametrize("sample_size", [300, 2000])
def test_sample_has_expected_size_and_approximates_invalid_rate(
    spark, data_dir, sample_size
):
    actual = sorted(
        estimates.sampled_gate_estimate(spark, data_dir, sample_size).collect()
    )
    expected = sorted(get_exact_rows(data_dir, estimates_sql.EXACT_INVALID_RATES))

    for row, (*batch, total, rate) in zip(actual, expected, strict=True):
        assert row[:4] == (*batch, total, min(total, sample_size))
        assert abs(row.estimated_rate - rate) <= (0 if total <= sample_size else 0.06)


def test_failure_risk_depends_only_on_earlier_batches(spark, data_dir):
    scored_rows = landing.failure_risk_model(spark, data_dir).collect()

    assert bag(row[:4] for row in scored_rows) == bag(
        get_exact_rows(data_dir, landing_sql.FAILURE_RECORDS)
    )
    risks_by_features = defaultdict(set)
    for row in scored_rows:
        assert 0 < row.risk < 1
        risks_by_features[row.earlier_batches, row.earlier_failures].add(row.risk)
    assert all(len(risks) == 1 for risks in risks_by_features.values())
