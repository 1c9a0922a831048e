"""End-to-end tests of eight daily loads at the primary and replica sites.

The loads cover inserts, updates, deletes and every kind of invalid row.
"""

import pytest

from siltgate import Settings, Site
from siltgate.operators.compare import reconcile
from siltgate.operators.periods import find_integrity_violations
from siltgate.plans import jobs
from siltgate.plans.ingest import publish
from siltgate.plans.replay import replay_all
from siltgate.plans.report import report
from siltgate.plans.views import run_sql
from tests.support import bag, day, folder_of, make_landing_df, make_people


def make_people_with_ages(ages_by_id):
    return [(person_id, "Ann", age) for person_id, age in ages_by_id.items()]


# All records are synthetic. Most batches end with intentionally invalid rows.
STEPS = {
    (1, "full"): make_people_with_ages({1: 30, 2: 29, 3: 35}),
    (2, "partial"): [
        *make_people_with_ages({4: 28, 5: 32, 6: 40}),
        *make_people(range(16, 23)),
        (7, "Bo", None),
    ],
    (3, "partial"): [
        *make_people_with_ages({2: 99, 9: 27}),
        *make_people(range(23, 41)),
        (3, "C7", 1),
        (8, None, 1),
    ],
    (4, "full"): [
        *make_people_with_ages({1: 31, 3: 36}),
        *make_people(range(41, 49)),
        (None, "Di", 1),
    ],
    (5, "partial"): [
        *make_people_with_ages({5: 33}),
        *make_people(range(49, 68)),
        (11, "E!", 1),
        (12, "Flo", None),
    ],
    (6, "partial"): [
        *make_people_with_ages({6: 41, 10: 25}),
        *make_people(range(68, 76)),
        (None, None, None),
    ],
    (7, "full"): [
        *make_people_with_ages({1: 31, 3: 36, 4: 28, 5: 33, 6: 41, 9: 27, 10: 25}),
        *make_people(range(100, 103)),
        (None, "Di", 1),
    ],
    (8, "partial"): make_people_with_ages({1: 33}),
}

# Counts after each step: (current rows, open versions, closed versions, errors, failed rules).
EXPECTED_TOTALS = [
    (3, 3, 0, 0, 0),
    (13, 13, 0, 1, 1),
    (32, 32, 1, 3, 3),
    (10, 10, 33, 4, 4),
    (30, 30, 33, 6, 4),
    (40, 40, 33, 9, 4),
    (10, 10, 68, 10, 4),
    (10, 10, 69, 10, 4),
]

# One entry per commit, mapping each source batch's step to (inserts, updates, deletes).
EXPECTED_OPERATIONS = [
    {1: (3, 0, 0)},
    {2: (10, 0, 0)},
    {1: (0, 0, 0), 3: (19, 1, 0)},
    {1: (0, 0, 2), 2: (0, 0, 10), 3: (0, 0, 20), 4: (10, 0, 0)},
    {5: (20, 0, 0)},
    {6: (10, 0, 0)},
    {4: (0, 0, 10), 5: (0, 0, 20), 6: (0, 0, 10), 7: (10, 0, 0)},
    {7: (0, 0, 0), 8: (0, 1, 0)},
]


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    return Site(spark, Settings(str(tmp_path_factory.mktemp("primary"))))


@pytest.fixture(scope="module", autouse=True)
def reported(site):
    """Publish and load each batch in turn, and return the totals reported by each run."""
    totals = []
    for step, records in STEPS.items():
        publish(site, make_landing_df(site.spark, {step: records}))
        totals.append(tuple(jobs.run_load_job(site, load_type=step[1]).values()))
    return totals


def test_each_job_reports_expected_totals(reported):
    assert reported == EXPECTED_TOTALS


def test_operations_are_logged_by_source_batch(site):
    expected = [
        (folder_of(step), *counts)
        for commit in EXPECTED_OPERATIONS
        for step, counts in commit.items()
    ]

    assert bag(site.operation_log.read().drop("logged_at")) == bag(expected)


def test_full_load_keeps_unchanged_version_open_and_leaves_gap_for_missing_key(site):
    versions_df = (
        site.silver.read()
        .filter("id IN (1, 4)")
        .select("id", "age", "start_at", "end_at")
    )

    assert sorted(versions_df.collect()) == [
        (1, 30, day(1), day(4)),
        (1, 31, day(4), day(8)),
        (1, 33, day(8), None),
        (4, 28, day(2), day(4)),
        (4, 28, day(7), None),
    ]


def test_history_matches_current_state_and_has_no_overlaps(site):
    history_df = site.silver.read()
    violations_df = find_integrity_violations(history_df, ["id"])

    assert reconcile(site.bronze.read(), history_df, ["id"], ["name", "age"]).isEmpty()
    assert violations_df.filter(
        "open_versions > 1 OR empty_versions + overlap_count > 0"
    ).isEmpty()


def test_report_sections_are_sorted(site):
    sections = {
        title: section_df.collect() for title, section_df in report(site).items()
    }

    assert [row.id for row in sections["Current state"]] == [
        1,
        3,
        4,
        5,
        6,
        9,
        10,
        100,
        101,
        102,
    ]
    assert [row.start_at for row in sections["History"][:3]] == [day(1), day(4), day(8)]
    assert [row.error_count for row in sections["Errors by rule"]] == [3, 3, 2, 2]
    assert [row.total_errors for row in sections["Errors by run"]] == [10]
    assert sections["Operation log"][-1].source_batch == folder_of(8)
    assert tuple(row.value for row in sections["Scorecard"]) == EXPECTED_TOTALS[-1]


def test_replica_matches_primary_after_full_replay(site, replica):
    replay_all(replica)
    jobs.update_history(replica)

    for table in ("bronze", "silver", "quarantine", "operation_log"):
        primary_df, replica_df = (
            getattr(current_site, table).read().drop("logged_at")
            for current_site in (site, replica)
        )
        assert bag(replica_df) == bag(primary_df), table


def test_sql_views_return_expected_totals(site):
    statement = """
        SELECT (SELECT count(*) FROM bronze),
            (SELECT count(*) FROM silver WHERE end_at IS NULL), (SELECT count(end_at) FROM silver),
            count(*), count(DISTINCT rule_name), (SELECT sum(inserts - deletes) FROM operation_log)
        FROM quarantine"""

    assert run_sql(site, statement).first() == (
        *EXPECTED_TOTALS[-1],
        EXPECTED_TOTALS[-1][0],
    )
