"""Tests for each analysis query on small synthetic inputs with hand-computed expected results.

The inputs cover the ties, nulls and boundary values where a definition is most easily misread.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from siltgate.queries import (
    bronze,
    checks,
    history,
    landing,
    loads,
    quarantine,
    replica,
    reports,
    silver,
)
from tests.awkward_tables import write_tables
from tests.support import bag, day, folder_of, make_people

D1, D2, D3, D4, D5 = map(day, range(1, 6))
F1, F2, F3, F4, F5 = map(folder_of, range(1, 6))
ONE_MICROSECOND = timedelta(microseconds=1)
PRE, POST = "update_preimage", "update_postimage"


def batch(day_num, people, load_type="partial", stamp=None, folder=None):
    return [
        (*p, stamp or day(day_num), load_type, folder or folder_of(day_num))
        for p in people
    ]


def make_change_row(
    change_type, person_id, age, version, stamp=D1, name="Ann", batch_time=None
):
    """Build a change feed row with ``day(version)`` as its commit timestamp."""
    return (
        person_id,
        name,
        age,
        stamp,
        change_type,
        version,
        day(version),
        batch_time or day(version),
    )


def error(payload="{}", time=D1, rule="age_not_null", run="1", load_type="full"):
    return rule, "why", "age", payload, time, "load", "7", run, load_type


def make_file_listing_row(folder, sent_size, received_size, area="clean"):
    return 0, area, folder, "part", sent_size, received_size


ID_CHANGE_VERSIONS = [
    (7, "Ann", 30, D1, D2),
    (3, "Ann", 30, D2, D3),
    (9, "Ann", 30, D3, None),
    (4, "ann", 30, D3, None),
    (5, "Ann", 30, D2 + ONE_MICROSECOND, D4),
]

CASES = {
    landing.landing_batch_catalog: (
        {
            "landing_rows": batch(1, make_people([1]))
            + batch(2, make_people([1, 1]), stamp=D2 - ONE_MICROSECOND)
            + batch(2, make_people([2]))
            + batch(1, make_people([3]), folder="99999999999999")
        },
        [
            ("partial", F1, D1, 1, 0, False),
            ("partial", F2, D2, 3, 2, True),
            ("partial", "99999999999999", None, 1, 0, False),
        ],
    ),
    landing.landing_arrival_watch: (
        {
            "landing_rows": batch(1, make_people(range(4)), "full")
            + batch(8, make_people(range(2)), "full")
            + batch(29, make_people([1]), "full")
        },
        [
            ("full", F1, 4, 0, None, False),
            ("full", folder_of(8), 2, 0, 4.0, False),
            ("full", folder_of(29), 1, 2, 3.0, True),
        ],
    ),
    landing.missed_batch_rows: (
        {
            "landing_rows": batch(2, [*make_people([1, 2, 2, 3]), (4, "", 1)])
            + batch(2, make_people([3]), "full")
            + batch(3, [*make_people([1]), (2, None, 1)]),
            "load_runs": [
                (1, D2, "full", F2, *[None] * 3),
                (2, D3, "partial", F3, *[None] * 3),
            ],
        },
        [("partial", F2, person_id, "Ann", 30, D2) for person_id in (2, 2, 3)],
    ),
    landing.batch_drift: (
        {
            "landing_rows": batch(
                1, [(1, "A", 9), (2, "A", 120), (3, "A", None), (4, "A", -1)]
            ),
            "bronze_base": [(1, "A", 0, D1), (2, "A", 119, D1)],
        },
        [("partial", F1, 4, 0.75)],
    ),
    landing.learned_range_rules: (
        {
            "landing_rows": batch(
                1, [(1, "Zoé", 0), (2, "", 1), (3, None, 199), (4, "Ann ", 200)]
            ),
            "bronze_base": [(age, "Ann", age, D1) for age in range(201)],
        },
        [
            ("partial", F1, "age", 1, 199, 4, 1, 1),
            ("partial", F1, "name_length", 3, 3, 3, 1, 1),
        ],
    ),
    landing.failure_streaks: (
        {
            "landing_rows": batch(
                1, [(1, "", 1), (1, "Ann", 1), (2, "", 1), (None, "", 1)]
            )
            + batch(2, [(2, "Bo", 1), (3, "", 1), (3, "", 2), (None, "", 1)])
            + batch(3, [(1, "", 1), (2, "", 1)])
            + batch(4, [(1, "Ann", 1)])
        },
        [(1, 3, 2, 2, 0), (2, 3, 2, 1, 1)],
    ),
    landing.column_profile: (
        {
            "landing_rows": batch(
                1, [(-1, "", None), (-1, "Zoé", None), (None, "zoé", None)]
            )
        },
        [
            ("partial", F1, "id", 3, 1, 1, -1, -1),
            ("partial", F1, "name", 3, 0, 3, 0, 3),
            ("partial", F1, "age", 3, 3, 0, None, None),
        ],
    ),
    checks.rule_combinations: (
        {
            "landing_rows": batch(
                1, [*[(None, None, None)] * 3, (1, "", 1), (2, " ", 1)]
            )
        },
        [
            ("partial", "age_not_null,id_not_null,name_not_null", 3, 9, 0.75),
            ("partial", "name_format", 1, 1, 0.25),
        ],
    ),
    checks.gate_threshold_sweep: (
        {
            "landing_rows": batch(1, [*make_people(range(9)), (9, "", 1)])
            + batch(2, make_people([1]))
        },
        [("partial", percent, 2, 1, 9) for percent in (0, 2, 5)]
        + [("partial", percent, 2, 0, 0) for percent in (10, 15, 25, 50)],
    ),
    loads.scorecard_after_each_load: (
        {
            "landing_rows": batch(1, make_people([1, 2, 2]), "full")
            + batch(2, [(1, "Ann", 31), (2, "Ann", 30)])
            + batch(3, [(None, None, 1)])
            + batch(4, make_people([2]), "full")
        },
        [
            ("full", F1, 2, 0, 0, 0),
            ("partial", F2, 2, 1, 0, 0),
            ("partial", F3, 2, 1, 2, 2),
            ("full", F4, 1, 2, 2, 2),
        ],
    ),
    bronze.feed_net_changes: (
        {
            "bronze_feed": [
                make_change_row("insert", 1, 1, version=5),
                make_change_row("insert", 2, 1, version=17),
                make_change_row("insert", 2, 2, version=17),
                *(
                    make_change_row("insert", 3, 1, version=6),
                    make_change_row("delete", 3, 1, version=7),
                ),
                *(
                    make_change_row("delete", 4, 1, version=6),
                    make_change_row("insert", 4, 2, version=9),
                ),
                *(
                    make_change_row(PRE, 5, 1, version=6),
                    make_change_row(POST, 5, 1, version=6),
                ),
                *(
                    make_change_row("delete", 6, 1, version=17),
                    make_change_row("insert", 6, 1, version=18),
                ),
            ]
        },
        [
            (2, "insert", None, None, "Ann", 2),
            (4, "update", "Ann", 1, "Ann", 2),
            (6, "delete", "Ann", 1, None, None),
        ],
    ),
    bronze.feed_real_changes: (
        {
            "bronze_feed": [
                *(
                    make_change_row("insert", 1, 1, 3),
                    make_change_row("delete", 2, 1, 3),
                    make_change_row("DELETE", 9, 1, 4),
                ),
                *(
                    make_change_row(PRE, 3, 1, 3),
                    make_change_row(POST, 3, 2, 3, name="Ann "),
                ),
                *(
                    make_change_row("delete", 4, 1, 3, stamp=D2),
                    make_change_row("insert", 4, 1, 3),
                ),
            ]
        },
        [(3, 1, 1, 1, 1, 1, 1)],
    ),
    bronze.feed_integrity_audit: (
        {
            "bronze_feed": [
                *(
                    make_change_row("insert", 1, 1, version=1),
                    make_change_row("insert", 2, 1, version=1),
                ),
                # An update with a missing preimage, followed by a duplicate delete.
                make_change_row(POST, 1, 2, version=2),
                *[make_change_row("delete", 2, 1, version=3)] * 2,
            ]
        },
        [(1, 2, 0, 0), (2, 1, 1, 0), (3, 2, 0, 1)],
    ),
    bronze.full_snapshot_diff: (
        {
            "landing_rows": batch(1, make_people([1, 2, 3]), "full")
            + batch(2, [(1, "", 1)], "full")
            + batch(
                3, [*make_people([1, 2, 4]), (1, "Zed", 29), (2, "ann", 30)], "full"
            )
        },
        [
            (F3, 2, F1, "changed", "Ann", 30, "ann", 30),
            (F3, 3, F1, "removed", "Ann", 30, None, None),
            (F3, 4, F1, "added", None, None, "Ann", 30),
        ],
    ),
    bronze.full_load_loss_preview: (
        {
            "landing_rows": batch(
                2, [(1, "A", 1), (1, "", 1), (2, "", 1), (2, "A", None)], "full"
            ),
            "bronze_base": [(person_id, "Ann", 1, D1) for person_id in (1, 2, 3, 3)],
        },
        [(2, 1, "quarantined", ["age_not_null", "name_format"]), (3, 2, "absent", [])],
    ),
    history.oplog_by_commit: (
        {
            "bronze_feed": [
                *[make_change_row("insert", 1, 1, version=2)] * 2,
                make_change_row("delete", 1, 1, version=3, batch_time=D1),
                make_change_row(PRE, 1, 1, version=4, batch_time=D2),
            ]
        },
        [
            (2, F2, 2, 0, 0, D2, 2, False),
            (3, F1, 0, 0, 1, D3, 1, True),
            (4, F2, 0, 0, 0, D4, 1, False),
        ],
    ),
    history.scd2_row_sequenced: (
        {
            "bronze_feed": [
                *(
                    make_change_row("insert", 1, 1, 1),
                    make_change_row("insert", 1, 5, 1),
                ),
                *(
                    make_change_row(PRE, 1, 1, 2),
                    make_change_row(POST, 1, 5, 2, stamp=D2),
                ),
                make_change_row("insert", 1, 5, 3, stamp=D3),
            ]
        },
        [(1, "Ann", 5, D1, D1), (1, "Ann", 5, D2, None)],
    ),
    history.scd2_composite_key: (
        {
            "landing_wide": [
                *((1, "Ann", None, ts, "north", None, ts) for ts in (D1, D2, D4)),
                (1, "Ann", None, D3, "North", None, None),
                (None, "Ann", None, D3, "north", None, None),
            ]
        },
        [
            ("north", 1, "Ann", None, None, D1, D3),
            ("north", 1, "Ann", None, None, D4, None),
            ("North", 1, "Ann", None, None, D3, D4),
        ],
    ),
    quarantine.quarantine_repair: (
        {
            "quarantine_log": [
                *[error('{"id":1,"name":"J4n","age":7}')] * 2,
                *map(
                    error,
                    ['{"id":1,"name":"Jan"}', '{"id":2,"age":3}', '{"name":"Bo"}'],
                ),
            ],
            "bronze_base": [(1, "Old", 99, D1), (1, "Ann", 30, D2), (1, "Zed", 29, D2)],
        },
        [
            (D1, '{"id":1,"name":"J4n","age":7}', 1, "Ann", 7, "repaired"),
            (D1, '{"id":1,"name":"Jan"}', 1, "Jan", 30, "repaired"),
            (D1, '{"id":2,"age":3}', 2, None, 3, "unrepaired"),
            (D1, '{"name":"Bo"}', None, "Bo", None, "no_id"),
        ],
    ),
    quarantine.quarantine_resolution_lag: (
        {
            "quarantine_log": [
                *map(error, ['{"id":1}', '{"id":2}', "{}"]),
                error('{"id":1}', D2),
            ],
            "landing_rows": batch(2, make_people([1]))
            + batch(3, [(1, "", 1), (2, "", 1)])
            + batch(4, make_people([1]), stamp=D4 - ONE_MICROSECOND, folder="stray"),
        },
        [(1, 2, D2, D4 - ONE_MICROSECOND, 2 * 86_400 - 1), (2, 1, D1, None, None)],
    ),
    quarantine.quarantine_retry_dedup: (
        {
            "quarantine_log": [
                *(error(run=r) for r in ["9", "9", "10", "10", "1"]),
                error(time=D2),
            ]
        },
        [error(run="10"), error(run="10"), error(time=D2)],
    ),
    quarantine.quarantine_rejected_rows: (
        {
            "quarantine_log": [
                error('{"name":"a\\"b"}', rule=rule) for rule in ("z", "z", "a")
            ]
        },
        [(D1, "1", '{"name":"a\\"b"}', None, 'a"b', None, ["a", "z"], 3, 2)],
    ),
    reports.error_trend: (
        {
            "quarantine_log": [
                error(time=D2 - ONE_MICROSECOND),
                error(rule="x", run="N/A"),
                error(),
            ]
        },
        [
            (0, None, None, None, 3, 1),
            (1, date(2025, 3, 1), None, None, 3, 1),
            (2, date(2025, 3, 1), "full", None, 3, 1),
            (3, date(2025, 3, 1), "full", "age_not_null", 2, 1),
            (3, date(2025, 3, 1), "full", "x", 1, 0),
        ],
    ),
    silver.silver_daily_counts: (
        {
            "silver_base": [
                (1, "A", 1, D1, D4),
                (1, "A", 2, D1, D3),
                (2, "B", 1, D1, D2 - ONE_MICROSECOND),
            ]
        },
        [
            (date(2025, 3, 1), 3, 1, 1),
            (date(2025, 3, 2), 0, 0, 1),
            (date(2025, 3, 3), 0, 1, 1),
            (date(2025, 3, 4), 0, 1, 0),
        ],
    ),
    silver.silver_churn: (
        {
            "silver_base": [
                (5, "A", 1, D1, D2),
                (5, "a", 1, D2, None),
                (1, "B", 1, D3, D4),
            ]
            + [(2, "B", 1, D1, D2)] * 3
        },
        [
            (5, 1, 2, 2, 1, D1, D2, True),
            (1, 2, 1, 1, 1, D3, D3, False),
            (2, 3, 1, 1, 1, D1, D1, False),
        ],
    ),
    silver.rekeyed_id_groups: (
        {"silver_base": ID_CHANGE_VERSIONS},
        [(3, 3, 3), (7, 3, 3), (9, 3, 3)],
    ),
    silver.united_person_history: (
        {"silver_base": ID_CHANGE_VERSIONS},
        [(3, "Ann", 30, D1, None), *ID_CHANGE_VERSIONS[3:]],
    ),
    replica.replica_folder_audit: (
        {
            "replica_clean": batch(1, [*make_people([1, 1, 1]), (2, "Zoé", 1)], "full")
            + batch(2, make_people([1, 1])),
            "replica_errors": [(*error(), F1), (*error(), F3), (*error(), F3)],
        },
        [
            (F1, 4, 1, 1, 1, "ready"),
            (F2, 2, 0, 1, 0, "merge_would_fail"),
            (F3, 0, 2, 0, 0, "stopped"),
        ],
    ),
    replica.replica_transfer_audit: (
        {
            "replica_files": [
                *(
                    make_file_listing_row(F1, None, 5),
                    make_file_listing_row(F2, 9, 9),
                    make_file_listing_row("stray", 9, 1),
                ),
                *(
                    make_file_listing_row(F3, 0, 0),
                    make_file_listing_row(F3, 9, 4),
                    make_file_listing_row(F3, 9, None, "quarantine"),
                ),
                *(make_file_listing_row(F4, 9, 9), make_file_listing_row(F5, 9, None)),
            ]
        },
        [
            (F1, 0, 0, 0, 1, "never_sent", False),
            (F2, 1, 0, 0, 0, "whole", True),
            (F3, 3, 1, 1, 0, "incomplete", False),
            (F4, 1, 0, 0, 0, "whole", False),
            (F5, 1, 1, 0, 0, "absent", False),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield a future per query. Queries run concurrently because each leaves most cores idle."""
    data_dirs = {
        q: write_tables(tmp_path_factory.mktemp("case"), CASES[q][0]) for q in CASES
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            q: pool.submit(lambda q: q(spark, data_dirs[q]).collect(), q) for q in CASES
        }


@pytest.mark.parametrize("query", CASES)
def test_query_returns_expected_rows(results, query):
    assert bag(results[query].result()) == bag(CASES[query][1])
