"""Tests for history queries over overlapping, duplicate and inverted validity intervals."""

import random
from datetime import datetime, timedelta

import pytest

from siltgate import schemas
from siltgate.operators import periods
from siltgate.operators.identity import find_connected_components
from siltgate.operators.timeline import HOT_KEY_ROWS
from tests import models
from tests.awkward_tables import generate_edge_case_tables
from tests.support import bag, make_df

VERSIONS = generate_edge_case_tables(seed=3)["silver_base"]


@pytest.fixture
def history(spark):
    return make_df(spark, VERSIONS, schemas.HISTORY)


@pytest.mark.parametrize(
    "busy_rows", [HOT_KEY_ROWS, 2], ids=["whole keys", "sliced keys"]
)
def test_point_in_time_lookup_returns_version_valid_at_each_timestamp(spark, busy_rows):
    rng = random.Random(0)
    # Offsets range from a microsecond to centuries, before and after the Unix epoch.
    offsets = [sign * 7**power for power in range(20) for sign in (-1, 1)] + [0, 2, 3]
    timestamps = [
        datetime(1970, 1, 1) + timedelta(microseconds=offset) for offset in offsets
    ]
    versions = [
        (rng.randrange(6), "Ann", rng.randrange(3), *rng.sample(timestamps, 2))
        for _ in range(90)
    ] + [
        (0, "Bo", 1, timestamps[0], None),
        (6, "Bo", 1, timestamps[-2], timestamps[-1]),
    ]
    lookups = [
        (person_id, ts) for person_id in (None, *range(8)) for ts in timestamps
    ] * 2

    result_df = periods.with_version_at(
        make_df(spark, lookups, "id bigint, at timestamp_ntz"),
        make_df(spark, versions, schemas.HISTORY),
        ["id"],
        ["age", "name"],
        "at",
        busy_rows,
    )

    assert bag(result_df) == bag(
        (*row, models.version_at(versions, *row)) for row in lookups
    )


def test_compaction_preserves_point_in_time_state_and_is_idempotent(history):
    def get_snapshot(versions, ts):
        return {row[:3] for row in versions if row[3] <= ts < (row[4] or datetime.max)}

    compacted_df = periods.compact_history(history)
    compacted_rows = compacted_df.collect()

    for ts in {ts for version in VERSIONS for ts in version[3:] if ts}:
        assert get_snapshot(compacted_rows, ts) == get_snapshot(VERSIONS, ts)
    assert bag(periods.compact_history(compacted_df)) == bag(compacted_rows)


def test_splitting_hot_keys_does_not_affect_compaction_or_integrity_checks(history):
    assert bag(periods.compact_history(history, busy_rows=1)) == bag(
        periods.compact_history(history)
    )
    assert bag(periods.find_integrity_violations(history, ["id"], busy_rows=6)) == bag(
        periods.find_integrity_violations(history, ["id"])
    )


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    chain = random.Random(0).sample(range(150), 150)
    edges = [*zip(chain, chain[1:]), *((300, leaf) for leaf in range(200, 230))]
    edges += [(401, 402), (402, 403), (403, 401), (-2, -1)]
    edges_df = make_df(
        spark, [(max(edge), min(edge)) for edge in edges], "high bigint, low bigint"
    )

    assert bag(find_connected_components(edges_df)) == bag(models.groups(edges))
