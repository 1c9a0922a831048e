"""Tests for batch name parsing and TIMESTAMP_NTZ arithmetic."""

from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from siltgate.functions import times
from tests.awkward_tables import INVALID_BATCH_FOLDERS
from tests.support import make_df

# The first timestamp falls in the daylight saving time gap of the test session's time zone.
EDGE_CASE_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30, 59, 999_999),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime.min,
    datetime.max,
]


@settings(max_examples=2_000, database=None, deadline=None)
@given(
    st.sampled_from([0, 1, 4, 100, 400, 1900, 2000, 2023, 2024, 9999])
    | st.integers(0, 9999),
    st.tuples(
        st.just(2) | st.integers(0, 13), st.integers(28, 32) | st.integers(0, 32)
    ),
    st.tuples(st.integers(0, 24), st.integers(0, 60), st.integers(0, 60)),
)
def test_batch_name_validation_matches_datetime(year, month_and_day, time_of_day):
    fields = (*month_and_day, *time_of_day)
    name = f"{year:04d}" + "".join(f"{field:02d}" for field in fields)
    try:
        expected = datetime(year, *fields)
    except ValueError:
        assert not times.is_batch_name(name)
    else:
        assert times.is_batch_name(name)
        assert times.parse_batch_name(name) == expected


def test_batch_time_is_null_for_invalid_folder_names(spark):
    names = [*INVALID_BATCH_FOLDERS, "2025030100000\u0660", "20250309023000"]
    folders_df = make_df(spark, zip(names), "folder string")

    actual = dict(
        folders_df.select("folder", times.batch_time(col("folder"))).collect()
    )

    assert actual == {
        **dict.fromkeys(names),
        "20250309023000": datetime(2025, 3, 9, 2, 30),
    }


def test_timestamp_conversions_ignore_session_time_zone(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    time_col = col("time")
    actual_df = make_df(spark, zip(EDGE_CASE_TIMESTAMPS), "time timestamp_ntz").select(
        times.format_batch_name(time_col),
        times.from_second_index(times.to_second_index(time_col)),
        times.epoch_micros(time_col),
    )

    assert actual_df.collect() == [
        (
            f"{ts.year:04d}{ts:%m%d%H%M%S}",
            ts.replace(microsecond=0),
            (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1),
        )
        for ts in EDGE_CASE_TIMESTAMPS
    ]
