"""Helpers for batch names (``yyyyMMddHHmmss``) and ``timestamp_ntz`` arithmetic."""

import re
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    lit,
    substring,
    to_timestamp_ntz,
    translate,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, NumericType, TimestampType

BATCH_NAME_LENGTH = 14

# Matches a valid 14-digit date and time. A regex match is much cheaper per row than parsing.
_VALID_TIMESTAMP_PATTERN = r"""(?x: (?!0000)
    (?: [0-9]{4} (?: (?:0[1-9]|1[0-2]) (?:0[1-9]|1[0-9]|2[0-8])
                   | (?:0[13-9]|1[0-2]) (?:29|30)
                   | (?:0[13578]|1[02]) 31 )
      | (?: [0-9]{2} (?:0[48]|[2468][048]|[13579][26]) | (?:[02468][048]|[13579][26]) 00 ) 0229 )
    (?:[01][0-9]|2[0-3]) [0-5][0-9] [0-5][0-9] )"""

_MIN_DATE = "0001-01-01"
_EPOCH = "1970-01-01"


def is_batch_name(name: str) -> bool:
    """Return whether a folder name is a valid batch timestamp."""
    return re.fullmatch(_VALID_TIMESTAMP_PATTERN, name) is not None


def parse_batch_name(name: str) -> datetime:
    """Parse a batch name into a datetime."""
    return datetime.strptime(name, "%Y%m%d%H%M%S")


def current_batch_name() -> str:
    """Return the current UTC time formatted as a batch name."""
    return f"{datetime.now(UTC):%Y%m%d%H%M%S}"


def is_batch_folder(folder: Column) -> Column:
    """Match folder names that are valid batch timestamps."""
    return folder.rlike(rf"\A{_VALID_TIMESTAMP_PATTERN}\z")


def batch_time(folder: Column) -> Column:
    """Parse a folder name into a timestamp, or null if it is not a valid batch name."""
    return to_timestamp_ntz(
        when(is_batch_folder(folder), folder), lit("yyyyMMddHHmmss")
    )


def format_batch_name(timestamp: Column) -> Column:
    """Format a timestamp as a batch name, dropping fractional seconds.

    Avoids ``date_format``, which converts through the session time zone and shifts timestamps
    that fall in a daylight-saving gap.
    """
    return translate(substring(timestamp.cast("string"), 1, 19), "- :", "")


def timestamp_ntz_literal(timestamp: str | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(str(timestamp)).cast("timestamp_ntz")


def current_utc_literal() -> Column:
    """Return the current UTC time as a literal, so it stays the same across task retries."""
    return timestamp_ntz_literal(datetime.now(UTC).replace(tzinfo=None))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds elapsed from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def to_second_index(timestamp: Column) -> Column:
    """Return whole seconds since 0001-01-01, a much cheaper grouping key than a string."""
    return seconds_between(timestamp_ntz_literal(_MIN_DATE), timestamp)


def from_second_index(second_index: Column) -> Column:
    """Convert a ``to_second_index`` value to the timestamp at the start of that second."""
    return timestamp_ntz_literal(_MIN_DATE) + second_index.cast("interval second")


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return (
        (timestamp - timestamp_ntz_literal(_EPOCH)).cast("decimal(18,6)") * 1_000_000
    ).cast("bigint")


def position(value: Column, data_type: DataType) -> Column:
    """Map a value monotonically to a bigint: a number's floor or a time's epoch microseconds."""
    if isinstance(data_type, NumericType):
        return floor(value).cast("bigint")
    if isinstance(data_type, TimestampType):
        return unix_micros(value)
    return epoch_micros(value.cast("timestamp_ntz"))
