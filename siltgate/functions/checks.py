"""Built-in row-level data quality checks.

A check takes a column and keyword arguments and returns a predicate that valid values satisfy. As
in a SQL ``CHECK`` constraint, only *false* is a failure: nulls pass every check except
``is_not_null``. Any function with this signature can be used as a rule's check.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, length, lit

from siltgate.functions.literals import sql_literal, sql_identifier


def is_not_null(value: Column) -> Column:
    """Check that the value is not null."""
    return value.isNotNull()


def matches(value: Column, pattern: str) -> Column:
    """Check that the entire string matches a Java regular expression."""
    return value.rlike(_anchor_pattern(pattern))


def in_range(
    value: Column, low: float | None = None, high: float | None = None
) -> Column:
    """Check that the value is within the inclusive bounds. An omitted bound is not enforced."""
    return (value >= lit(low)) & (value <= lit(high))


def length_in_range(
    value: Column, low: int | None = None, high: int | None = None
) -> Column:
    """Check that the string length, in code points, is within the inclusive bounds."""
    return in_range(length(value), low, high)


def not_after(value: Column, other: str) -> Column:
    """Check that the value is less than or equal to the ``other`` column in the same row."""
    return value <= col(other)


def _anchor_pattern(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"


def _outside(value: str, low: float | None = None, high: float | None = None) -> str:
    return f"{value} NOT BETWEEN {sql_literal(low)} AND {sql_literal(high)}"


# Maps each built-in check to a builder of its SQL failure predicate, given the column and arguments.
FAILURE_CONDITIONS = {
    is_not_null: lambda value: f"{value} IS NULL",
    matches: lambda value, pattern: f"{value} NOT RLIKE {sql_literal(_anchor_pattern(pattern))}",
    in_range: _outside,
    length_in_range: lambda value, **bounds: _outside(f"length({value})", **bounds),
    not_after: lambda value, other: f"{value} > {sql_identifier(other)}",
}

BUILT_IN_CHECKS = {check.__name__: check for check in FAILURE_CONDITIONS}
