"""Define row-level validation rules, tag rows with errors, and split valid from invalid rows.

Everything here is a projection or a filter, so validation never shuffles.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, explode, get, lit, struct, when

from siltgate.functions.checks import (
    BUILT_IN_CHECKS,
    FAILURE_CONDITIONS,
    is_not_null,
    matches,
)
from siltgate.functions.literals import sql_literal, sql_identifier

ERRORS = "_errors"
_ERRORS_TYPE = "array<struct<name: string, message: string, columns: array<string>>>"

Check = Callable[..., Column]


@dataclass(frozen=True)
class Rule:
    """A named check on one column.

    ``check`` is called with the column and ``arguments``; see ``siltgate.functions.checks``.
    The only criticality is ``error``: a row that fails any rule is quarantined. A rule with a
    custom check may set ``fails_where`` to a SQL predicate that selects its failing rows.
    """

    name: str
    column: str
    check: Check
    arguments: Mapping[str, Any] = field(default_factory=dict)
    criticality: str = "error"
    message: str = ""
    fails_where: str = ""

    def __post_init__(self) -> None:
        if self.criticality != "error":
            raise ValueError(
                f"Rule {self.name}: unknown criticality {self.criticality!r}"
            )

    def holds(self) -> Column:
        """Return the raw check result: true, false, or null if undetermined."""
        return self.check(col(self.column), **self.arguments)

    def fires(self) -> Column:
        """Return true for rows that fail the rule and false otherwise (never null)."""
        return self.holds().eqNullSafe(False)

    def error(self) -> Column:
        """Build the struct that this rule adds to a failing row's errors."""
        message = self.message or f"{self.column} breaks the rule {self.name}"
        return struct(
            lit(self.name).alias("name"),
            lit(message).alias("message"),
            array(lit(self.column)).alias("columns"),
        )

    def failure_condition(self) -> str:
        """Return a SQL predicate that selects the rows failing this rule.

        Without a custom or built-in predicate, fall back to one over the ``with_errors`` output.
        """
        if self.fails_where:
            return self.fails_where
        if self.check in FAILURE_CONDITIONS:
            return FAILURE_CONDITIONS[self.check](
                sql_identifier(self.column), **self.arguments
            )
        return f"array_contains({ERRORS}.name, {sql_literal(self.name)})"

    def to_dict(self) -> dict[str, Any]:
        """Serialize the rule to a dict, referencing its check by name."""
        return {
            **vars(self),
            "check": self.check.__name__,
            "arguments": dict(self.arguments),
        }

    @classmethod
    def from_dict(
        cls, config: Mapping[str, Any], checks: Mapping[str, Check] = BUILT_IN_CHECKS
    ) -> "Rule":
        """Build a rule from a dict, looking up its check by name in ``checks``."""
        if config["check"] not in checks:
            raise ValueError(
                f"Unknown check {config['check']!r}; known are {sorted(checks)}"
            )
        return cls(**{**config, "check": checks[config["check"]]})


# Validation rules for person records. Quarantine records refer to them by these names.
PERSON_RULES = (
    Rule("id_not_null", "id", is_not_null, message="id is missing"),
    Rule("name_not_null", "name", is_not_null, message="name is missing"),
    Rule("age_not_null", "age", is_not_null, message="age is missing"),
    Rule(
        "name_format",
        "name",
        matches,
        {"pattern": r"[A-Za-z\s]+"},
        message="name is not made of ASCII letters and white space",
    ),
)


def is_invalid(rules: Sequence[Rule]) -> Column:
    """Return true for rows that fail at least one rule and false otherwise (never null)."""
    return reduce(or_, (rule.fires() for rule in rules), lit(False))


def with_errors(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``_errors``: one entry per failed rule, in rule order; empty for a valid row."""
    names = [rule.name for rule in rules]
    if len(set(names)) < len(names):
        raise ValueError(f"Rule names must differ: {names}")
    # Concatenating single-element arrays supports codegen; filtering an array does not.
    no_errors = array().cast(_ERRORS_TYPE)
    error_arrays = [
        when(rule.fires(), array(rule.error())).otherwise(no_errors) for rule in rules
    ]
    return df.withColumn(ERRORS, concat(no_errors, *error_arrays))


def valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that fail no rule, with their columns unchanged."""
    return df.filter(~is_invalid(rules))


def invalid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that fail at least one rule, with their ``_errors``."""
    return with_errors(df.filter(is_invalid(rules)), rules)


def explode_violations(invalid_df: DataFrame) -> DataFrame:
    """Return one row per error, adding ``rule_name``, ``error_message`` and ``faulty_column``."""
    columns = [name for name in invalid_df.columns if name != ERRORS]
    error = col(ERRORS)
    return invalid_df.withColumn(ERRORS, explode(ERRORS)).select(
        error["name"].alias("rule_name"),
        error["message"].alias("error_message"),
        get(error["columns"], 0).alias("faulty_column"),
        *columns,
    )


def filter_failing_rows(
    df: DataFrame, rules: Sequence[Rule], rule_name: str
) -> DataFrame:
    """Return the rows that fail the named rule. No other rule is evaluated."""
    rules_by_name = {rule.name: rule for rule in rules}
    if rule_name not in rules_by_name:
        raise ValueError(
            f"Unknown rule {rule_name!r}; known are {sorted(rules_by_name)}"
        )
    return df.filter(~rules_by_name[rule_name].holds())
