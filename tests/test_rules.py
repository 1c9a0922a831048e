"""Tests for declaring data quality rules and validating rows against them."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from siltgate import Rule
from siltgate.functions.checks import (
    in_range,
    is_not_null,
    length_in_range,
    matches,
    not_after,
)
from siltgate.operators.rules import (
    ERRORS,
    PERSON_RULES,
    invalid_rows,
    filter_failing_rows,
    valid_rows,
    explode_violations,
    with_errors,
)
from siltgate.sources.rule_files import load_rules, save_rules
from tests.support import bag, get_final_plan, make_df

# Synthetic person rows, most of them deliberately invalid, mapped to their expected violations.
CASES = {
    (1, "Ann Lee", 30): [],
    (2, " \t\n", -5): [],
    (3, "", 30): ["name_format"],
    (4, "Jos\xe9", 200): ["name_format"],
    (5, "Ann-Marie", 3): ["name_format"],
    (6, "Ann\u2028", 30): ["name_format"],
    (7, "A" * 50_000 + "1", 30): ["name_format"],
    (8, None, 30): ["name_not_null"],
    (None, "it's and(so)", 30): ["id_not_null", "name_format"],
    (None, None, None): ["id_not_null", "name_not_null", "age_not_null"],
}


@pytest.fixture
def rows(spark):
    return make_df(spark, CASES, "id bigint, name string, age bigint")


def is_even(value):
    return value % 2 == 0


def test_with_errors_lists_violations_in_rule_order(rows):
    validated_rows = with_errors(rows, PERSON_RULES).collect()

    assert {
        row[:3]: [error.name for error in row[ERRORS]] for row in validated_rows
    } == CASES


def test_valid_and_invalid_rows_are_disjoint_and_cover_input(rows):
    valid_df = valid_rows(rows, PERSON_RULES)
    invalid_df = invalid_rows(rows, PERSON_RULES)

    assert valid_df.columns == rows.columns
    assert bag(valid_df) == bag(
        row for row, violations in CASES.items() if not violations
    )
    assert bag(valid_df) + bag(invalid_df.drop(ERRORS)) == bag(rows)


def test_violation_includes_rule_name_message_and_column(rows):
    violations_df = explode_violations(
        invalid_rows(rows.filter("id = 8"), PERSON_RULES)
    )

    assert violations_df.collect() == [
        ("name_not_null", "name is missing", "name", 8, None, 30)
    ]


def test_all_rows_are_valid_without_rules(rows):
    assert valid_rows(rows, []).count() == len(CASES)
    assert with_errors(rows, []).first()[ERRORS] == []


@pytest.mark.parametrize(
    ("rule", "failing_ids"),
    [
        (Rule("r", "name", is_not_null), [8, None]),
        (Rule("r", "age", in_range, {"low": 3, "high": 30}), [2, 4]),
        (Rule("r", "age", in_range, {"high": 120}), [4]),
        (Rule("r", "name", length_in_range, {"low": 1, "high": 100}), [3, 7]),
        (
            Rule("r", "name", matches, {"pattern": r"\w*|it's and(\(so\))"}),
            [1, 2, 4, 5, 6],
        ),
        (Rule("r", "id", not_after, {"other": "age"}), [2, 5]),
        (Rule("r", "age", is_even, fails_where="age % 2 != 0"), [2, 5]),
    ],
)
def test_check_and_sql_failure_condition_select_same_rows(rows, rule, failing_ids):
    expected = bag((person_id,) for person_id in failing_ids)

    assert bag(filter_failing_rows(rows, [rule], "r").select("id")) == expected
    assert bag(rows.filter(rule.failure_condition()).select("id")) == expected


def test_failure_condition_is_valid_sql_for_date_and_custom_rules(spark):
    df = spark.range(3).selectExpr(
        "id", "date_add(DATE '2025-02-28', int(id)) AS `seen on`"
    )
    date_rule = Rule("in_time", "seen on", in_range, {"high": date(2025, 3, 1)})
    custom_rule = Rule("it's even", "id", is_even)

    assert df.filter(date_rule.failure_condition()).collect() == [(2, date(2025, 3, 2))]
    assert (
        with_errors(df, [date_rule, custom_rule])
        .filter(custom_rule.failure_condition())
        .first()
        .id
        == 1
    )


def test_rules_round_trip_through_json(folder):
    rules = [*PERSON_RULES, Rule("even", "age", is_even)]
    save_rules(folder / "rules.json", rules)

    check_registry = {
        "is_even": is_even,
        "is_not_null": is_not_null,
        "matches": matches,
    }
    assert load_rules(folder / "rules.json", check_registry) == rules
    with pytest.raises(ValueError, match="Unknown check 'is_even'"):
        load_rules(folder / "rules.json")


def test_invalid_duplicate_and_unknown_rules_raise(rows):
    with pytest.raises(ValueError, match="criticality"):
        Rule("r", "id", is_not_null, criticality="warn")
    with pytest.raises(ValueError, match="must differ"):
        with_errors(rows, [PERSON_RULES[0]] * 2)
    with pytest.raises(ValueError, match="Unknown rule"):
        filter_failing_rows(rows, PERSON_RULES, "nothing")


def test_validation_plan_has_no_shuffle_or_python_udf(spark):
    df = spark.range(10).withColumns(
        {"name": col("id").cast("string"), "age": col("id")}
    )

    plan = get_final_plan(explode_violations(invalid_rows(df, PERSON_RULES)))

    assert "Exchange" not in plan
    assert "Python" not in plan
