"""JSON persistence for rules, so one job can infer them and another can validate against them."""

from collections.abc import Mapping, Sequence

from siltgate.functions.checks import BUILT_IN_CHECKS
from siltgate.operators.rules import Check, Rule
from siltgate.sources.location import Location


def save_rules(file: Location, rules: Sequence[Rule]) -> None:
    """Write rules to a new JSON file."""
    file.write_json([rule.to_dict() for rule in rules])


def load_rules(
    file: Location, checks: Mapping[str, Check] = BUILT_IN_CHECKS
) -> list[Rule]:
    """Load rules from a JSON file, resolving check names against ``checks``."""
    return [Rule.from_dict(rule_dict, checks) for rule_dict in file.read_json()]
