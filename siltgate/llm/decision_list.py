"""Learn an ordered list of threshold rules by sequential covering (Fürnkranz and Widmer, 1994).

Each rule is grown on two thirds of the examples not covered by earlier rules, by adding the
condition with the highest FOIL gain until it covers no good examples. It is then pruned to the
prefix that scores best on the remaining third. Training stops at the first rule with more false
positives than true positives on that pruning set.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

Examples = Mapping[str, np.ndarray]

_COMPARISONS = {">": operator.gt, "<=": operator.le}


@dataclass(frozen=True)
class Condition:
    """A comparison of one statistic with a threshold."""

    statistic: str
    comparison: str
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the condition on the statistic's values."""
        return _COMPARISONS[self.comparison](values, self.threshold)

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.threshold:.4g}"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules, each a conjunction. Rows that match no rule are accepted."""

    rules: Sequence[Sequence[Condition]]

    def rejection(self) -> Column:
        """Build a ``CASE`` expression that returns the first matching rule's text, or null."""
        reason = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            matches = reduce(
                operator.and_, (cond.holds(col(cond.statistic)) for cond in rule)
            )
            reason = reason.when(matches, " AND ".join(map(str, rule)))
        return reason


def fit_decision_list(
    examples: Examples, is_bad: np.ndarray, min_cover: int = 3, max_conditions: int = 4
) -> DecisionList:
    """Learn rules that each reject at least ``min_cover`` additional bad examples.

    The examples must be shuffled. No rules are learned unless both classes are present.
    """
    rules = []
    while is_bad.any() and not is_bad.all():
        # Hold out every third example of each class for pruning.
        holdout = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad)) % 3 == 0
        unpruned = _grow_rule(
            _select_examples(examples, ~holdout), is_bad[~holdout], max_conditions
        )
        rule = _prune_rule(
            unpruned, _select_examples(examples, holdout), is_bad[holdout]
        )
        if not rule or (
            is_bad & (covered := _coverage_mask(rule, examples))
        ).sum() < max(min_cover, 1):
            break
        rules.append(rule)
        examples = _select_examples(examples, ~covered)
        is_bad = is_bad[~covered]
    return DecisionList(tuple(rules))


def _grow_rule(
    examples: Examples, is_bad: np.ndarray, max_conditions: int
) -> tuple[Condition, ...]:
    rule = []
    while len(rule) < max_conditions and not is_bad.all():
        splits = [
            _find_best_split(name, comparison, values, is_bad)
            for name, values in examples.items()
            for comparison in _COMPARISONS
            if values.min() < values.max()
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        rule.append(condition)
        covered = _coverage_mask([condition], examples)
        examples, is_bad = _select_examples(examples, covered), is_bad[covered]
    return tuple(rule)


def _find_best_split(
    statistic: str, comparison: str, values: np.ndarray, is_bad: np.ndarray
) -> tuple[float, float, Condition]:
    """Return the gain, margin and condition of the best split between adjacent values."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    num_covered = np.cumsum(np.bincount(inverse))[:-1]
    true_pos = np.cumsum(np.bincount(inverse, is_bad))[:-1]
    if comparison == ">":
        num_covered = len(is_bad) - num_covered
        true_pos = is_bad.sum() - true_pos
    gains = true_pos * (
        np.log2(np.maximum(true_pos, 1) / num_covered) - np.log2(is_bad.mean())
    )
    lower, upper = unique_values[gains.argmax() : gains.argmax() + 2]
    condition = Condition(statistic, comparison, float(lower + upper) / 2)
    return gains.max(), (upper - lower) / values.std(), condition


def _prune_rule(
    rule: Sequence[Condition], examples: Examples, is_bad: np.ndarray
) -> Sequence[Condition]:
    """Return the shortest prefix maximizing true minus false positives, or ``()`` if negative."""

    def score(prefix: Sequence[Condition]) -> int:
        covered = _coverage_mask(prefix, examples)
        return int((covered & is_bad).sum() - (covered & ~is_bad).sum())

    best = max((rule[: n + 1] for n in range(len(rule))), key=score, default=())
    return best if best and score(best) >= 0 else ()


def _coverage_mask(rule: Sequence[Condition], examples: Examples) -> np.ndarray:
    return np.logical_and.reduce(
        [cond.holds(examples[cond.statistic]) for cond in rule]
    )


def _select_examples(examples: Examples, mask: np.ndarray) -> Examples:
    return {name: values[mask] for name, values in examples.items()}
