"""Ordered threshold rules, learned by sequential covering and applied as one CASE expression.

The learner follows Cohen, "Fast Effective Rule Induction" (1995): grow a conjunction on two thirds
of the examples by information gain, prune it on the other third, remove covered examples, repeat.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Values = TypeVar("Values", Column, np.ndarray)
Examples = Mapping[str, np.ndarray]

_PRUNING_FRACTION = 1 / 3
_MAX_FAILED_SPLITS = 3


@dataclass(frozen=True)
class Condition:
    """A comparison of a statistic with a threshold, using either `>` or `<=`."""

    statistic: str
    is_above: bool
    threshold: float

    def holds(self, statistics: Mapping[str, Values]) -> Values:
        """Evaluate the condition on Spark columns or NumPy arrays."""
        values = statistics[self.statistic]
        return values > self.threshold if self.is_above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of one or more conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, statistics: Mapping[str, Values]) -> Values:
        """Return whether all conditions hold."""
        return reduce(
            and_, (condition.holds(statistics) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rules that flag a row, in evaluation order."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, statistics: Mapping[str, Column]) -> Column:
        """Return the text of the first matching rule, or null if none matches."""
        case_expr = when(lit(False), lit(""))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(statistics), str(rule))
        return case_expr


def learn_decision_list(
    examples: Examples,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> DecisionList:
    """Learn rules that cover the positive examples with at least `min_precision` each.

    The positives a rule newly covers must number at least `min_support` and at least 0.1% of all
    examples. Learning stops after several consecutive splits yield no such rule. The list is empty
    unless both classes are present.
    """
    rng = np.random.default_rng(0)
    rules = []
    failures = 0
    remaining = np.ones(len(labels), bool)
    min_support = max(min_support, len(labels) // 1000)
    while failures < _MAX_FAILED_SPLITS and (labels & remaining).any():
        held_out = remaining & (rng.random(len(labels)) < _PRUNING_FRACTION)
        failures += 1
        if conditions := _grow_rule(examples, labels, remaining & ~held_out):
            rule = _prune_rule(
                conditions, examples, (labels - min_precision) * held_out
            )
            covered = remaining & rule.holds(examples)
            meets_precision = all(
                labels[mask].sum() >= min_precision * mask.sum()
                for mask in (covered, covered & held_out)
            )
            if meets_precision and labels[covered].sum() >= min_support:
                rules.append(rule)
                remaining, failures = remaining & ~covered, 0
    return DecisionList(tuple(rules))


def _grow_rule(
    examples: Examples, labels: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add the highest-gain condition until only positives are covered or no gain is left."""
    conditions = []
    while 0 < labels[covered].sum() < covered.sum():
        splits = [
            _find_best_split(name, is_above, values[covered], labels[covered])
            for name, values in examples.items()
            for is_above in (True, False)
            if np.ptp(values[covered]) > 0
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(examples)
    return conditions


def _find_best_split(
    name: str, is_above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Condition]:
    """Return the FOIL gain, normalized margin and condition of the best threshold."""
    order = np.argsort(-values if is_above else values)
    values = values[order]
    true_positives = np.cumsum(labels[order])
    split_indices = np.flatnonzero(values[:-1] != values[1:])
    precision = np.maximum(true_positives[split_indices], 1) / (split_indices + 1)
    gains = true_positives[split_indices] * np.log2(precision / labels.mean())
    last_covered, first_uncovered = values[split_indices[gains.argmax()] :][:2]
    margin = abs(last_covered - first_uncovered) / values.std()
    return (
        gains.max(),
        margin,
        Condition(name, is_above, float(last_covered + first_uncovered) / 2),
    )


def _prune_rule(
    conditions: list[Condition], examples: Examples, rewards: np.ndarray
) -> Rule:
    """Return the shortest prefix of `conditions` that maximizes the reward of covered examples."""
    prefixes = (Rule(tuple(conditions[: n + 1])) for n in range(len(conditions)))
    return max(prefixes, key=lambda rule: round(rewards[rule.holds(examples)].sum(), 6))
