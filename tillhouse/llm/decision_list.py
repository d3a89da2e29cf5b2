"""Decision lists learned by sequential covering, with reduced-error pruning (Cohen, 1995).

Each rule is grown on two thirds of the examples, one threshold condition at a time, and pruned on the other third.
The examples it covers are then removed, and the next rule is learned from the rest.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Features = Mapping[str, np.ndarray]

# Training stops after this many consecutive grow/prune splits fail to produce a rule.
MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features | Mapping[str, Column]) -> np.ndarray | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds(self, features: Features | Mapping[str, Column]) -> np.ndarray | Column:
        return reduce(
            lambda left, right: left & right,
            [condition.holds(features) for condition in self.conditions],
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a ``CASE`` expression that returns the first matching rule as a string, or null if none matches."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(features), str(rule))
        return case_expr

    def __str__(self) -> str:
        return "\n".join(
            f"{number}. {rule}" for number, rule in enumerate(self.rules, 1)
        )


def _find_best_condition(
    features: Features, labels: np.ndarray, covered: np.ndarray
) -> Condition | None:
    """Return the condition with the highest FOIL gain on the ``covered`` examples, or None if there is no gain.

    The threshold is the midpoint of two adjacent feature values.
    """
    best_condition = None
    best_gain = 1e-9
    targets = labels[covered]
    for name, column in features.items():
        values, inverse = np.unique(column[covered], return_inverse=True)
        pos_below = np.bincount(inverse, targets).cumsum()[:-1]
        count_below = np.bincount(inverse).cumsum()[:-1]
        splits = {
            False: (pos_below, count_below),
            True: (targets.sum() - pos_below, len(targets) - count_below),
        }
        for above, (positives, counts) in splits.items():
            gains = positives * np.log2(
                np.maximum(positives, 1) / counts / targets.mean()
            )
            if gains.max(initial=0) > best_gain:
                idx = gains.argmax()
                best_condition = Condition(
                    name, above, float(values[idx : idx + 2].mean())
                )
                best_gain = gains[idx]
    return best_condition


def _grow_rule(
    features: Features, labels: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    conditions = []
    while labels[covered].any() and (
        condition := _find_best_condition(features, labels, covered)
    ):
        conditions.append(condition)
        covered = covered & condition.holds(features)
    return conditions


def _margin(
    rule: Rule, features: Features, labels: np.ndarray, mask: np.ndarray
) -> int:
    """Return the rule's true positives minus its false positives on the examples selected by ``mask``."""
    targets = labels[mask & rule.holds(features)]
    return int(2 * targets.sum() - len(targets))


def _label_description_length(labels: np.ndarray) -> float:
    return sum(
        count * math.log2(len(labels) / count) for count in np.bincount(labels) if count
    )


def _passes_mdl_check(
    rule: Rule, features: Features, labels: np.ndarray, mask: np.ndarray
) -> bool:
    """Return whether the rule has a positive margin and saves more bits on the labels than it costs to encode."""
    covered = mask & rule.holds(features)
    saved_bits = (
        _label_description_length(labels[mask])
        - _label_description_length(labels[covered])
        - _label_description_length(labels[mask & ~covered])
    )
    rule_bits = len(rule.conditions) * math.log2(2 * len(features) * mask.sum())
    return saved_bits > rule_bits and _margin(rule, features, labels, mask) > 0


def learn_decision_list(
    features: Features, labels: np.ndarray, seed: int = 0
) -> DecisionList:
    """Learn rules that cover the positive examples in ``labels``. The list is empty if no pattern is found."""
    rng = np.random.default_rng(seed)
    rules = []
    remaining = np.ones(len(labels), dtype=bool)
    failures = 0
    while failures < MAX_ATTEMPTS and labels[remaining].any():
        held_out = remaining & (rng.random(len(labels)) < 1 / 3)
        conditions = _grow_rule(features, labels, remaining & ~held_out)
        prefixes = [
            Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
        ]
        rule = max(
            prefixes,
            key=lambda prefix: _margin(prefix, features, labels, held_out),
            default=None,
        )
        if rule and _passes_mdl_check(rule, features, labels, remaining):
            rules.append(rule)
            remaining = remaining & ~rule.holds(features)
            failures = 0
        else:
            failures += 1
    return DecisionList(tuple(rules))
