"""Declarative business rules, each with a name, a point value and a condition."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Rule(NamedTuple):
    name: str
    points: int
    applies: Column


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN from (condition, value) pairs. Null conditions are treated as false."""
    first, *rest = cases
    case_expr = F.when(*first)
    for condition, value in rest:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def sum_rule_points(rules: Sequence[Rule]) -> Column:
    """Sum the points of all matching rules."""
    return sum(F.when(rule.applies, rule.points).otherwise(0) for rule in rules)


def first_matching_rule(rules: Sequence[Rule], default: str) -> Column:
    """Return the name of the first matching rule, or `default` if none match."""
    return first_match(((rule.applies, rule.name) for rule in rules), default)
