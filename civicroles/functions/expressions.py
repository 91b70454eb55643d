"""Helpers for composing Column expressions."""

import json
from collections.abc import Callable, Iterable
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, from_json, lit, transform, when

ColumnOrName = Column | str


def constant(value: list | dict, data_type: str) -> Column:
    """Encode a list or dict as a single literal, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating an expensive ``value`` only once even if ``body`` reuses it."""
    return transform(array(value), body)[0]


def holds(condition: ColumnOrName) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return _combine_balanced(or_, list(conditions) or [lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are none."""
    return _combine_balanced(and_, list(conditions) or [lit(True)])


def first_match(
    branches: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN that returns the first matching branch's value without evaluating later branches."""
    case_expr = None
    for condition, value in branches:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def _combine_balanced(
    operator: Callable[[Column, Column], Column], conditions: list[Column]
) -> Column:
    """Combine conditions into a balanced tree, since chaining a thousand would overflow the JVM stack."""
    if len(conditions) == 1:
        return conditions[0]
    middle = len(conditions) // 2
    return operator(
        _combine_balanced(operator, conditions[:middle]),
        _combine_balanced(operator, conditions[middle:]),
    )
