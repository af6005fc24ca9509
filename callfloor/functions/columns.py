"""Shared helpers for building column expressions."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def holds(condition: Column) -> Column:
    """Treat a null condition as false, so it can be safely negated and counted."""
    return condition.eqNullSafe(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false for empty input."""
    return reduce(or_, conditions, F.lit(False))


def first_matching_label(
    conditions: Mapping[Any, Column], otherwise: Any = None
) -> Column:
    """Return the first label whose condition is true, falling back to ``otherwise``."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matching_labels(conditions: Mapping[Any, Column]) -> Column:
    """Return an array of the labels whose conditions are true, in input order."""
    return F.array_compact(
        F.array(*[F.when(condition, label) for label, condition in conditions.items()])
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def total(column: ColumnLike, where: Column | None = None) -> Column:
    """Sum a column with an optional row filter, returning 0 instead of null if there are no values."""
    values = as_column(column) if where is None else F.when(where, as_column(column))
    return F.coalesce(F.sum(values), F.lit(0))


def safe_ratio(
    numerator: ColumnLike, denominator: ColumnLike, scale: int = 1
) -> Column:
    """Return ``scale * numerator / denominator``, or null if the denominator is zero.

    Scaling before dividing avoids a second rounding step, so equal fractions produce equal doubles
    and a value exactly on a threshold compares equal to it.
    """
    return F.try_divide(as_column(numerator) * scale, as_column(denominator))
