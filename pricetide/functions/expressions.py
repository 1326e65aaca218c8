"""Helpers for building conditional expressions and avoiding repeated evaluation."""

from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, evaluated in order."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def switch(
    column: Column | str, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up the column's value in `mapping`, falling back to `default`."""
    column = F.col(column) if isinstance(column, str) else column
    return case_when(
        ((column == key, value) for key, value in mapping.items()), default
    )


def all_not_null(*columns: str) -> Column:
    """Check whether all of the columns are non-null."""
    return F.expr(" and ".join(f"{column} is not null" for column in columns))


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once regardless of how often it is referenced.

    Otherwise nested parsing expressions grow exponentially and generate methods too large for the
    JIT compiler.
    """
    return F.get(F.transform(F.array(value), body), 0)


def evaluate_once(value: Column) -> Column:
    """Wrap the value in a generator so that filters reuse it instead of recomputing it."""
    return F.explode(F.array(value))
