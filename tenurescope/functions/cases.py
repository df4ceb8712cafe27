"""Helpers for building CASE WHEN expressions from Python collections."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first (condition, value) pair whose condition is true."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def translate(column: Column, mapping: Mapping, default: object = None) -> Column:
    """Map values through a constant lookup. Unmapped values and nulls return the default."""
    return first_match(
        ((column == key, value) for key, value in mapping.items()), default
    )


def right_closed_bin(
    column: Column, edges: Sequence[float], labels: Sequence
) -> Column:
    """Return the label of the (low, high] bin containing the value, or null if out of range."""
    bins = zip(edges[:-1], edges[1:], labels, strict=True)
    return first_match(
        ((column > low) & (column <= high), label) for low, high, label in bins
    )


def holds(condition: Column | str) -> Column:
    """Return the condition with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def indicator(condition: Column | str) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return holds(condition).cast("int")
