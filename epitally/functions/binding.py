"""Helpers for evaluating an expensive expression only once per row.

The optimizer inlines an expression wherever its result is used: into every pushed-down filter, and into
the body of a higher-order array function, where it is re-evaluated for each element.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so that downstream filters read the resulting column instead of recomputing it.

    The result is a single-row generator, so it must be a top-level expression in ``withColumn`` or ``select``.
    """
    return explode(array(expr))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(expr)`` as one expression that evaluates ``expr`` once, however often ``body`` references it."""
    return transform(array(expr), lambda bound: body(bound))[0]
