"""Helpers that prevent an expensive expression from being evaluated more than once per row.

The optimizer inlines a column's expression into every filter and field access that uses it. That is
harmless for arithmetic, but would parse a JSON body or a CSV line dozens of times.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap the value in a single-row generator to prevent inlining. Use with ``withColumn``."""
    return F.explode(F.array(value))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` as a nestable expression that evaluates ``value`` only once."""
    return F.transform(F.array(value), func)[0]
