"""Flags, outcome labels and step functions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def outcome_label(delayed: Column, cancelled: Column) -> Column:
    """Return 2 if cancelled, else the delay flag. Cancellation takes precedence if both are set."""
    return when(cancelled == 1, 2).otherwise(delayed)


def zero_unless(condition: Column, value: Column) -> Column:
    """Return the value if it is non-null and ``condition`` is true, else 0."""
    return coalesce(when(condition, value), lit(0))


def step_function(position: Column, initial, steps: Mapping) -> Column:
    """Return the value of the last step starting at or before ``position``; null for null input."""
    result = when(position.isNull(), None)
    value = initial
    for start in sorted(steps):
        result = result.when(position < start, value)
        value = steps[start]
    return result.otherwise(value)
