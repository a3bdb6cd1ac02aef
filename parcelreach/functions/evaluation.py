"""Evaluate an expensive expression once. Catalyst otherwise inlines it into every filter and branch that uses it."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def expand_struct_once(struct: Column) -> Column:
    """Expand a struct into columns for a ``select``, using a generator because Catalyst never inlines generators."""
    return F.inline(F.array(struct))


def evaluate_columns_once(**columns: Column) -> Column:
    """Evaluate each named column once, using ``expand_struct_once``."""
    return expand_struct_once(
        F.struct(*(column.alias(name) for name, column in columns.items()))
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` as one expression that evaluates ``value`` once, however often it is referenced."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)
