"""Helpers for combining boolean column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, isnull, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Return the logical OR of the conditions, or false if there are none."""
    return reduce(or_, conditions, lit(False))


def any_null(columns: Iterable[str]) -> Column:
    """Return whether any of the columns is null."""
    return any_of(isnull(column) for column in columns)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the conditions that are true."""
    names = [when(condition, name) for name, condition in conditions.items()]
    return array_compact(array(*names))


def first_true_condition_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return coalesce(*[when(condition, name) for name, condition in conditions.items()])
