"""Metric expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator for two counts, rounded half up to three decimals.

    Uses decimal arithmetic because floating-point error can make an exact half round down.
    """
    return F.round(numerator.cast("decimal(19,0)") * 100 / denominator, 3).cast(
        "decimal(10,3)"
    )


def count_if_nullable(condition: Column) -> Column:
    """Count the rows matching the condition. Unlike `count_if`, returns null for empty input."""
    return F.sum(when(condition, 1).otherwise(0))
