"""General-purpose column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Evaluate `value` once per row, however often it is referenced downstream. Select it as a separate column.

    Predicate pushdown inlines a projected expression into the filter, so a JSON parse would be repeated for
    every reference. Spark never pushes a filter below the generator that produces the column.
    """
    return F.explode_outer(F.array(value))


def first_failure_reason(checks: dict[str, Column]) -> Column:
    """Return the name of the first failure condition that is true, or null if none is."""
    return F.coalesce(*(F.when(failed, reason) for reason, failed in checks.items()))


def to_one_decimal(value: Column) -> Column:
    """Round half to even at one decimal place. Floating-point error is removed first so it cannot break ties."""
    return F.bround(F.round(value, 9), 1)
