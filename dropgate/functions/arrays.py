"""Array expression helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, explode, get, shiftright, size


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator for use in ``select`` or ``withColumn``.

    Predicate pushdown inlines projected expressions into the filter, so an expensive column would
    be re-evaluated for every reference. The generator acts as a pushdown barrier.
    """
    return explode(array(expr))


def median_of_sorted(values: Column) -> Column:
    """Return a sorted array's middle value or the mean of its middle two, or null if empty."""
    lower = get(values, shiftright(size(values) - 1, 1))
    upper = get(values, shiftright(size(values), 1))
    return (lower.cast("double") + upper) / 2


def duplicates_of_sorted(values: Column) -> Column:
    """Return the distinct values that occur more than once in a sorted array."""
    return array_distinct(
        F.filter(values, lambda value, i: value == get(values, i - 1))
    )
