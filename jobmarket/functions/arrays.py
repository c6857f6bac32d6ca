"""Array expressions that run in near-linear time, suitable for very long documents."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression at every reference, and once per element inside a lambda.
    """
    return F.get(F.transform(F.array(value), lambda x: body(x)), 0)


def running_sum(values: Column) -> Column:
    """Return the inclusive cumulative sum of an array."""
    return _prefix_scan(
        values, lambda current, previous: current + F.coalesce(previous, F.lit(0))
    )


def running_max(values: Column) -> Column:
    """Return the inclusive cumulative maximum of an array."""
    return _prefix_scan(values, F.greatest)


def count_at_most(sorted_values: Column, value: Column) -> Column:
    """Count the elements ``<= value`` in an ascending array using binary search."""

    def search_step(count: Column, stride: Column) -> Column:
        can_advance = F.get(sorted_values, count + stride - 1) <= value
        return F.when(can_advance, count + stride).otherwise(count)

    return F.aggregate(
        F.reverse(_doubling_strides(sorted_values)), F.lit(0), search_step
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a Hillis-Steele prefix scan. Appending instead would copy the array per element."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(acc, lambda x, i: combine(x, F.get(acc, i - stride)))

    return let(values, lambda arr: F.aggregate(_doubling_strides(arr), arr, scan_step))


def _doubling_strides(values: Column) -> Column:
    """Return the powers of two (1, 2, 4, ...) up to the array length."""
    exponents = F.sequence(F.lit(0), F.length(F.bin(F.array_size(values))) - 1)
    return F.transform(
        exponents, lambda exponent: F.call_function("shiftleft", F.lit(1), exponent)
    )
