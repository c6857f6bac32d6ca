"""Deterministic ratios that do not depend on partition aggregation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage(part: Column, total: Column, decimals: int) -> Column:
    """Return ``100 * part / total`` for two counts, rounded half-even, or null if ``total`` is 0.

    Uses decimal division because a double cannot represent a rounding tie like 12.35 exactly.
    """
    decimal_pct = F.try_divide(
        (part * 100).cast("decimal(20,0)"), total.cast("decimal(19,0)")
    )
    return F.bround(decimal_pct, decimals).cast("double")


def mean(total: Column, count: Column) -> Column:
    """Divide an exact decimal total by a count, returning a double, or null if the count is 0."""
    return F.try_divide(total.cast("double"), count)
