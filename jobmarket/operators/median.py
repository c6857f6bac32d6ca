"""Exact medians. Spark's built-in ``median`` holds all distinct values of a group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.operators.ordering import with_running_total


def medians(rows: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows``, non-null ``n_values``, ``lowest``, ``median`` and ``highest`` per group.

    Counts each distinct value, then uses the cumulative counts to find the values at the two
    middle positions. The median is their mean, as a double.
    """
    frequencies = rows.groupBy(*by, value).agg(
        F.count("*").alias("_rows"), F.count(value).alias("_values")
    )
    cumulative_count = F.col("running_total")

    def value_at(position: Column) -> Column:
        covers_position = (cumulative_count - F.col("_values") < position) & (
            position <= cumulative_count
        )
        return F.max(F.when(covers_position, F.col(value)))

    middle_sum = value_at(F.expr("(total + 1) div 2")) + value_at(
        F.expr("total div 2 + 1")
    )
    return (
        with_running_total(frequencies, "_values", [value], within=by)
        .groupBy(*by)
        .agg(
            F.sum("_rows").alias("n_rows"),
            F.sum("_values").alias("n_values"),
            F.min(value).alias("lowest"),
            (middle_sum.cast("double") / 2).alias("median"),
            F.max(value).alias("highest"),
        )
    )
