"""As-of join of rows to the quote in effect on their date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(
    df: DataFrame, quotes: DataFrame, key: str, date_col: str, valid_from_col: str
) -> DataFrame:
    """Left join each row to the latest quote for its key on or before its date.

    ``quotes`` must have at most one row per key and day. Quotes are binned by the months in which
    they are valid, so a row is compared with one month's quotes rather than its key's full history,
    and ``df`` is never sorted or grouped by the low-cardinality key alone.
    """
    max_quote_date = quotes.select(F.max(valid_from_col)).scalar()
    next_valid_from = F.lead(valid_from_col).over(
        Window.partitionBy(key).orderBy(valid_from_col)
    )
    months = F.sequence(_month_number(valid_from_col), _month_number("_until"))
    validity_periods = (
        quotes.withColumn("_next", next_valid_from)
        .withColumn("_until", F.coalesce(F.date_sub("_next", 1), max_quote_date))
        .withColumn("_month", F.explode(months))
        .withColumnRenamed(key, "_key")
    )

    # Nothing changes after the latest quote date overall, so clamp later dates to it.
    clamped_df = df.withColumn(
        "_day", F.when(F.col(date_col).isNotNull(), F.least(date_col, max_quote_date))
    )
    join_condition = (
        (F.col(key) == F.col("_key"))
        & (_month_number("_day") == F.col("_month"))
        & F.col("_day").between(F.col(valid_from_col), F.col("_until"))
    )
    return clamped_df.join(validity_periods, join_condition, "left").drop(
        "_key", "_next", "_until", "_month", "_day"
    )


def _month_number(date_col: str) -> Column:
    return F.year(date_col) * 12 + F.month(date_col)
