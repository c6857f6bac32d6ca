"""Counts of relevant vacancies by category, day and company. Inputs are curated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.functions.dates import day_label, month_start
from jobmarket.functions.ratios import percentage
from jobmarket.operators.ranking import top_rows


def compute_headline_kpis(vacancies: DataFrame) -> DataFrame:
    """Return one row with the vacancy count, company count and minimum salary disclosure rate."""
    return vacancies.agg(
        F.count("*").alias("vacancy_count"),
        F.count_distinct("company").alias("company_count"),
        percentage(F.count("min_salary_usd"), F.count("*"), 2).alias("disclosed_pct"),
    )


def compute_dashboard_totals(vacancies: DataFrame) -> DataFrame:
    """Compute the headline counts for every combination of the month, category and city filters.

    The ``by_`` flags distinguish an unset filter from a null value, such as an unknown month.
    Rows are pre-aggregated by company because the cube expands each into eight grouping sets.
    """
    filters = {"by_month": "month", "by_category": "category_en", "by_city": "city"}
    company_counts = vacancies.groupBy(
        month_start("publish_date").alias("month"),
        "category_en",
        F.col("location").alias("city"),
        "company",
    ).agg(F.count("*").alias("n"), F.count("min_salary_usd").alias("n_disclosed"))
    totals = company_counts.cube(*filters.values()).agg(
        *((F.grouping(column) == 0).alias(flag) for flag, column in filters.items()),
        F.sum("n").alias("vacancy_count"),
        F.count_distinct("company").alias("company_count"),
        F.sum("n_disclosed").alias("disclosed_count"),
    )
    return totals.select(*filters, *totals.drop(*filters).columns)


def category_share(vacancies: DataFrame) -> DataFrame:
    """Return the vacancy count and percentage per English category.

    The dictionary bounds the number of categories, so the unpartitioned window stays small.
    """
    counts = vacancies.groupBy("category_en").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.withColumn("pct", percentage(F.col("n"), total, 1)).orderBy(
        F.desc("n"), "category_en"
    )


def daily_counts(vacancies: DataFrame) -> DataFrame:
    """Count vacancies per day in date order, with an axis label. Null dates are excluded."""
    return (
        vacancies.where(F.col("publish_date").isNotNull())
        .groupBy("publish_date")
        .agg(day_label("publish_date").alias("publish_label"), F.count("*").alias("n"))
        .orderBy("publish_date")
    )


def peak_day(vacancies: DataFrame) -> DataFrame:
    """Return the day with the most vacancies, breaking ties by earliest date."""
    daily = daily_counts(vacancies).select("publish_date", "n")
    return daily.orderBy(F.desc("n"), "publish_date").limit(1)


def top_companies(vacancies: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        vacancies.groupBy("company")
        .agg(F.count("company").alias("n"))
        .where(F.col("n") > 0)
    )
    return top_rows(counts, [F.desc("n"), "company"], k)
