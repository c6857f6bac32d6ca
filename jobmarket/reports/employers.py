"""Employer hiring reports. Inputs are the uncurated warehouse tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.functions.text import null_if_empty
from jobmarket.operators.ranking import most_frequent

REPOST_GAP_DAYS = 30


def with_website(vacancies: DataFrame, companies: DataFrame) -> DataFrame:
    """Left join ``website`` on company name, giving one row per vacancy and distinct website."""
    websites = companies.select(F.col("name").alias("company"), "website").distinct()
    return vacancies.join(websites, "company", "left").select(
        *vacancies.columns, "website"
    )


def build_hiring_profiles(
    vacancies: DataFrame, skills: DataFrame, links: DataFrame
) -> DataFrame:
    """Summarize each company's vacancies, salary disclosure, cities, and top category and skill."""
    company_vacancies = vacancies.where(F.col("company").isNotNull())
    vacancy_stats = company_vacancies.groupBy("company").agg(
        F.count("*").alias("n_vacancies"),
        F.count(F.coalesce("min_salary", "max_salary")).alias("n_with_salary"),
        F.count_distinct(null_if_empty("location")).alias("n_cities"),
    )
    top_categories = (
        company_vacancies.where(F.col("category").isNotNull())
        .groupBy("company", "category")
        .count()
        .groupBy("company")
        .agg(most_frequent("category", "count").alias("top_category"))
    )
    skill_stats = (
        links.join(company_vacancies, "h_id")
        .groupBy("company", F.col("skill_id").alias("id"))
        .count()
        .join(skills, "id")
        .groupBy("company")
        .agg(
            F.count("*").alias("n_skills"),
            most_frequent("name", "count").alias("top_skill"),
        )
    )
    profiles = vacancy_stats.join(top_categories, "company", "left").join(
        skill_stats, "company", "left"
    )
    return profiles.fillna({"n_skills": 0})


def find_reposts(
    vacancies: DataFrame, max_gap_days: int = REPOST_GAP_DAYS
) -> DataFrame:
    """Find series of two or more vacancies for the same job with no gap above ``max_gap_days``.

    A job is keyed by company, position, country and location. Vacancies are pre-aggregated by day,
    so each window partition has at most one row per date regardless of posting volume.
    """
    job_keys = ["company", "position", "country", "location"]
    daily_counts = (
        vacancies.dropna(subset=["company", "position", "publish_date"])
        .groupBy(*job_keys, "publish_date")
        .agg(F.min("h_id").alias("h_id"), F.count("*").alias("n"))
    )
    job_window = Window.partitionBy(*job_keys).orderBy("publish_date")
    gap_days = F.datediff("publish_date", F.lag("publish_date").over(job_window))
    return (
        daily_counts.withColumn("breaks_off", gap_days > max_gap_days)
        .withColumn("series", F.count_if("breaks_off").over(job_window))
        .groupBy(*job_keys, "series")
        .agg(
            F.min_by("h_id", "publish_date").alias("first_h_id"),
            F.sum("n").alias("n_vacancies"),
            F.min("publish_date").alias("first_posted"),
            F.max("publish_date").alias("last_posted"),
        )
        .where(F.col("n_vacancies") > 1)
        .select(
            "first_h_id",
            "company",
            "position",
            "n_vacancies",
            "first_posted",
            "last_posted",
        )
    )
