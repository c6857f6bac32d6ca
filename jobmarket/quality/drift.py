"""Drift detection for the insert-only warehouse, which keeps only each vacancy's first version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.text import split_list
from jobmarket.ingest import postings as cleaning
from jobmarket.operators.versions import build_version_history

COMPARED_COLUMNS = {
    "title_changed": ["title"],
    "company_changed": ["company"],
    "place_changed": ["country", "location"],
    "salary_changed": ["min_salary", "max_salary", "currency"],
    "skills_changed": ["skills"],
}


def find_stale_vacancies(postings: DataFrame, vacancies: DataFrame) -> DataFrame:
    """Return stored vacancies that differ from their latest posting, flagged by change type."""
    stored = vacancies.select(
        "h_id",
        *(F.struct(*columns).alias(flag) for flag, columns in COMPARED_COLUMNS.items())
    )
    # Join first to avoid cleaning postings that have no stored vacancy.
    refetched = cleaning.latest_versions(postings).join(stored, "h_id")
    change_flags = [
        (~F.struct(*columns).eqNullSafe(F.col(flag))).alias(flag)
        for flag, columns in COMPARED_COLUMNS.items()
    ]
    return (
        cleaning.flatten(refetched, keep=list(COMPARED_COLUMNS))
        .select("h_id", F.col("seq").alias("latest_seq"), *change_flags)
        .where(F.greatest(*COMPARED_COLUMNS))
    )


def build_posting_history(postings: DataFrame) -> DataFrame:
    """Build each vacancy's title and salary history, with the ``seq`` range of each version."""
    flattened = cleaning.flatten(cleaning.get_valid_postings(postings))
    history = build_version_history(
        flattened, "h_id", "seq", ["title", "min_salary", "max_salary", "currency"]
    )
    return history.withColumnsRenamed(
        {"valid_from": "from_seq", "valid_to": "to_seq", "n_observations": "n_fetches"}
    )


def find_skill_list_drift(
    vacancies: DataFrame, skills: DataFrame, links: DataFrame
) -> DataFrame:
    """Return skills that appear in a vacancy's ``skills`` string or its links, but not both.

    A ``;`` inside a name is indistinguishable from the delimiter, so linked names are split too.
    """
    linked_skills = links.join(skills, F.col("skill_id") == F.col("id")).select(
        "h_id", F.col("name").alias("names"), F.lit(False).alias("in_text")
    )
    text_skills = vacancies.select(
        "h_id", F.col("skills").alias("names"), F.lit(True).alias("in_text")
    )
    side = F.when(F.bool_and("in_text"), "text_only").when(
        ~F.bool_or("in_text"), "link_only"
    )
    return (
        text_skills.unionByName(linked_skills)
        .withColumn("skill_name", F.explode(split_list("names")))
        .where(F.col("skill_name") != "")
        .groupBy("h_id", "skill_name")
        .agg(side.alias("side"))
        .where(F.col("side").isNotNull())
        .join(vacancies.select("h_id"), "h_id")
    )
