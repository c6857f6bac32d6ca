"""Data quality queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from jobmarket.curation.tables import curate_folder
from jobmarket.quality import drift, profile, salaries
from jobmarket.sources.tables import open_folder


def stale_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vacancies that the employer has changed since they were stored."""
    tables = open_folder(spark, data_dir)
    return drift.find_stale_vacancies(tables.postings, tables.vacancies)


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and salary history that the insert-only warehouse does not retain."""
    return drift.build_posting_history(open_folder(spark, data_dir).postings)


def skill_list_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between each vacancy's ``skills`` string and its skill links."""
    tables = open_folder(spark, data_dir)
    return drift.find_skill_list_drift(
        tables.vacancies, tables.skills, tables.vacancy_skill
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count before and after curation."""
    return profile.count_rows_by_stage(curate_folder(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and missing value count of each vacancy column."""
    return profile.count_missing_values(open_folder(spark, data_dir).vacancies)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequencies of the currencies, categories and cities the dictionaries must cover."""
    labelled = curate_folder(spark, data_dir).labelled
    return profile.value_counts(
        labelled, ["currency", "category", "category_en", "location"]
    )


def untranslated_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curated skills whose names still contain Russian letters."""
    return profile.find_untranslated_skills(
        curate_folder(spark, data_dir).second_pass_skills
    )


def untranslated_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count relevant vacancies per company name with Russian letters, pre- and post-translation."""
    curated = curate_folder(spark, data_dir)
    return profile.count_untranslated_companies(
        curated.relevant, curated.dictionaries["company"]
    )


def dictionary_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows matching each dictionary entry. Zero matches may indicate a typo."""
    return profile.count_dictionary_usage(curate_folder(spark, data_dir))


def salary_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find swapped salary bounds, non-positive amounts, wrong units and unknown currencies."""
    return salaries.find_anomalies(open_folder(spark, data_dir).vacancies)
