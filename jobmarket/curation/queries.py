"""Queries that expose each curation step for the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.curation import identities, skills, vacancies
from jobmarket.curation.tables import curate_folder
from jobmarket.functions.dates import day_label
from jobmarket.sources.tables import open_folder


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored vacancies with missing skills and cities filled in."""
    return vacancies.fill_defaults(open_folder(spark, data_dir).vacancies)


def salaries_usd_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each vacancy's salary bounds to USD at the curated rates, rounded to cents."""
    converted = vacancies.convert_salaries(open_folder(spark, data_dir).vacancies)
    usd_salaries = converted.select("h_id", "currency", *vacancies.USD_COLUMNS)
    return vacancies.cast_usd_to_double(usd_salaries)


def salary_range_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each vacancy's salary range as a tooltip label in whole dollars."""
    converted = vacancies.convert_salaries(open_folder(spark, data_dir).vacancies)
    return vacancies.label_salary_ranges(converted).select("h_id", "salary_range_usd")


def translate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vacancy's original category and its English translation."""
    return curate_folder(spark, data_dir).labelled.select(
        "h_id", "category", "category_en"
    )


def translate_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each vacancy's city to English where a dictionary entry exists."""
    return curate_folder(spark, data_dir).labelled.select("h_id", "location")


def relevant_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vacancies whose English category is on the analysis allowlist."""
    return curate_folder(spark, data_dir).relevant.select(
        "h_id", "title", "category_en"
    )


def translate_skill_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each item in the skill list of every relevant vacancy."""
    return curate_folder(spark, data_dir).vacancies.select("h_id", "skills")


def date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each relevant vacancy's publish date and its chart label."""
    relevant = curate_folder(spark, data_dir).relevant
    return relevant.select(
        "h_id", "publish_date", day_label("publish_date").alias("publish_label")
    )


def translate_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate the names in the company table to match the curated vacancies."""
    curated = curate_folder(spark, data_dir)
    dictionary = curated.dictionaries["company"]
    return vacancies.translate_company_names(curated.base.companies, dictionary)


def translate_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored skill with its name after both translation passes."""
    return curate_folder(spark, data_dir).final_names


def classify_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored skill with its translated name and taxonomy type."""
    curated = curate_folder(spark, data_dir)
    return skills.classify(curated.final_names, curated.hand_kept.skill_taxonomy)


def merge_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stored skill to its canonical id after the first translation pass."""
    return skills.add_canonical_ids(curate_folder(spark, data_dir).first_pass_names)


def remap_skill_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap all stored links to canonical skill ids."""
    links = open_folder(spark, data_dir).vacancy_skill
    return skills.remap_links(links, merge_synonyms(spark, data_dir))


def prune_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored links of relevant vacancies, before any skills are merged."""
    curated = curate_folder(spark, data_dir)
    return skills.filter_links_by_vacancies(
        curated.base.vacancy_skill, curated.relevant
    )


def prune_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged skills linked to relevant vacancies (the input to the second pass)."""
    return curate_folder(spark, data_dir).first_pass_skills


def company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group company rows that refer to the same employer and count vacancies per group."""
    tables = open_folder(spark, data_dir)
    return identities.group_companies(tables.companies, tables.vacancies)


def skill_synonym_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group skills that are synonyms in either translation pass and count vacancies per group."""
    tables = open_folder(spark, data_dir)
    entries = tables.dictionaries.where(
        F.col("dictionary").isin("skill_pass1", "skill_pass2")
    )
    synonyms = entries.select("source", "target")
    return identities.group_skill_synonyms(
        tables.skills, tables.vacancy_skill, synonyms
    )
