"""Curation steps for vacancies. No step shuffles as long as the dictionaries are small."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.fields import DEFAULT_COUNTRY
from jobmarket.functions.money import CURATED_POLICY, CurrencyPolicy, salary_range_label
from jobmarket.functions.text import default_if_empty, join_list, split_list
from jobmarket.operators.dictionaries import Dictionary

OTHER_CATEGORY = "Other"
USD_COLUMNS = {"min_salary_usd": "min_salary", "max_salary_usd": "max_salary"}


@dataclass(frozen=True)
class MarketDefaults:
    """Default field values for the job market being analyzed."""

    country: str = DEFAULT_COUNTRY
    city: str = "Tashkent"
    skills: str = "not specified"


def fill_defaults(
    vacancies: DataFrame, defaults: MarketDefaults = MarketDefaults()
) -> DataFrame:
    """Fill missing skills and cities, and overwrite ``country`` as the analysis covers only one."""
    return vacancies.withColumns(
        {
            "skills": default_if_empty("skills", defaults.skills),
            "location": default_if_empty("location", defaults.city),
            "country": F.lit(defaults.country),
        }
    )


def convert_salaries(
    vacancies: DataFrame, policy: CurrencyPolicy = CURATED_POLICY
) -> DataFrame:
    """Add both salary bounds in USD, as exact decimals."""
    return vacancies.withColumns(
        {
            usd_col: policy.to_usd(source_col)
            for usd_col, source_col in USD_COLUMNS.items()
        }
    )


def label_salary_ranges(vacancies: DataFrame) -> DataFrame:
    return vacancies.withColumn("salary_range_usd", salary_range_label(*USD_COLUMNS))


def cast_usd_to_double(vacancies: DataFrame) -> DataFrame:
    """Cast the USD columns to double for output. Apply only after all arithmetic is done."""
    return vacancies.withColumns(
        {usd_col: F.col(usd_col).cast("double") for usd_col in USD_COLUMNS}
    )


def translate_categories(vacancies: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Add ``category_en``. Null and unmapped categories become ``Other``."""
    return dictionary.translate(
        vacancies, "category", into="category_en", default=OTHER_CATEGORY
    )


def translate_skill_lists(vacancies: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Translate each item in ``skills``, preserving order, duplicates and empty items."""
    with_skill_arrays = vacancies.withColumn("skills", split_list("skills"))
    translated = dictionary.translate_list(with_skill_arrays, "skills", key="h_id")
    return translated.withColumn(
        "skills", F.when(F.isnotnull("skills"), join_list("skills"))
    )


def translate_company_names(companies: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Translate company names to match the vacancies, without merging resulting duplicates."""
    return dictionary.translate(companies, "name", into="english").select(
        "id",
        F.col("english").alias("name"),
        "website",
        (F.col("english") != F.col("name")).alias("was_translated"),
    )
