"""Train and apply the models on the tables stored in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from jobmarket.models import classifiers, positions, salary
from jobmarket.sources.tables import open_folder


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every vacancy, as an alternative to the ``Other`` fallback."""
    return classifiers.predict_categories(open_folder(spark, data_dir).vacancies)


def predict_skill_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a type for every skill, instead of defaulting unlisted skills to technical."""
    tables = open_folder(spark, data_dir)
    return classifiers.predict_skill_types(tables.skills, tables.skill_taxonomy)


def estimate_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the minimum salary in USD for every vacancy."""
    return salary.estimate_min_salaries(open_folder(spark, data_dir).vacancies)


def learn_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a standard position to every vacancy with a recognized title, in any language."""
    return positions.standardize_positions(open_folder(spark, data_dir).vacancies)


def predict_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the standard position of every vacancy, training on manually labeled titles."""
    tables = open_folder(spark, data_dir)
    return classifiers.predict_positions(tables.vacancies, tables.title_labels)
