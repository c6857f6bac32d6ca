"""Table profiling and dictionary coverage checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from jobmarket.curation.tables import CuratedTables
from jobmarket.curation.vacancies import fill_defaults, translate_categories
from jobmarket.functions.text import has_russian_letter, null_if_empty
from jobmarket.operators.dictionaries import Dictionary
from jobmarket.operators.ordering import with_running_total
from jobmarket.operators.stacking import union_with_label, union_all
from jobmarket.schemas import WAREHOUSE_TABLES

# Maps each dictionary name to the vacancy column used as its lookup key.
VACANCY_LOOKUPS = {
    "category": "category",
    "category_allow": "category_en",
    "city": "location",
    "company": "company",
}


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    counts = {name: df.agg(F.count("*").alias("n_rows")) for name, df in tables.items()}
    return union_with_label(counts, "table_name")


def count_rows_by_stage(curated: CuratedTables) -> DataFrame:
    """Return ``(stage, table_name, n_rows)`` for the five ``base`` and three ``curated`` tables."""
    base_counts = row_counts(curated.base.by_name(WAREHOUSE_TABLES))
    skill_and_link_counts = curated.first_pass_skills.agg(
        F.count("*").alias("skills"),
        F.coalesce(F.sum("n_links"), F.lit(0)).alias("vacancy_skill"),
    ).unpivot([], None, "table_name", "n_rows")
    vacancy_counts = row_counts({"vacancies": curated.relevant})
    return union_with_label(
        {
            "base": base_counts,
            "curated": vacancy_counts.unionByName(skill_and_link_counts),
        },
        "stage",
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return each column's type and null counts in a single pass. Empty strings count as null."""
    column_stats = []
    for field in df.schema:
        is_string = isinstance(field.dataType, StringType)
        non_null_count = F.count(null_if_empty(field.name) if is_string else field.name)
        column_stats.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                (F.count("*") - non_null_count).alias("nulls"),
                non_null_count.alias("non_nulls"),
            )
        )
    return df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline_outer("columns")
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the non-null values in each given string column and rank them by frequency."""
    counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n"))
    )
    ranked = with_running_total(
        counts, F.lit(1), [F.desc("n"), "value"], within=["column_name"]
    )
    return ranked.select(*counts.columns, F.col("running_total").alias("rank"))


def find_untranslated_skills(skills: DataFrame) -> DataFrame:
    """Return skills whose name contains a Russian letter, even a single homoglyph in Latin text."""
    return skills.where(has_russian_letter("name"))


def count_untranslated_companies(
    vacancies: DataFrame, dictionary: Dictionary
) -> DataFrame:
    """Count vacancies per company name with Russian letters, before and after translation."""
    counts = vacancies.groupBy(F.col("company").alias("before")).count()
    return (
        dictionary.translate(counts, "before", into="after")
        .unpivot("count", ["before", "after"], "stage", "company")
        .where(has_russian_letter("company"))
        .groupBy("stage", "company")
        .agg(F.sum("count").alias("n_vacancies"))
    )


def count_dictionary_usage(curated: CuratedTables) -> DataFrame:
    """Count the stored vacancies or skills matching each dictionary entry, as ``n_uses``."""
    filled = fill_defaults(curated.base.vacancies, curated.defaults)
    vacancies = translate_categories(filled, curated.dictionaries["category"])
    lookup_keys = union_all(
        df.select(*columns.values())
        .toDF(*columns)
        .unpivot([], None, "dictionary", "source")
        for df, columns in (
            (vacancies, VACANCY_LOOKUPS),
            (curated.base.skills, {"skill_pass1": "name"}),
            (curated.first_pass_names, {"skill_pass2": "name"}),
        )
    )
    usage_counts = lookup_keys.groupBy("dictionary", "source").agg(
        F.count("*").alias("n_uses")
    )
    return curated.hand_kept.dictionaries.join(
        usage_counts, ["dictionary", "source"], "left"
    ).fillna(0)
