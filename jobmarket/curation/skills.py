"""Curation steps for skills and vacancy-skill links.

The link table is the largest and can be heavily skewed by skill. Links are therefore shuffled
only by vacancy, and are aggregated before being joined to the skills table.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.operators.joins import broadcast_if_small

# In order of precedence, for names listed under multiple types.
TECHNICAL, SOFT, LANGUAGE = SKILL_TYPES = ("Technical", "Soft", "Language")


def deduplicate_skills(skills: DataFrame) -> DataFrame:
    """Return one ``(id, name)`` row per name, keeping the lowest id."""
    return skills.groupBy("name").agg(F.min("id").alias("id")).select("id", "name")


def add_canonical_ids(skills: DataFrame) -> DataFrame:
    """Add ``canonical_id``, the lowest id among skills with the same name.

    Stored names are unique, so a window partition holds only the skills that translate to its name.
    """
    return skills.withColumn(
        "canonical_id", F.min("id").over(Window.partitionBy("name"))
    )


def remap_links(links: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Remap each link's ``skill_id`` to its ``canonical_id`` and deduplicate the result.

    The join includes only skills whose id changes, which keeps the lookup small.
    """
    changed_ids = id_mapping.where(F.col("id") != F.col("canonical_id"))
    id_lookup = broadcast_if_small(
        changed_ids.select(F.col("id").alias("skill_id"), "canonical_id")
    )
    return (
        links.join(id_lookup, "skill_id", "left")
        .withColumn("skill_id", F.coalesce("canonical_id", "skill_id"))
        .select(links.columns)
        .distinct()
    )


def resolve_links(links: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Remap links like ``remap_links``, dropping links to unknown skills in the same pass."""
    id_lookup = broadcast_if_small(
        id_mapping.select(F.col("id").alias("skill_id"), "canonical_id")
    )
    resolved = links.join(id_lookup, "skill_id").withColumn(
        "skill_id", F.col("canonical_id")
    )
    return resolved.select(links.columns).distinct()


def filter_links_by_vacancies(links: DataFrame, vacancies: DataFrame) -> DataFrame:
    """Keep links that reference one of the given vacancies."""
    return links.join(vacancies.select("h_id"), "h_id", "semi")


def filter_links_by_skills(links: DataFrame, skills: DataFrame) -> DataFrame:
    """Keep links to the given skills by anti-joining against the small set of orphaned ids."""
    valid_ids = skills.select(F.col("id").alias("skill_id"))
    orphaned_ids = (
        links.select("skill_id").distinct().join(valid_ids, "skill_id", "anti")
    )
    return links.join(broadcast_if_small(orphaned_ids), "skill_id", "anti").select(
        links.columns
    )


def get_linked_skills(skills: DataFrame, links: DataFrame) -> DataFrame:
    """Return skills that have at least one link, with the link count as ``n_links``."""
    link_counts = links.groupBy(F.col("skill_id").alias("id")).agg(
        F.count("*").alias("n_links")
    )
    return skills.join(link_counts, "id")


def classify(
    skills: DataFrame, taxonomy: DataFrame, default: str | None = TECHNICAL
) -> DataFrame:
    """Add ``skill_type`` by looking up each name in the taxonomy, falling back to ``default``."""
    types = F.lit(list(SKILL_TYPES))
    precedence = F.nullif(F.array_position(types, F.col("skill_type")), F.lit(0)).cast(
        "int"
    )
    type_lookup = taxonomy.groupBy("name").agg(
        F.element_at(types, F.min(precedence)).alias("listed")
    )
    return skills.join(type_lookup, "name", "left").select(
        *skills.columns, F.coalesce("listed", F.lit(default)).alias("skill_type")
    )
