"""Entity resolution for companies and skills."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.curation.skills import remap_links
from jobmarket.operators.components import connected_components
from jobmarket.operators.joins import broadcast_if_small
from jobmarket.sources.storage import checkpoint


def group_companies(companies: DataFrame, vacancies: DataFrame) -> DataFrame:
    """Return ``(id, group_id, group_size, group_vacancies)`` for each company row.

    Rows are grouped transitively by matching name or website. Each name is linked to the minimum
    name for its website, so a widely shared website adds only one edge per row.
    """
    sites = companies.where(F.col("website") != "").select("name", "website")
    anchors = sites.groupBy("website").agg(F.min("name").alias("anchor"))
    edges = sites.join(broadcast_if_small(anchors), "website").select("name", "anchor")

    members = checkpoint(_add_component_root(companies.select("id", "name"), edges))
    vacancy_counts = vacancies.groupBy(F.col("company").alias("name")).agg(
        F.count("*").alias("n_posted")
    )
    group_stats = (
        members.groupBy("root", "name")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n_rows"))
        .join(vacancy_counts, "name", "left")
        .groupBy("root")
        .agg(
            F.min("first_id").alias("group_id"),
            F.sum("n_rows").alias("group_size"),
            F.coalesce(F.sum("n_posted"), F.lit(0)).alias("group_vacancies"),
        )
    )
    return members.join(broadcast_if_small(group_stats), "root").drop("root", "name")


def group_skill_synonyms(
    skills: DataFrame, links: DataFrame, synonyms: DataFrame
) -> DataFrame:
    """Return ``(id, name, canonical_id, group_size, group_vacancies)`` for each skill.

    ``synonyms`` has two name columns. Matching is symmetric and transitive, including through
    names absent from ``skills``. A vacancy counts once per group, however many members it lists.
    """
    # Window partition size is bounded by the manually maintained synonym list.
    group_window = Window.partitionBy("root")
    group_cols = {
        "canonical_id": F.min("id").over(group_window),
        "group_size": F.count("*").over(group_window),
    }
    grouped_skills = checkpoint(
        _add_component_root(skills, synonyms).withColumns(group_cols)
    )
    merged_links = remap_links(links, grouped_skills)
    vacancy_counts = merged_links.groupBy(
        F.col("skill_id").alias("canonical_id")
    ).count()
    return grouped_skills.join(vacancy_counts, "canonical_id", "left").select(
        "id",
        "name",
        "canonical_id",
        "group_size",
        F.coalesce("count", F.lit(0)).alias("group_vacancies"),
    )


def _add_component_root(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    roots = broadcast_if_small(
        connected_components(edges).withColumnRenamed("node", "name")
    )
    return nodes.join(roots, "name", "left").withColumn(
        "root", F.coalesce("root", "name")
    )
