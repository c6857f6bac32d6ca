"""Skill demand reports: overall, by type, by category, by month and by co-occurring pair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.curation import skills as curation
from jobmarket.functions.dates import month_start
from jobmarket.operators.joins import broadcast_if_small
from jobmarket.operators.pairs import frequent_pairs
from jobmarket.operators.partitions import copartition
from jobmarket.operators.ranking import top_per_key, top_rows
from jobmarket.sources.storage import checkpoint


def mentions(vacancies: DataFrame, skills: DataFrame, links: DataFrame) -> DataFrame:
    """Denormalize vacancy-skill links for tools that cannot join, dropping orphaned links."""
    return (
        links.join(vacancies, "h_id")
        .join(skills, F.col("skill_id") == F.col("id"))
        .select(
            "h_id",
            "skill_id",
            F.col("name").alias("skill_name"),
            "company",
            "publish_date",
        )
    )


def filter_by_type(skills: DataFrame, skill_types: Sequence[str]) -> DataFrame:
    return skills.where(F.col("skill_type").isin(*skill_types))


def count_by_name(linked_skills: DataFrame) -> DataFrame:
    """Count links as ``(name, n)``. A vacancy linked to two ids with the same name counts twice."""
    return linked_skills.groupBy("name").agg(F.sum("n_links").alias("n"))


def rank_top_skills(linked_skills: DataFrame, k: int) -> DataFrame:
    """Return ``(name, n, rank)`` for the ``k`` most frequent skill names, breaking ties by name."""
    return top_rows(count_by_name(linked_skills), [F.desc("n"), "name"], k)


def top_technical(curated_skills: DataFrame, k: int = 15) -> DataFrame:
    return rank_top_skills(filter_by_type(curated_skills, [curation.TECHNICAL]), k)


def top_soft(curated_skills: DataFrame, k: int = 8) -> DataFrame:
    return rank_top_skills(filter_by_type(curated_skills, [curation.SOFT]), k)


def rank_top_raw_skills(skills: DataFrame, links: DataFrame, k: int = 30) -> DataFrame:
    """Return the top ``k`` uncurated skills, with the total number of linked skills on each row."""
    linked_skills = checkpoint(curation.get_linked_skills(skills, links))
    total_skills = linked_skills.select(F.count("*")).scalar()
    return rank_top_skills(linked_skills, k).withColumn("total_skills", total_skills)


def demand_by_type(curated_skills: DataFrame) -> DataFrame:
    return (
        curated_skills.groupBy("skill_type")
        .agg(F.sum("n_links").alias("mentions"), F.count("*").alias("n_skills"))
        .orderBy(F.desc("mentions"), "skill_type")
    )


def rank_top_per_category(
    vacancies: DataFrame, skills: DataFrame, links: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` skill names per ``category_en``, with their share of its vacancies.

    A vacancy counts once per name, even if several of its skills share that name.
    """
    categorized_links = links.join(vacancies.select("h_id", "category_en"), "h_id")
    skill_counts = (
        curation.remap_links(categorized_links, curation.add_canonical_ids(skills))
        .groupBy("category_en", F.col("skill_id").alias("id"))
        .agg(F.count("*").alias("n"))
        .join(skills, "id")
    )
    top_skills = top_per_key(skill_counts, ["category_en"], [F.desc("n"), "name"], k)
    return top_skills.join(
        vacancies.groupBy("category_en").count(), "category_en"
    ).select(
        "category_en", "name", "n", "rank", (F.col("n") / F.col("count")).alias("share")
    )


def compute_monthly_trend(
    vacancies: DataFrame, skills: DataFrame, links: DataFrame
) -> DataFrame:
    """Compute the vacancy count, share and month-over-month change per skill name and month."""
    vacancy_months = vacancies.where(F.col("publish_date").isNotNull()).select(
        "h_id", month_start("publish_date").alias("month")
    )
    skill_window = Window.partitionBy("id").orderBy("month")
    is_consecutive_month = F.lag("month").over(skill_window) == F.add_months(
        "month", -1
    )
    prev_month_count = F.when(
        is_consecutive_month, F.lag("n").over(skill_window)
    ).otherwise(0)
    # Safe to broadcast: one row per calendar month, regardless of the number of vacancies.
    monthly_totals = F.broadcast(vacancy_months.groupBy("month").count())
    links, vacancy_months = copartition("h_id", links, vacancy_months)
    links_with_month = links.join(vacancy_months.hint("merge"), "h_id")
    return (
        curation.remap_links(links_with_month, curation.add_canonical_ids(skills))
        .groupBy(F.col("skill_id").alias("id"), "month")
        .agg(F.count("*").alias("n"))
        .withColumn("change", F.col("n") - prev_month_count)
        .join(skills, "id")
        .join(monthly_totals, "month")
        .select(
            F.col("name").alias("skill_name"),
            "month",
            "n",
            (F.col("n") / F.col("count")).alias("share"),
            "change",
        )
    )


def compute_cooccurrence(
    vacancies: DataFrame, skills: DataFrame, links: DataFrame, min_vacancies: int = 5
) -> DataFrame:
    """Return skill pairs that co-occur in at least ``min_vacancies`` vacancies, with their lift."""
    links, vacancy_ids = copartition(
        "h_id", curation.filter_links_by_skills(links, skills), vacancies.select("h_id")
    )
    valid_links = checkpoint(
        curation.filter_links_by_vacancies(links, vacancy_ids.hint("merge")).distinct()
    )
    pairs = frequent_pairs(
        valid_links.select("h_id", "skill_id").toDF("basket", "item"), min_vacancies
    )
    linked_skills = checkpoint(curation.get_linked_skills(skills, valid_links))
    for side in "ab":
        skill_lookup = linked_skills.select("id", F.struct("name", "n_links")).toDF(
            f"item_{side}", side
        )
        pairs = pairs.join(broadcast_if_small(skill_lookup), f"item_{side}")

    skill_a = F.least("a", "b")
    skill_b = F.greatest("a", "b")
    n_vacancies = F.col("n_baskets").cast("double")
    link_count_product = F.col("a.n_links").cast("double") * F.col("b.n_links")
    return pairs.select(
        skill_a["name"].alias("skill_a"),
        skill_b["name"].alias("skill_b"),
        F.col("n").alias("n_both"),
        skill_a["n_links"].alias("n_a"),
        skill_b["n_links"].alias("n_b"),
        (F.col("n") * n_vacancies / link_count_product).alias("lift"),
    )
