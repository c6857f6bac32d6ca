"""Approximate versions of expensive reports, computed with bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.operators.partitions import task_group

# 2**14 registers give distinct counts a standard error of 0.8%; small counts are exact.
HLL_PRECISION = 14
# A KLL sketch of this size has a rank error of about 0.1%.
QUANTILE_SKETCH_SIZE = 4000
# Tracking this many items bounds the frequency error at 0.03% of the total row count.
TRACKED_POSITIONS = 10_000


def salary_percentiles(
    curated: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90)
) -> DataFrame:
    """Count disclosed minimum salaries and estimate their USD percentiles per English category."""
    quantiles = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("sketch"),
        F.lit([percentile / 100 for percentile in percentiles]),
    )
    return (
        curated.where(F.col("min_salary_usd").isNotNull())
        .select(
            "category_en",
            task_group(),
            F.col("min_salary_usd").cast("double").alias("usd"),
        )
        .groupBy("category_en", "task_group")
        .agg(
            F.count("*").alias("n"),
            F.kll_sketch_agg_double("usd", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("category_en")
        .agg(
            F.sum("n").alias("n"),
            *(
                quantiles[index].alias(f"p{percentile}_usd")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def estimate_skill_demand(
    vacancies: DataFrame, skills: DataFrame, links: DataFrame
) -> DataFrame:
    """Count links and estimate companies per skill name without shuffling skill-company pairs."""
    return (
        links.join(vacancies.select("h_id", _company_hash()), "h_id")
        .groupBy(F.col("skill_id").alias("id"))
        .agg(F.count("*").alias("n_links"), _company_sketch().alias("companies"))
        .join(skills, "id")
        .groupBy(F.col("name").alias("skill_name"))
        .agg(
            F.sum("n_links").alias("vacancy_count"),
            F.hll_sketch_estimate(F.hll_union_agg("companies")).alias(
                "approx_companies"
            ),
        )
    )


def active_companies(vacancies: DataFrame, days: int = 30) -> DataFrame:
    """Count vacancies and estimate distinct companies over a trailing window per publish date.

    Each day is sketched once, and only the sketches are replicated across overlapping windows.
    """
    daily_sketches = (
        vacancies.where(F.col("publish_date").isNotNull())
        .select("publish_date", task_group(), _company_hash())
        .groupBy("publish_date", "task_group")
        .agg(F.count("*").alias("n"), _company_sketch().alias("companies"))
        .groupBy("publish_date")
        .agg(F.sum("n").alias("n"), F.hll_union_agg("companies").alias("companies"))
    )
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy(F.date_add("publish_date", "age").alias("publish_date"))
        .agg(
            F.sum("n").alias(f"vacancies_{days}d"),
            F.hll_sketch_estimate(F.hll_union_agg("companies")).alias(
                f"approx_companies_{days}d"
            ),
            F.min("age").alias("youngest"),
        )
        .where(F.col("youngest") == 0)
        .drop("youngest")
    )


def frequent_positions(vacancies: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find positions with at least ``min_share`` of vacancies without shuffling the long tail.

    Counts are approximate, so the threshold is relaxed to 90% of ``min_share``.
    """
    share_threshold = 0.9 * min_share
    max_candidates = math.ceil(1 / (0.8 * min_share))
    max_items_tracked = max(TRACKED_POSITIONS, 40 * max_candidates)
    combine_sql = f"approx_top_k_combine(sketch, {max_items_tracked})"
    top_positions = (
        vacancies.where(F.col("position").isNotNull())
        .select("position", task_group())
        .groupBy("task_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(position, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("n"),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_estimate({combine_sql}, {max_candidates})").alias(
                "leaders"
            ),
            F.sum("n").alias("n_total"),
        )
    )
    return top_positions.select(
        F.inline("leaders").alias("position", "approx_count"), "n_total"
    ).where(F.col("approx_count") >= share_threshold * F.col("n_total"))


def _company_hash() -> Column:
    """Hash company names to eight bytes. This also stops the sketch from ignoring empty strings."""
    return F.when(F.col("company").isNotNull(), F.xxhash64("company")).alias(
        "company_hash"
    )


def _company_sketch() -> Column:
    return F.hll_sketch_agg("company_hash", HLL_PRECISION)
