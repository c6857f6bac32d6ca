"""Salary reports. A salary is *disclosed* if its minimum can be converted to USD."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.curation.vacancies import (
    USD_COLUMNS,
    cast_usd_to_double,
    label_salary_ranges,
)
from jobmarket.functions.money import CURATED_POLICY, POLICIES, CurrencyPolicy
from jobmarket.functions.ratios import mean, percentage
from jobmarket.operators.as_of import join_as_of
from jobmarket.operators.median import medians
from jobmarket.operators.ordering import number_rows
from jobmarket.operators.partitions import copartition


def filter_disclosed(curated: DataFrame) -> DataFrame:
    return curated.where(F.col("min_salary_usd").isNotNull())


def disclosure(curated: DataFrame) -> DataFrame:
    """Return the vacancy count and percentage for each of the two salary disclosure statuses."""
    counts = curated.agg(
        F.count("*").alias("total"),
        F.count("min_salary_usd").alias("Disclosed"),
        (F.count("*") - F.count("min_salary_usd")).alias("Not Disclosed"),
    )
    return counts.unpivot("total", None, "status", "n").select(
        "status", "n", percentage(F.col("n"), F.col("total"), 1).alias("pct")
    )


def summary(curated: DataFrame) -> DataFrame:
    """Summarize disclosed salaries in one row: count, exact median of each bound, and range."""
    bounds = filter_disclosed(curated).unpivot([], list(USD_COLUMNS), "bound", "usd")

    def get_bound_stat(stat_name: str, bound: str) -> Column:
        return F.max(F.when(F.col("bound") == bound, F.col(stat_name)))

    return medians(bounds, "usd", by=["bound"]).agg(
        F.coalesce(get_bound_stat("n_values", "min_salary_usd"), F.lit(0)).alias(
            "n_disclosed"
        ),
        get_bound_stat("median", "min_salary_usd").alias("median_min_usd"),
        get_bound_stat("median", "max_salary_usd").alias("median_max_usd"),
        get_bound_stat("lowest", "min_salary_usd")
        .cast("double")
        .alias("lowest_min_usd"),
        get_bound_stat("highest", "max_salary_usd")
        .cast("double")
        .alias("highest_max_usd"),
    )


def ladder(curated: DataFrame) -> DataFrame:
    """Rank disclosed salaries by ascending minimum. ``upper_usd`` is the top of each chart bar."""
    display_columns = ["company", "category_en", *USD_COLUMNS]
    disclosed = filter_disclosed(curated).select("h_id", *display_columns)
    ranked = number_rows(disclosed, ["min_salary_usd", "h_id"], "rank")
    return cast_usd_to_double(label_salary_ranges(ranked)).select(
        "h_id",
        "rank",
        *display_columns,
        F.coalesce("max_salary_usd", "min_salary_usd").alias("upper_usd"),
        "salary_range_usd",
    )


def compute_median_by_skill(
    vacancies: DataFrame,
    skills: DataFrame,
    links: DataFrame,
    policy: CurrencyPolicy = CURATED_POLICY,
) -> DataFrame:
    """Compute each skill's exact median minimum USD salary and its ratio to the market median."""
    min_salaries = vacancies.select("h_id", policy.to_usd("min_salary").alias("usd"))
    market_median = medians(min_salaries, "usd").select("median").scalar()
    links, min_salaries = copartition("h_id", links, min_salaries)
    return (
        medians(
            links.join(min_salaries.hint("merge"), "h_id").distinct(),
            "usd",
            by=["skill_id"],
        )
        .where(F.col("n_values") > 0)
        .join(skills, F.col("skill_id") == F.col("id"))
        .select(
            F.col("name").alias("skill_name"),
            F.col("n_rows").alias("n_vacancies"),
            F.col("n_values").alias("n_disclosed"),
            F.col("median").alias("median_min_usd"),
            F.try_divide("median", market_median).alias("pay_ratio"),
        )
    )


def convert_per_policy(
    vacancies: DataFrame, policies: Sequence[CurrencyPolicy] = POLICIES
) -> DataFrame:
    """Return one row per vacancy and ``policy``, with both bounds in USD as exact decimals."""
    conversions = (
        F.struct(
            F.lit(policy.name).alias("policy"),
            *(
                policy.to_usd(bound).alias(usd_col)
                for usd_col, bound in USD_COLUMNS.items()
            ),
        )
        for policy in policies
    )
    return vacancies.select("h_id", "currency", F.inline(F.array(*conversions)))


def compare_policies(
    vacancies: DataFrame, policies: Sequence[CurrencyPolicy] = POLICIES
) -> DataFrame:
    """Return the count and mean of converted minimum salaries per policy and currency."""
    n_converted = F.count("min_salary_usd")
    return (
        convert_per_policy(vacancies.where(F.col("min_salary").isNotNull()), policies)
        .groupBy("policy", "currency")
        .agg(
            F.count("*").alias("n_amounts"),
            n_converted.alias("n_converted"),
            mean(F.sum("min_salary_usd"), n_converted).alias("avg_min_usd"),
        )
    )


def filter_with_salary_bound(vacancies: DataFrame) -> DataFrame:
    return vacancies.where(
        F.col("min_salary").isNotNull() | F.col("max_salary").isNotNull()
    )


def convert_at_dated_rates(vacancies: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert salaries to USD at the latest rate as of the publish date, regardless of its age."""
    is_usd = F.col("currency") == "USD"
    with_rates = join_as_of(
        filter_with_salary_bound(vacancies),
        rates.where(~is_usd),
        "currency",
        "publish_date",
        "valid_from",
    )
    rate = F.when(is_usd, F.lit(1).cast("decimal(1,0)")).otherwise(
        F.col("usd_per_unit")
    )
    return with_rates.select(
        "h_id",
        "currency",
        F.col("valid_from").alias("rate_date"),
        *(
            (F.col(bound) * rate).cast("double").alias(usd_col)
            for usd_col, bound in USD_COLUMNS.items()
        ),
    )
