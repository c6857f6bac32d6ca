"""Salary anomaly detection. The reports use all amounts as posted, including anomalies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.curation.vacancies import USD_COLUMNS, convert_salaries
from jobmarket.functions.money import CURATED_POLICY, CurrencyPolicy
from jobmarket.operators.median import medians
from jobmarket.quality.constraints import broken_rules
from jobmarket.reports.salaries import filter_with_salary_bound

MAX_FACTOR = 20


def find_anomalies(
    vacancies: DataFrame,
    policy: CurrencyPolicy = CURATED_POLICY,
    max_factor: float = MAX_FACTOR,
) -> DataFrame:
    """Return one row per vacancy and ``finding``, with the salary as posted.

    The findings are ``swapped_bounds``, ``not_positive``, ``unconvertible_currency``, and
    ``wrong_unit`` for an amount more than ``max_factor`` times above or below the median minimum.
    """
    converted = convert_salaries(filter_with_salary_bound(vacancies), policy)
    median_min_usd = medians(converted, "min_salary_usd").select("median").scalar()
    lower_usd, upper_usd = (
        func(*USD_COLUMNS).cast("double") for func in (F.least, F.greatest)
    )
    is_too_low = (lower_usd > 0) & (lower_usd * max_factor < F.col("typical"))
    findings = broken_rules(
        {
            "swapped_bounds": F.col("min_salary") > F.col("max_salary"),
            "not_positive": F.least("min_salary", "max_salary") <= 0,
            "unconvertible_currency": lower_usd.isNull(),
            "wrong_unit": is_too_low | (upper_usd > F.col("typical") * max_factor),
        }
    )
    return converted.withColumn("typical", median_min_usd).select(
        "h_id",
        F.explode(findings).alias("finding"),
        "min_salary",
        "max_salary",
        "currency",
    )
