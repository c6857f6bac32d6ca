"""Report entry points that query the tables stored in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.curation.skills import LANGUAGE, SOFT, get_linked_skills
from jobmarket.curation.tables import curate_folder
from jobmarket.curation.vacancies import USD_COLUMNS, cast_usd_to_double
from jobmarket.functions.money import EXTREMES_POLICY, LENIENT_POLICY, STRICT_POLICY
from jobmarket.ingest.areas import get_latest_areas
from jobmarket.reports import employers, estimates, market, places, salaries, skills
from jobmarket.reports.views import evaluate_view
from jobmarket.sources.tables import open_folder


def vw_vacancies_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all vacancies with their salary bounds converted to USD."""
    return evaluate_view("vw_vacancies_full", open_folder(spark, data_dir))


def vw_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vacancies and distinct companies per skill."""
    return evaluate_view("vw_skill_demand", open_folder(spark, data_dir))


def vw_salary_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, lowest and highest USD salaries per category."""
    return evaluate_view("vw_salary_by_category", open_folder(spark, data_dir))


def vw_daily_posting_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vacancies and hiring companies per day, with a running total of vacancies."""
    return evaluate_view("vw_daily_posting_trend", open_folder(spark, data_dir))


def vw_top_hiring_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's website, vacancy count, posting date range and mean maximum salary."""
    return evaluate_view("vw_top_hiring_companies", open_folder(spark, data_dir))


def vw_location_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vacancy count, company count and mean minimum salary per location."""
    return evaluate_view("vw_location_heatmap", open_folder(spark, data_dir))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relevant vacancy count, company count and salary disclosure percentage."""
    return market.compute_headline_kpis(curate_folder(spark, data_dir).in_english)


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline counts as a cube over month, category and city."""
    return market.compute_dashboard_totals(curate_folder(spark, data_dir).in_english)


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of relevant vacancies per English category."""
    return market.category_share(curate_folder(spark, data_dir).relevant)


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count relevant vacancies per day."""
    return market.daily_counts(curate_folder(spark, data_dir).relevant)


def peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publish date with the most relevant vacancies."""
    return market.peak_day(curate_folder(spark, data_dir).relevant)


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 companies by relevant vacancy count, using their English names."""
    return market.top_companies(curate_folder(spark, data_dir).in_english)


def disclosed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relevant vacancies that disclose a salary."""
    disclosed = cast_usd_to_double(
        salaries.filter_disclosed(curate_folder(spark, data_dir).vacancies)
    )
    return disclosed.select(
        "h_id", "company", "category_en", *USD_COLUMNS, "salary_range_usd"
    )


def salary_disclosure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count relevant vacancies with and without a disclosed salary."""
    return salaries.disclosure(curate_folder(spark, data_dir).relevant)


def salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact medians and the range of disclosed salaries."""
    return salaries.summary(curate_folder(spark, data_dir).relevant)


def salary_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all disclosed salaries by their minimum."""
    return salaries.ladder(curate_folder(spark, data_dir).in_english)


def salary_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill's median minimum salary and its ratio to the market median."""
    tables = open_folder(spark, data_dir)
    return salaries.compute_median_by_skill(
        tables.vacancies, tables.skills, tables.vacancy_skill
    )


def salaries_usd_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each posted salary to USD under the three currency policies used by the views."""
    with_salary = salaries.filter_with_salary_bound(
        open_folder(spark, data_dir).vacancies
    )
    return cast_usd_to_double(
        salaries.convert_per_policy(
            with_salary, [LENIENT_POLICY, EXTREMES_POLICY, STRICT_POLICY]
        )
    )


def currency_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of the currency policies used by the views and the analysis."""
    return salaries.compare_policies(open_folder(spark, data_dir).vacancies)


def salaries_at_dated_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert salaries to USD using the exchange rate as of the publish date."""
    tables = open_folder(spark, data_dir)
    return salaries.convert_at_dated_rates(tables.vacancies, tables.currency_rates)


def skill_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize vacancy-skill links with the skill name, company and publish date."""
    tables = open_folder(spark, data_dir)
    return skills.mentions(tables.vacancies, tables.skills, tables.vacancy_skill)


def skill_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vacancy links for each linked skill, before curation."""
    tables = open_folder(spark, data_dir)
    return skills.count_by_name(get_linked_skills(tables.skills, tables.vacancy_skill))


def top_raw_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most frequent skills before curation."""
    tables = open_folder(spark, data_dir)
    return skills.rank_top_raw_skills(tables.skills, tables.vacancy_skill)


def top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent skills in relevant vacancies after the first translation pass."""
    return skills.rank_top_skills(curate_folder(spark, data_dir).first_pass_skills, 15)


def top_technical_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent technical skills."""
    return skills.top_technical(curate_folder(spark, data_dir).skills)


def top_soft_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 8 most frequent soft skills."""
    return skills.top_soft(curate_folder(spark, data_dir).skills)


def skill_type_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand by skill type: technical, soft and language."""
    return skills.demand_by_type(curate_folder(spark, data_dir).skills)


def skills_of_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated language and soft skills with their vacancy counts."""
    filtered_skills = skills.filter_by_type(
        curate_folder(spark, data_dir).skills, [LANGUAGE, SOFT]
    )
    return filtered_skills.select(
        "id", "name", "skill_type", F.col("n_links").alias("n_vacancies")
    )


def top_skills_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent skills per relevant category, using their final curated names."""
    curated = curate_folder(spark, data_dir)
    links = curated.base.vacancy_skill
    return skills.rank_top_per_category(curated.relevant, curated.final_names, links)


def skill_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly demand for each skill."""
    tables = open_folder(spark, data_dir)
    return skills.compute_monthly_trend(
        tables.vacancies, tables.skills, tables.vacancy_skill
    )


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring skill pairs and their lift."""
    tables = open_folder(spark, data_dir)
    return skills.compute_cooccurrence(
        tables.vacancies, tables.skills, tables.vacancy_skill
    )


def postings_with_website(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vacancies with their company's website."""
    tables = open_folder(spark, data_dir)
    return employers.with_website(
        tables.vacancies.select("h_id", "company"), tables.companies
    )


def company_hiring_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's vacancy and city counts, top category and skill, and pay disclosure."""
    tables = open_folder(spark, data_dir)
    return employers.build_hiring_profiles(
        tables.vacancies, tables.skills, tables.vacancy_skill
    )


def reposted_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vacancies reposted under new ids, which inflate vacancy counts."""
    return employers.find_reposts(open_folder(spark, data_dir).vacancies)


def area_vacancy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up vacancy and company counts to every level of the latest area hierarchy."""
    tables = open_folder(spark, data_dir)
    return places.roll_up(get_latest_areas(tables.area_trees), tables.vacancies)


def approx_salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 90th percentile of the minimum salary per relevant category."""
    return estimates.salary_percentiles(curate_folder(spark, data_dir).relevant)


def approx_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return skill demand with an approximate distinct company count."""
    tables = open_folder(spark, data_dir)
    return estimates.estimate_skill_demand(
        tables.vacancies, tables.skills, tables.vacancy_skill
    )


def approx_active_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct hiring companies for each day over a trailing 30-day window."""
    return estimates.active_companies(open_folder(spark, data_dir).vacancies)


def approx_frequent_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the positions that account for at least 0.5% of vacancies."""
    return estimates.frequent_positions(open_folder(spark, data_dir).vacancies)
