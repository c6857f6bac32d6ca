"""Market analysis job: build curated tables and chart datasets from the exported tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.curation.tables import CuratedTables
from jobmarket.operators.stacking import union_with_label
from jobmarket.reports import market, salaries, skills
from jobmarket.session import run_concurrently
from jobmarket.sources.csv_files import export_tables, read_csv, write_csv
from jobmarket.sources.storage import checkpoint, staged
from jobmarket.sources.tables import table_path

Report = Callable[[DataFrame], DataFrame]

SKILL_CHARTS: dict[str, Report] = {
    "top_technical_skills": skills.top_technical,
    "top_soft_skills": skills.top_soft,
    "skill_type_demand": skills.demand_by_type,
}

VACANCY_CHARTS: dict[str, Report] = {
    "category_share": market.category_share,
    "daily_counts": market.daily_counts,
    "peak_day": market.peak_day,
    "top_companies": market.top_companies,
    "salary_disclosure": salaries.disclosure,
    "salary_summary": salaries.summary,
    "salary_ladder": salaries.ladder,
}

# The (label, value) columns of each chart that maps directly onto the overview table.
OVERVIEW_COLUMNS = {
    "top_technical_skills": ("name", "n"),
    "top_soft_skills": ("name", "n"),
    "skill_type_demand": ("skill_type", "mentions"),
    "category_share": ("category_en", "n"),
    "daily_counts": ("publish_date", "n"),
    "peak_day": ("publish_date", "n"),
    "top_companies": ("company", "n"),
    "salary_disclosure": ("status", "n"),
}


def export_curated(
    curated: CuratedTables, vacancies: DataFrame, output_dir: str
) -> DataFrame:
    """Export the three curated tables as CSV, given the materialized curated ``vacancies``.

    Returns the checkpointed skills for reuse, as they are expensive to compute.
    """
    spark = vacancies.sparkSession

    def export_skills() -> DataFrame:
        with staged(spark, curated.links_from(vacancies)) as links:
            curated_skills = checkpoint(curated.skills_of(links))
            tables = {
                "skills_clean": curated_skills.drop("n_links"),
                "vacancy_skill_clean": links,
            }
            export_tables(spark, tables, output_dir)
        return curated_skills

    export_vacancies = partial(
        export_tables, spark, {"vacancies_clean": vacancies}, output_dir
    )
    return run_concurrently(
        spark, {"skills": export_skills, "vacancies": export_vacancies}
    )["skills"]


def run_analysis(curated: CuratedTables, output_dir: str) -> dict[str, DataFrame]:
    """Export the curated tables, write the chart datasets under ``charts``, and return the latter."""
    spark = curated.vacancies.sparkSession

    def export_chart(name: str, report: Report, source_df: DataFrame) -> DataFrame:
        chart_df = report(source_df)
        path = table_path(f"{output_dir}/charts", name, "csv")
        write_csv(chart_df, path)
        return read_csv(spark, path, chart_df.schema)

    def export_charts(
        reports: dict[str, Report], source_df: DataFrame
    ) -> dict[str, DataFrame]:
        export_tasks = {
            name: partial(export_chart, name, reports[name], source_df)
            for name in reports
        }
        return run_concurrently(spark, export_tasks)

    with staged(spark, curated.vacancies) as vacancies:

        def export_curated_and_skill_charts() -> dict[str, DataFrame]:
            return export_charts(
                SKILL_CHARTS, export_curated(curated, vacancies, output_dir)
            )

        export_vacancy_charts = partial(export_charts, VACANCY_CHARTS, vacancies)
        charts = run_concurrently(
            spark,
            {
                "skills": export_curated_and_skill_charts,
                "vacancies": export_vacancy_charts,
            },
        )
    return charts["skills"] | charts["vacancies"]


def build_overview(charts: dict[str, DataFrame]) -> DataFrame:
    """Union all charts except the salary ladder into one ``(dataset, label, value)`` table."""
    series = {
        name: charts[name].select(
            F.col(label_col).cast("string").alias("label"),
            F.col(value_col).cast("double").alias("value"),
        )
        for name, (label_col, value_col) in OVERVIEW_COLUMNS.items()
    }
    salary_metrics = (
        charts["salary_summary"].drop("n_disclosed").unpivot([], None, "label", "value")
    )
    return union_with_label({**series, "salary_summary": salary_metrics}, "dataset")
