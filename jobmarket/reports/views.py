"""The six dashboard views over the stored, untranslated tables.

They are defined in SQL so that the same definition can back a DataFrame and a catalog view.
"""

from string import Formatter

from pyspark.sql import DataFrame

from jobmarket.functions.money import (
    EXTREMES_POLICY,
    LENIENT_POLICY,
    STRICT_POLICY,
    CurrencyPolicy,
)
from jobmarket.operators import partitions
from jobmarket.schemas import VACANCY_SKILL
from jobmarket.sources.tables import Tables


def build_view_definitions(
    policy: CurrencyPolicy | None = None, num_partitions: int | None = None
) -> dict[str, str]:
    """Return each view's query, with a placeholder like ``{vacancies}`` for each source table.

    By default the views handle EUR and unknown currencies differently. Pass ``policy`` to apply
    one conversion to all of them. ``num_partitions`` sets the parallelism of the link aggregation.
    """
    lenient, extremes, strict = (
        policy or default
        for default in (LENIENT_POLICY, EXTREMES_POLICY, STRICT_POLICY)
    )

    def build_repartition_hint(keys: str) -> str:
        return f"/*+ REPARTITION({num_partitions}, {keys}) */" if num_partitions else ""

    return {
        "vw_vacancies_full": f"""
            SELECT h_id, title, position, category, publish_date, company, country, location,
                   min_salary, max_salary, currency,
                   double({lenient.sql("min_salary")}) AS min_salary_usd,
                   double({lenient.sql("max_salary")}) AS max_salary_usd,
                   skills
            FROM {{vacancies}}
        """,
        # Aggregate before joining skill names, so the join has at most one row per skill and company.
        "vw_skill_demand": f"""
            WITH asked AS (
                SELECT {build_repartition_hint("skill_id, company")} skill_id, company
                FROM {{vacancy_skill}} JOIN {{vacancies}} USING (h_id)
            ),
            demand AS (
                SELECT skill_id, company, count(*) AS n_links FROM asked GROUP BY skill_id, company
            ),
            named AS (
                SELECT {build_repartition_hint("name, company")} name, company, n_links
                FROM demand JOIN {{skills}} ON id = skill_id
            )
            SELECT name AS skill_name, sum(n_links) AS vacancy_count,
                   count(DISTINCT company) AS company_count
            FROM named
            GROUP BY name
        """,
        "vw_salary_by_category": f"""
            SELECT category, count(*) AS vacancy_count,
                   {_mean_sql(lenient.sql("min_salary"))} AS avg_min_usd,
                   {_mean_sql(lenient.sql("max_salary"))} AS avg_max_usd,
                   double(min({extremes.sql("min_salary")})) AS floor_usd,
                   double(max({extremes.sql("max_salary")})) AS ceiling_usd
            FROM {{vacancies}}
            WHERE category IS NOT NULL
            GROUP BY category
        """,
        # The unpartitioned window only processes one row per calendar day.
        "vw_daily_posting_trend": """
            WITH days AS (
                SELECT publish_date, count(*) AS vacancies_posted,
                       count(DISTINCT company) AS unique_companies
                FROM {vacancies}
                GROUP BY publish_date
            )
            SELECT *, sum(vacancies_posted) OVER (ORDER BY publish_date NULLS FIRST)
                          AS cumulative_total
            FROM days
        """,
        # Pre-aggregate both sides to one row per name (and website) before the join. A company
        # stored twice with the same name and website still has each vacancy counted twice.
        "vw_top_hiring_companies": f"""
            WITH hiring AS (
                SELECT company, count(*) AS n_posted,
                       min(publish_date) AS first_posted, max(publish_date) AS last_posted,
                       {_mean_sql(strict.sql("max_salary"))} AS avg_max_salary_usd
                FROM {{vacancies}}
                GROUP BY company
            ),
            websites AS (
                SELECT name, website, count(*) AS n_stored FROM {{companies}} GROUP BY name, website
            )
            SELECT company, website, n_posted * coalesce(n_stored, 1) AS open_positions,
                   first_posted, last_posted, avg_max_salary_usd
            FROM hiring LEFT JOIN websites ON name = company
        """,
        "vw_location_heatmap": f"""
            SELECT country, location AS city, count(*) AS vacancy_count,
                   count(DISTINCT company) AS company_count,
                   {_mean_sql(strict.sql("min_salary"))} AS avg_min_usd
            FROM {{vacancies}}
            GROUP BY country, location
        """,
    }


def evaluate_view(
    name: str, tables: Tables, policy: CurrencyPolicy | None = None
) -> DataFrame:
    """Evaluate a view against ``tables`` without registering anything in the catalog."""
    query = build_view_definitions(policy)[name]
    source_dfs = {
        table: getattr(tables, table) for table in get_referenced_tables(query)
    }
    links = source_dfs.get(VACANCY_SKILL.name)
    # Repartition large inputs: nearly every link adds its own (skill, company) hash table entry.
    if (
        links is not None
        and (n_links := links.count()) > partitions.NARROW_ROWS_PER_TASK
    ):
        query = build_view_definitions(
            policy, partitions.num_partitions_for_schema(links, n_links)
        )[name]
    return next(iter(source_dfs.values())).sparkSession.sql(query, **source_dfs)


def get_referenced_tables(query: str) -> list[str]:
    return [table for _, table, _, _ in Formatter().parse(query) if table]


def _mean_sql(amount: str) -> str:
    """Build SQL for a mean without Spark's ``avg``, which rounds decimals to input scale + 4."""
    return f"try_divide(double(sum({amount})), count({amount}))"
