"""What the trial runs return, stated plainly in DuckDB's SQL. The tests compare the two."""

from jobmarket.curation.queries_sql import (
    CURATED_SKILLS_CTE,
    RELEVANT_VACANCIES_CTE,
    SKILL_TEXTS_CTE,
)
from jobmarket.ingest.queries_sql import (
    BATCH_CTE,
    DIMENSIONS_CTE,
    FLAT_COLUMNS,
    MATCHES_CTE,
    PARSED_RESPONSES_CTE,
    VACANCY_COLUMNS,
    VACANCY_FACT_SQL,
    strip_sql,
)
from jobmarket.quality.queries_sql import STORED_COUNTS
from jobmarket.reports import queries_sql as reports


def new_members_sql(table: str, key: str) -> str:
    return f"""
        SELECT * REPLACE ((SELECT coalesce(max(id), 0) FROM {table})
                          + row_number() OVER (ORDER BY id) AS id)
        FROM batch_{table} ANTI JOIN {table} USING ({key})
    """


def merged_dimension_sql(table: str) -> str:
    return f"SELECT *, false AS is_new FROM {table} UNION ALL SELECT *, true FROM new_{table}"


def duplicate_members_sql(table: str, key: str) -> str:
    return f"""
        SELECT '{table}', id, NULL, 1, 0 FROM {table} QUALIFY id > min(id) OVER (PARTITION BY {key})
    """


COLLECTED_BATCH = f"""
{MATCHES_CTE},
fetched AS (
    SELECT row_number() OVER (ORDER BY crawl_id, page, position) AS seq, h_id, document.*
    FROM matches WHERE status = 'found'
),
batch AS (
    SELECT seq, h_id, {FLAT_COLUMNS} FROM fetched QUALIFY seq = min(seq) OVER (PARTITION BY h_id)
)
"""

ADDITIONS = f"""
{DIMENSIONS_CTE},
new_companies AS ({new_members_sql("companies", "name")}),
new_locations AS ({new_members_sql("locations", "country, city")}),
new_skills AS ({new_members_sql("skills", "name")}),
new_vacancies AS (SELECT {VACANCY_COLUMNS} FROM batch ANTI JOIN vacancies USING (h_id)),
batch_links AS (
    SELECT DISTINCT h_id, id AS skill_id, name AS skill_name, is_new AS is_new_skill
    FROM mentions JOIN ({merged_dimension_sql("skills")}) USING (name)
),
new_links AS (SELECT * FROM batch_links ANTI JOIN vacancy_skill USING (h_id, skill_id))
"""

LOAD_COUNTS = f"""
{ADDITIONS}, {STORED_COUNTS},
load_counts (table_name, batch_rows, inserted) AS (
    SELECT 'companies', (SELECT count(*) FROM batch_companies), count(*) FROM new_companies
    UNION ALL SELECT 'locations', (SELECT count(*) FROM batch_locations), count(*)
              FROM new_locations
    UNION ALL SELECT 'skills', (SELECT count(*) FROM batch_skills), count(*) FROM new_skills
    UNION ALL SELECT 'vacancies', (SELECT count(*) FROM batch), count(*) FROM new_vacancies
    UNION ALL SELECT 'vacancy_skill', (SELECT count(*) FROM batch_links), count(*) FROM new_links
)
"""

EXPORTED_VACANCIES = """
SELECT h_id, nullif(COLUMNS('^(title|position|category)$'), ''), publish_date,
       nullif(COLUMNS('^(company|skills|country|location)$'), ''), min_salary, max_salary,
       nullif(currency, '') AS currency
FROM vacancies
"""

ETL_RUN_SQL = f"""
WITH {COLLECTED_BATCH}, {LOAD_COUNTS}
SELECT table_name, batch_rows, inserted, n_rows + inserted AS rows_after
FROM load_counts JOIN stored_counts USING (table_name)
"""

DETAIL_SCAN_SQL = f"""
WITH {PARSED_RESPONSES_CTE}
SELECT seq, outcome, document.id AS h_id, document.name AS name,
       document.published_at AS published_at, document.employer.name AS employer_name,
       document.area.name AS area_name, document.salary."from" AS salary_from,
       document.salary."to" AS salary_to, document.salary.currency AS currency,
       CASE WHEN outcome = 'accepted' THEN coalesce(len(document.key_skills), 0)::INT END
           AS n_skills
FROM scanned
"""

COLLECT_VACANCIES_SQL = f"WITH {COLLECTED_BATCH} SELECT {VACANCY_COLUMNS} FROM batch"

NORMALIZE_POSTINGS_SQL = VACANCY_FACT_SQL

CREATE_WAREHOUSE_SQL = f"""
WITH {STORED_COUNTS}
SELECT table_name, column_name, ordinal_position::INT AS ordinal,
       replace(lower(data_type), 'varchar', 'string') AS data_type, n_rows
FROM information_schema.columns JOIN stored_counts USING (table_name)
"""

WAREHOUSE_LOAD_SQL = f"""
WITH {BATCH_CTE}, {LOAD_COUNTS}
SELECT table_name, n_rows AS rows_before, inserted, n_rows + inserted AS rows_after
FROM load_counts JOIN stored_counts USING (table_name)
"""

PERIOD_EXTRACT_SQL = f"""
WITH {BATCH_CTE}, {ADDITIONS}
FROM (FROM vacancies UNION ALL FROM new_vacancies)
WHERE publish_date BETWEEN '2025-08-15' AND '2025-09-14'
"""

WAREHOUSE_REPAIR_SQL = f"""
WITH kept_skills AS (SELECT name, min(id) AS kept_id FROM skills GROUP BY name),
wanted AS (
    SELECT h_id, kept_id AS skill_id
    FROM vacancy_skill SEMI JOIN vacancies USING (h_id)
    JOIN skills ON id = skill_id JOIN kept_skills USING (name)
    UNION
    SELECT h_id, kept_id
    FROM (SELECT h_id, unnest(string_split(skills, ';')) AS piece FROM vacancies)
    JOIN kept_skills ON name = {strip_sql("piece")}
),
links AS (
    SELECT h_id, skill_id, coalesce(n, 0) AS rows_before, (w.h_id IS NOT NULL)::BIGINT AS rows_after
    FROM (SELECT h_id, skill_id, count(*) AS n FROM vacancy_skill GROUP BY ALL)
    FULL JOIN wanted w USING (h_id, skill_id)
)
SELECT 'vacancy_skill' AS table_name, h_id AS id, skill_id, rows_before, rows_after
FROM links WHERE rows_before <> rows_after
UNION ALL ({duplicate_members_sql("companies", "name")})
UNION ALL ({duplicate_members_sql("locations", "country, city")})
UNION ALL ({duplicate_members_sql("skills", "name")})
"""

APPLY_VACANCY_EDITS_SQL = f"""
WITH batch AS (
    SELECT seq, h_id, {FLAT_COLUMNS}
    FROM (SELECT *, try_cast(id AS BIGINT) AS h_id FROM postings
          WHERE id SIMILAR TO '[0-9]{{1,18}}')
    SEMI JOIN (SELECT h_id FROM vacancies) USING (h_id)
    QUALIFY row_number() OVER (PARTITION BY h_id ORDER BY seq DESC) = 1
), {ADDITIONS},
edited AS (
    SELECT b.* REPLACE (coalesce(v.publish_date, b.publish_date) AS publish_date)
    FROM (SELECT {VACANCY_COLUMNS} FROM batch) b JOIN vacancies v USING (h_id)
),
wanted AS (SELECT h_id, min(skill_id) AS skill_id FROM batch_links GROUP BY h_id, skill_name),
gained AS (FROM wanted EXCEPT FROM vacancy_skill),
lost AS (FROM vacancy_skill SEMI JOIN batch USING (h_id) EXCEPT FROM wanted)
SELECT *, h_id IN (SELECT h_id FROM (FROM edited EXCEPT FROM vacancies)) AS was_updated,
       (SELECT count(*) FROM gained WHERE h_id = v.h_id) AS links_added,
       (SELECT count(*) FROM lost WHERE h_id = v.h_id) AS links_removed
FROM (FROM vacancies ANTI JOIN edited USING (h_id) UNION ALL FROM edited) v
"""

MERGE_COMPANIES_SQL = (
    f"WITH {BATCH_CTE}, {ADDITIONS} {merged_dimension_sql('companies')}"
)

MERGE_LOCATIONS_SQL = (
    f"WITH {BATCH_CTE}, {ADDITIONS} {merged_dimension_sql('locations')}"
)

MERGE_SKILLS_SQL = f"WITH {BATCH_CTE}, {ADDITIONS} {merged_dimension_sql('skills')}"

INSERT_NEW_VACANCIES_SQL = f"WITH {BATCH_CTE}, {ADDITIONS} SELECT * FROM new_vacancies"

INSERT_NEW_LINKS_SQL = f"WITH {BATCH_CTE}, {ADDITIONS} SELECT * FROM new_links"

DATABASE_LOAD_SQL = f"""
WITH {BATCH_CTE}
SELECT {VACANCY_COLUMNS}
FROM (SELECT *, 1 AS turn FROM vacancies UNION ALL SELECT {VACANCY_COLUMNS}, 2 FROM batch)
WHERE (length(title) > 500 OR greatest(length(position), length(category), length(company)) > 255
       OR greatest(length(country), length(location)) > 100 OR length(currency) > 10) IS NOT TRUE
QUALIFY turn = min(turn) OVER (PARTITION BY h_id)
"""

CSV_EXPORT_IMPORT_SQL = f"""
SELECT *, (SELECT count(*) FROM vacancy_skill JOIN skills ON id = skill_id WHERE h_id = v.h_id)
              AS link_count
FROM ({EXPORTED_VACANCIES}) v
"""

PUBLISH_VIEWS_SQL = f"""
SELECT 'vw_vacancies_full' AS view_name, 14 AS n_columns, count(*) AS n_rows FROM vacancies
UNION ALL SELECT 'vw_skill_demand', 3, count(*) FROM ({reports.VW_SKILL_DEMAND_SQL})
UNION ALL SELECT 'vw_salary_by_category', 6, count(*) FROM ({reports.VW_SALARY_BY_CATEGORY_SQL})
UNION ALL SELECT 'vw_daily_posting_trend', 4, count(*) FROM ({reports.VW_DAILY_POSTING_TREND_SQL})
UNION ALL SELECT 'vw_top_hiring_companies', 6, count(*) FROM ({reports.VW_TOP_HIRING_COMPANIES_SQL})
UNION ALL SELECT 'vw_location_heatmap', 5, count(*) FROM ({reports.VW_LOCATION_HEATMAP_SQL})
"""

VIEW_TOTALS = f"""
SELECT 'vw_vacancies_full' AS view_name, 14 AS n_columns, count(*) AS n_rows,
       count(*) AS vacancy_total, NULL::BIGINT AS company_total,
       sum(list_sum([min_salary_usd, max_salary_usd])) AS usd_total
FROM ({reports.VW_VACANCIES_FULL_SQL})
UNION ALL
SELECT 'vw_skill_demand', 3, count(*), sum(vacancy_count)::BIGINT, sum(company_count)::BIGINT, NULL
FROM ({reports.VW_SKILL_DEMAND_SQL})
UNION ALL
SELECT 'vw_salary_by_category', 6, count(*), sum(vacancy_count)::BIGINT, NULL,
       sum(list_sum([avg_min_usd, avg_max_usd, floor_usd, ceiling_usd]))
FROM ({reports.VW_SALARY_BY_CATEGORY_SQL})
UNION ALL
SELECT 'vw_daily_posting_trend', 4, count(*), sum(vacancies_posted)::BIGINT,
       sum(unique_companies)::BIGINT, NULL
FROM ({reports.VW_DAILY_POSTING_TREND_SQL})
UNION ALL
SELECT 'vw_top_hiring_companies', 6, count(*), sum(open_positions)::BIGINT, NULL,
       sum(avg_max_salary_usd)
FROM ({reports.VW_TOP_HIRING_COMPANIES_SQL})
UNION ALL
SELECT 'vw_location_heatmap', 5, count(*), sum(vacancy_count)::BIGINT, sum(company_count)::BIGINT,
       sum(avg_min_usd)
FROM ({reports.VW_LOCATION_HEATMAP_SQL})
"""

DASHBOARD_REFRESH_SQL = f"""
SELECT 'before' AS stage, * FROM ({VIEW_TOTALS})
UNION ALL (
    WITH {BATCH_CTE}, {ADDITIONS},
    all_companies AS (FROM companies UNION ALL FROM new_companies),
    all_skills AS (FROM skills UNION ALL FROM new_skills),
    all_vacancies AS (FROM vacancies UNION ALL FROM new_vacancies),
    all_links AS (FROM vacancy_skill UNION ALL SELECT h_id, skill_id FROM new_links)
    SELECT 'after', * FROM (
        WITH companies AS (FROM all_companies), skills AS (FROM all_skills),
             vacancies AS (FROM all_vacancies), vacancy_skill AS (FROM all_links)
        {VIEW_TOTALS}
    )
)
"""

CURATE_VACANCIES_SQL = f"""
WITH {RELEVANT_VACANCIES_CTE}, {SKILL_TEXTS_CTE}
SELECT h_id, title, position, category, publish_date, company_en AS company, t.skills, country,
       location, min_salary, max_salary, currency, min_salary_usd, max_salary_usd, category_en,
       salary_range_usd
FROM relevant JOIN skill_texts t USING (h_id)
"""

CURATE_SKILLS_SQL = (
    f"WITH {CURATED_SKILLS_CTE} SELECT id, name, skill_type FROM curated_skills"
)

CURATE_SKILL_LINKS_SQL = f"WITH {CURATED_SKILLS_CTE} SELECT * FROM curated_links"

MARKET_REPORT_SQL = f"""
WITH exported AS ({EXPORTED_VACANCIES})
SELECT * FROM (
    WITH vacancies AS (FROM exported)
    SELECT 'top_technical_skills' AS dataset, name AS label, n::DOUBLE AS value
    FROM ({reports.TOP_TECHNICAL_SKILLS_SQL})
    UNION ALL SELECT 'top_soft_skills', name, n FROM ({reports.TOP_SOFT_SKILLS_SQL})
    UNION ALL SELECT 'skill_type_demand', skill_type, mentions
    FROM ({reports.SKILL_TYPE_DEMAND_SQL})
    UNION ALL SELECT 'category_share', category_en, n FROM ({reports.CATEGORY_SHARE_SQL})
    UNION ALL SELECT 'daily_counts', publish_date::VARCHAR, n FROM ({reports.DAILY_COUNTS_SQL})
    UNION ALL SELECT 'peak_day', publish_date::VARCHAR, n FROM ({reports.PEAK_DAY_SQL})
    UNION ALL SELECT 'top_companies', company, n FROM ({reports.TOP_COMPANIES_SQL})
    UNION ALL SELECT 'salary_disclosure', status, n FROM ({reports.SALARY_DISCLOSURE_SQL})
    UNION ALL SELECT 'salary_summary', label, value FROM ({reports.SALARY_SUMMARY_SQL})
    UNPIVOT INCLUDE NULLS (value FOR label IN (COLUMNS('_usd$')))
)
"""
