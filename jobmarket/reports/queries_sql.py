"""What the reports return, stated plainly in DuckDB's SQL. The tests compare the two."""

from jobmarket.curation.queries_sql import (
    CURATED_SKILLS_CTE,
    RELEVANT_VACANCIES_CTE,
    SKILL_NAMES_CTE,
    divide_half_even_sql,
)
from jobmarket.ingest.queries_sql import AREA_NODES_CTE

# Dollars per unit under the policies of the views; 0.00008 is one 12,500th.
LENIENT_USD_RATE = (
    "CASE currency WHEN 'UZS' THEN 0.00008 WHEN 'EUR' THEN 1.08 ELSE 1 END"
)
EXTREMES_USD_RATE = "CASE currency WHEN 'UZS' THEN 0.00008 ELSE 1 END"
STRICT_USD_RATE = "CASE currency WHEN 'UZS' THEN 0.00008 WHEN 'USD' THEN 1 END"


def as_double(decimal: str) -> str:
    """The nearest double; DuckDB's direct cast of a wide decimal can miss it."""
    return f"({decimal})::VARCHAR::DOUBLE"


def usd(amount: str, rate: str) -> str:
    return f"({amount}::DECIMAL(24,2) * {rate})"


def mean(decimal: str) -> str:
    return f"{as_double(f'sum({decimal})')} / count({decimal})"


def percentage(part: str, whole: str, decimals: int) -> str:
    return f"{divide_half_even_sql(f'{100 * 10**decimals} * {part}', f'nullif({whole}, 0)')} / {10**decimals}"


def leaders(counts: str, name: str, k: int) -> str:
    return f"""
        SELECT *, (row_number() OVER (ORDER BY n DESC, {name}))::INT AS rank
        FROM ({counts}) QUALIFY rank <= {k}
    """


MENTIONS_CTE = """
mentions AS (
    SELECT v.*, skill_id, s.name AS skill_name
    FROM vacancy_skill l JOIN vacancies v ON v.h_id = l.h_id JOIN skills s ON s.id = skill_id
)
"""

POLICY_RATES_CTE = f"""
rated AS (
    SELECT *, 'lenient' AS policy, {LENIENT_USD_RATE} AS rate FROM vacancies
    UNION ALL SELECT *, 'extremes', {EXTREMES_USD_RATE} FROM vacancies
    UNION ALL SELECT *, 'strict', {STRICT_USD_RATE} FROM vacancies
)
"""

VW_VACANCIES_FULL_SQL = f"""
SELECT * EXCLUDE (skills), {as_double(usd("min_salary", LENIENT_USD_RATE))} AS min_salary_usd,
       {as_double(usd("max_salary", LENIENT_USD_RATE))} AS max_salary_usd, skills
FROM vacancies
"""

VW_SKILL_DEMAND_SQL = f"""
WITH {MENTIONS_CTE}
SELECT skill_name, count(*) AS vacancy_count, count(DISTINCT company) AS company_count
FROM mentions GROUP BY skill_name
"""

VW_SALARY_BY_CATEGORY_SQL = f"""
SELECT category, count(*) AS vacancy_count,
       {mean(usd("min_salary", LENIENT_USD_RATE))} AS avg_min_usd,
       {mean(usd("max_salary", LENIENT_USD_RATE))} AS avg_max_usd,
       min({as_double(usd("min_salary", EXTREMES_USD_RATE))}) AS floor_usd,
       max({as_double(usd("max_salary", EXTREMES_USD_RATE))}) AS ceiling_usd
FROM vacancies WHERE category IS NOT NULL GROUP BY category
"""

VW_DAILY_POSTING_TREND_SQL = """
SELECT publish_date, count(*) AS vacancies_posted, count(DISTINCT company) AS unique_companies,
       (sum(count(*)) OVER (ORDER BY publish_date NULLS FIRST))::BIGINT AS cumulative_total
FROM vacancies GROUP BY publish_date
"""

VW_TOP_HIRING_COMPANIES_SQL = f"""
SELECT company, website, count(*) AS open_positions, min(publish_date) AS first_posted,
       max(publish_date) AS last_posted, {mean(usd("max_salary", STRICT_USD_RATE))} AS avg_max_salary_usd
FROM vacancies LEFT JOIN companies ON name = company GROUP BY company, website
"""

VW_LOCATION_HEATMAP_SQL = f"""
SELECT country, location AS city, count(*) AS vacancy_count,
       count(DISTINCT company) AS company_count, {mean(usd("min_salary", STRICT_USD_RATE))} AS avg_min_usd
FROM vacancies GROUP BY country, location
"""

HEADLINE_KPIS_SQL = f"""
WITH {RELEVANT_VACANCIES_CTE}
SELECT count(*) AS vacancy_count, count(DISTINCT company_en) AS company_count,
       {percentage("count(min_cents)", "count(*)", 2)} AS disclosed_pct
FROM relevant
"""

DASHBOARD_TOTALS_SQL = f"""
WITH {RELEVANT_VACANCIES_CTE}
SELECT grouping(month) = 0 AS by_month, grouping(category_en) = 0 AS by_category,
       grouping(location) = 0 AS by_city, month, category_en, location AS city,
       count(*) AS vacancy_count, count(DISTINCT company_en) AS company_count,
       count(min_cents) AS disclosed_count
FROM (SELECT *, date_trunc('month', publish_date)::DATE AS month FROM relevant)
GROUP BY CUBE (month, category_en, location) HAVING count(*) > 0
"""

CATEGORY_SHARE_SQL = f"""
WITH {RELEVANT_VACANCIES_CTE}
SELECT category_en, n, {percentage("n", "total", 1)} AS pct
FROM (SELECT category_en, count(*) AS n, sum(n) OVER () AS total FROM relevant GROUP BY category_en)
"""

DAILY_COUNTS_SQL = f"""
WITH {RELEVANT_VACANCIES_CTE}
SELECT publish_date, strftime(publish_date, '%b %d') AS publish_label, count(*) AS n
FROM relevant WHERE publish_date IS NOT NULL GROUP BY publish_date
"""

PEAK_DAY_SQL = f"""
SELECT publish_date, n FROM ({DAILY_COUNTS_SQL}) ORDER BY n DESC, publish_date LIMIT 1
"""

TOP_COMPANIES_SQL = f"""
WITH {RELEVANT_VACANCIES_CTE},
counts AS (
    SELECT company_en AS company, count(*) AS n
    FROM relevant WHERE company_en IS NOT NULL GROUP BY ALL
)
{leaders("FROM counts", "company", 10)}
"""

DISCLOSED_POSTINGS_SQL = f"""
WITH {RELEVANT_VACANCIES_CTE}
SELECT h_id, company_en AS company, category_en, min_salary_usd, max_salary_usd, salary_range_usd
FROM relevant WHERE min_cents IS NOT NULL
"""

SALARY_DISCLOSURE_SQL = f"""
WITH {RELEVANT_VACANCIES_CTE}
SELECT status, n, {percentage("n", "total", 1)} AS pct
FROM (SELECT 'Disclosed' AS status, count(min_cents) AS n, count(*) AS total FROM relevant
      UNION ALL SELECT 'Not Disclosed', count(*) - count(min_cents), count(*) FROM relevant)
"""

SALARY_SUMMARY_SQL = f"""
WITH {RELEVANT_VACANCIES_CTE}
SELECT count(*) AS n_disclosed, median(min_cents) / 100 AS median_min_usd,
       median(max_cents) / 100 AS median_max_usd, min(min_salary_usd) AS lowest_min_usd,
       max(max_salary_usd) AS highest_max_usd
FROM relevant WHERE min_cents IS NOT NULL
"""

SALARY_LADDER_SQL = f"""
SELECT h_id, row_number() OVER (ORDER BY min_salary_usd, h_id) AS rank, company, category_en,
       min_salary_usd, max_salary_usd, coalesce(max_salary_usd, min_salary_usd) AS upper_usd,
       salary_range_usd
FROM ({DISCLOSED_POSTINGS_SQL})
"""

SALARY_BY_SKILL_SQL = f"""
WITH {RELEVANT_VACANCIES_CTE}
SELECT name AS skill_name, count(*) AS n_vacancies, count(min_cents) AS n_disclosed,
       median(min_cents) / 100 AS median_min_usd,
       median_min_usd / nullif((SELECT median(min_cents) / 100 FROM labelled), 0) AS pay_ratio
FROM (SELECT DISTINCT * FROM vacancy_skill) JOIN labelled USING (h_id) JOIN skills ON id = skill_id
GROUP BY name HAVING n_disclosed > 0
"""

SALARIES_USD_VIEWS_SQL = f"""
WITH {POLICY_RATES_CTE}
SELECT h_id, currency, policy, {as_double(usd("min_salary", "rate"))} AS min_salary_usd,
       {as_double(usd("max_salary", "rate"))} AS max_salary_usd
FROM rated WHERE coalesce(min_salary, max_salary) IS NOT NULL
"""

CURRENCY_POLICY_COMPARISON_SQL = f"""
WITH {RELEVANT_VACANCIES_CTE}, {POLICY_RATES_CTE}
SELECT policy, currency, count(*) AS n_amounts, count(amount) AS n_converted,
       {mean("amount")} AS avg_min_usd
FROM (SELECT policy, currency, min_salary, {usd("min_salary", "rate")} AS amount FROM rated
      UNION ALL SELECT 'curated', currency, min_salary, {usd("min_cents", "0.01")} FROM labelled)
WHERE min_salary IS NOT NULL GROUP BY policy, currency
"""

SALARIES_AT_DATED_RATES_SQL = f"""
WITH quoted AS (
    SELECT v.*, valid_from, CASE WHEN v.currency = 'USD' THEN 1.0 ELSE usd_per_unit END AS rate
    FROM vacancies v
    LEFT JOIN currency_rates r
           ON r.currency = v.currency AND r.currency <> 'USD' AND valid_from <= publish_date
    QUALIFY row_number() OVER (PARTITION BY h_id ORDER BY valid_from DESC) = 1
)
SELECT h_id, currency, valid_from AS rate_date,
       {as_double(usd("min_salary", "rate"))} AS min_salary_usd,
       {as_double(usd("max_salary", "rate"))} AS max_salary_usd
FROM quoted WHERE coalesce(min_salary, max_salary) IS NOT NULL
"""

SKILL_MENTIONS_SQL = f"""
WITH {MENTIONS_CTE} SELECT h_id, skill_id, skill_name, company, publish_date FROM mentions
"""

SKILL_FREQUENCY_SQL = """
SELECT name, count(*) AS n FROM vacancy_skill JOIN skills ON id = skill_id GROUP BY name
"""

TOP_RAW_SKILLS_SQL = f"""
SELECT *, (SELECT count(*) FROM ({SKILL_FREQUENCY_SQL})) AS total_skills
FROM ({leaders(SKILL_FREQUENCY_SQL, "name", 30)})
"""

TOP_SKILLS_SQL = f"""
WITH {CURATED_SKILLS_CTE}
{leaders("SELECT first_name AS name, n_links AS n FROM curated_skills", "name", 15)}
"""

_LINKS_PER_NAME = "SELECT name, sum(n_links)::BIGINT AS n FROM curated_skills"

TOP_TECHNICAL_SKILLS_SQL = f"""
WITH {CURATED_SKILLS_CTE}
{leaders(f"{_LINKS_PER_NAME} WHERE skill_type = 'Technical' GROUP BY name", "name", 15)}
"""

TOP_SOFT_SKILLS_SQL = f"""
WITH {CURATED_SKILLS_CTE}
{leaders(f"{_LINKS_PER_NAME} WHERE skill_type = 'Soft' GROUP BY name", "name", 8)}
"""

SKILL_TYPE_DEMAND_SQL = f"""
WITH {CURATED_SKILLS_CTE}
SELECT skill_type, sum(n_links)::BIGINT AS mentions, count(*) AS n_skills
FROM curated_skills GROUP BY skill_type
"""

SKILLS_OF_TYPE_SQL = f"""
WITH {CURATED_SKILLS_CTE}
SELECT id, name, skill_type, n_links AS n_vacancies
FROM curated_skills WHERE skill_type IN ('Language', 'Soft')
"""

TOP_SKILLS_PER_CATEGORY_SQL = f"""
WITH {RELEVANT_VACANCIES_CTE}, {SKILL_NAMES_CTE},
counts AS (
    SELECT category_en, final_name AS name, count(DISTINCT h_id) AS n
    FROM vacancy_skill JOIN relevant USING (h_id) JOIN skill_names ON id = skill_id GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY category_en ORDER BY n DESC, name))::INT AS rank,
       n / (SELECT count(*) FROM relevant WHERE category_en = c.category_en) AS share
FROM counts c QUALIFY rank <= 10
"""

SKILL_MONTHLY_TREND_SQL = f"""
WITH {MENTIONS_CTE},
counts AS (
    SELECT skill_name, date_trunc('month', publish_date)::DATE AS month, count(DISTINCT h_id) AS n
    FROM mentions WHERE publish_date IS NOT NULL GROUP BY ALL
)
SELECT c.*,
       c.n / (SELECT count(*) FROM vacancies WHERE date_trunc('month', publish_date) = c.month)
           AS share,
       c.n - coalesce(earlier.n, 0) AS change
FROM counts c
LEFT JOIN counts earlier
       ON earlier.skill_name = c.skill_name AND earlier.month + INTERVAL 1 MONTH = c.month
"""

SKILL_PAIRS_SQL = f"""
WITH {MENTIONS_CTE},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY skill_name) AS n
    FROM (SELECT DISTINCT h_id, skill_name FROM mentions)
)
SELECT a.skill_name AS skill_a, b.skill_name AS skill_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       n_both * (SELECT count(DISTINCT h_id) FROM mentions) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.h_id = b.h_id AND a.skill_name < b.skill_name
GROUP BY skill_a, skill_b, n_a, n_b HAVING n_both >= 5
"""

POSTINGS_WITH_WEBSITE_SQL = """
SELECT DISTINCT h_id, company, website FROM vacancies LEFT JOIN companies ON name = company
"""

COMPANY_HIRING_PROFILE_SQL = f"""
WITH {MENTIONS_CTE}
SELECT company, count(*) AS n_vacancies, count(coalesce(min_salary, max_salary)) AS n_with_salary,
       count(DISTINCT nullif(location, '')) AS n_cities,
       (SELECT category FROM vacancies WHERE company = v.company AND category IS NOT NULL
        GROUP BY category ORDER BY count(*) DESC, category LIMIT 1) AS top_category,
       (SELECT count(DISTINCT skill_id) FROM mentions WHERE company = v.company) AS n_skills,
       (SELECT skill_name FROM mentions WHERE company = v.company
        GROUP BY skill_name ORDER BY count(*) DESC, skill_name LIMIT 1) AS top_skill
FROM vacancies v WHERE company IS NOT NULL GROUP BY company
"""

REPOSTED_VACANCIES_SQL = """
WITH gaps AS (
    SELECT *, coalesce(publish_date - lag(publish_date) OVER job > 30, true) AS starts
    FROM vacancies WHERE company IS NOT NULL AND position IS NOT NULL AND publish_date IS NOT NULL
    WINDOW job AS (PARTITION BY company, position, country, location ORDER BY publish_date, h_id)
),
series AS (
    SELECT *, last_value(CASE WHEN starts THEN h_id END IGNORE NULLS) OVER job AS first_h_id
    FROM gaps
    WINDOW job AS (PARTITION BY company, position, country, location ORDER BY publish_date, h_id)
)
SELECT first_h_id, company, position, count(*) AS n_vacancies,
       min(publish_date) AS first_posted, max(publish_date) AS last_posted
FROM series GROUP BY first_h_id, company, position HAVING n_vacancies >= 2
"""

AREA_VACANCY_ROLLUP_SQL = f"""
WITH {AREA_NODES_CTE},
newest AS (SELECT * FROM nodes WHERE snapshot_id = (SELECT max(snapshot_id) FROM nodes)),
homes AS (SELECT name AS location, min_by(path, visit_order) AS home FROM newest GROUP BY name),
placed AS (SELECT h_id, company, home FROM vacancies JOIN homes USING (location))
SELECT visit_order, area_id, name, depth, count(*) FILTER (home = path) AS own_count,
       count(h_id) AS total_count, count(DISTINCT company) AS company_count
FROM newest LEFT JOIN placed ON home[:len(path)] = path
GROUP BY visit_order, area_id, name, depth
"""
