"""What the audits return, stated plainly in DuckDB's SQL. The tests compare the two."""

from jobmarket.curation.queries_sql import (
    CURATED_SKILLS_CTE,
    FILL_DEFAULTS_SQL,
    RELEVANT_VACANCIES_CTE,
    SKILL_NAMES_CTE,
)
from jobmarket.ingest.queries_sql import BATCH_CTE, strip_sql

BATCH_VALIDATION_SQL = f"""
WITH {BATCH_CTE},
lengths AS (
    SELECT seq, h_id, length(title) > 500 AS title, length(position) > 255 AS position,
           length(category) > 255 AS category, length(company) > 255 AS company,
           length(website) > 500 AS website, length(country) > 100 AS country,
           length(location) > 100 AS location, length(currency) > 10 AS currency,
           list_max(list_transform(skill_names, lambda s: length(s))) > 255 AS skill
    FROM batch
)
SELECT DISTINCT seq, 'bad_id' AS rule, NULL::BIGINT AS h_id
FROM postings ANTI JOIN fetches USING (seq)
UNION ALL SELECT seq, 'repeated_id', h_id FROM fetches ANTI JOIN batch USING (seq)
UNION ALL SELECT seq, field || '_too_long', h_id
FROM (UNPIVOT lengths ON COLUMNS(* EXCLUDE (seq, h_id)) INTO NAME field VALUE too_long)
WHERE too_long
"""

CONSTRAINT_VIOLATIONS_SQL = """
WITH findings AS (
    SELECT 'companies' AS table_name, unnest(map_entries(MAP {
        'primary_key id': count(*) - count(DISTINCT id),
        'not_null name': count(*) - count(name),
        'max_length name': count(*) FILTER (length(name) > 255),
        'max_length website': count(*) FILTER (length(website) > 500)})) AS finding
    FROM companies
    UNION ALL SELECT 'locations', unnest(map_entries(MAP {
        'primary_key id': count(*) - count(DISTINCT id),
        'not_null country': count(*) - count(country),
        'max_length country': count(*) FILTER (length(country) > 100),
        'max_length city': count(*) FILTER (length(city) > 100)}))
    FROM locations
    UNION ALL SELECT 'skills', unnest(map_entries(MAP {
        'primary_key id': count(*) - count(DISTINCT id),
        'unique name': count(name) - count(DISTINCT name),
        'not_null name': count(*) - count(name),
        'max_length name': count(*) FILTER (length(name) > 255)}))
    FROM skills
    UNION ALL SELECT 'vacancies', unnest(map_entries(MAP {
        'primary_key h_id': count(*) - count(DISTINCT h_id),
        'max_length title': count(*) FILTER (length(title) > 500),
        'max_length position': count(*) FILTER (length(position) > 255),
        'max_length category': count(*) FILTER (length(category) > 255),
        'max_length company': count(*) FILTER (length(company) > 255),
        'max_length country': count(*) FILTER (length(country) > 100),
        'max_length location': count(*) FILTER (length(location) > 100),
        'max_length currency': count(*) FILTER (length(currency) > 10)}))
    FROM vacancies
    UNION ALL SELECT 'vacancy_skill', unnest(map_entries(MAP {
        'primary_key h_id,skill_id': count(*) - count(DISTINCT h_id || ',' || skill_id),
        'not_null h_id': count(*) - count(h_id),
        'not_null skill_id': count(*) - count(skill_id),
        'foreign_key h_id': count(h_id) FILTER (NOT EXISTS (FROM vacancies WHERE h_id = l.h_id)),
        'foreign_key skill_id':
            count(skill_id) FILTER (NOT EXISTS (FROM skills WHERE id = skill_id))}))
    FROM vacancy_skill l
)
SELECT table_name, split_part(finding.key, ' ', 1) AS rule,
       split_part(finding.key, ' ', 2) AS column_name, finding.value AS violations
FROM findings
"""

STALE_VACANCIES_SQL = f"""
WITH {BATCH_CTE},
latest AS (SELECT * FROM fetches QUALIFY seq = max(seq) OVER (PARTITION BY h_id))
SELECT h_id, seq AS latest_seq,
       p.title IS DISTINCT FROM v.title AS title_changed,
       p.company IS DISTINCT FROM v.company AS company_changed,
       (p.country, p.location) IS DISTINCT FROM (v.country, v.location) AS place_changed,
       (p.min_salary, p.max_salary, p.currency)
           IS DISTINCT FROM (v.min_salary, v.max_salary, v.currency) AS salary_changed,
       p.skills IS DISTINCT FROM v.skills AS skills_changed
FROM latest p JOIN vacancies v USING (h_id)
WHERE title_changed OR company_changed OR place_changed OR salary_changed OR skills_changed
"""

POSTING_HISTORY_SQL = f"""
WITH {BATCH_CTE},
states AS (SELECT *, (title, min_salary, max_salary, currency) AS state FROM fetches),
changes AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY h_id ORDER BY seq) AS changed
    FROM states
),
numbered AS (
    SELECT *, (count_if(changed) OVER (PARTITION BY h_id ORDER BY seq))::INT AS version FROM changes
)
SELECT h_id, version, title, min_salary, max_salary, currency, min(seq) AS from_seq,
       lead(from_seq) OVER (PARTITION BY h_id ORDER BY version) AS to_seq, count(*) AS n_fetches
FROM numbered GROUP BY h_id, version, title, min_salary, max_salary, currency
"""

SKILL_LIST_DRIFT_SQL = f"""
WITH listed AS (
    SELECT h_id, {strip_sql("unnest(string_split(skills, ';'))")} AS skill_name FROM vacancies
),
linked AS (
    SELECT h_id, {strip_sql("unnest(string_split(name, ';'))")} AS skill_name
    FROM vacancy_skill JOIN vacancies USING (h_id) JOIN skills ON id = skill_id
)
SELECT *, 'text_only' AS side FROM (FROM listed EXCEPT FROM linked) WHERE skill_name <> ''
UNION ALL SELECT *, 'link_only' FROM (FROM linked EXCEPT FROM listed) WHERE skill_name <> ''
"""

STORED_COUNTS = """
stored_counts AS (
    SELECT 'companies' AS table_name, count(*) AS n_rows FROM companies
    UNION ALL SELECT 'locations', count(*) FROM locations
    UNION ALL SELECT 'skills', count(*) FROM skills
    UNION ALL SELECT 'vacancies', count(*) FROM vacancies
    UNION ALL SELECT 'vacancy_skill', count(*) FROM vacancy_skill
)
"""

TABLE_COUNTS_SQL = f"""
WITH {CURATED_SKILLS_CTE}, {STORED_COUNTS}
SELECT 'base' AS stage, * FROM stored_counts
UNION ALL SELECT 'curated', 'vacancies', count(*) FROM relevant
UNION ALL SELECT 'curated', 'skills', count(*) FROM curated_skills
UNION ALL SELECT 'curated', 'vacancy_skill', count(*) FROM curated_links
"""

COLUMN_PROFILE_SQL = """
SELECT column_name, replace(lower(column_type), 'varchar', 'string') AS data_type,
       (SELECT count(*) FROM vacancies) - non_nulls AS nulls, non_nulls
FROM (DESCRIBE vacancies)
JOIN (UNPIVOT (SELECT count(nullif(COLUMNS(*)::VARCHAR, '')) FROM vacancies)
      ON COLUMNS(*) INTO NAME column_name VALUE non_nulls) USING (column_name)
"""

VALUE_COUNTS_SQL = f"""
WITH {RELEVANT_VACANCIES_CTE}
SELECT column_name, value, count(*) AS n,
       row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rank
FROM (UNPIVOT labelled ON currency, category, category_en, location
      INTO NAME column_name VALUE value)
GROUP BY column_name, value
"""

UNTRANSLATED_SKILLS_SQL = f"""
WITH {CURATED_SKILLS_CTE}
SELECT id, name, n_links FROM curated_skills WHERE regexp_matches(name, '[А-яЁё]')
"""

UNTRANSLATED_COMPANIES_SQL = f"""
WITH {RELEVANT_VACANCIES_CTE}
SELECT stage, company, count(*) AS n_vacancies
FROM (SELECT 'before' AS stage, company FROM relevant
      UNION ALL SELECT 'after', company_en FROM relevant)
WHERE regexp_matches(company, '[А-яЁё]') GROUP BY stage, company
"""

DICTIONARY_USAGE_SQL = f"""
WITH {RELEVANT_VACANCIES_CTE}, {SKILL_NAMES_CTE}
SELECT *, CASE dictionary
    WHEN 'category' THEN (SELECT count(*) FROM vacancies WHERE category = source)
    WHEN 'category_allow' THEN (SELECT count(*) FROM labelled WHERE category_en = d.source)
    WHEN 'city' THEN (SELECT count(*) FROM ({FILL_DEFAULTS_SQL}) WHERE location = source)
    WHEN 'company' THEN (SELECT count(*) FROM vacancies WHERE company = source)
    WHEN 'skill_pass1' THEN (SELECT count(*) FROM skills WHERE name = source)
    WHEN 'skill_pass2' THEN (SELECT count(*) FROM first_pass WHERE first_name = d.source)
    ELSE 0 END AS n_uses
FROM dictionaries d
"""

SALARY_ANOMALIES_SQL = f"""
WITH {RELEVANT_VACANCIES_CTE},
posted AS (
    SELECT *, least(min_salary_usd, max_salary_usd) AS lowest,
           greatest(min_salary_usd, max_salary_usd) AS highest,
           median(min_cents) OVER () / 100 AS typical
    FROM labelled WHERE coalesce(min_salary, max_salary) IS NOT NULL
),
checked AS (
    SELECT *, min_salary > max_salary AS swapped_bounds,
           min_salary <= 0 OR max_salary <= 0 AS not_positive,
           lowest IS NULL AS unconvertible_currency,
           (lowest > 0 AND lowest * 20 < typical) OR highest > typical * 20 AS wrong_unit
    FROM posted
)
SELECT h_id, finding, min_salary, max_salary, currency
FROM (UNPIVOT checked ON swapped_bounds, not_positive, unconvertible_currency, wrong_unit
      INTO NAME finding VALUE applies)
WHERE applies
"""
