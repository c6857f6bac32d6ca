"""What the curation queries return, stated plainly in DuckDB's SQL. The tests compare the two."""

from jobmarket.ingest.queries_sql import strip_sql


def translate_sql(value: str, dictionary: str, default: str | None = None) -> str:
    entry = f"dictionary = '{dictionary}' AND source = {value}"
    return (
        f"coalesce((SELECT target FROM dictionaries WHERE {entry}), {default or value})"
    )


def divide_half_even_sql(numerator: str, denominator: str | int) -> str:
    """The quotient of two whole numbers, rounded half-even without any floating point."""
    n, d = f"abs({numerator})", f"({denominator})"
    return f"(sign({numerator}) * ({n} // {d} + (2 * ({n} % {d}) + {n} // {d} % 2 > {d})::INT))"


def usd_cents_sql(amount: str) -> str:
    cents = f"({amount}::DECIMAL(30,2) * 100)::HUGEINT"
    return f"""
        CASE currency WHEN 'USD' THEN {cents} WHEN 'UZS' THEN {divide_half_even_sql(cents, 12800)}
                      WHEN 'EUR' THEN {divide_half_even_sql(f"{cents} * 108", 100)} END
    """


def skill_type_lookup_sql(name: str) -> str:
    return f"""(
        SELECT min_by(t.skill_type, list_position(['Technical', 'Soft', 'Language'], t.skill_type))
        FROM skill_taxonomy t WHERE t.name = {name}
    )"""


FILL_DEFAULTS_SQL = """
SELECT * REPLACE (coalesce(nullif(skills, ''), 'not specified') AS skills, 'Uzbekistan' AS country,
                  coalesce(nullif(location, ''), 'Tashkent') AS location)
FROM vacancies
"""

RELEVANT_VACANCIES_CTE = f"""
labelled AS (
    SELECT * REPLACE ({translate_sql("v.location", "city")} AS location),
           {translate_sql("v.category", "category", default="'Other'")} AS category_en,
           {translate_sql("v.company", "company")} AS company_en,
           {usd_cents_sql("min_salary")} AS min_cents, {usd_cents_sql("max_salary")} AS max_cents,
           min_cents / 100 AS min_salary_usd, max_cents / 100 AS max_salary_usd,
           coalesce('$' || {divide_half_even_sql("min_cents", 100)} || ' – $' || {divide_half_even_sql("max_cents", 100)},
                    'Not disclosed') AS salary_range_usd
    FROM ({FILL_DEFAULTS_SQL}) v
),
relevant AS (
    SELECT * FROM labelled
    WHERE category_en IN (SELECT source FROM dictionaries WHERE dictionary = 'category_allow')
)
"""

SKILL_TEXTS_CTE = f"""
pieces AS (
    SELECT h_id, {strip_sql("unnest(string_split(skills, ';'))")} AS piece,
           generate_subscripts(string_split(skills, ';'), 1) AS place
    FROM relevant
),
skill_texts AS (
    SELECT h_id, string_agg({translate_sql("piece", "skill_pass2")}, ';' ORDER BY place) AS skills
    FROM pieces GROUP BY h_id
)
"""

SKILL_NAMES_CTE = f"""
first_pass AS (SELECT id, {translate_sql("s.name", "skill_pass1")} AS first_name FROM skills s),
skill_names AS (
    SELECT id, first_name, min(id) OVER (PARTITION BY first_name) AS canonical_id,
           {translate_sql("first_name", "skill_pass2")} AS final_name
    FROM first_pass
)
"""

CURATED_SKILLS_CTE = f"""
{RELEVANT_VACANCIES_CTE}, {SKILL_NAMES_CTE},
curated_links AS (
    SELECT DISTINCT h_id, canonical_id AS skill_id
    FROM vacancy_skill JOIN relevant USING (h_id) JOIN skill_names ON id = skill_id
),
curated_skills AS (
    SELECT id, first_name, final_name AS name, n_links,
           coalesce({skill_type_lookup_sql("final_name")}, 'Technical') AS skill_type
    FROM skill_names
    JOIN (SELECT skill_id AS id, count(*) AS n_links FROM curated_links GROUP BY ALL) USING (id)
)
"""

SALARIES_USD_CURATED_SQL = f"""
WITH {RELEVANT_VACANCIES_CTE} SELECT h_id, currency, min_salary_usd, max_salary_usd FROM labelled
"""

SALARY_RANGE_LABELS_SQL = (
    f"WITH {RELEVANT_VACANCIES_CTE} SELECT h_id, salary_range_usd FROM labelled"
)

TRANSLATE_CATEGORIES_SQL = (
    f"WITH {RELEVANT_VACANCIES_CTE} SELECT h_id, category, category_en FROM labelled"
)

TRANSLATE_CITIES_SQL = (
    f"WITH {RELEVANT_VACANCIES_CTE} SELECT h_id, location FROM labelled"
)

RELEVANT_POSTINGS_SQL = (
    f"WITH {RELEVANT_VACANCIES_CTE} SELECT h_id, title, category_en FROM relevant"
)

TRANSLATE_SKILL_LISTS_SQL = (
    f"WITH {RELEVANT_VACANCIES_CTE}, {SKILL_TEXTS_CTE} SELECT * FROM skill_texts"
)

DATE_LABELS_SQL = f"""
WITH {RELEVANT_VACANCIES_CTE}
SELECT h_id, publish_date, strftime(publish_date, '%b %d') AS publish_label FROM relevant
"""

TRANSLATE_COMPANIES_SQL = f"""
SELECT id, english AS name, website, english <> stored AS was_translated
FROM (SELECT id, website, name AS stored, {translate_sql("c.name", "company")} AS english
      FROM companies c)
"""

TRANSLATE_SKILLS_SQL = (
    f"WITH {SKILL_NAMES_CTE} SELECT id, final_name AS name FROM skill_names"
)

CLASSIFY_SKILLS_SQL = f"""
WITH {SKILL_NAMES_CTE}
SELECT id, final_name AS name, coalesce({skill_type_lookup_sql("final_name")}, 'Technical') AS skill_type
FROM skill_names
"""

MERGE_SYNONYMS_SQL = f"""
WITH {SKILL_NAMES_CTE} SELECT id, first_name AS name, canonical_id FROM skill_names
"""

REMAP_SKILL_LINKS_SQL = f"""
WITH {SKILL_NAMES_CTE}
SELECT DISTINCT h_id, coalesce(canonical_id, skill_id) AS skill_id
FROM vacancy_skill LEFT JOIN skill_names ON id = skill_id
"""

PRUNE_LINKS_SQL = f"WITH {RELEVANT_VACANCIES_CTE} SELECT * FROM vacancy_skill SEMI JOIN relevant USING (h_id)"

PRUNE_SKILLS_SQL = f"""
WITH {CURATED_SKILLS_CTE} SELECT id, first_name AS name, n_links FROM curated_skills
"""

COMPANY_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE neighbours AS (
    SELECT a.id AS one, b.id AS other FROM companies a JOIN companies b USING (name)
    UNION
    SELECT a.id, b.id FROM companies a JOIN companies b USING (website) WHERE website <> ''
),
reach AS (
    SELECT id, id AS reached FROM companies
    UNION
    SELECT id, other FROM reach JOIN neighbours ON one = reached
),
grouped AS (SELECT id, min(reached) AS group_id FROM reach GROUP BY id),
posted AS (
    SELECT group_id, count(DISTINCT h_id) AS n
    FROM grouped JOIN companies USING (id) JOIN vacancies ON company = name GROUP BY group_id
)
SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       coalesce(n, 0) AS group_vacancies
FROM grouped LEFT JOIN posted USING (group_id)
"""

SKILL_SYNONYM_GROUPS_SQL = """
WITH RECURSIVE entries AS (FROM dictionaries WHERE dictionary IN ('skill_pass1', 'skill_pass2')),
neighbours AS (
    SELECT source AS one, target AS other FROM entries UNION SELECT target, source FROM entries
),
reach AS (
    SELECT id, name AS reached FROM skills
    UNION
    SELECT id, other FROM reach JOIN neighbours ON one = reached
),
grouped AS (
    SELECT r.id, min(s.id) AS canonical_id
    FROM reach r JOIN skills s ON s.name = reached GROUP BY r.id
),
demand AS (
    SELECT canonical_id, count(DISTINCT h_id) AS n
    FROM grouped JOIN vacancy_skill ON skill_id = id GROUP BY canonical_id
)
SELECT id, name, canonical_id, count(*) OVER (PARTITION BY canonical_id) AS group_size,
       coalesce(n, 0) AS group_vacancies
FROM skills JOIN grouped USING (id) LEFT JOIN demand USING (canonical_id)
"""
