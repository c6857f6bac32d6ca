"""What the ingestion queries return, stated plainly in DuckDB's SQL. The tests compare the two."""

WHITESPACE_PATTERN = r"[\s\p{Z}\x0b\x1c-\x1f\x{85}]"


def strip_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def clean_text_sql(text: str) -> str:
    return f"nullif(regexp_replace({strip_sql(text)}, '{WHITESPACE_PATTERN}+', ' ', 'g'), '')"


def normalize_skill_sql(text: str) -> str:
    return f"nullif(translate(lower({strip_sql(text)}), '–—', '--'), '')"


VACANCY_COLUMNS = """
    h_id, title, position, category, publish_date, company, skills, country, location,
    min_salary, max_salary, currency
"""

_CATEGORY_EXPR = """
    CASE WHEN len(professional_roles) > 0 THEN professional_roles[1].name
         ELSE coalesce(nullif(specializations[1].profarea_name, ''), specializations[1].name) END
"""

FLAT_COLUMNS = rf"""
    {clean_text_sql("name")} AS title,
    coalesce(nullif(trim(regexp_replace(title, '\(.*?\)|\[.*?\]', '', 'g')), ''), title)
        AS position,
    {clean_text_sql(_CATEGORY_EXPR)} AS category,
    CASE WHEN regexp_matches(published_at, '^\d\d\d\d-\d\d-\d\d') AND published_at >= '0001'
         THEN try_cast(left(published_at, 10) AS DATE) END AS publish_date,
    {clean_text_sql("employer.name")} AS company,
    list_filter(list_transform(key_skills, lambda s: {normalize_skill_sql("s.name")}), lambda s: s IS NOT NULL)
        AS skill_names,
    coalesce(array_to_string(skill_names, ';'), '') AS skills,
    CASE WHEN contains(area.name, ',') THEN {strip_sql("split_part(area.name, ',', 1)")}
         ELSE 'Uzbekistan' END AS country,
    CASE WHEN contains(area.name, ',') THEN {strip_sql("split_part(area.name, ',', 2)")}
         ELSE coalesce({strip_sql("area.name")}, '') END AS location,
    salary."from" AS min_salary, salary."to" AS max_salary, salary.currency AS currency,
    employer.alternate_url AS website
"""

BATCH_CTE = f"""
fetches AS (
    SELECT *, try_cast(id AS BIGINT) AS h_id, {FLAT_COLUMNS}
    FROM (SELECT DISTINCT ON (seq) * FROM postings)
    WHERE regexp_full_match(id, '[0-9]{{1,18}}')
),
batch AS (SELECT * FROM fetches QUALIFY seq = min(seq) OVER (PARTITION BY h_id))
"""

DIMENSIONS_CTE = """
mentions AS (
    SELECT h_id, seq, unnest(skill_names) AS name, generate_subscripts(skill_names, 1) AS place
    FROM batch
),
batch_companies AS (
    SELECT row_number() OVER (ORDER BY min(seq)) AS id, company AS name,
           first(website ORDER BY seq) AS website
    FROM batch WHERE company IS NOT NULL GROUP BY company
),
batch_locations AS (
    SELECT row_number() OVER (ORDER BY min(seq)) AS id, country, location AS city
    FROM batch GROUP BY country, location
),
batch_skills AS (
    SELECT row_number() OVER (ORDER BY min([seq, place])) AS id, name FROM mentions GROUP BY name
)
"""

LISTINGS_CTE = """
answers AS (
    SELECT * FROM search_pages WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY crawl_id, page ORDER BY seq) = 1
),
unbroken AS (
    SELECT * FROM answers WHERE page >= 0 AND len(items) > 0
    QUALIFY row_number() OVER (PARTITION BY crawl_id ORDER BY page) - 1 = page
),
kept AS (
    SELECT p.* FROM unbroken p
    JOIN answers opening ON opening.crawl_id = p.crawl_id AND opening.page = 0
    WHERE p.page = 0 OR (p.page < coalesce(opening.pages, 1)
                         AND (opening.max_pages IS NULL OR p.page < opening.max_pages))
),
listings AS (
    SELECT *, row_number() OVER (PARTITION BY crawl_id ORDER BY page, position) AS list_order,
           row_number() OVER (PARTITION BY crawl_id, vacancy_id ORDER BY page, position) = 1
               AS is_first
    FROM (SELECT crawl_id, page, (generate_subscripts(items, 1) - 1)::INT AS position,
                 unnest(items).id AS vacancy_id FROM kept)
    WHERE vacancy_id IS NOT NULL
)
"""

PARSED_RESPONSES_CTE = """
bodies AS (
    SELECT DISTINCT ON (seq) *, CASE WHEN json_valid(body) THEN body::JSON END AS j
    FROM detail_responses
),
scanned AS (
    SELECT *,
        CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
             WHEN coalesce(body, '') = '' THEN 'empty'
             WHEN json_type(j) IS DISTINCT FROM 'OBJECT'
               OR NOT list_has_all(['OBJECT', 'NULL'],
                      json_type(j, ['$.employer', '$.area', '$.salary'])
                      || json_type(j, '$.key_skills[*]') || json_type(j, '$.professional_roles[*]')
                      || json_type(j, '$.specializations[*]'))
               OR NOT list_has_all(['ARRAY', 'NULL'],
                      json_type(j, ['$.key_skills', '$.professional_roles', '$.specializations']))
               OR NOT list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'],
                      json_type(j, ['$.salary.from', '$.salary.to'])) THEN 'malformed'
             WHEN regexp_full_match(j ->> '$.id', '[0-9]{1,18}') THEN 'accepted'
             ELSE 'no_id' END AS outcome,
        CASE WHEN outcome = 'accepted' THEN json_transform(j, '{
            "id": "BIGINT", "name": "VARCHAR", "published_at": "VARCHAR",
            "employer": {"name": "VARCHAR", "alternate_url": "VARCHAR"},
            "area": {"name": "VARCHAR"},
            "salary": {"from": "DECIMAL(18,2)", "to": "DECIMAL(18,2)", "currency": "VARCHAR"},
            "key_skills": [{"name": "VARCHAR"}], "professional_roles": [{"name": "VARCHAR"}],
            "specializations": [{"profarea_name": "VARCHAR", "name": "VARCHAR"}]}') END AS document
    FROM bodies
)
"""

MATCHES_CTE = f"""
{LISTINGS_CTE}, {PARSED_RESPONSES_CTE},
matches AS (
    SELECT crawl_id, vacancy_id, page, position,
           CASE WHEN outcome = 'accepted' THEN 'found' WHEN outcome IS NULL THEN 'missing'
                ELSE 'rejected' END AS status,
           CASE WHEN outcome = 'accepted' THEN seq END AS detail_seq, document.id AS h_id, document
    FROM listings LEFT JOIN scanned USING (crawl_id, vacancy_id)
    WHERE is_first
    QUALIFY row_number() OVER (PARTITION BY crawl_id, vacancy_id
                               ORDER BY outcome <> 'accepted', seq) = 1
)
"""

AREA_NODES_CTE = """
RECURSIVE walk AS (
    SELECT snapshot_id, []::BIGINT[] AS path, NULL::VARCHAR AS area_id, NULL::VARCHAR AS name,
           NULL::VARCHAR AS parent_id,
           json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS children
    FROM area_trees
    UNION ALL
    SELECT snapshot_id, list_append(path, place), node ->> '$.id', node ->> '$.name', area_id,
           CASE WHEN len(json_extract(node, '$.areas[*]')) > 0 THEN json_extract(node, '$.areas[*]')
                ELSE json_extract(node, '$.items[*]') END
    FROM (SELECT snapshot_id, path, area_id, unnest(children) AS node,
                 generate_subscripts(children, 1) AS place FROM walk)
),
nodes AS (
    SELECT snapshot_id, row_number() OVER (PARTITION BY snapshot_id ORDER BY path) AS visit_order,
           area_id, name, parent_id, (len(path) - 1)::INT AS depth,
           coalesce(len(children), 0)::INT AS n_children, path
    FROM walk WHERE len(path) > 0
)
"""

LISTING_PAGE_CUTOFF_SQL = f"""
WITH {LISTINGS_CTE} SELECT crawl_id, page, seq, len(items)::INT AS n_items FROM kept
"""

LISTING_IDS_SQL = f"WITH {LISTINGS_CTE} SELECT * FROM listings"

LISTING_LIFETIMES_SQL = """
WITH sightings AS (
    SELECT crawl_id, make_timestamp(epoch_us(fetched_at)) AS seen, unnest(items).id AS vacancy_id
    FROM search_pages WHERE http_status = 200
)
SELECT vacancy_id, min(seen) AS first_seen, max(seen) AS last_seen,
       (last_seen::DATE - first_seen::DATE + 1)::INT AS days_listed,
       count(DISTINCT crawl_id) AS n_crawls,
       ((max(last_seen) OVER ())::DATE - last_seen::DATE)::INT AS days_unseen
FROM sightings WHERE vacancy_id IS NOT NULL GROUP BY vacancy_id
"""

LISTED_DETAILS_SQL = f"WITH {MATCHES_CTE} SELECT * EXCLUDE (document) FROM matches"

CRAWL_SUMMARY_SQL = f"""
WITH {MATCHES_CTE},
crawls AS (
    SELECT crawl_id, (SELECT count(*) FROM kept WHERE crawl_id = c.crawl_id) AS k
    FROM (SELECT DISTINCT crawl_id FROM search_pages) c
)
SELECT c.crawl_id, k AS pages_kept,
       CASE WHEN k > 0 AND k >= opening.max_pages THEN 'capped'
            WHEN k > 0 AND k >= coalesce(opening.pages, 1) THEN 'complete'
            WHEN NOT EXISTS (FROM search_pages WHERE crawl_id = c.crawl_id AND page = k)
                THEN 'missing'
            WHEN NOT EXISTS (FROM answers WHERE crawl_id = c.crawl_id AND page = k) THEN 'failed'
            ELSE 'empty' END AS stop_reason,
       (SELECT count(*) FROM listings WHERE crawl_id = c.crawl_id) AS ids_listed,
       (SELECT count(*) FROM matches WHERE crawl_id = c.crawl_id) AS ids_distinct,
       (SELECT count(*) FROM matches WHERE crawl_id = c.crawl_id AND status = 'found')
           AS documents_found
FROM crawls c LEFT JOIN answers opening ON opening.crawl_id = c.crawl_id AND opening.page = 0
"""

AREA_FLATTEN_SQL = f"WITH {AREA_NODES_CTE} SELECT * EXCLUDE (path) FROM nodes"

AREA_LOOKUP_SQL = f"""
WITH {AREA_NODES_CTE},
found AS (
    SELECT * FROM nodes WHERE regexp_matches(lower(name), 'uzbekistan|ўзбекистон|uzbek')
    QUALIFY visit_order = min(visit_order) OVER (PARTITION BY snapshot_id)
)
SELECT snapshot_id, area_id, name, depth FROM area_trees LEFT JOIN found USING (snapshot_id)
"""

DEDUPE_POSTINGS_SQL = f"WITH {BATCH_CTE} SELECT h_id, seq, id, name FROM batch"

FLATTEN_POSTINGS_SQL = (
    f"WITH {BATCH_CTE} SELECT seq, {VACANCY_COLUMNS}, website FROM fetches"
)

VACANCY_FACT_SQL = f"WITH {BATCH_CTE} SELECT {VACANCY_COLUMNS} FROM batch"

PREVIEW_ROWS_SQL = (
    f"WITH {BATCH_CTE} SELECT seq, {VACANCY_COLUMNS} FROM batch ORDER BY seq LIMIT 5"
)

CLEAN_TEXT_COLUMNS_SQL = (
    f"WITH {BATCH_CTE} SELECT h_id, title, company, category FROM batch"
)

EXTRACT_SALARIES_SQL = (
    f"WITH {BATCH_CTE} SELECT h_id, min_salary, max_salary, currency FROM batch"
)

SKILL_LISTS_SQL = f"""
WITH {BATCH_CTE}
SELECT h_id, skills, coalesce(list_unique(skill_names), 0)::INT AS n_distinct FROM batch
"""

EXTRACT_CATEGORIES_SQL = (
    f"WITH {BATCH_CTE} SELECT category, count(*) AS n FROM batch GROUP BY ALL"
)

PUBLISH_DATES_SQL = (
    f"WITH {BATCH_CTE} SELECT publish_date, count(*) AS n FROM batch GROUP BY ALL"
)

INFER_POSITIONS_SQL = (
    f"WITH {BATCH_CTE} SELECT title, count(*) AS n, position FROM batch GROUP BY ALL"
)

SPLIT_AREAS_SQL = f"""
WITH {BATCH_CTE} SELECT area.name AS area_name, count(*) AS n, country, location AS city
FROM batch GROUP BY ALL
"""

NORMALIZE_SKILLS_SQL = f"""
WITH {BATCH_CTE}
SELECT raw_name, count(*) AS n, {normalize_skill_sql("raw_name")} AS name
FROM (SELECT unnest(key_skills).name AS raw_name FROM batch) GROUP BY raw_name
"""

DIM_COMPANIES_SQL = f"WITH {BATCH_CTE}, {DIMENSIONS_CTE} SELECT * FROM batch_companies"

DIM_LOCATIONS_SQL = f"WITH {BATCH_CTE}, {DIMENSIONS_CTE} SELECT * FROM batch_locations"

DIM_SKILLS_SQL = f"WITH {BATCH_CTE}, {DIMENSIONS_CTE} SELECT * FROM batch_skills"

VACANCY_SKILL_LINKS_SQL = f"""
WITH {BATCH_CTE}, {DIMENSIONS_CTE}
SELECT DISTINCT h_id, id AS skill_id, name AS skill_name
FROM mentions JOIN batch_skills USING (name)
"""

ATTACH_DIMENSION_IDS_SQL = f"""
WITH {BATCH_CTE}, {DIMENSIONS_CTE}
SELECT h_id, company, c.id AS company_id, l.country, l.city, l.id AS location_id
FROM batch b
LEFT JOIN batch_companies c ON c.name = b.company
JOIN batch_locations l ON l.country = b.country AND l.city = b.location
"""
