"""A small job market dataset covering the edge cases the library must handle.

All data is synthetic, including the malformed JSON and garbled text.
"""

from datetime import date
from decimal import Decimal

from tests.builders import (
    timestamp_at,
    page,
    posting,
    response,
    salary,
    snapshot,
    vacancy,
)

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
EMOJI = "\N{GRINNING FACE}"
HOMOGLYPH_EXCEL = "ex\N{CYRILLIC SMALL LETTER ES}el"

FIRST_POSTING = posting(
    10,
    "007",
    f" Data\t{NBSP}Analyst (remote) ",
    company=" Acme  Ltd",
    place="Ташкент",
    skills=["SQL", " sql ", " ", None, "ETL—ELT", "a;b"],
    published_at="2025-09-02T01:30:00+0500",
    salary=salary(100, 200, "USD"),
    professional_roles=[{"name": " Аналитик "}, {"name": "Other"}],
)

POSTINGS = [
    posting(90, "7", "Data Analyst (remote)", salary=salary(100, 200, "USD")),
    posting(40, "7", "Renamed", company="Late Co", skills=["late skill"]),
    posting(41, "7", "Renamed"),
    FIRST_POSTING,
    FIRST_POSTING,
    posting(-5, "0"),
    posting(
        11,
        "8",
        "(intern)",
        "Acme Ltd",
        "https://acme.example",
        "A, B, C",
        ["Python", "SQL"],
    ),
    posting(
        12,
        "9",
        "A (b (c) d)",
        "acme ltd",
        place=",B",
        skills=[],
        published_at="2025-02-30",
    ),
    posting(
        13,
        "1",
        "Changed",
        "Acme",
        "https://new.example",
        "Uzbekistan,",
        ["Power  BI", "sql"],
    ),
    posting(
        14, "2", WIDE_SPACE, NBSP, place=" ", key_skills=[None], published_at="2025-9-2"
    ),
    posting(
        15,
        "999999999999999999",
        EMOJI * 255 + "(" + "x" * 243 + ")",
        company="Б" * 255,
        salary=salary(None, 5_000_000, "UZS"),
        published_at="2025-09-02",
        professional_roles=[{"name": None}],
        specializations=[{"profarea_name": "Hidden", "name": "Hidden"}],
    ),
    posting(
        16,
        "20",
        "t" * 501,
        "c" * 256,
        "w" * 501,
        "k" * 101 + "," + "l" * 101,
        ["s" * 256],
        salary=salary(9, 1, "12345678901"),
        specializations=[{"profarea_name": "", "name": "g" * 256}],
    ),
    posting(
        17,
        "6",
        "Fits now",
        "Acme Ltd",
        salary=salary(0, 300, "EUR"),
        published_at="2025",
    ),
    posting(
        18, "21", "BI [a] Dev (open", professional_roles=[], specializations=[None]
    ),
    *(
        posting(50 + n, invalid_id, "Unusable", "Ghost Co", skills=["ghost"])
        for n, invalid_id in enumerate(
            [None, "", " 5", "+5", "-5", "5\n", "5.0", "٥", "1" * 19]
        )
    ),
]

SEARCH_PAGES = [
    page(1, 1, 0, ["x"], pages=9, http_status=500),
    page(2, 1, 0, ["1", None, "30", "1"], pages=3),
    page(2, 1, 0, ["1", None, "30", "1"], pages=3),
    page(3, 1, 0, ["other answer"], pages=1),
    page(
        4,
        1,
        1,
        None,
        items=[None, {"id": "31"}, {"id": "30"}],
        fetched_at=timestamp_at(hours=23.5),
    ),
    page(5, 1, 2, ["32", "33", "34", "35", ""], fetched_at=timestamp_at(hours=24.5)),
    page(6, 1, 3, ["beyond"]),
    page(7, 1, -1, ["negative"]),
    page(10, 2, 0, ["30", "36"], pages=0, max_pages=0, fetched_at=timestamp_at(days=3)),
    page(11, 3, 0, ["1"]),
    page(12, 3, 1, ["undeclared"]),
    page(13, 4, 0, [None], pages=5),
    page(14, 4, 2, ["after a gap"]),
    page(15, 5, 0, ["1"], pages=5, max_pages=4),
    page(16, 5, 1, [], fetched_at=timestamp_at(days=9)),
    page(17, 5, 1, ["too late"]),
    page(18, 6, 0, ["1"], pages=5, http_status=None),
    page(19, 7, 2**31 - 1, ["no first page"], pages=5),
    page(20, 8, 0, None, pages=5),
    page(21, 9, -3, ["only negative"]),
]

FULL_DOCUMENT = {
    "id": "30",
    "name": "Бизнес-аналитик [2 seats]",
    "published_at": "2025-09-01T23:59:00-0800",
    "employer": {
        "name": 'Quote "Co", Ltd',
        "alternate_url": None,
        "logo": {"size": [1, 2]},
    },
    "area": {"name": "Казахстан, Алматы"},
    "salary": {"from": 1000.5, "to": None, "currency": "EUR"},
    "key_skills": [{"name": "SQL"}, None, {"name": "line\nbreak"}, {}],
    "description": "<p>" + "words " * 5000 + "</p>",
}

DETAIL_RESPONSES = [
    response(1, 1, "30", {"errors": []}, http_status=429),
    response(2, 1, "30", FULL_DOCUMENT, fetched_at=timestamp_at(hours=1)),
    response(2, 1, "30", FULL_DOCUMENT, fetched_at=timestamp_at(hours=1)),
    response(
        3,
        1,
        "30",
        {"id": "30", "name": "Second"},
        fetched_at=timestamp_at(hours=1, microseconds=1),
    ),
    response(
        0,
        2,
        "30",
        {"id": "30", "name": "Later crawl"},
        fetched_at=timestamp_at(days=3, seconds=-1),
    ),
    response(
        4,
        1,
        "1",
        {"id": 1, "key_skills": [{"name": "R"}]},
        fetched_at=timestamp_at(microseconds=1999),
    ),
    response(
        5,
        1,
        "31",
        {"id": "0030", "name": "Another id"},
        fetched_at=timestamp_at(hours=24),
    ),
    response(6, 1, "32", '{"id": "32", "name": "cut o'),
    response(7, 1, "32", {"id": "32", "salary": {"from": "500"}}),
    response(8, 1, "33", {"id": "33", "key_skills": "see text"}),
    response(9, 1, "33", {"id": "33", "key_skills": ["sql"]}),
    response(10, 1, "34", {"id": "34"}, http_status=None),
    response(11, 1, "unlisted", {"id": "77"}),
    response(12, 2, "36", ' {"name": null, "id": "36", "employer": null} '),
    *(
        response(20 + n, 1, "", body)
        for n, body in enumerate(
            [None, "", " ", "{}", "[]", "null", "<html>", '{"id": "1"} x']
        )
    ),
]

AREA_DIRECTORY = [
    {
        "id": "1",
        "name": "Elsewhere",
        "areas": [
            {
                "id": "2",
                "areas": [],
                "items": [{"id": "3", "name": "ЎЗБЕКИСТОН market"}],
            }
        ],
        "items": [{"id": "4", "name": "Uzbek pier, never visited"}],
    },
    {
        "id": "5",
        "name": "Uzbekistan",
        "areas": [
            {"id": "6", "name": "Ташкент", "areas": [{"id": "6", "name": "Old Town"}]},
            *({"name": "Ташкент"} for _ in range(11)),
        ],
    },
]

AREA_TREES = [
    snapshot(1, [{"id": "1", "name": "Nowhere"}]),
    snapshot(2, AREA_DIRECTORY),
    snapshot(3, None),
    snapshot(4, []),
    snapshot(5, '[{"id": "1", "name": "Uzbek'),
    snapshot(6, '{"id": "1", "name": "Uzbekistan"}'),
    snapshot(7, '[{"id": "1", "name": "Uzbekistan"}] <html>'),
]

JOB = {
    "company": "Acme",
    "position": "Analyst",
    "category": "Аналитик",
    "location": "Ташкент",
}

VACANCIES = [
    vacancy(
        1,
        (4_000_000, 12_000_000, "UZS"),
        publish_date=date(2024, 1, 1),
        skills="sql",
        **JOB,
    ),
    vacancy(2, (1000, None, "EUR"), publish_date=date(2024, 1, 31), skills="", **JOB),
    vacancy(
        3,
        (None, 900, "USD"),
        publish_date=date(2024, 3, 2),
        skills=" отчетность ;;a",
        **JOB,
    ),
    vacancy(
        4, (0, 0, "USD"), publish_date=date(2024, 3, 2), title='a,"b"\\\r\n c ', **JOB
    ),
    vacancy(
        5, (1000, 10, "RUB"), publish_date=date(2025, 1, 1), company="Банк", location=""
    ),
    vacancy(6, (50, 60, None), title="t" * 501, company="NA", country="", category=""),
    vacancy(
        10,
        (5_000_000, None, "UZS"),
        company="Капитал",
        location="Old Town",
        title="null",
    ),
    vacancy(
        11,
        (7, 8, "usd"),
        publish_date=date(2023, 1, 1),
        category="Разработчик",
        company="",
    ),
    vacancy(
        12,
        (-312.5, "9999999999999.99", "EUR"),
        publish_date=date(2030, 6, 1),
        company="",
    ),
    vacancy(13, (1, 2, "EUR"), publish_date=date(2024, 1, 9), company="Bank"),
    vacancy(14),
]

SKILLS = [
    (1, "анализ данных"),
    (2, "sql"),
    (3, "data analysis"),
    (5, "отчетность"),
    (6, "подготовка отчетов"),
    (7, "teamwork"),
    (8, "english"),
    (9, HOMOGLYPH_EXCEL),
    (10, "a; b"),
    (11, "ўқ"),
    (40, "never linked"),
]

VACANCY_SKILL = [
    *((h_id, skill_id) for h_id in (1, 2, 3, 4, 5, 11) for skill_id in (2, 3)),
    *((1, skill_id) for skill_id in (1, 2, 5, 6, 7, 8, 9, 11, 404)),
    (3, 5),
    (3, 10),
    (6, 7),
    (404, 2),
    (7, 2),
]

COMPANIES = [
    (1, "Acme", "https://acme.example"),
    (2, "Acme", "https://acme.example"),
    (3, "Acme", "https://old.example"),
    (4, "Банк", "https://old.example"),
    (5, "Банк", None),
    (6, "NA", ""),
    (9, "Капитал", ""),
    (12, "n" * 256, None),
]

LOCATIONS = [
    (1, "Uzbekistan", "Ташкент"),
    (2, "Uzbekistan", "Ташкент"),
    (3, "Uzbekistan", None),
    (8, "", "B"),
]

DICTIONARIES = [
    ("category", "Аналитик", "Analyst"),
    ("category", "Разработчик", "Developer"),
    ("category_allow", "Analyst", "unused"),
    ("category_allow", "Other", "Other"),
    ("city", "Ташкент", "Tashkent"),
    ("city", "Tashkent", "Toshkent"),
    ("company", "Банк", "Bank"),
    ("company", "Bank", "Банк"),
    ("company", "Acme", "Acme"),
    ("skill_pass1", "анализ данных", "data analysis"),
    ("skill_pass1", "teamwork", "team spirit"),
    ("skill_pass2", "team spirit", "teamwork"),
    ("skill_pass2", "отчетность", "reporting"),
    ("skill_pass2", "подготовка отчетов", "reporting"),
    ("skill_pass2", "a", 'quote " and \\ and ${name}'),
]

SKILL_TAXONOMY = [
    ("sql", "Language"),
    ("sql", "Technical"),
    ("teamwork", "Soft"),
    ("teamwork", "Language"),
    ("english", "Language"),
    ("english", "Language"),
]

CURRENCY_RATES = [
    ("UZS", date(2024, 1, 1), Decimal("0.000081004")),
    ("EUR", date(2024, 1, 10), Decimal("1.1")),
    ("EUR", date(2024, 1, 31), Decimal("1.2")),
    ("EUR", date(2024, 2, 1), Decimal("1.3")),
    ("RUB", date(2019, 5, 5), Decimal("0.011")),
    ("USD", date(2024, 1, 1), Decimal("2")),
]

ROWS = {
    "postings": POSTINGS,
    "search_pages": SEARCH_PAGES,
    "detail_responses": DETAIL_RESPONSES,
    "area_trees": AREA_TREES,
    "vacancies": VACANCIES,
    "vacancy_skill": VACANCY_SKILL,
    "companies": COMPANIES,
    "skills": SKILLS,
    "locations": LOCATIONS,
    "dictionaries": DICTIONARIES,
    "skill_taxonomy": SKILL_TAXONOMY,
    "currency_rates": CURRENCY_RATES,
}
