"""Tests for curation, reports and chart result ordering, using hand-computed expected values."""

from datetime import date

import pytest

from jobmarket.curation.tables import CuratedTables, curate_folder
from jobmarket.curation.vacancies import MarketDefaults
from jobmarket.functions.money import STRICT_POLICY
from jobmarket.plans.analysis import run_analysis
from jobmarket.plans.queries_sql import CURATE_SKILL_LINKS_SQL, CURATE_SKILLS_SQL
from jobmarket.reports import employers, market, salaries, skills
from jobmarket.reports.queries_sql import SALARY_LADDER_SQL
from jobmarket.reports.views import evaluate_view
from jobmarket.schemas import LONG, TEXT, VACANCIES, VACANCY_SKILL, build_struct
from jobmarket.sources.csv_files import read_csv
from jobmarket.sources.tables import Tables, open_folder
from tests import odd_tables
from tests.builders import make_df, collect_sorted, vacancy, write_table_folder
from tests.comparison import assert_matches_sql


@pytest.fixture
def tables(spark, tmp_path):
    def build(**rows):
        lookups = {
            name: odd_tables.ROWS[name] for name in ("dictionaries", "skill_taxonomy")
        }
        return open_folder(spark, write_table_folder(tmp_path, **lookups, **rows))

    return build


def make_vacancies_on_days(*days):
    return [
        vacancy(n, publish_date=day and date(2025, 9, day))
        for n, day in enumerate(days)
    ]


def test_maps_unknown_categories_to_other_and_drops_disallowed(tables):
    categories = [None, "Unlisted", "Разработчик", "Аналитик"]
    source = tables(
        vacancies=[vacancy(n, category=name) for n, name in enumerate(categories)]
    )
    curated = CuratedTables(source).vacancies
    assert collect_sorted(curated, "h_id", "category_en") == [
        (0, "Other"),
        (1, "Other"),
        (3, "Analyst"),
    ]


def test_applies_custom_market_defaults(tables):
    defaults = MarketDefaults(country="Georgia", city="Tbilisi", skills="none")
    source = tables(vacancies=[vacancy(1, country="X", location="")])
    curated = CuratedTables(source, defaults=defaults).vacancies
    assert collect_sorted(curated, "country", "location", "skills") == [
        ("Georgia", "Tbilisi", "none")
    ]


def test_only_first_translation_pass_merges_skills(tables):
    curated = CuratedTables(
        tables(
            vacancies=[vacancy(1)],
            skills=odd_tables.SKILLS,
            vacancy_skill=[(1, skill_id) for skill_id in (1, 3, 5, 6)],
        )
    )
    assert collect_sorted(curated.links) == [(1, 1), (1, 5), (1, 6)]
    top_skills = skills.top_technical(curated.skills)
    assert top_skills.collect() == [("reporting", 2, 1), ("data analysis", 1, 2)]


def test_salary_without_minimum_counts_as_undisclosed(tables):
    bounds = [(100, 300), (200, None), (None, 900)]
    rows = [vacancy(n, (*pair, "USD")) for n, pair in enumerate(bounds)]
    curated = CuratedTables(tables(vacancies=rows)).vacancies
    assert salaries.summary(curated).first() == (2, 150.0, 300.0, 100.0, 300.0)
    shares = salaries.disclosure(curated)
    assert shares.collect() == [("Disclosed", 2, 66.7), ("Not Disclosed", 1, 33.3)]


def test_daily_counts_are_sorted_and_peak_day_breaks_ties_by_earliest_date(spark):
    vacancies = make_df(
        spark, VACANCIES, make_vacancies_on_days(9, 9, None, None, None, 2, 2, 5)
    )
    daily = market.daily_counts(vacancies)
    assert [row[1:] for row in daily.collect()] == [
        ("Sep 02", 2),
        ("Sep 05", 1),
        ("Sep 09", 2),
    ]
    assert market.peak_day(vacancies).collect() == [(date(2025, 9, 2), 2)]


def test_top_companies_breaks_ties_in_code_point_order(spark):
    names = ["b", "Я", "B", "z", "z", None, None, None]
    vacancies = make_df(
        spark, VACANCIES, [vacancy(n, company=name) for n, name in enumerate(names)]
    )
    assert market.top_companies(vacancies, 3).collect() == [
        ("z", 2, 1),
        ("B", 1, 2),
        ("b", 1, 3),
    ]


def test_running_total_sorts_null_dates_first(spark):
    source = Tables.of(
        vacancies=make_df(spark, VACANCIES, make_vacancies_on_days(2, None, 2))
    )
    trend = evaluate_view("vw_daily_posting_trend", source)
    assert collect_sorted(trend, "publish_date", "cumulative_total") == [
        (None, 1),
        (date(2025, 9, 2), 3),
    ]


def test_explicit_currency_policy_overrides_view_defaults(tables):
    source = tables(vacancies=[vacancy(1, (100, 100, "EUR"), category="c")])
    columns = ["avg_min_usd", "floor_usd"]
    view = "vw_salary_by_category"
    assert collect_sorted(evaluate_view(view, source), *columns) == [(108.0, 100.0)]
    assert collect_sorted(evaluate_view(view, source, STRICT_POLICY), *columns) == [
        (None, None)
    ]


def test_repost_series_splits_only_on_gaps_over_thirty_days(spark):
    days = [date(2024, 1, 1), date(2024, 1, 31), date(2024, 3, 1), date(2024, 4, 1)]
    rows = [
        vacancy(9 - n, publish_date=day, **odd_tables.JOB) for n, day in enumerate(days)
    ]
    series = employers.find_reposts(make_df(spark, VACANCIES, rows))
    assert collect_sorted(series) == [(9, "Acme", "Analyst", 3, days[0], days[2])]


def test_analysis_overwrites_curated_exports_and_charts(
    spark, empty_dir, odd_dir, tmp_path
):
    run_analysis(curate_folder(spark, empty_dir), str(tmp_path))
    charts = run_analysis(curate_folder(spark, odd_dir), str(tmp_path))

    assert {path.stem for path in (tmp_path / "charts").iterdir()} == set(charts)
    ladder = read_csv(
        spark, f"{tmp_path}/charts/salary_ladder.csv", charts["salary_ladder"].schema
    )
    expected_sql = (
        f"SELECT * REPLACE (nullif(company, '') AS company) FROM ({SALARY_LADDER_SQL})"
    )
    assert_matches_sql(ladder, expected_sql, odd_dir)

    links = read_csv(spark, f"{tmp_path}/vacancy_skill_clean.csv", VACANCY_SKILL.schema)
    assert_matches_sql(links, CURATE_SKILL_LINKS_SQL, odd_dir)
    skills_schema = build_struct(id=LONG, name=TEXT, skill_type=TEXT)
    curated_skills = read_csv(spark, f"{tmp_path}/skills_clean.csv", skills_schema)
    assert_matches_sql(curated_skills, CURATE_SKILLS_SQL, odd_dir)
    part = next(tmp_path.glob("vacancies_clean.csv/part-*"))
    header = part.read_text("utf-8-sig").splitlines()[0]
    derived_columns = [
        "min_salary_usd",
        "max_salary_usd",
        "category_en",
        "salary_range_usd",
    ]
    assert header.split(",") == VACANCIES.columns + derived_columns
