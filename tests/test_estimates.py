"""Tests comparing sketch-based approximate reports with exact results."""

import random
from datetime import date, timedelta

import pytest

from jobmarket.reports import queries
from jobmarket.reports.queries_sql import DISCLOSED_POSTINGS_SQL, VW_SKILL_DEMAND_SQL
from tests import odd_tables
from tests.builders import vacancy, write_table_folder
from tests.comparison import to_row_multiset, run_sql


@pytest.fixture(scope="module")
def varied_dir(tmp_path_factory) -> str:
    """Write data whose company, salary and position cardinalities force sketches to approximate."""
    rng = random.Random(3)
    common = [f"common {n}" for n in range(40) for _ in range(8 * n)]
    positions = common + [f"rare {n}" for n in range(40_000 - len(common))]
    rng.shuffle(positions)
    vacancies = [
        vacancy(
            h_id,
            (rng.randrange(10**7) / 100, None, "USD"),
            company=f"company {rng.randrange(30_000)}",
            position=position,
            publish_date=date(2025, 1, 1) + timedelta(3 * rng.randrange(20)),
        )
        for h_id, position in enumerate(positions)
    ]
    return write_table_folder(
        tmp_path_factory.mktemp("varied"),
        vacancies=vacancies,
        skills=[(n, f"skill {n}") for n in range(200)],
        vacancy_skill=[
            (h_id, int(rng.paretovariate(0.6))) for h_id in range(len(vacancies))
        ],
        dictionaries=odd_tables.DICTIONARIES,
    )


@pytest.fixture(params=["varied_dir", "medium_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_percentiles_are_observed_values_within_one_percent_rank_error(spark, data_dir):
    sql = f"""
        SELECT category_en, list(min_salary_usd) AS usd FROM ({DISCLOSED_POSTINGS_SQL}) GROUP BY 1
    """
    exact = {
        row["category_en"]: row["usd"] for row in run_sql(sql, data_dir).to_pylist()
    }
    estimated = queries.approx_salary_percentiles(spark, data_dir).collect()

    assert sorted(row[:2] for row in estimated) == sorted(
        (c, len(v)) for c, v in exact.items()
    )
    for category, n, *percentiles in estimated:
        values = exact[category]
        assert percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.9), percentiles, strict=True):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) <= (quantile + 0.01) * n + 1
            )
            assert (
                sum(value <= estimate for value in values) >= (quantile - 0.01) * n - 1
            )


def test_company_counts_per_skill_are_within_five_percent(spark, data_dir):
    exact = sorted(to_row_multiset(run_sql(VW_SKILL_DEMAND_SQL, data_dir)))
    estimated = sorted(
        to_row_multiset(queries.approx_skill_demand(spark, data_dir)).elements()
    )
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2] for row in estimated] == pytest.approx(
        [row[2] for row in exact], rel=0.05
    )


def test_active_company_counts_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT day, count(*) AS vacancies, count(DISTINCT company) AS companies
        FROM (SELECT DISTINCT publish_date AS day FROM vacancies)
        JOIN vacancies ON publish_date BETWEEN day - 29 AND day GROUP BY day
    """
    exact = sorted(to_row_multiset(run_sql(sql, data_dir)))
    estimated = sorted(
        to_row_multiset(queries.approx_active_companies(spark, data_dir)).elements()
    )
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2] for row in estimated] == pytest.approx(
        [row[2] for row in exact], rel=0.05
    )


def test_reports_all_frequent_positions_and_no_rare_positions(spark, data_dir):
    sql = "SELECT position, count(*) AS n FROM vacancies WHERE position IS NOT NULL GROUP BY 1"
    exact = dict(to_row_multiset(run_sql(sql, data_dir)).elements())
    total = sum(exact.values())
    estimated = queries.approx_frequent_positions(spark, data_dir).collect()

    frequent = {position for position, n in exact.items() if n >= 0.005 * total}
    assert {row.position for row in estimated} >= frequent
    for position, approx_count, n_total in estimated:
        assert n_total == total
        assert exact[position] >= 0.004 * total
        assert abs(approx_count - exact[position]) <= 0.001 * total
