"""Tests for warehouse loading: idempotency, failure recovery, stable IDs, views and the ETL job."""

import pytest
from pyspark.errors import AnalysisException

from jobmarket.ingest import queries_sql as batch_sql
from jobmarket.plans.etl import collected_batch, run_etl
from jobmarket.plans.load import insert_vacancies, load_postings
from jobmarket.plans.normalize import normalize
from jobmarket.plans.publish import publish_warehouse_views
from jobmarket.plans.queries import create_trial_warehouse
from jobmarket.schemas import (
    DETAIL_RESPONSES,
    POSTINGS,
    SEARCH_PAGES,
    VACANCIES,
    WAREHOUSE_TABLES,
)
from jobmarket.sources.csv_files import open_exports
from jobmarket.sources.editions import read_current_version
from jobmarket.sources.tables import Tables, open_folder
from jobmarket.sources.warehouse import Warehouse
from tests.builders import (
    make_df,
    page,
    posting,
    response,
    collect_sorted,
    vacancy,
    write_parquet_file,
)
from tests.comparison import assert_matches_sql, collect_warehouse_rows


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    created = Warehouse(spark, str(tmp_path / "it's a warehouse"))
    created.create()
    return created


@pytest.fixture
def odd(spark, odd_dir):
    return open_folder(spark, odd_dir)


def inject_commit_failure(monkeypatch, warehouse, failing_table):
    def commit(table, change):
        if table is failing_table:
            raise OSError(f"{table.name} is unwritable")
        Warehouse.commit(warehouse, table, change)

    monkeypatch.setattr(warehouse, "commit", commit)


def test_incremental_load_preserves_ids_and_rows_and_adds_skill_links(spark, warehouse):
    first = [posting(1, "1", "Old title", "Acme", skills=["sql", "python"])]
    second = [
        posting(
            2, "1", "New title", "Acme", "https://acme.example", skills=["r", "python"]
        )
    ]
    load_postings(warehouse, make_df(spark, POSTINGS, first))
    inserted = load_postings(warehouse, make_df(spark, POSTINGS, second))

    assert list(inserted.values()) == [0, 0, 1, 0, 1]
    assert collect_sorted(warehouse.tables.skills) == [
        (1, "sql"),
        (2, "python"),
        (3, "r"),
    ]
    assert collect_sorted(warehouse.tables.companies) == [(1, "Acme", None)]
    assert collect_sorted(warehouse.tables.vacancies, "title", "skills") == [
        ("Old title", "sql;python")
    ]
    assert collect_sorted(warehouse.tables.vacancy_skill) == [(1, 1), (1, 2), (1, 3)]


@pytest.mark.usefixtures("many_partitions")
def test_load_retried_after_failure_at_each_table_matches_uninterrupted_load(
    spark, odd, tmp_path, monkeypatch
):
    baseline = create_trial_warehouse(spark, odd)
    load_postings(baseline, odd.postings)

    retried = Warehouse(spark, str(tmp_path), buckets=3)
    retried.fill(odd)
    for failing_table in WAREHOUSE_TABLES[1:]:
        inject_commit_failure(monkeypatch, retried, failing_table)
        with pytest.raises(OSError, match=failing_table.name):
            load_postings(retried, odd.postings.repartition(5))
    monkeypatch.undo()
    load_postings(retried, odd.postings)

    assert set(load_postings(retried, odd.postings).values()) == {0}
    assert collect_warehouse_rows(retried.tables) == collect_warehouse_rows(
        baseline.tables
    )
    quarantined_df = open_folder(spark, retried.quarantine_dir).postings
    assert collect_sorted(quarantined_df, "seq") == [(seq,) for seq in range(50, 59)]


def test_uncommitted_files_from_killed_load_are_not_published(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create([VACANCIES])
    stale_task_dir = (
        tmp_path / "vacancies.parquet/_temporary/0/task_202501010000_0001_m_000000"
    )
    write_parquet_file(stale_task_dir / "part-00000.parquet", VACANCIES, [vacancy(1)])

    assert insert_vacancies(warehouse, make_df(spark, VACANCIES, [vacancy(1)])) == 1
    assert collect_sorted(warehouse.tables.vacancies, "h_id") == [(1,)]


def test_reopened_warehouse_preserves_rows_and_bucket_count(spark, odd, tmp_path):
    Warehouse(spark, str(tmp_path), buckets=4).fill(odd)

    reopened = Warehouse(spark, str(tmp_path), database="reopened")
    reopened.fill(odd)
    assert reopened.buckets == 4
    assert collect_warehouse_rows(reopened.tables) == collect_warehouse_rows(odd)
    with pytest.raises(ValueError, match="created with 4 buckets"):
        Warehouse(spark, str(tmp_path), buckets=5)


def test_create_rejects_existing_database_name_at_different_location(
    spark, warehouse, tmp_path
):
    with pytest.raises(ValueError, match="already exists"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.database).create()


def test_views_include_rows_loaded_after_publishing(spark, warehouse):
    assert len(publish_warehouse_views(warehouse)) == 6
    view = f"{warehouse.database}.vw_vacancies_full"
    assert spark.table(view).count() == 0
    warehouse.append(
        VACANCIES, make_df(spark, VACANCIES, [vacancy(1, (12_500, None, "UZS"))])
    )
    assert collect_sorted(spark.table(view), "h_id", "min_salary_usd") == [(1, 1.0)]


def test_failed_view_does_not_block_publishing_other_views(spark, tmp_path):
    partial_warehouse = Warehouse(spark, str(tmp_path))
    partial_warehouse.create([VACANCIES])
    with pytest.raises(
        ExceptionGroup, match="vw_skill_demand, vw_top_hiring_companies"
    ):
        publish_warehouse_views(partial_warehouse)
    assert spark.table(f"{partial_warehouse.database}.vw_location_heatmap").count() == 0


def test_etl_recovers_from_failed_load_and_is_idempotent(
    spark, odd, tmp_path, monkeypatch
):
    warehouse = create_trial_warehouse(spark, odd)
    export_dir = str(tmp_path)
    inject_commit_failure(monkeypatch, warehouse, VACANCIES)
    with pytest.raises(OSError):
        run_etl(odd, export_dir, warehouse)
    exported = collect_warehouse_rows(open_exports(spark, export_dir))
    assert sorted(exported["skills"]) == [(1, "r"), (2, "sql"), (3, "line\nbreak")]

    monkeypatch.undo()
    outcomes = run_etl(odd, export_dir, warehouse)
    assert [outcome.batch_rows for outcome in outcomes] == [
        len(rows) for rows in exported.values()
    ]
    assert [outcome.inserted for outcome in outcomes] == [0, 0, 0, 2, 3]
    assert run_etl(odd, export_dir, warehouse) == [
        o._replace(inserted=0) for o in outcomes
    ]

    rejected_df = spark.read.parquet(f"{warehouse.quarantine_dir}/responses.parquet")
    assert collect_sorted(rejected_df, "seq") == [
        (seq,) for seq in (1, *range(6, 11), *range(20, 28))
    ]
    unfetched_df = read_current_version(spark, f"{warehouse.quarantine_dir}/unfetched")
    assert collect_sorted(
        unfetched_df.where("status = 'missing'"), "crawl_id", "vacancy_id"
    ) == [
        (1, "35"),
        (3, "1"),
        (5, "1"),
    ]


def test_vacancy_id_is_removed_from_unfetched_after_response_is_ingested(
    spark, tmp_path
):
    def ingest_and_get_unfetched(pages, responses):
        raw_tables = Tables.of(
            search_pages=make_df(spark, SEARCH_PAGES, pages),
            detail_responses=make_df(spark, DETAIL_RESPONSES, responses),
        )
        with collected_batch(raw_tables, str(tmp_path)):
            return collect_sorted(
                read_current_version(spark, f"{tmp_path}/unfetched"),
                "crawl_id",
                "vacancy_id",
            )

    first = page(1, 1, 0, ["5", "6"])
    second = page(2, 2, 0, ["7"])
    assert ingest_and_get_unfetched([first, second], []) == [
        (1, "5"),
        (1, "6"),
        (2, "7"),
    ]
    assert ingest_and_get_unfetched([first], [response(1, 1, "5", {"id": "5"})]) == [
        (1, "6"),
        (2, "7"),
    ]


def test_empty_batch_exports_nothing(spark, empty_dir, warehouse, tmp_path):
    outcomes = run_etl(
        open_folder(spark, empty_dir), str(tmp_path / "exports"), warehouse
    )
    assert {outcome[1:] for outcome in outcomes} == {(0, 0, 0)}
    assert not (tmp_path / "exports").exists()


def test_normalize_writes_five_tables_and_never_overwrites(
    spark, odd, odd_dir, tmp_path
):
    normalize(odd.postings, str(tmp_path))
    files = set(tmp_path.rglob("*"))
    assert normalize(make_df(spark, POSTINGS, []), str(tmp_path)) == {}
    with pytest.raises(AnalysisException, match="already exists"):
        normalize(make_df(spark, POSTINGS, [posting(1, "1")]), str(tmp_path))
    assert set(tmp_path.rglob("*")) == files

    output_tables = open_folder(spark, str(tmp_path))
    assert_matches_sql(output_tables.companies, batch_sql.DIM_COMPANIES_SQL, odd_dir)
    assert_matches_sql(output_tables.locations, batch_sql.DIM_LOCATIONS_SQL, odd_dir)
    assert_matches_sql(output_tables.skills, batch_sql.DIM_SKILLS_SQL, odd_dir)
    links_sql = f"SELECT h_id, skill_id FROM ({batch_sql.VACANCY_SKILL_LINKS_SQL})"
    assert_matches_sql(output_tables.vacancy_skill, links_sql, odd_dir)
