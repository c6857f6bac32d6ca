"""Test that the task count scales with the input while the size of each task stays bounded."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from jobmarket.ingest import crawls, dimensions, postings, responses
from jobmarket.operators import joins, ordering, pairs, partitions, surrogate_keys
from jobmarket.plans import corrections, load, queries
from jobmarket.reports import salaries, skills, views
from jobmarket.schemas import (
    DETAIL_RESPONSES,
    POSTINGS,
    SEARCH_PAGES,
    SKILLS,
    VACANCIES,
    VACANCY_SKILL,
)
from jobmarket.sources import storage, warehouse
from jobmarket.sources.tables import Tables, open_folder
from tests.builders import (
    START,
    make_df,
    page,
    posting,
    response,
    collect_sorted,
    vacancy,
    write_table_folder,
)
from tests.comparison import get_physical_plan


@pytest.fixture(scope="module")
def n_tasks(spark) -> int:
    """Return a task count higher than the core count or session settings would produce."""
    return spark.sparkContext.defaultParallelism + 9


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory, n_tasks):
    """Return tables with 50 vacancies per task, each linked to two skills."""
    vacancy_ids = range(50 * n_tasks)
    folder = write_table_folder(
        tmp_path_factory.mktemp("stored"),
        vacancies=[
            vacancy(h_id, (500, None, "USD"), publish_date=START.date())
            for h_id in vacancy_ids
        ],
        skills=[(1, "go"), (2, "sql")],
        vacancy_skill=[(h_id, skill_id) for h_id in vacancy_ids for skill_id in (1, 2)],
    )
    return open_folder(spark, folder)


def get_shuffle_partition_counts(df, key: str) -> set[int]:
    return set(
        map(
            int,
            re.findall(rf"hashpartitioning\({key}#\w+, (\d+)\)", get_physical_plan(df)),
        )
    )


def get_num_partitions(df) -> int:
    return df.rdd.getNumPartitions()


@pytest.mark.parametrize(("table", "values"), [(VACANCIES, 600), (VACANCY_SKILL, 200)])
def test_new_warehouse_bucket_count_scales_with_input(
    spark, stored, n_tasks, monkeypatch, table, values
):
    monkeypatch.setattr(warehouse, "VALUES_PER_TASK", values, raising=False)
    trial_warehouse = queries.create_trial_warehouse(spark, stored, table)
    assert warehouse.Warehouse(spark, trial_warehouse.location).buckets == n_tasks
    counts_df = trial_warehouse.read(table).groupBy("h_id").count()
    assert counts_df.select(F.spark_partition_id()).distinct().count() == n_tasks
    assert collect_sorted(trial_warehouse.read(table)) == collect_sorted(
        stored.read(table)
    )


def test_explicit_or_existing_bucket_count_is_preserved(
    spark, stored, monkeypatch, tmp_path
):
    monkeypatch.setattr(warehouse, "VALUES_PER_TASK", 200)
    original_warehouse = warehouse.Warehouse(spark, str(tmp_path), buckets=3)
    original_warehouse.fill(stored, [VACANCIES])
    reopened_warehouse = warehouse.Warehouse(spark, str(tmp_path))
    reopened_warehouse.fill(stored, [VACANCY_SKILL])
    assert (original_warehouse.buckets, reopened_warehouse.buckets) == (3, 3)


def test_count_differences_skips_map_side_aggregation(stored):
    links_df = stored.vacancy_skill
    diff_df = corrections.count_differences(links_df, links_df.where("h_id > 0"))
    _, map_side = get_physical_plan(diff_df).split("Exchange")
    assert "Aggregate" not in map_side
    assert collect_sorted(diff_df) == [(0, 1, 1, 0), (0, 2, 1, 0)]


def test_skill_salary_join_has_bounded_task_size(stored, n_tasks, monkeypatch):
    monkeypatch.setattr(partitions, "NARROW_ROWS_PER_TASK", 100, raising=False)
    original_medians = salaries.medians
    partition_counts = set()

    def spy_medians(df, *args, **kwargs):
        partition_counts.update(get_shuffle_partition_counts(df, "h_id"))
        return original_medians(df, *args, **kwargs)

    monkeypatch.setattr(salaries, "medians", spy_medians)
    medians_df = salaries.compute_median_by_skill(
        stored.vacancies, stored.skills, stored.vacancy_skill
    )
    assert partition_counts == {n_tasks}
    assert (
        collect_sorted(medians_df, "n_disclosed", "median_min_usd")
        == [(50 * n_tasks, 500)] * 2
    )


def test_monthly_trend_join_has_bounded_task_size(stored, n_tasks, monkeypatch):
    monkeypatch.setattr(partitions, "NARROW_ROWS_PER_TASK", 100, raising=False)
    trend_df = skills.compute_monthly_trend(
        stored.vacancies, stored.skills, stored.vacancy_skill
    )
    assert get_shuffle_partition_counts(trend_df, "h_id") == {n_tasks}
    assert collect_sorted(trend_df, "n", "share") == [(50 * n_tasks, 1)] * 2


def test_skill_cooccurrence_has_bounded_task_size(stored, n_tasks, monkeypatch):
    monkeypatch.setattr(partitions, "NARROW_ROWS_PER_TASK", 100, raising=False)
    monkeypatch.setattr(pairs, "PAIRS_PER_TASK", 75, raising=False)
    partition_counts = []

    def spy_frequent_pairs(basket_items_df, min_count):
        partition_counts.append(basket_items_df.rdd.getNumPartitions())
        return pairs.frequent_pairs(basket_items_df, min_count)

    monkeypatch.setattr(skills, "frequent_pairs", spy_frequent_pairs)
    cooccurrence_df = skills.compute_cooccurrence(
        stored.vacancies, stored.skills, stored.vacancy_skill
    )
    assert partition_counts == [n_tasks] and get_shuffle_partition_counts(
        cooccurrence_df, "basket"
    ) == {2 * n_tasks}
    assert collect_sorted(cooccurrence_df, "skill_a", "skill_b", "n_both") == [
        ("go", "sql", 50 * n_tasks)
    ]


@pytest.mark.parametrize(
    ("choose", "version"),
    [(postings.clean_batch, 0), (postings.triage, 0), (postings.latest_versions, 1)],
)
def test_posting_deduplication_sorts_only_after_repartitioning(
    spark, n_tasks, monkeypatch, choose, version
):
    monkeypatch.setattr(partitions, "WIDE_ROWS_PER_TASK", 50, raising=False)
    deduplicated_df = choose(
        make_df(spark, POSTINGS, [posting(n, str(n // 2)) for n in range(50 * n_tasks)])
    )
    _, map_side = get_physical_plan(deduplicated_df).split("Exchange")
    assert "Sort" not in map_side and get_num_partitions(deduplicated_df) == n_tasks
    assert collect_sorted(deduplicated_df, "h_id", "seq") == [
        (n, 2 * n + version) for n in range(25 * n_tasks)
    ]


def test_skewed_vacancy_id_is_deduplicated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(partitions, "WIDE_ROWS_PER_TASK", 50, raising=False)
    rows = [
        *(posting(n, "7") for n in range(200)),
        posting(200, "8"),
        posting(201, None),
    ]
    batch_df = postings.triage(make_df(spark, POSTINGS, rows))
    assert re.search(
        "WindowGroupLimit .* Partial", get_physical_plan(batch_df).split("Exchange")[-1]
    )
    assert collect_sorted(batch_df, "h_id", "seq") == [(None, 201), (7, 0), (8, 200)]


def test_anti_join_with_stored_vacancies_has_bounded_task_size(
    stored, n_tasks, monkeypatch
):
    monkeypatch.setattr(partitions, "WIDE_ROWS_PER_TASK", 50, raising=False)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    batch_df = stored.vacancies
    new_df = joins.KeyScope(batch_df, "h_id").not_stored(
        batch_df, batch_df.where("h_id > 1"), ["h_id"]
    )
    assert get_num_partitions(new_df) == n_tasks and collect_sorted(new_df, "h_id") == [
        (0,),
        (1,),
    ]


def test_large_batch_keys_are_not_broadcast(stored, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    matched_df = joins.KeyScope(stored.vacancies, "h_id").restrict(stored.vacancy_skill)
    assert "Broadcast" not in get_physical_plan(matched_df)


def test_skill_demand_aggregation_has_bounded_task_size(stored, n_tasks, monkeypatch):
    monkeypatch.setattr(partitions, "NARROW_ROWS_PER_TASK", 100)
    demand_df = views.evaluate_view("vw_skill_demand", stored)
    partition_counts = re.findall(
        r"hashpartitioning\(\S+, company#\w+, (\d+)\)", get_physical_plan(demand_df)
    )
    assert partition_counts == [str(n_tasks)] * 2
    assert collect_sorted(demand_df) == [
        ("go", 50 * n_tasks, 0),
        ("sql", 50 * n_tasks, 0),
    ]


def test_count_differences_has_bounded_task_size(stored, n_tasks, monkeypatch):
    monkeypatch.setattr(partitions, "NARROW_ROWS_PER_TASK", 200)
    links_df = stored.vacancy_skill
    assert (
        get_num_partitions(
            corrections.count_differences(links_df, links_df.where("h_id > 0"))
        )
        == n_tasks
    )


@pytest.fixture
def edit_tasks(monkeypatch) -> dict[str, int]:
    """Record the partition count of each table's latest edit, keyed by table name."""
    original_write = warehouse.Warehouse._write
    partition_counts = {}

    def spy_write(self, table, edit, change):
        partition_counts[table.name] = get_num_partitions(edit.rows)
        return original_write(self, table, edit, change)

    monkeypatch.setattr(warehouse.Warehouse, "_write", spy_write)
    return partition_counts


def test_row_replacement_has_bounded_task_size(
    spark, stored, n_tasks, monkeypatch, edit_tasks
):
    monkeypatch.setattr(partitions, "NARROW_ROWS_PER_TASK", 100)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    trial_warehouse = queries.create_trial_warehouse(spark, stored, VACANCY_SKILL)
    links_df = stored.vacancy_skill
    trial_warehouse.replace(
        VACANCY_SKILL, links_df.where("h_id > 0"), links_df.limit(0)
    )
    assert edit_tasks[VACANCY_SKILL.name] == n_tasks
    assert collect_sorted(trial_warehouse.read(VACANCY_SKILL)) == [(0, 1), (0, 2)]


def rows_per_file(folder) -> list[int]:
    return [pq.read_metadata(file).num_rows for file in folder.rglob("part-*.parquet")]


def test_table_copy_has_bounded_task_size(spark, stored, monkeypatch, tmp_path):
    monkeypatch.setattr(warehouse, "VALUES_PER_TASK", 200)
    target_warehouse = warehouse.Warehouse(spark, str(tmp_path), buckets=2)
    target_warehouse.fill(stored, [VACANCY_SKILL])
    assert max(rows_per_file(tmp_path / "vacancy_skill.parquet")) <= 200
    count_dfs = (
        source.read(VACANCY_SKILL).groupBy("h_id").count()
        for source in (target_warehouse, stored)
    )
    assert collect_sorted(next(count_dfs)) == collect_sorted(next(count_dfs))


def test_table_can_be_populated_after_empty_load(spark, stored):
    trial_warehouse = queries.create_trial_warehouse(
        spark, Tables.of(skills=stored.skills.limit(0)), SKILLS
    )
    trial_warehouse.fill(stored, [SKILLS])
    assert collect_sorted(trial_warehouse.read(SKILLS)) == collect_sorted(stored.skills)


def test_large_month_partition_load_has_bounded_task_size(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(warehouse, "VALUES_PER_TASK", 600)
    target_warehouse = warehouse.Warehouse(spark, str(tmp_path), buckets=2)
    day = START.date()
    target_warehouse.create()
    rows = [posting(n, str(n), published_at=str(day)) for n in range(400)]
    load.load_postings(target_warehouse, make_df(spark, POSTINGS, rows))
    assert max(rows_per_file(tmp_path / "vacancies.parquet")) <= 100
    assert collect_sorted(target_warehouse.read_period(day, day), "h_id") == [
        (n,) for n in range(400)
    ]


def test_fetched_document_sort_has_bounded_task_size(spark, n_tasks, monkeypatch):
    monkeypatch.setattr(partitions, "WIDE_ROWS_PER_TASK", 10)
    vacancy_ids = [str(n) for n in range(5 * n_tasks)]
    responses_df = make_df(
        spark,
        DETAIL_RESPONSES,
        [response(int(n), 1, n, {"id": n}) for n in vacancy_ids] * 2,
    )
    parsed_df = storage.checkpoint(responses.parse_responses(responses_df))
    matches_df = crawls.match_listings(
        make_df(spark, SEARCH_PAGES, [page(1, 1, 0, vacancy_ids)]), parsed_df
    )
    documents_df = crawls.get_first_documents(storage.checkpoint(matches_df), parsed_df)
    assert get_shuffle_partition_counts(documents_df, "detail_seq") == {n_tasks}
    assert collect_sorted(documents_df, "h_id") == [(int(n),) for n in vacancy_ids]


def test_incremental_link_load_has_bounded_task_size(
    spark, stored, n_tasks, monkeypatch, edit_tasks
):
    monkeypatch.setattr(partitions, "NARROW_ROWS_PER_TASK", 100)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    trial_warehouse = queries.create_trial_warehouse(spark, stored)
    rows = [posting(n, str(n), skills=["go", "r"]) for n in range(50 * n_tasks)]
    insert_counts = load.load_postings(trial_warehouse, make_df(spark, POSTINGS, rows))
    assert edit_tasks[VACANCY_SKILL.name] == n_tasks
    assert insert_counts[VACANCY_SKILL.name] == 50 * n_tasks


@pytest.fixture
def popular_skill(spark, n_tasks):
    """Return a skewed batch of 100 vacancies per task, each listing "go" and one unique skill."""
    return spark.range(100 * n_tasks).selectExpr(
        "id AS seq", "id AS h_id", "array('go', concat('rare ', id)) AS skill_names"
    )


def test_skill_names_are_deduplicated_before_join_with_stored_dimension(
    stored, popular_skill, n_tasks, monkeypatch
):
    monkeypatch.setattr(partitions, "WIDE_ROWS_PER_TASK", 101)
    captured_dfs = []

    def spy_number_rows(df, order, name):
        captured_dfs.append(df)
        return ordering.number_rows(df, order, name)

    monkeypatch.setattr(surrogate_keys, "number_rows", spy_number_rows)
    new_skills_df = dimensions.SKILL_DIM.new_rows(popular_skill, stored.skills)
    [unmatched_df] = captured_dfs
    assert (
        "explode" not in get_physical_plan(unmatched_df)
        and get_num_partitions(unmatched_df) == n_tasks
    )
    assert collect_sorted(new_skills_df) == [
        (n + 3, f"rare {n}") for n in range(100 * n_tasks)
    ]


def test_skewed_skill_id_lookup_has_bounded_task_size(
    popular_skill, n_tasks, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(partitions, "NARROW_ROWS_PER_TASK", 200)
    monkeypatch.setattr(joins, "ROW_OVERHEAD_BYTES", joins.MAX_BROADCAST_BYTES // 100)
    links_df = dimensions.build_skill_links(
        popular_skill, dimensions.SKILL_DIM.new_rows(popular_skill)
    )
    partition_sizes_df = links_df.groupBy(F.spark_partition_id()).count()
    assert max(n for _, n in collect_sorted(partition_sizes_df)) <= 500
    assert collect_sorted(links_df) == [
        link
        for n in range(100 * n_tasks)
        for link in [(n, 1, "go"), (n, n + 2, f"rare {n}")]
    ]


@pytest.mark.parametrize("n_rows", [0, 400])
@pytest.mark.parametrize("rows_per_task", [100, 10**9])
def test_skew_aware_join_matches_inner_join(spark, monkeypatch, n_rows, rows_per_task):
    monkeypatch.setattr(partitions, "NARROW_ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    name_expr = "array('once', 'twice', 'unknown', NULL)[int(id % 4)] AS name"
    df = spark.range(n_rows).selectExpr("id DIV 8 AS h_id", name_expr)
    lookup_df = spark.range(5).selectExpr(
        "id", "array('once', 'twice', 'twice', 'unused', NULL)[int(id)] AS name"
    )
    assert collect_sorted(
        joins.join_skew_aware(df, lookup_df, "name")
    ) == collect_sorted(df.join(lookup_df, "name"))
