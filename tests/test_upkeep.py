"""Test warehouse maintenance: interrupted commits, compaction, corrections and the dashboard."""

from contextlib import contextmanager
from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest
from jobmarket.plans.compaction import compact
from jobmarket.plans.corrections import apply_edits, repair
from jobmarket.plans.load import load_postings
from jobmarket.reports.views import evaluate_view
from jobmarket.schemas import POSTINGS, SKILLS, VACANCY_SKILL, WAREHOUSE_TABLES
from jobmarket.sources import storage
from jobmarket.sources.warehouse import Warehouse
from tests.builders import make_df, posting, collect_sorted


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    empty_warehouse = Warehouse(spark, str(tmp_path / "a warehouse"))
    empty_warehouse.create()
    return empty_warehouse


@pytest.fixture
def stop_inside(monkeypatch):
    """Return a context manager that injects and expects a failure after one file is moved into a table."""

    @contextmanager
    def interrupt_commit(table):
        original_move = storage.move
        move_counter = count()

        def move_or_fail(spark, source, target):
            if f"/{table.name}.parquet/" in target and next(move_counter) > 0:
                raise OSError("stopped")
            original_move(spark, source, target)

        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(storage, "move", move_or_fail)
            yield

    return interrupt_commit


def list_warehouse_files(warehouse: Warehouse) -> list[dict]:
    return [warehouse.files(table) for table in WAREHOUSE_TABLES]


@pytest.mark.usefixtures("many_partitions")
def test_interrupted_dimension_commit_preserves_surrogate_keys(
    spark, warehouse, stop_inside
):
    postings_df = make_df(spark, POSTINGS, [posting(1, "1", skills=list("abcd"))])
    with stop_inside(SKILLS):
        load_postings(warehouse, postings_df)
    assert 0 < warehouse.tables.skills.count() < 4

    load_postings(warehouse, postings_df)
    assert collect_sorted(warehouse.tables.skills) == list(enumerate("abcd", 1))
    assert collect_sorted(warehouse.tables.vacancy_skill) == [
        (1, 1),
        (1, 2),
        (1, 3),
        (1, 4),
    ]


def test_large_compaction_sorts_in_parallel_and_writes_single_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "jobmarket.sources.warehouse.VALUES_PER_TASK", 200, raising=False
    )
    warehouse = Warehouse(spark, str(tmp_path), buckets=1)
    warehouse.create()
    for start in range(3):
        links_df = spark.range(start, 1200, 3).selectExpr(
            "id AS h_id", "1L AS skill_id"
        )
        warehouse.append(VACANCY_SKILL, links_df)
    original_commit = warehouse.commit
    part_row_counts = []

    def spy_commit(table, change):
        part_files = (tmp_path / change.folder).glob("**/file_number=*/*.parquet")
        part_row_counts.extend(
            pq.read_metadata(part_file).num_rows for part_file in part_files
        )
        original_commit(table, change)

    monkeypatch.setattr(warehouse, "commit", spy_commit)
    compact(warehouse)
    [compacted_file] = tmp_path.glob("vacancy_skill.parquet/*.parquet")
    assert pq.read_table(compacted_file).to_pydict() == {
        "h_id": [*range(1200)],
        "skill_id": [1] * 1200,
    }
    assert max(part_row_counts) <= 200
