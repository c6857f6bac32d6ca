"""Insert-only warehouse load.

A load compares the batch with the existing rows and appends the missing ones, atomically per
table. It is idempotent: rerunning it, or retrying after a failure, produces the same tables and
ids.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from jobmarket.ingest import dimensions
from jobmarket.operators.joins import KeyScope
from jobmarket.plans.normalize import staged_batch
from jobmarket.schemas import SKILLS, VACANCIES, VACANCY_SKILL, Table
from jobmarket.session import meanwhile
from jobmarket.sources.warehouse import TableUpdate, Warehouse


def load_postings(warehouse: Warehouse, postings: DataFrame) -> dict[str, int]:
    """Quarantine invalid postings, load the rest, and return the inserted row count per table."""
    with staged_batch(warehouse.spark, postings, warehouse.quarantine_dir) as batch:
        return load_batch(warehouse, batch, dimensions.extract_dimension_members(batch))


def load_batch(
    warehouse: Warehouse, batch: DataFrame, members: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Load a staged batch and its dimension members.

    Links are committed after their vacancies and skills to preserve referential integrity.
    """
    warehouse.recover()
    assign_ids = partial(dimensions.with_new_ids, members, warehouse.tables)
    with meanwhile(warehouse.spark, assign_ids) as new_members_future:
        scope = KeyScope(batch, "h_id")

        def build_dimension_update(name: str) -> TableUpdate:
            return TableUpdate(new_members_future.result()[name])

        def build_link_update() -> TableUpdate:
            max_links = dimensions.estimate_max_links(batch)
            skills = warehouse.read(SKILLS).unionByName(
                build_dimension_update(SKILLS.name).rows
            )
            links = dimensions.build_skill_links(batch, skills)
            return _build_insert_edit(warehouse, VACANCY_SKILL, links, scope, max_links)

        return warehouse.change(
            {
                **{name: partial(build_dimension_update, name) for name in members},
                VACANCIES.name: partial(
                    _build_insert_edit, warehouse, VACANCIES, batch, scope, scope.n_ids
                ),
                VACANCY_SKILL.name: build_link_update,
            }
        )


def insert_vacancies(warehouse: Warehouse, batch: DataFrame) -> int:
    """Append only vacancies with a new id. Existing vacancies are never updated."""
    scope = KeyScope(batch, "h_id")
    return _insert_missing_rows(warehouse, VACANCIES, batch, scope, scope.n_ids)


def insert_links(warehouse: Warehouse, batch: DataFrame) -> int:
    """Append only new vacancy-skill links. The batch's skills must already be loaded.

    Links may be added to an existing vacancy but are never deleted.
    """
    links = dimensions.build_skill_links(batch, warehouse.read(SKILLS))
    scope = KeyScope(batch, "h_id")
    return _insert_missing_rows(
        warehouse, VACANCY_SKILL, links, scope, dimensions.estimate_max_links(batch)
    )


def _insert_missing_rows(
    warehouse: Warehouse, table: Table, rows: DataFrame, scope: KeyScope, most_rows: int
) -> int:
    warehouse.recover()
    update = _build_insert_edit(warehouse, table, rows, scope, most_rows)
    return warehouse.append(table, update.rows, most_rows)


def _build_insert_edit(
    warehouse: Warehouse, table: Table, rows: DataFrame, scope: KeyScope, most_rows: int
) -> TableUpdate:
    rows = rows.select(table.columns)
    existing_df = warehouse.read(table)
    return TableUpdate(
        scope.not_stored(rows, existing_df, table.primary_key, most_rows),
        most_rows=most_rows,
    )
