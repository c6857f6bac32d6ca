"""The two jobs that modify existing rows: repairing the warehouse and applying employer edits.

Both compute a table's target state and rewrite only the files that differ. They are idempotent:
a second run is a no-op, and a rerun after an interruption produces the same tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.text import split_list
from jobmarket.ingest import dimensions
from jobmarket.ingest.dimensions import Dimension
from jobmarket.ingest.postings import flatten, latest_versions
from jobmarket.operators.joins import broadcast_if_small
from jobmarket.operators.partitions import num_partitions_for_schema
from jobmarket.schemas import SKILLS, VACANCIES, VACANCY_SKILL, Table
from jobmarket.sources.storage import checkpoint_with_count, staged
from jobmarket.sources.tables import set_aside
from jobmarket.sources.warehouse import TableUpdate, Warehouse

LINK_COLUMNS = VACANCY_SKILL.columns


def repair(warehouse: Warehouse) -> dict[str, int]:
    """Deduplicate dimensions and links, drop orphaned links, and backfill links from vacancy skills.

    Among members with the same natural key, the lowest id is kept. Each removed row is written with
    its ``reason`` to the quarantine table ``removed_<table>``. Returns the number of keys changed
    per table.
    """
    warehouse.recover()
    # Remap links before deleting duplicate skills, so an interruption cannot leave orphaned links.
    changed_counts = {VACANCY_SKILL.name: _repair_links(warehouse)}
    for dimension in dimensions.DIMENSIONS:
        changed_counts[dimension.table.name] = _deduplicate_dimension(
            warehouse, dimension
        )
    return changed_counts


def apply_edits(warehouse: Warehouse, postings: DataFrame) -> dict[str, int]:
    """Overwrite existing vacancies and their links with their latest postings.

    Postings with no stored vacancy are ignored, and each vacancy keeps its original publish date.
    Returns the number of keys changed per table.
    """
    warehouse.recover()
    latest_postings = latest_versions(postings).join(
        warehouse.read(VACANCIES).hint("merge"), "h_id", "semi"
    )
    with staged(warehouse.spark, flatten(latest_postings)) as batch:
        new_members = dimensions.with_new_ids(
            dimensions.extract_dimension_members(batch), warehouse.tables
        )
        changed_counts = warehouse.change(
            {name: TableUpdate(df) for name, df in new_members.items()}
        )

        existing_vacancies = warehouse.read(VACANCIES).select(
            "h_id", F.struct("*").alias("stored")
        )
        updated_vacancies, changed_counts[VACANCIES.name] = checkpoint_with_count(
            batch.join(existing_vacancies, "h_id")
            .withColumn(
                "publish_date", F.coalesce("stored.publish_date", "publish_date")
            )
            .where(~F.struct(*VACANCIES.columns).eqNullSafe(F.col("stored")))
            .select(VACANCIES.columns)
        )
        warehouse.replace(
            VACANCIES, updated_vacancies.select("h_id"), updated_vacancies
        )

        existing_links = warehouse.read(VACANCY_SKILL).join(
            batch.hint("merge"), "h_id", "semi"
        )
        target_links = dimensions.build_skill_links(batch, warehouse.read(SKILLS))
        max_rows = warehouse.read(
            VACANCY_SKILL
        ).count() + dimensions.estimate_max_links(batch)
        diff_df, changed_counts[VACANCY_SKILL.name] = checkpoint_with_count(
            count_differences(
                existing_links, target_links.select(LINK_COLUMNS), max_rows
            )
        )
        _reconcile_links(warehouse, diff_df)
    return changed_counts


def count_differences(
    before_df: DataFrame, after_df: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Return the distinct rows whose counts differ, with ``rows_before`` and ``rows_after``.

    ``max_rows`` is an upper bound on the combined row count. Passing it avoids a count to size the
    shuffle partitions.
    """
    if max_rows is None:
        max_rows = before_df.unionByName(after_df).count()
    return _count_row_occurrences(before_df, after_df, max_rows).where(
        F.col("rows_before") != F.col("rows_after")
    )


def _count_row_occurrences(
    before_df: DataFrame, after_df: DataFrame, max_rows: int
) -> DataFrame:
    """Count the occurrences of each distinct row in both DataFrames.

    Repartitions first, as partial aggregation in the scan would hold nearly all rows in memory.
    """
    is_after = F.col("is_after")
    return (
        before_df.withColumn("is_after", F.lit(False))
        .unionByName(after_df.withColumn("is_after", F.lit(True)))
        .repartition(num_partitions_for_schema(before_df, max_rows), *before_df.columns)
        .groupBy(before_df.columns)
        .agg(
            F.count_if(~is_after).alias("rows_before"),
            F.count_if(is_after).alias("rows_after"),
        )
    )


def _repair_links(warehouse: Warehouse) -> int:
    vacancies = warehouse.read(VACANCIES)
    links = warehouse.read(VACANCY_SKILL)
    skill_id_lookup = broadcast_if_small(
        _with_kept_ids(warehouse, dimensions.SKILL_DIM).select(
            F.col("id").alias("skill_id"), "kept_id"
        )
    )
    remapped_links = (
        links.join(vacancies, "h_id", "semi")
        .join(skill_id_lookup, "skill_id")
        .select("h_id", "kept_id")
    )
    parsed_vacancies = vacancies.withColumn(
        "skill_names", F.array_remove(split_list("skills"), "")
    )
    derived_links = dimensions.build_skill_links(
        parsed_vacancies, warehouse.read(SKILLS)
    ).select(LINK_COLUMNS)
    diff_df, n_changed = checkpoint_with_count(
        _count_row_occurrences(
            links,
            derived_links.union(remapped_links),
            2 * links.count() + dimensions.estimate_max_links(parsed_vacancies),
        )
        .withColumn("rows_after", F.least("rows_after", F.lit(1)))
        .where(F.col("rows_before") != F.col("rows_after"))
    )

    reason = (
        F.when(F.isnull("has_vacancy"), "vacancy_not_stored")
        .when(F.isnull("kept_id"), "skill_not_stored")
        .when(F.col("kept_id") != F.col("skill_id"), "skill_merged")
        .otherwise("stored_twice")
    )
    removed_links = (
        diff_df.withColumn("n_rows", F.col("rows_before") - F.col("rows_after"))
        .where(F.col("n_rows") > 0)
        .join(
            vacancies.select("h_id", F.lit(True).alias("has_vacancy")), "h_id", "left"
        )
        .join(skill_id_lookup, "skill_id", "left")
    )
    _quarantine(
        warehouse,
        VACANCY_SKILL,
        removed_links.select(*LINK_COLUMNS, "n_rows", reason.alias("reason")),
    )
    _reconcile_links(warehouse, diff_df)
    return n_changed


def _deduplicate_dimension(warehouse: Warehouse, dimension: Dimension) -> int:
    duplicates, n_duplicates = checkpoint_with_count(
        _with_kept_ids(warehouse, dimension).where(F.col("id") != F.col("kept_id"))
    )
    if n_duplicates:
        _quarantine(
            warehouse,
            dimension.table,
            duplicates.withColumn("reason", F.lit("stored_twice")),
        )
        warehouse.replace(dimension.table, duplicates.select("id"), duplicates.limit(0))
    return n_duplicates


def _with_kept_ids(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Return the dimension's members with ``kept_id``, the lowest id for each natural key.

    The join key is wrapped in a struct to make the join null-safe.
    """
    members = warehouse.read(dimension.table).withColumn(
        "key", F.struct(*dimension.key)
    )
    canonical_ids = members.groupBy("key").agg(F.min("id").alias("kept_id"))
    return members.join(broadcast_if_small(canonical_ids), "key").drop("key")


def _reconcile_links(warehouse: Warehouse, diff_df: DataFrame) -> None:
    target_links = diff_df.where(F.col("rows_after") > 0)
    warehouse.replace(VACANCY_SKILL, diff_df.select(LINK_COLUMNS), target_links)


def _quarantine(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
    key_cols = [*table.columns, "reason"]
    set_aside(df, warehouse.quarantine_dir, f"removed_{table.name}", key_cols)
