"""Dry runs of the jobs against a directory of input tables.

Each run writes to a new directory under ``spark.checkpoint.dir`` and reports on that output,
showing what the job would do without modifying the input tables.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.curation.skills import filter_links_by_skills
from jobmarket.curation.tables import CuratedTables, curate_folder
from jobmarket.curation.vacancies import cast_usd_to_double
from jobmarket.ingest import dimensions, responses
from jobmarket.ingest.postings import clean_batch
from jobmarket.operators.stacking import union_with_label
from jobmarket.plans import analysis, corrections, etl, load, normalize, publish
from jobmarket.schemas import (
    INT,
    LONG,
    SKILLS,
    TEXT,
    VACANCIES,
    VACANCY_SKILL,
    WAREHOUSE_TABLES,
    Table,
    build_struct,
)
from jobmarket.sources.csv_files import export_tables, imported
from jobmarket.sources.storage import checkpoint, new_temp_path, staged
from jobmarket.sources.tables import (
    Tables,
    create_literal_df,
    create_empty_df,
    open_folder,
    write_table,
)
from jobmarket.sources.warehouse import Warehouse

DATABASE_URL_SETTING = "spark.jobmarket.trialDatabase.url"
# Config keys for the first and last day of an extract, with their defaults.
PERIOD_SETTINGS = {
    "spark.jobmarket.period.firstDay": "2025-08-15",
    "spark.jobmarket.period.lastDay": "2025-09-14",
}


def create_trial_warehouse(
    spark: SparkSession, stored: Tables, *tables: Table
) -> Warehouse:
    """Create a temporary warehouse with a copy of the given stored tables (all five by default)."""
    warehouse = Warehouse(spark, new_temp_path(spark, "warehouse"))
    warehouse.fill(stored, tables or WAREHOUSE_TABLES)
    return warehouse


def skill_usage(loaded_tables: Tables, skills_before: DataFrame) -> DataFrame:
    """Return each skill after a load with ``is_new`` and its link, vacancy and company counts."""
    vacancies = loaded_tables.vacancies.select(
        "h_id", "company", F.lit(True).alias("is_stored")
    )
    usage_counts = (
        loaded_tables.vacancy_skill.join(vacancies, "h_id", "left")
        .groupBy(F.col("skill_id").alias("id"))
        .agg(
            F.count("*").alias("link_count"),
            F.count("is_stored").alias("vacancy_count"),
            F.count_distinct("company").alias("company_count"),
        )
    )
    return (
        _mark_new(loaded_tables.skills, skills_before)
        .join(usage_counts, "id", "left")
        .fillna(0)
    )


def etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main ETL job and return the exported, inserted and final row counts per table."""
    tables = open_folder(spark, data_dir)
    outcomes = etl.run_etl(
        tables, new_temp_path(spark, "exports"), create_trial_warehouse(spark, tables)
    )
    schema = build_struct(
        table_name=TEXT, batch_rows=LONG, inserted=LONG, rows_after=LONG
    )
    return create_literal_df(spark, outcomes, schema)


def detail_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected responses; return each response's outcome and, if accepted, main fields."""
    detail_responses = open_folder(spark, data_dir).detail_responses
    with etl.scanned_responses(
        detail_responses, new_temp_path(spark, "quarantine")
    ) as parsed_df:
        return checkpoint(responses.summarize_responses(parsed_df))


def collect_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned vacancies built from the landed search pages and responses."""
    output_dir = new_temp_path(spark, "collected")
    with etl.collected_batch(
        open_folder(spark, data_dir), f"{output_dir}/quarantine"
    ) as batch:
        return write_table(batch.select(VACANCIES.columns), output_dir, VACANCIES.name)


def normalize_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the postings as five normalized tables and return the vacancies table."""
    postings = open_folder(spark, data_dir).postings
    normalized_tables = normalize.normalize(
        postings, new_temp_path(spark, "normalized")
    )
    return (
        normalized_tables[VACANCIES.name]
        if normalized_tables
        else create_empty_df(spark, VACANCIES.schema)
    )


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a warehouse twice to exercise idempotency; return its columns and row counts."""
    stored = open_folder(spark, data_dir)
    warehouse = create_trial_warehouse(spark, stored)
    warehouse.fill(stored)
    row_counts = warehouse.row_counts()
    column_metadata = [
        (
            table.name,
            field.name,
            ordinal,
            field.dataType.simpleString(),
            row_counts[table.name],
        )
        for table in WAREHOUSE_TABLES
        for ordinal, field in enumerate(warehouse.read(table).schema, start=1)
    ]
    schema = build_struct(
        table_name=TEXT, column_name=TEXT, ordinal=INT, data_type=TEXT, n_rows=LONG
    )
    return create_literal_df(spark, column_metadata, schema)


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the postings and return the initial, inserted and final row counts per table."""
    tables = open_folder(spark, data_dir)
    warehouse = create_trial_warehouse(spark, tables)
    counts_before = warehouse.row_counts()
    inserted_counts = load.load_postings(warehouse, tables.postings)
    counts_after = warehouse.row_counts()
    metrics = [
        (name, counts_before[name], inserted_counts[name], counts_after[name])
        for name in inserted_counts
    ]
    schema = build_struct(
        table_name=TEXT, rows_before=LONG, inserted=LONG, rows_after=LONG
    )
    return create_literal_df(spark, metrics, schema)


def period_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the postings and read the vacancies in a date range, pruning other month partitions.

    The range is configured by ``spark.jobmarket.period.firstDay`` and ``lastDay``.
    """
    tables = open_folder(spark, data_dir)
    date_range = [
        date.fromisoformat(spark.conf.get(*setting))
        for setting in PERIOD_SETTINGS.items()
    ]
    warehouse = create_trial_warehouse(spark, tables)
    load.load_postings(warehouse, tables.postings)
    return warehouse.read_period(*date_range)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the views before and after a load and return their totals at each stage."""
    tables = open_folder(spark, data_dir)
    dashboard_dir = new_temp_path(spark, "dashboard")
    warehouse = create_trial_warehouse(spark, tables)

    def refresh_and_summarize() -> DataFrame:
        publish.refresh_dashboard(warehouse, dashboard_dir)
        views = publish.open_dashboard(spark, dashboard_dir)
        return union_with_label(
            {name: _view_totals(view_df) for name, view_df in views.items()},
            "view_name",
        )

    totals_before = refresh_and_summarize()
    load.load_postings(warehouse, tables.postings)
    return union_with_label(
        {"before": totals_before, "after": refresh_and_summarize()}, "stage"
    )


def warehouse_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored tables and return the dimension and link keys whose row counts changed."""
    stored = open_folder(spark, data_dir)
    warehouse = create_trial_warehouse(spark, stored)
    corrections.repair(warehouse)

    def diff_table(table: Table) -> DataFrame:
        skill_id = (
            F.col("skill_id") if table is VACANCY_SKILL else F.lit(None).cast("long")
        )
        key_cols = [F.col(table.columns[0]).alias("id"), skill_id.alias("skill_id")]
        before_df, after_df = (
            source.read(table).select(key_cols) for source in (stored, warehouse)
        )
        return corrections.count_differences(before_df, after_df)

    repaired_tables = (table for table in WAREHOUSE_TABLES if table is not VACANCIES)
    return union_with_label(
        {table.name: diff_table(table) for table in repaired_tables}, "table_name"
    )


def apply_vacancy_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stored vacancies from the latest postings and return each with a change summary."""
    tables = open_folder(spark, data_dir)
    warehouse = create_trial_warehouse(spark, tables)
    corrections.apply_edits(warehouse, tables.postings)
    link_changes = (
        corrections.count_differences(
            tables.vacancy_skill, warehouse.read(VACANCY_SKILL)
        )
        .repartition(warehouse.buckets, "h_id")
        .groupBy("h_id")
        .agg(
            F.count_if(F.col("rows_before") == 0).alias("links_added"),
            F.count_if(F.col("rows_after") == 0).alias("links_removed"),
        )
    )
    was_updated = ~F.struct(*VACANCIES.columns).eqNullSafe(F.col("before"))
    return (
        warehouse.read(VACANCIES)
        .join(tables.vacancies.select("h_id", F.struct("*").alias("before")), "h_id")
        .select(*VACANCIES.columns, was_updated.alias("was_updated"))
        .join(link_changes, "h_id", "left")
        .fillna(0, ["links_added", "links_removed"])
    )


def merge_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing companies plus any new ones from the postings."""
    return _merge_dimension(spark, data_dir, dimensions.COMPANY_DIM)


def merge_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing locations plus any new ones from the postings."""
    return _merge_dimension(spark, data_dir, dimensions.LOCATION_DIM)


def merge_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing skills plus any new ones from the postings."""
    return _merge_dimension(spark, data_dir, dimensions.SKILL_DIM)


def insert_new_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return the new vacancies from the postings."""
    tables = open_folder(spark, data_dir)
    warehouse = create_trial_warehouse(spark, tables, VACANCIES)
    with staged(spark, clean_batch(tables.postings).select(VACANCIES.columns)) as batch:
        load.insert_vacancies(warehouse, batch)
    return warehouse.read(VACANCIES).join(
        tables.vacancies.hint("merge"), "h_id", "anti"
    )


def insert_new_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return the new links from the postings, flagging those whose skill is also new."""
    tables = open_folder(spark, data_dir)
    warehouse = create_trial_warehouse(spark, tables, SKILLS, VACANCY_SKILL)
    with staged(
        spark, clean_batch(tables.postings).select("seq", "h_id", "skill_names")
    ) as batch:
        warehouse.append(
            SKILLS, dimensions.SKILL_DIM.new_rows(batch, warehouse.read(SKILLS))
        )
        load.insert_links(warehouse, batch)
    inserted_links = warehouse.read(VACANCY_SKILL).join(
        tables.vacancy_skill, VACANCY_SKILL.columns, "anti"
    )
    skills = _mark_new(warehouse.read(SKILLS), tables.skills)
    return inserted_links.join(skills, F.col("skill_id") == F.col("id")).select(
        "h_id",
        "skill_id",
        F.col("name").alias("skill_name"),
        F.col("is_new").alias("is_new_skill"),
    )


def csv_export_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vacancies after a CSV round trip, with counts of their links to exported skills."""
    with _round_trip_csv(spark, open_folder(spark, data_dir)) as csv_tables:
        links = filter_links_by_skills(csv_tables.vacancy_skill, csv_tables.skills)
        link_counts = links.groupBy("h_id").agg(F.count("*").alias("link_count"))
        return checkpoint(
            csv_tables.vacancies.join(link_counts, "h_id", "left").fillna(
                {"link_count": 0}
            )
        )


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the temporary dashboard views twice and return each view's column and row counts."""
    publish.publish_folder_views(spark, data_dir)
    views = {
        name: spark.table(name)
        for name in publish.publish_folder_views(spark, data_dir)
    }
    view_sizes = {
        name: view_df.agg(
            F.lit(len(view_df.columns)).alias("n_columns"), F.count("*").alias("n_rows")
        )
        for name, view_df in views.items()
    }
    return union_with_label(view_sizes, "view_name")


def curate_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three curated tables and return the vacancies table."""
    curated = curate_folder(spark, data_dir)
    output_dir = new_temp_path(spark, "curated")
    vacancies = write_table(curated.vacancies, output_dir, "vacancies_clean")
    analysis.export_curated(curated, vacancies, output_dir)
    return cast_usd_to_double(vacancies)


def curate_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the curated skills in use: translated, merged and classified by type."""
    return _export_table(
        curate_folder(spark, data_dir).skills.drop("n_links"), "skills_clean"
    )


def curate_skill_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the links from relevant vacancies to merged skills."""
    return _export_table(curate_folder(spark, data_dir).links, "vacancy_skill_clean")


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis on a CSV export of the stored tables; return chart labels and values."""
    tables = open_folder(spark, data_dir)
    with _round_trip_csv(spark, tables) as csv_tables:
        curated = CuratedTables(csv_tables, hand_kept=tables)
        return analysis.build_overview(
            analysis.run_analysis(curated, new_temp_path(spark, "analysis"))
        )


def _merge_dimension(
    spark: SparkSession, data_dir: str, dimension: dimensions.Dimension
) -> DataFrame:
    tables = open_folder(spark, data_dir)
    table = dimension.table
    warehouse = create_trial_warehouse(spark, tables, table)
    warehouse.append(
        table, dimension.new_rows(clean_batch(tables.postings), warehouse.read(table))
    )
    return _mark_new(warehouse.read(table), tables.read(table))


def _view_totals(view_df: DataFrame) -> DataFrame:
    """Return one row of control totals for validating a published view."""

    def sum_columns_by_suffix(*suffixes: str) -> list[Column]:
        return [
            F.sum(column) for column in view_df.columns if column.endswith(suffixes)
        ]

    vacancy_totals = [
        *sum_columns_by_suffix("vacancy_count", "vacancies_posted", "open_positions"),
        F.count("*"),
    ]
    company_totals = [
        *sum_columns_by_suffix("company_count", "unique_companies"),
        F.lit(None).cast("long"),
    ]
    usd_total = F.aggregate(
        F.array(*sum_columns_by_suffix("_usd")),
        F.lit(None).cast("double"),
        lambda acc, x: F.coalesce(acc + x, acc, x),
    )
    return view_df.agg(
        F.lit(len(view_df.columns)).alias("n_columns"),
        F.count("*").alias("n_rows"),
        vacancy_totals[0].alias("vacancy_total"),
        company_totals[0].alias("company_total"),
        usd_total.alias("usd_total"),
    )


def _mark_new(merged_df: DataFrame, stored: DataFrame) -> DataFrame:
    max_stored_id = stored.select(F.max("id")).scalar()
    return merged_df.withColumn(
        "is_new", F.coalesce(F.col("id") > max_stored_id, F.lit(True))
    )


@contextmanager
def _round_trip_csv(spark: SparkSession, stored: Tables) -> Iterator[Tables]:
    export_dir = new_temp_path(spark, "exports")
    exported_counts = export_tables(spark, stored.by_name(WAREHOUSE_TABLES), export_dir)
    with imported(spark, export_dir) as (csv_tables, imported_counts):
        if imported_counts != exported_counts:
            raise OSError(
                f"Exported {exported_counts} to {export_dir}, but read back {imported_counts}"
            )
        yield csv_tables


def _export_table(rows: DataFrame, name: str) -> DataFrame:
    rows = checkpoint(rows)
    export_tables(
        rows.sparkSession, {name: rows}, new_temp_path(rows.sparkSession, "curated")
    )
    return rows
