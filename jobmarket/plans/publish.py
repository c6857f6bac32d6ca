"""Publish the dashboard views to the Spark catalog and materialize them as persistent files."""

import hashlib
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobmarket.functions.money import CurrencyPolicy
from jobmarket.reports.views import (
    evaluate_view,
    get_referenced_tables,
    build_view_definitions,
)
from jobmarket.schemas import TABLES, WAREHOUSE_TABLES, Table
from jobmarket.session import try_run_concurrently
from jobmarket.sources.editions import publish_version, read_current_version
from jobmarket.sources.tables import find_table_path
from jobmarket.sources.warehouse import Warehouse


def refresh_dashboard(
    warehouse: Warehouse, dashboard_dir: str, policy: CurrencyPolicy | None = None
) -> list[str]:
    """Write a new version of each view whose source tables changed, and return all view names.

    Each view is replaced atomically, so readers never see partial output, even after a failure.
    """
    warehouse.recover()

    def refresh_view(view_name: str, query: str) -> None:
        # Data files are immutable, so their names are enough to fingerprint the contents.
        source_files = [
            sorted(warehouse.files(TABLES[name]))
            for name in get_referenced_tables(query)
        ]
        fingerprint = hashlib.sha256(repr((query, source_files)).encode()).hexdigest()
        view_df = evaluate_view(view_name, warehouse.tables, policy)
        publish_version(view_df, f"{dashboard_dir}/{view_name}", fingerprint)

    return _deliver_all_views(
        warehouse.spark, refresh_view, build_view_definitions(policy)
    )


def open_dashboard(spark: SparkSession, dashboard_dir: str) -> dict[str, DataFrame]:
    """Read the current version of every view. Requires neither the warehouse nor a catalog."""
    return {
        view_name: read_current_version(spark, f"{dashboard_dir}/{view_name}")
        for view_name in build_view_definitions()
    }


def publish_warehouse_views(
    warehouse: Warehouse, policy: CurrencyPolicy | None = None
) -> list[str]:
    """Create or replace the views in the warehouse's database and return their names."""
    return _publish(
        warehouse.spark, f"VIEW {warehouse.database}.", warehouse.name_of, policy
    )


def publish_folder_views(
    spark: SparkSession, data_dir: str, policy: CurrencyPolicy | None = None
) -> list[str]:
    """Create or replace temporary views directly over a directory of Parquet tables."""

    def get_parquet_identifier(table: Table) -> str:
        return "parquet.`{}`".format(
            find_table_path(spark, data_dir, table.name).replace("`", "``")
        )

    return _publish(spark, "TEMPORARY VIEW ", get_parquet_identifier, policy)


def _publish(
    spark: SparkSession,
    ddl_prefix: str,
    get_identifier: Callable[[Table], str],
    policy: CurrencyPolicy | None,
) -> list[str]:
    """Create or replace the SQL views. They are not materialized, so they reflect later loads."""
    table_identifiers = {
        table.name: get_identifier(table) for table in WAREHOUSE_TABLES
    }

    def create_view(view_name: str, query: str) -> None:
        spark.sql(
            f"CREATE OR REPLACE {ddl_prefix}{view_name} AS {query.format(**table_identifiers)}"
        )

    return _deliver_all_views(spark, create_view, build_view_definitions(policy))


def _deliver_all_views(
    spark: SparkSession,
    publish_view: Callable[[str, str], None],
    definitions: Mapping[str, str],
) -> list[str]:
    """Publish the views concurrently, raising any failures only after all have been attempted."""
    futures = try_run_concurrently(
        spark,
        {
            view_name: partial(publish_view, view_name, query)
            for view_name, query in definitions.items()
        },
    )
    failures = {
        view_name: error
        for view_name, future in futures.items()
        if (error := future.exception())
    }
    if failures:
        raise ExceptionGroup(
            f"Could not publish {', '.join(failures)}", list(failures.values())
        )
    return list(definitions)
