"""Main ETL job: turn landed crawler pages and responses into exports, warehouse tables and views."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager, suppress
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from jobmarket.functions.money import CurrencyPolicy
from jobmarket.ingest import crawls, dimensions, responses
from jobmarket.ingest.postings import flatten
from jobmarket.operators.joins import broadcast_if_small
from jobmarket.plans.load import load_batch
from jobmarket.plans.normalize import build_batch_tables
from jobmarket.plans.publish import publish_warehouse_views
from jobmarket.session import meanwhile, run_concurrently
from jobmarket.sources.csv_files import export_tables
from jobmarket.sources.editions import publish_version, read_current_version
from jobmarket.sources.storage import checkpoint, staged
from jobmarket.sources.tables import Tables, set_aside
from jobmarket.sources.warehouse import Warehouse


class TableOutcome(NamedTuple):
    """Row counts for one table in an ETL run."""

    table_name: str
    batch_rows: int
    inserted: int
    rows_after: int


@contextmanager
def scanned_responses(
    detail_responses: DataFrame, quarantine_dir: str
) -> Iterator[DataFrame]:
    """Parse the responses once and stage the result for the duration of the context.

    Rejected responses and those with an amount overflow are quarantined before the context exits.
    """
    spark = detail_responses.sparkSession
    with staged(spark, responses.parse_responses(detail_responses)) as parsed_df:
        error_df = responses.get_error_records(parsed_df)
        with meanwhile(
            spark, partial(set_aside, error_df, quarantine_dir, "responses", ["seq"])
        ):
            yield parsed_df


@contextmanager
def collected_batch(landed: Tables, quarantine_dir: str) -> Iterator[DataFrame]:
    """Yield the batch built from landed pages and responses, valid only within the context.

    Also updates the ``unfetched`` report of listed ids that still have no document.
    """
    with scanned_responses(landed.detail_responses, quarantine_dir) as parsed_df:
        matches = checkpoint(crawls.match_listings(landed.search_pages, parsed_df))
        _report_unfetched(matches, f"{quarantine_dir}/unfetched")
        yield flatten(crawls.get_first_documents(matches, parsed_df))


def run_etl(
    landed: Tables,
    export_dir: str,
    warehouse: Warehouse,
    policy: CurrencyPolicy | None = None,
) -> list[TableOutcome]:
    """Export the collected batch as five CSV tables, load it, and publish the views.

    The exports complete before the load begins, so they stay usable if it fails. An empty batch
    skips the export and load. Rerunning on the same input inserts nothing.
    """
    spark = warehouse.spark
    exported_counts: dict[str, int] = {}
    inserted_counts: dict[str, int] = {}
    with ExitStack() as stack:
        # Release the parsed responses as soon as the batch is staged.
        with collected_batch(landed, warehouse.quarantine_dir) as collected_df:
            batch = stack.enter_context(staged(spark, collected_df))
        if batch.isEmpty():
            warehouse.create()
        else:
            with meanwhile(spark, warehouse.create):
                members = _checkpoint_all(
                    spark, dimensions.extract_dimension_members(batch)
                )
                exported_counts = export_tables(
                    spark, build_batch_tables(batch, members), export_dir
                )
            inserted_counts = load_batch(warehouse, batch, members)
    publish_warehouse_views(warehouse, policy)
    return [
        TableOutcome(
            name, exported_counts.get(name, 0), inserted_counts.get(name, 0), rows_after
        )
        for name, rows_after in warehouse.row_counts().items()
    ]


def _report_unfetched(matches: DataFrame, report_dir: str) -> None:
    """Overwrite the report rows for the crawls in ``matches``, keeping those of other crawls."""
    unfetched_df = crawls.get_unmatched_listings(matches)
    with suppress(FileNotFoundError):
        previous_report = read_current_version(matches.sparkSession, report_dir)
        processed_crawl_ids = broadcast_if_small(matches.select("crawl_id").distinct())
        unfetched_df = unfetched_df.unionByName(
            previous_report.join(processed_crawl_ids, "crawl_id", "anti")
        )
    publish_version(unfetched_df, report_dir)


def _checkpoint_all(
    spark: SparkSession, dfs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    return run_concurrently(
        spark, {name: partial(checkpoint, df) for name, df in dfs.items()}
    )
