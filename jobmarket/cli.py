"""The command line: ``python -m jobmarket``, or ``spark-submit jobmarket/__main__.py``."""

import inspect
import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobmarket.catalog import get_all_queries
from jobmarket.curation.tables import CuratedTables
from jobmarket.functions.money import CURATED_POLICY, POLICIES
from jobmarket.plans import (
    analysis,
    compaction,
    corrections,
    database_load,
    etl,
    load,
    publish,
)
from jobmarket.schemas import DETAIL_RESPONSES, POSTINGS, SEARCH_PAGES, VACANCIES, Table
from jobmarket.session import build_session
from jobmarket.sources.csv_files import imported, open_exports, write_csv
from jobmarket.sources.database import Database
from jobmarket.sources.tables import open_folder, table_path, write_table
from jobmarket.sources.warehouse import Warehouse
from jobmarket.streaming import crawls, hiring, ingest, runner, skills

FILE_FORMATS = ("parquet", "json", "orc")
POLICIES_BY_NAME = {policy.name: policy for policy in POLICIES}

# Kept out of the arguments, which other users of a machine can see.
CREDENTIAL_ENV_VARS = {"user": "JOBMARKET_DB_USER", "password": "JOBMARKET_DB_PASSWORD"}

STREAMING_REPORTS = {
    "daily-trend": (hiring.start_daily_trend, [POSTINGS]),
    "leaderboard": (hiring.start_leaderboard, [POSTINGS]),
    "skill-demand": (skills.start_skill_demand, [POSTINGS]),
    "intake": (crawls.start_intake, [DETAIL_RESPONSES]),
    "listing-match": (crawls.start_listing_match, [SEARCH_PAGES, DETAIL_RESPONSES]),
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("jobmarket").setLevel(logging.INFO)
    arguments.run(arguments)


def _etl(arguments: Namespace) -> None:
    """Turn landed search pages and responses into CSV exports, warehouse rows and views."""
    warehouse = _get_warehouse(arguments)
    landed = open_folder(warehouse.spark, arguments.landed, arguments.format)
    policy = POLICIES_BY_NAME.get(arguments.currency_policy)
    for outcome in etl.run_etl(landed, arguments.exports, warehouse, policy):
        print(json.dumps(outcome._asdict()))
    _refresh(arguments)


def _load(arguments: Namespace) -> None:
    """Load landed postings into the warehouse and publish the views."""
    warehouse = _open_warehouse(arguments)
    postings = open_folder(warehouse.spark, arguments.landed, arguments.format).postings
    print(json.dumps(load.load_postings(warehouse, postings)))
    _refresh(arguments)


def _apply_edits(arguments: Namespace) -> None:
    """Overwrite stored vacancies and their links with their latest landed postings."""
    warehouse = _open_warehouse(arguments)
    postings = open_folder(warehouse.spark, arguments.landed, arguments.format).postings
    print(json.dumps(corrections.apply_edits(warehouse, postings)))
    _refresh(arguments)


def _repair(arguments: Namespace) -> None:
    """Remove members that are stored twice and orphaned links, and add missing links."""
    print(json.dumps(corrections.repair(_open_warehouse(arguments))))
    _refresh(arguments)


def _refresh(arguments: Namespace) -> None:
    """Bring the six views up to date, in the catalog and as files for a dashboard."""
    warehouse = _open_warehouse(arguments)
    policy = POLICIES_BY_NAME.get(arguments.currency_policy)
    publish.publish_warehouse_views(warehouse, policy)
    dashboard_dir = arguments.dashboard or f"{warehouse.location}/dashboard"
    publish.refresh_dashboard(warehouse, dashboard_dir, policy)


def _compact(arguments: Namespace) -> None:
    """Merge the small files of the warehouse."""
    print(
        json.dumps(
            compaction.compact(_open_warehouse(arguments), arguments.target_bytes)
        )
    )


def _extract(arguments: Namespace) -> None:
    """Write the vacancies that were published in a period, reading only its months."""
    period = _open_warehouse(arguments).read_period(
        arguments.first_day, arguments.last_day
    )
    write_table(period, arguments.output, VACANCIES.name)


def _ingest(arguments: Namespace) -> None:
    """Load the postings that have landed since the last time, as a stream."""
    postings = _read_landing_stream(arguments, POSTINGS)
    query = ingest.start_ingest(
        postings, _get_warehouse(arguments), arguments.job_dir, arguments.interval
    )
    query.awaitTermination()


def _stream(arguments: Namespace) -> None:
    """Keep a report current from files as they land."""
    start, tables = STREAMING_REPORTS[arguments.report]
    streams = [_read_landing_stream(arguments, table) for table in tables]
    start(*streams, arguments.job_dir, arguments.interval).awaitTermination()


def _sync(arguments: Namespace) -> None:
    """Append to a relational database the warehouse rows that it lacks."""
    warehouse = _open_warehouse(arguments)
    credentials = {
        name: os.environ[variable]
        for name, variable in CREDENTIAL_ENV_VARS.items()
        if variable in os.environ
    }
    database = Database(warehouse.spark, arguments.jdbc_url, credentials)
    inserted = database_load.load_tables(
        database, warehouse.tables, warehouse.quarantine_dir
    )
    print(json.dumps(inserted))


def _analyze(arguments: Namespace) -> None:
    """Curate the exports or the warehouse, and write the data behind every chart."""
    spark = _get_session(arguments)
    if arguments.format == "csv":
        hand_kept = open_exports(spark, arguments.hand_kept)
    else:
        hand_kept = open_folder(spark, arguments.hand_kept, arguments.format)
    policy = POLICIES_BY_NAME.get(arguments.currency_policy, CURATED_POLICY)
    with ExitStack() as copies:
        if arguments.exports:
            base, _ = copies.enter_context(imported(spark, arguments.exports))
        else:
            base = open_folder(spark, arguments.warehouse)
        curated = CuratedTables(base, hand_kept, policy=policy)
        print("\n".join(analysis.run_analysis(curated, arguments.output)))


def _query(arguments: Namespace) -> None:
    """Run a ready-made query on folders of Parquet tables, and show or write its result."""
    result = get_all_queries()[arguments.name](
        _get_session(arguments), ",".join(arguments.data)
    )
    if arguments.output is None:
        result.show(arguments.rows, truncate=60)
    elif arguments.csv:
        write_csv(result, table_path(arguments.output, arguments.name, "csv"))
    else:
        write_table(result, arguments.output, arguments.name)


def _queries(_arguments: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in get_all_queries().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _get_session(arguments: Namespace) -> SparkSession:
    settings = dict(setting.split("=", 1) for setting in arguments.conf)
    return SparkSession.getActiveSession() or build_session(settings=settings)


def _get_warehouse(arguments: Namespace) -> Warehouse:
    spark = _get_session(arguments)
    return Warehouse(spark, arguments.warehouse, arguments.database, arguments.buckets)


def _open_warehouse(arguments: Namespace) -> Warehouse:
    warehouse = _get_warehouse(arguments)
    warehouse.create()
    return warehouse


def _read_landing_stream(arguments: Namespace, table: Table) -> DataFrame:
    landing_dir = table_path(arguments.landed, table.name, arguments.format)
    return runner.read_landing_stream(
        _get_session(arguments),
        table,
        landing_dir,
        arguments.format,
        arguments.files_per_batch,
    )


def _build_parser() -> ArgumentParser:
    landed = ArgumentParser(add_help=False)
    landed.add_argument(
        "--landed", required=True, help="folder of landed <table>.<format> tables"
    )
    landed.add_argument("--format", choices=FILE_FORMATS, default="parquet")

    warehouse = ArgumentParser(add_help=False)
    warehouse.add_argument("--warehouse", required=True, help="folder of the warehouse")
    warehouse.add_argument("--database", help="its name in Spark's catalog")
    warehouse.add_argument(
        "--buckets", type=int, help="hash buckets for a new warehouse"
    )

    currency = ArgumentParser(add_help=False)
    currency.add_argument(
        "--currency-policy", choices=POLICIES_BY_NAME, help="for all reports"
    )

    views = ArgumentParser(add_help=False, parents=[warehouse, currency])
    views.add_argument(
        "--dashboard", help="folder for the views; by default in the warehouse"
    )

    streamed = ArgumentParser(add_help=False)
    streamed.add_argument(
        "--job-dir", required=True, help="folder for progress and results"
    )
    streamed.add_argument(
        "--interval", help="such as '5 minutes'; otherwise catch up and end"
    )
    streamed.add_argument("--files-per-batch", type=int)

    parser = ArgumentParser(
        prog="jobmarket", description="Job-posting analytics on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        name = run.__name__.removeprefix("_").replace("_", "-")
        purpose = run.__doc__
        added = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        added.set_defaults(run=run)
        return added

    command(_etl, landed, views).add_argument("--exports", required=True)
    command(_load, landed, views)
    command(_apply_edits, landed, views)
    command(_repair, views)
    command(_refresh, views)
    command(_compact, warehouse).add_argument(
        "--target-bytes", type=int, default=compaction.TARGET_FILE_BYTES
    )
    command(_ingest, landed, warehouse, streamed)
    command(_stream, landed, streamed).add_argument("report", choices=STREAMING_REPORTS)
    command(_sync, warehouse).add_argument("--jdbc-url", required=True)

    extract = command(_extract, warehouse)
    extract.add_argument("--first-day", required=True, type=date.fromisoformat)
    extract.add_argument("--last-day", required=True, type=date.fromisoformat)
    extract.add_argument("--output", required=True)

    analyze = command(_analyze, currency)
    source = analyze.add_mutually_exclusive_group(required=True)
    source.add_argument("--exports", help="folder of the five CSV exports")
    source.add_argument("--warehouse", help="folder of the warehouse")
    analyze.add_argument(
        "--hand-kept", required=True, help="folder of dictionaries and taxonomy"
    )
    analyze.add_argument("--format", choices=(*FILE_FORMATS, "csv"), default="parquet")
    analyze.add_argument("--output", required=True)

    query = command(_query)
    query.add_argument("name", choices=get_all_queries(), metavar="name")
    query.add_argument(
        "--data", required=True, nargs="+", help="folders of <table>.parquet tables"
    )
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")
    query.add_argument("--output", help="folder to write the whole result to instead")
    query.add_argument(
        "--csv", action="store_true", help="write CSV rather than Parquet"
    )

    command(_queries)
    return parser
