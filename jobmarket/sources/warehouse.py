"""The five Parquet warehouse tables, stored under one location and registered in the catalog."""

import hashlib
import logging
import math
import posixpath
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from datetime import date
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.functions.dates import month_number
from jobmarket.operators.joins import prepare_join_keys
from jobmarket.operators.partitions import num_partitions_for_schema
from jobmarket.schemas import TABLES, VACANCIES, VACANCY_SKILL, WAREHOUSE_TABLES, Table
from jobmarket.session import run_concurrently
from jobmarket.sources import storage
from jobmarket.sources.changes import Change, Journal
from jobmarket.sources.counting import with_row_counter
from jobmarket.sources.tables import Tables, count_rows, table_path

log = logging.getLogger(__name__)

BUCKET_COLUMN = "h_id"
CORES_PER_BUCKET = 4
# Target number of values (rows x columns) per sort or join task. Each bucket is read by one task.
VALUES_PER_TASK = 3_000_000
# Partition column of the vacancies table: 202509 for September 2025, or 0 for undated rows.
MONTH = "publish_month"
# Optional column that assigns rows to output files: rows share a file when they share its value.
FILE_NUMBER = "file_number"


class TableUpdate(NamedTuple):
    """Rows to add to a table and the files they replace, relative to the table directory.

    ``most_rows`` is an upper bound on the row count, used to size the write tasks.
    """

    rows: DataFrame
    replaces: Sequence[str] = ()
    most_rows: int | None = None


class Warehouse:
    """Single-writer tables with atomic per-table commits.

    Vacancies are partitioned by publication month. Vacancies and their link table are also bucketed
    and sorted by ``h_id``, so loads and views join the two largest tables without a shuffle. The
    bucket count, ``buckets``, is fixed at creation and persisted at the warehouse location. By
    default it scales with the size of the tables initially loaded by ``fill``, with at least one
    bucket for every four cores.

    ``database`` is the catalog database name and defaults to one derived from the location.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.location = storage.qualify_path(spark, location)
        self.database = database or _database_name(self.location)
        if not self.database.isidentifier():
            raise ValueError(f"{self.database!r} is not a database name")
        stored_buckets = storage.read_marker(spark, self.location, "buckets")
        if None not in (buckets, stored_buckets) and buckets != stored_buckets:
            raise ValueError(
                f"{location} was created with {stored_buckets} buckets, not {buckets}"
            )
        default_buckets = max(
            spark.sparkContext.defaultParallelism // CORES_PER_BUCKET, 2
        )
        self.buckets = stored_buckets or buckets or default_buckets
        self._buckets_chosen = buckets is not None
        self.quarantine_dir = f"{self.location}/quarantine"
        self.tables = Tables(self.read)
        self.journal = Journal(spark, self.location)

    def name_of(self, table: Table) -> str:
        return f"{self.database}.{table.name}"

    def create(self, tables: Sequence[Table] = WAREHOUSE_TABLES) -> None:
        """Create missing catalog objects, recover pending commits, and register all partitions."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :location",
            {"location": self.location},
        )
        registered_location = unquote(
            self.spark.catalog.getDatabase(self.database).locationUri
        )
        if storage.qualify_path(self.spark, registered_location) != self.location:
            raise ValueError(
                f"Database {self.database} already exists, at {registered_location}"
            )
        if storage.list_matching(self.spark, self._folder(VACANCIES), "*.parquet"):
            raise ValueError(
                f"{self.location} is not filed by month; fill a new warehouse from it"
            )
        storage.write_marker(self.spark, self.location, "buckets", self.buckets)
        self.journal.recover()
        for table in tables:
            storage.make_folder(self.spark, self._folder(table))
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name_of(table)} ({table.schema.toDDL()}) "
                f"USING parquet {self._layout(table)} LOCATION :location",
                {"location": self._folder(table)},
            )
            self._register_months(table)

    def fill(self, source: Tables, tables: Sequence[Table] = WAREHOUSE_TABLES) -> None:
        """Create the tables and load the empty ones from ``source``."""
        row_counts = count_rows(
            self.spark, source.by_name(filter(_is_bucketed, tables))
        )
        if not self._buckets_chosen:
            required_buckets = (
                _estimate_write_tasks(TABLES[name], n) for name, n in row_counts.items()
            )
            stored_buckets = storage.read_marker(self.spark, self.location, "buckets")
            self.buckets = stored_buckets or max([self.buckets, *required_buckets])
        self.create(tables)
        frames_to_load = source.by_name(
            table for table in tables if not self.files(table)
        )
        self.change(
            {
                name: TableUpdate(df, most_rows=row_counts.get(name))
                for name, df in frames_to_load.items()
            }
        )

    def recover(self) -> None:
        """Complete an interrupted job's pending commits. Every writing job calls this first."""
        if self.journal.recover():
            self.create()

    def read(self, table: Table) -> DataFrame:
        """Read the latest committed state of the table."""
        return self._with_month(table).drop(MONTH)

    def read_period(self, first_day: date, last_day: date) -> DataFrame:
        """Read vacancies published in the inclusive date range, pruning other month partitions."""
        start, end = F.lit(first_day), F.lit(last_day)
        return (
            self._with_month(VACANCIES)
            .where(F.col(MONTH).between(month_number(start), month_number(end)))
            .where(F.col("publish_date").between(start, end))
            .drop(MONTH)
        )

    def files(self, table: Table) -> dict[str, int]:
        """Return data file sizes in bytes, keyed by path relative to the table directory."""
        pattern = f"{MONTH}=*/*.parquet" if table is VACANCIES else "*.parquet"
        return storage.get_file_sizes(self.spark, self._folder(table), pattern)

    def read_files(self, table: Table, files: Sequence[str]) -> DataFrame:
        paths = (f"{self._folder(table)}/{file}" for file in files)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def row_counts(self) -> dict[str, int]:
        return count_rows(self.spark, self.tables.by_name(WAREHOUSE_TABLES))

    def append(
        self, table: Table, rows: DataFrame, most_rows: int | None = None
    ) -> int:
        """Append the rows and return the number written."""
        return self.change({table.name: TableUpdate(rows, most_rows=most_rows)})[
            table.name
        ]

    def replace(self, table: Table, keys: DataFrame, rows: DataFrame) -> None:
        """Delete all rows matching ``keys`` and insert ``rows`` in a single commit.

        Only files that contain a matching key are rewritten.
        """
        rows = rows.select(table.columns)
        max_rows = self.read(table).unionByName(rows).count()
        keys = prepare_join_keys(keys, num_partitions_for_schema(rows, max_rows))
        key_files_df = self._with_month(table).select(
            *keys.columns, "_metadata.file_name"
        )
        matched_files_df = (
            key_files_df.join(keys, keys.columns, "semi").select("file_name").distinct()
        )
        matched_names = {row["file_name"] for row in matched_files_df.collect()}
        files = [
            file
            for file in self.files(table)
            if posixpath.basename(file) in matched_names
        ]
        retained_df = self.read_files(table, files).join(keys, keys.columns, "anti")
        self.change(
            {table.name: TableUpdate(retained_df.unionByName(rows), files, max_rows)}
        )

    def change(
        self, updates: Mapping[str, TableUpdate | Callable[[], TableUpdate]]
    ) -> dict[str, int]:
        """Write to tables concurrently, commit in the given order, and return written row counts.

        An update that is expensive to build can be passed as a callable to build it concurrently.
        """

        def stage_update(name: str, change: Change) -> int:
            update = updates[name]
            return self._write(
                TABLES[name], update() if callable(update) else update, change
            )

        with ExitStack() as stack:
            changes = {
                name: stack.enter_context(self.journal.draft(name)) for name in updates
            }
            write_tasks = {
                name: partial(stage_update, name, change)
                for name, change in changes.items()
            }
            row_counts = run_concurrently(self.spark, write_tasks)
            for name, change in changes.items():
                self.commit(TABLES[name], change)
                log.info(
                    "Wrote %d rows to %s", row_counts[name], self.name_of(TABLES[name])
                )
        return row_counts

    def commit(self, table: Table, change: Change) -> None:
        if change.moves:
            self.journal.commit(change)
            self._register_months(table)
            self.spark.catalog.refreshTable(self.name_of(table))

    def _write(self, table: Table, update: TableUpdate, change: Change) -> int:
        """Stage the rows, record the planned file moves in ``change``, and return the row count."""
        # A constant partition expression would make Spark's writer sort all rows a second time.
        partition_exprs = (
            {MONTH: month_number("publish_date")} if table is VACANCIES else {}
        )
        if _is_bucketed(table):
            partition_exprs["bucket"] = F.pmod(F.hash(BUCKET_COLUMN), self.buckets)
        df = update.rows.withColumns(partition_exprs)
        partition_cols = list(partition_exprs)
        if FILE_NUMBER in df.columns:
            partition_cols.append(FILE_NUMBER)
            n_tasks = _estimate_write_tasks(table, df.count())
            df = df.repartitionByRange(n_tasks, FILE_NUMBER, table.columns[0])
        elif _is_bucketed(table) and update.most_rows is not None:
            # Repartition to a multiple of the bucket count so each task writes to only one bucket.
            tasks_per_bucket = math.ceil(
                _estimate_write_tasks(table, update.most_rows) / self.buckets
            )
            df = df.repartition(self.buckets * tasks_per_bucket, BUCKET_COLUMN)
        elif (
            table is VACANCY_SKILL
            and self.buckets > self.spark.sparkContext.defaultParallelism
        ):
            # Link rows are so small that rebalancing would give one task many buckets to sort.
            df = df.repartition(self.buckets, BUCKET_COLUMN)
        elif _is_bucketed(table):
            df = df.hint("rebalance", *partition_cols)
        df, get_row_count = with_row_counter(
            df.select(*table.columns, *partition_cols).sortWithinPartitions(
                *partition_cols, table.columns[0]
            )
        )
        staging_dir = f"{change.folder}/new"
        df.write.partitionBy(*partition_cols).parquet(self.journal.path(staging_dir))
        n_rows = get_row_count()

        table_dir = posixpath.basename(self._folder(table))
        pattern = "*/" * len(partition_cols) + "*.parquet"
        file_sizes = storage.get_file_sizes(
            self.spark, self.journal.path(staging_dir), pattern
        )
        # Spark can write a file with zero rows, which would make an empty table look populated.
        files = list(file_sizes) if n_rows else []
        if FILE_NUMBER in partition_cols:
            files = self._join_pieces(table, self.journal.path(staging_dir), files)
        for file in files:
            partition_values = dict(re.findall(r"(\w+)=([^/]+)/", file))
            # Spark parses the bucket ID from the file name suffix.
            name = f"part-{uuid.uuid4()}_{int(partition_values.get('bucket', 0)):05}.parquet"
            target_dir = (
                f"{table_dir}/{MONTH}={partition_values[MONTH]}"
                if table is VACANCIES
                else table_dir
            )
            change.moves.append((f"{staging_dir}/{file}", f"{target_dir}/{name}"))
        for file in update.replaces:
            change.moves.append((f"{table_dir}/{file}", f"{change.replaced}/{file}"))
        return n_rows

    def _join_pieces(
        self, table: Table, staging_dir: str, files: Sequence[str]
    ) -> list[str]:
        """Concatenate each directory's sorted part files into a single file, preserving order."""
        files_by_dir = defaultdict(list)
        for file in sorted(files):
            files_by_dir[posixpath.dirname(file)].append(file)

        def merge_files(directory: str) -> str:
            if len(files_by_dir[directory]) == 1:
                return files_by_dir[directory][0]
            reader = self.spark.read.schema(table.schema)
            merged_dir = f"{directory}/whole"
            part_dfs = (
                reader.parquet(f"{staging_dir}/{part_file}")
                for part_file in files_by_dir[directory]
            )
            merged_df = reduce(lambda acc, df: acc.union(df), part_dfs)
            merged_df.coalesce(1).write.parquet(f"{staging_dir}/{merged_dir}")
            [name] = storage.list_matching(
                self.spark, f"{staging_dir}/{merged_dir}", "*.parquet"
            )
            return f"{merged_dir}/{name}"

        merge_tasks = {
            directory: partial(merge_files, directory) for directory in files_by_dir
        }
        return list(run_concurrently(self.spark, merge_tasks).values())

    def _with_month(self, table: Table) -> DataFrame:
        self.spark.catalog.refreshTable(self.name_of(table))
        return self.spark.table(self.name_of(table))

    def _register_months(self, table: Table) -> None:
        if months := storage.list_matching(
            self.spark, self._folder(table), f"{MONTH}=*"
        ):
            partitions = " ".join(f"PARTITION ({month})" for month in months)
            self.spark.sql(
                f"ALTER TABLE {self.name_of(table)} ADD IF NOT EXISTS {partitions}"
            )

    def _folder(self, table: Table) -> str:
        return table_path(self.location, table.name)

    def _layout(self, table: Table) -> str:
        partition_clause = f"PARTITIONED BY ({MONTH} INT)" if table is VACANCIES else ""
        bucket_clause = f"CLUSTERED BY ({BUCKET_COLUMN}) INTO {self.buckets} BUCKETS"
        return f"{partition_clause} {bucket_clause}" if _is_bucketed(table) else ""


def get_partition_and_bucket(file: str) -> tuple[str, ...]:
    """Return a file's partition directory and bucket. Only files that share both can be merged."""
    return posixpath.dirname(file), *re.findall(r"_(\d+)\.parquet$", file)


def _estimate_write_tasks(table: Table, n_rows: int) -> int:
    return max(math.ceil(n_rows * len(table.columns) / VALUES_PER_TASK), 1)


def _is_bucketed(table: Table) -> bool:
    return BUCKET_COLUMN in table.columns


def _database_name(location: str) -> str:
    return f"jobmarket_{hashlib.sha256(location.encode()).hexdigest()[:12]}"
