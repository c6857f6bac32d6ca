"""Named table collections and helpers for reading and writing file-based tables."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from jobmarket.schemas import TABLES, Table
from jobmarket.session import run_concurrently
from jobmarket.sources import storage

log = logging.getLogger(__name__)

# Fail on malformed JSON records, which would otherwise be read as nulls and silently lose data.
READ_OPTIONS = {"mode": "FAILFAST"}


class Tables:
    """Expose tables as attributes, such as ``tables.vacancies``.

    Tables are loaded lazily, so only those a job uses need to exist.
    """

    def __init__(self, read: Callable[[Table], DataFrame]) -> None:
        self.read = read

    @classmethod
    def of(cls, **frames: DataFrame) -> "Tables":
        return cls(lambda table: frames[table.name])

    def by_name(self, tables: Iterable[Table]) -> dict[str, DataFrame]:
        return {table.name: self.read(table) for table in tables}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(f"There is no table named {name!r}")
        return self.read(TABLES[name])


def count_rows(spark: SparkSession, frames: Mapping[str, DataFrame]) -> dict[str, int]:
    return run_concurrently(spark, {name: df.count for name, df in frames.items()})


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Build a small DataFrame from literals.

    Unlike ``createDataFrame``, this starts no Python workers.
    """
    structs = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        F.inline(structs.cast(ArrayType(schema)))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return create_literal_df(spark, [], schema).limit(0)


def table_path(folder: str, name: str, file_format: str = "parquet") -> str:
    return f"{folder}/{name}.{file_format}"


def find_table_path(
    spark: SparkSession, search_dirs: str, name: str, file_format: str = "parquet"
) -> str:
    """Return the table's first existing path in comma-separated ``search_dirs``, else the last."""
    *candidates, fallback = (
        table_path(directory, name, file_format) for directory in search_dirs.split(",")
    )
    return next((path for path in candidates if storage.exists(spark, path)), fallback)


def open_folder(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> Tables:
    """Open the tables stored in ``folder`` as ``<name>.<format>`` files or directories.

    The format is ``parquet``, ``orc``, or ``json`` (JSON Lines). ``folder`` may be a
    comma-separated list of directories.
    """

    def read(table: Table) -> DataFrame:
        path = find_table_path(spark, folder, table.name, file_format)
        df = spark.read.load(path, file_format, table.schema, **READ_OPTIONS)
        # Drop columns added by partition discovery, such as the warehouse's month partition.
        return df.select(table.columns)

    return Tables(read)


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a new Parquet table and read it back. Never overwrites an existing table."""
    path = table_path(folder, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def set_aside(
    rows: DataFrame, quarantine_dir: str, name: str, key: Sequence[str]
) -> None:
    """Append rejected rows to a quarantine table, deduplicated by ``key`` across runs.

    Nothing is written if there are no new rows, so the table exists only if rows were rejected.
    """
    spark = rows.sparkSession
    path = table_path(quarantine_dir, name)
    new_df = rows.dropDuplicates(list(key))
    if storage.exists(spark, path):
        existing_df = spark.read.schema(rows.schema).parquet(path)
        join_condition = [
            new_df[column].eqNullSafe(existing_df[column]) for column in key
        ]
        new_df = new_df.join(existing_df, join_condition, "anti")
    new_df, n_new_rows = storage.checkpoint_with_count(new_df)
    if n_new_rows:
        log.warning("Setting aside %d rows in %s", n_new_rows, path)
        new_df.write.options(**storage.isolated_write_options()).parquet(
            path, mode="append"
        )
