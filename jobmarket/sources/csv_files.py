"""Spreadsheet-compatible CSV: a header row, UTF-8 with a byte order mark, and doubled quotes."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobmarket.schemas import WAREHOUSE_TABLES, Table
from jobmarket.session import run_concurrently
from jobmarket.sources import storage
from jobmarket.sources.changes import Journal
from jobmarket.sources.counting import with_row_counter
from jobmarket.sources.editions import SUCCESS_MARKER
from jobmarket.sources.tables import Tables, table_path

BYTE_ORDER_MARK = "\ufeff"
PART_FILE_GLOB = "part-*.csv"

# A spreadsheet holds at most 1,048,576 rows. The limit also keeps reads parallel, since a multiline
# CSV file is not splittable.
ROWS_PER_FILE = 1_000_000

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(
    rows: DataFrame, path: str, files: int | None = None, bom: bool = True
) -> int:
    """Overwrite the export at ``path`` with standalone CSV part files and return the row count.

    ``files=1`` writes a small table to a single file. The previous export stays intact until the
    new one is written, and is then archived in ``_history``. Raises ``FileExistsError`` if the path
    contains anything other than an export.
    """
    spark = rows.sparkSession
    _validate_export_target(spark, path)
    if files:
        rows = rows.repartition(files)
    if bom:
        rows = rows.withColumnRenamed(
            rows.columns[0], BYTE_ORDER_MARK + rows.columns[0]
        )
    rows, get_row_count = with_row_counter(rows)
    with _stage_export(spark, path) as staging_dir:
        rows.write.options(
            **CSV_OPTIONS,
            lineSep="\n",
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            maxRecordsPerFile=ROWS_PER_FILE,
        ).csv(staging_dir)
    return get_row_count()


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export with a schema. Empty and malformed values become null; ``NA`` stays text."""
    return spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path, schema)


def export_tables(
    spark: SparkSession, frames: Mapping[str, DataFrame], export_dir: str
) -> dict[str, int]:
    """Export each DataFrame as ``<name>.csv`` and return the row counts."""
    return run_concurrently(
        spark,
        {
            name: partial(write_csv, df, table_path(export_dir, name, "csv"))
            for name, df in frames.items()
        },
    )


def open_exports(spark: SparkSession, export_dir: str) -> Tables:
    return Tables(
        lambda table: read_csv(
            spark, table_path(export_dir, table.name, "csv"), table.schema
        )
    )


@contextmanager
def imported(
    spark: SparkSession, export_dir: str, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> Iterator[tuple[Tables, dict[str, int]]]:
    """Stage the exports as temporary Parquet tables and yield them with their row counts.

    Each read of a CSV file parses it in full in a single task. Staging pays that cost only once.
    """
    exports = open_exports(spark, export_dir)
    with ExitStack() as stack:

        def stage_table(table: Table) -> tuple[DataFrame, int]:
            df, get_row_count = with_row_counter(exports.read(table))
            return stack.enter_context(storage.staged(spark, df)), get_row_count()

        staged_tables = run_concurrently(
            spark, {table.name: partial(stage_table, table) for table in tables}
        )
        counts = {name: n_rows for name, (_, n_rows) in staged_tables.items()}
        yield Tables(lambda table: staged_tables[table.name][0]), counts


@contextmanager
def _stage_export(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory whose files replace the current export on success."""
    journal = Journal(spark, f"{path}/_history")
    journal.recover()
    with journal.draft("export") as change:
        staging_dir = f"{change.folder}/new"
        yield journal.path(staging_dir)
        for file in storage.list_matching(
            spark, path, SUCCESS_MARKER
        ) + storage.list_matching(spark, path, PART_FILE_GLOB):
            change.moves.append((f"../{file}", f"{change.replaced}/{file}"))
        for file in storage.list_matching(
            spark, journal.path(staging_dir), PART_FILE_GLOB
        ):
            change.moves.append((f"{staging_dir}/{file}", f"../{file}"))
        journal.commit(change)
    storage.write_bytes(spark, f"{path}/{SUCCESS_MARKER}", b"")


def _validate_export_target(spark: SparkSession, path: str) -> None:
    visible_entries = set(storage.list_matching(spark, path, "[!._]*"))
    unexpected_entries = visible_entries - set(
        storage.list_matching(spark, path, PART_FILE_GLOB)
    )
    if unexpected_entries:
        raise FileExistsError(
            f"{path} is not an earlier export: it holds {min(unexpected_entries)}"
        )
