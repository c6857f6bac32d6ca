"""Helpers for intermediate data on shared storage that survives executor loss."""

import posixpath
import secrets
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from jobmarket.sources.counting import with_row_counter

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    context = spark.sparkContext
    active_dir = context.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if root is None:
        if not is_local_mode(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="jobmarket-")
    if active_dir is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage with an eager, reliable checkpoint that survives executor loss."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the checkpointed DataFrame and its row count, computed in a single pass."""
    rows, get_row_count = with_row_counter(rows)
    return checkpoint(rows), get_row_count()


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the rows as a temporary Parquet table that is deleted on exit.

    For wide rows with several consumers, column pruning makes this faster than a checkpoint.
    """
    staging_dir = new_temp_path(spark, "staged")
    try:
        rows.write.parquet(staging_dir)
        yield spark.read.schema(rows.schema).parquet(staging_dir)
    finally:
        remove_owned_folder(spark, staging_dir)


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Delete a directory recursively. Use only on directories the caller created in this run."""
    file_system, path = _resolve_path(spark, folder)
    file_system.delete(path, True)


def archive_existing_output(spark: SparkSession, location: str, keep_in: str) -> None:
    """Clear a location for writing by archiving any previous attempt's output in ``keep_in``."""
    if exists(spark, location):
        move(
            spark,
            location,
            f"{keep_in}/{uuid.uuid4().hex}/{posixpath.basename(location)}",
        )


def isolated_write_options() -> dict[str, str]:
    """Return write options that give an append its own temporary directory.

    By default, all jobs writing to a path share one, and each commits all completed task output in
    it. An append would then also commit the files of a killed job, duplicating those rows.
    """
    return {
        "mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(2**31 - 1))
    }


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, so that equivalent paths compare equal."""
    file_system, path = _resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = _resolve_path(spark, folder)
    file_system.mkdirs(path)


def list_matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of the directory entries that match a glob pattern."""
    file_system, path = _resolve_path(spark, folder)
    if not file_system.exists(path):
        return []
    matches = file_system.listStatus(
        path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return sorted(match.getPath().getName() for match in matches)


def get_file_sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Return file sizes in bytes by relative path, matching the glob one level at a time."""
    file_system, root = _resolve_path(spark, folder)
    statuses = {"": file_system.getFileStatus(root)} if file_system.exists(root) else {}
    for glob_filter in map(
        spark._jvm.org.apache.hadoop.fs.GlobFilter, pattern.split("/")
    ):
        statuses = {
            posixpath.join(parent, entry.getPath().getName()): entry
            for parent, status in statuses.items()
            for entry in file_system.listStatus(status.getPath(), glob_filter)
        }
    return {name: status.getLen() for name, status in statuses.items()}


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, path = _resolve_path(spark, target)
    file_system.mkdirs(path.getParent())
    if not file_system.rename(_resolve_path(spark, source)[1], path):
        raise OSError(f"Could not move {source} to {target}")


def read_bytes(spark: SparkSession, location: str) -> bytes:
    file_system, path = _resolve_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    file_system, path = _resolve_path(spark, location)
    with closing(file_system.create(path, True)) as stream:
        stream.write(content)


def write_marker(spark: SparkSession, folder: str, name: str, value: int) -> None:
    """Store an integer in the name of an empty marker file that table readers ignore."""
    write_bytes(spark, f"{folder}/_{name}-{value}", b"")


def read_marker(spark: SparkSession, folder: str, name: str) -> int | None:
    markers = list_matching(spark, folder, f"_{name}-*")
    return int(markers[0].removeprefix(f"_{name}-")) if markers else None


def _resolve_path(spark: SparkSession, location: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    path = path_class(location)
    return path.getFileSystem(hadoop_conf), path


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    """Return Hadoop's ``Path`` class and configuration.

    Cached because the lookup takes longer than most file operations.
    """
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()
