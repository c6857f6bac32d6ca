"""Helpers for streaming from a landing directory and running a job on each micro-batch."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobmarket.schemas import Table
from jobmarket.sources.tables import READ_OPTIONS

# Default to RocksDB because state that never expires would outgrow the heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landing_stream(
    spark: SparkSession,
    table: Table,
    landing_dir: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files from a directory, or from directories matching a glob, oldest first."""
    reader = spark.readStream.options(**READ_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing_dir, file_format, table.schema)


def start(
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    job_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``on_batch`` on every micro-batch, checkpointing under ``job_dir``.

    With a trigger ``interval`` such as ``"5 minutes"`` the query runs until it is stopped. Without
    one it processes all available data and then terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(on_batch).trigger(**trigger)
    with _temporary_conf_defaults(stream_df.sparkSession, STATE_STORE_DEFAULTS):
        return writer.start(checkpointLocation=f"{job_dir}/progress")


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the config when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
