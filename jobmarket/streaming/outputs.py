"""Idempotent Parquet sinks for streaming jobs.

A run deletes only obsolete output that it wrote itself. When a batch is replayed, output from the
earlier attempt is archived in the table's ``_replaced`` directory, which readers ignore.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobmarket.sources import storage
from jobmarket.sources.tables import create_empty_df

REPLACED_DIR = "_replaced"
# Retain the current version, the previous one for replays, and a third for in-flight readers.
SNAPSHOT_VERSIONS = 3
MAX_PIECES = 8
WHOLE, MORE = "whole", "more"


@dataclass(frozen=True)
class BatchLog:
    """A table with one partition per batch. A replayed batch overwrites its own partition."""

    spark: SparkSession
    path: str

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write the batch's rows and return them read back from storage."""
        partition_dir = f"{self.path}/batch={batch_id}"
        _overwrite_output(rows, partition_dir, self.path)
        return self.spark.read.schema(rows.schema).parquet(partition_dir)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).drop("batch")


class PartitionedLog:
    """A table where each batch lists, reads and writes only the affected partitions.

    ``part`` maps a row to an integer partition ID in a bounded range. A batch writes one segment
    (``piece``) per affected partition: either a delta (``more``) or a full snapshot (``whole``).
    Once a partition has ``MAX_PIECES`` segments, the next batch compacts them with ``fold``. A
    replayed batch overwrites its own segments. Obsolete segments written by the current run are
    deleted; those from earlier runs are retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        part: Column,
        fold: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        self.spark = spark
        self.path = path
        self.part = part
        self.fold = fold
        self._written: dict[int, set[str]] = defaultdict(set)

    def parts_of(self, rows: DataFrame) -> list[int]:
        return [part for (part,) in rows.select(self.part).distinct().collect()]

    def before(
        self, batch_id: int, parts: Sequence[int], schema: StructType
    ) -> DataFrame:
        """Read the given partitions as of the previous batch, ignoring failed attempts at this one."""
        segments = [
            segment for part in parts for segment in self._pieces(part, batch_id)
        ]
        return self._open(segments, schema)

    def append(self, batch_id: int, rows: DataFrame) -> None:
        live_segments = {
            part: self._pieces(part, batch_id) for part in self.parts_of(rows)
        }
        parts_to_compact = [
            part
            for part, segments in live_segments.items()
            if len(segments) >= MAX_PIECES
        ]
        if parts_to_compact:
            existing_df = self._open(
                [
                    segment
                    for part in parts_to_compact
                    for segment in live_segments[part]
                ],
                rows.schema,
            )
            compacted_df = self.fold(
                existing_df.union(rows.where(self.part.isin(parts_to_compact)))
            )
            rows = rows.where(~self.part.isin(parts_to_compact)).unionByName(
                compacted_df
            )
        self._write(batch_id, rows, live_segments, whole=parts_to_compact)

    def replace(self, batch_id: int, rows: DataFrame) -> None:
        """Overwrite the affected partitions with the given rows."""
        rows = storage.checkpoint(rows)
        live_segments = {
            part: self._pieces(part, batch_id) for part in self.parts_of(rows)
        }
        self._write(batch_id, rows, live_segments, whole=list(live_segments))

    def read(self) -> DataFrame:
        parts = (
            int(name.split("=")[1])
            for name in storage.list_matching(self.spark, self.path, "part=*")
        )
        segments = [
            segment for part in parts for segment in self._pieces(part, math.inf)
        ]
        return self._open(
            segments, self.spark.read.parquet(f"{self.path}/columns").schema
        )

    def _write(
        self,
        batch_id: int,
        rows: DataFrame,
        live_segments: dict[int, list[str]],
        whole: list[int],
    ) -> None:
        if batch_id == 0:
            _overwrite_output(rows.limit(0), f"{self.path}/columns", self.path)
        output_dirs = {
            part: f"{self.path}/part={part}/piece={batch_id}-{WHOLE if part in whole else MORE}"
            for part in live_segments
        }
        for segment_dir in output_dirs.values():
            storage.archive_existing_output(
                self.spark, segment_dir, f"{self.path}/{REPLACED_DIR}"
            )
        segment_col = F.when(self.part.isin(whole), f"{batch_id}-{WHOLE}").otherwise(
            f"{batch_id}-{MORE}"
        )
        partitioned_df = rows.withColumns(
            {"part": self.part, "piece": segment_col}
        ).hint("rebalance", "part")
        writer = partitioned_df.write.options(**storage.isolated_write_options())
        writer.parquet(self.path, mode="append", partitionBy=["part", "piece"])
        for part, output_dir in output_dirs.items():
            # Retain the segments preceding this batch, since a replay would need them.
            obsolete_dirs = self._written[part] - {output_dir, *live_segments[part]}
            for segment_dir in obsolete_dirs:
                storage.remove_owned_folder(self.spark, segment_dir)
            self._written[part] = self._written[part] - obsolete_dirs | {output_dir}

    def _pieces(self, part: int, before: float) -> list[str]:
        """List the latest full snapshot and subsequent deltas written prior to batch ``before``."""
        partition_dir = f"{self.path}/part={part}"
        segments = []
        names = storage.list_matching(self.spark, partition_dir, "piece=*")
        name_by_batch = {
            int(name.removeprefix("piece=").partition("-")[0]): name for name in names
        }
        for batch_id in sorted(
            (batch for batch in name_by_batch if batch < before), reverse=True
        ):
            segments.append(f"{partition_dir}/{name_by_batch[batch_id]}")
            if name_by_batch[batch_id].endswith(WHOLE):
                break
        return segments

    def _open(self, segments: Sequence[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return (
            reader.parquet(*segments)
            if segments
            else create_empty_df(self.spark, schema)
        )


class SnapshotTable:
    """A versioned table rewritten by each batch. The previous version stays intact during a write."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._written: set[int] = set()

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write this batch's snapshot and return it read back from storage."""
        version_dir = self._version(batch_id)
        _overwrite_output(rows, version_dir, self.path)
        storage.write_marker(self.spark, version_dir, "batch", batch_id)
        expired_versions = {
            version
            for version in self._written
            if version <= batch_id - SNAPSHOT_VERSIONS
        }
        for version in expired_versions:
            storage.remove_owned_folder(self.spark, self._version(version))
        self._written = self._written - expired_versions | {batch_id}
        return self.spark.read.schema(rows.schema).parquet(version_dir)

    def add(self, batch_id: int, deltas_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add the deltas to the previous snapshot's per-key totals and write a new snapshot."""
        previous_df = self.before(batch_id, deltas_df.schema)
        return self.write(batch_id, sum_by(previous_df.union(deltas_df), key))

    def before(self, batch_id: int, schema: StructType) -> DataFrame:
        """Read the previous batch's snapshot."""
        if batch_id == 0:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self._version(batch_id - 1))

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        for name in reversed(storage.list_matching(self.spark, self.path, "version-*")):
            if (
                storage.read_marker(self.spark, f"{self.path}/{name}", "batch")
                is not None
            ):
                return self.spark.read.parquet(f"{self.path}/{name}")
        raise FileNotFoundError(f"No batch has written {self.path} yet")

    def _version(self, batch_id: int) -> str:
        return f"{self.path}/version-{batch_id:012}"


def sum_by(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Group by ``key`` and sum the remaining columns, preserving their data types."""
    sums = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in rows.schema
        if field.name not in key
    ]
    return rows.groupBy(*key).agg(*sums)


def result_table(spark: SparkSession, job_dir: str) -> SnapshotTable:
    """Return the snapshot table for the report that a job updates after each batch."""
    return SnapshotTable(spark, f"{job_dir}/result")


def _overwrite_output(rows: DataFrame, output_dir: str, table_dir: str) -> None:
    storage.archive_existing_output(
        rows.sparkSession, output_dir, f"{table_dir}/{REPLACED_DIR}"
    )
    rows.write.parquet(output_dir)
