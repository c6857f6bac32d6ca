"""Compact the small files produced by warehouse loads without changing the data."""

import json
import posixpath
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import islice

from pyspark.sql import functions as F

from jobmarket.schemas import WAREHOUSE_TABLES, Table
from jobmarket.sources.warehouse import (
    FILE_NUMBER,
    TableUpdate,
    Warehouse,
    get_partition_and_bucket,
)

TARGET_FILE_BYTES = 128 * 2**20
# Limit the file list sent to the executors per pass. Remaining files are deferred to the next pass.
MERGES_PER_PASS = 1000
FILES_PER_MERGE = 200


def compact(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> dict[str, int]:
    """Merge files below half the target size and return the number of files replaced per table.

    At most one such file remains per month partition and bucket. Larger files are never rewritten.
    Safe to rerun after an interruption.
    """
    warehouse.recover()
    replaced_counts = dict.fromkeys((table.name for table in WAREHOUSE_TABLES), 0)
    # A merged file is smaller than its inputs combined, so it may still need another pass.
    while True:
        updates = {}
        for table in WAREHOUSE_TABLES:
            planned_merges = _plan_merges(warehouse.files(table), target_bytes)
            if file_groups := list(islice(planned_merges, MERGES_PER_PASS)):
                updates[table.name] = _build_merge_edit(warehouse, table, file_groups)
                replaced_counts[table.name] += sum(map(len, file_groups))
        if not updates:
            return replaced_counts
        warehouse.change(updates)


def _plan_merges(
    file_sizes: Mapping[str, int], target_bytes: int
) -> Iterator[list[str]]:
    """Bin-pack the small files of each partition and bucket into groups within the target size."""
    small_files_by_bucket = defaultdict(list)
    for file in sorted(file_sizes, key=file_sizes.get):
        if file_sizes[file] < target_bytes / 2:
            small_files_by_bucket[get_partition_and_bucket(file)].append(file)
    for files in small_files_by_bucket.values():
        while len(files) > 1:
            group, remaining_bytes = [], target_bytes
            while (
                files
                and file_sizes[files[-1]] <= remaining_bytes
                and len(group) < FILES_PER_MERGE
            ):
                remaining_bytes -= file_sizes[files[-1]]
                group.append(files.pop())
            yield group


def _build_merge_edit(
    warehouse: Warehouse, table: Table, file_groups: list[list[str]]
) -> TableUpdate:
    files = [file for group in file_groups for file in group]
    group_id_by_file = {
        posixpath.basename(file): i
        for i, group in enumerate(file_groups)
        for file in group
    }
    entries = F.explode(
        F.from_json(F.lit(json.dumps(group_id_by_file)), "map<string, int>")
    )
    lookup_df = (
        warehouse.spark.range(1, numPartitions=1)
        .select(entries)
        .toDF("file", FILE_NUMBER)
    )
    df = warehouse.read_files(table, files).withColumn(
        "file", F.col("_metadata.file_name")
    )
    return TableUpdate(df.join(F.broadcast(lookup_df), "file"), files)
