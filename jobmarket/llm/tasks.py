"""Helpers for running this package's Python code on executors in size-bounded Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import jobmarket
from jobmarket.sources import storage

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 7 * 2**20
LARGE_GROUP_BYTES = 2**20

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package once per application, so executors do not need it installed."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(jobmarket.__file__).parent
        # If this is not a directory, it was imported from an archive Spark already distributes.
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
                for module in sorted(package_dir.rglob("*.py")):
                    archive.write(module, module.relative_to(package_dir.parent))
            zip_path = f"{storage.new_temp_path(spark, package_dir.name)}.zip"
            storage.write_bytes(spark, zip_path, buffer.getvalue())
            sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size limit unless it is already configured.

    A worker holds several copies of each batch, and data derived from long texts is even larger.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SMALL_BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)

    def wrapper(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(wrapper, schema)


def map_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` per group with ``applyInArrow``.

    The caller must ensure that each group fits in memory.
    """
    ship_package(df.sparkSession)

    def wrapper(group: pa.Table) -> pa.Table:
        result = func(group)
        if group.nbytes > LARGE_GROUP_BYTES:
            _release_memory()
        return result

    return df.groupBy(*group_keys).applyInArrow(wrapper, schema)


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *inputs: Column | str
) -> Column:
    """Apply ``func`` to the input columns as an Arrow UDF.

    The UDF is marked nondeterministic only to stop Spark from inlining the call into every
    expression and filter that uses its result.
    """
    ship_package(SparkSession.active())

    def wrapper(*arrays: pa.Array) -> pa.Array:
        result = func(*arrays)
        _release_memory()
        return result

    return F.arrow_udf(wrapper, return_type).asNondeterministic()(*inputs)


def iter_chunks(values: pa.Array, chunk_size: int) -> Iterator[pa.Array]:
    """Yield slices of about ``chunk_size`` bytes (for strings) or elements (for lists).

    Always yields at least one slice and never splits a value.
    """
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_func(values).fill_null(0).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // chunk_size)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(values)]):
        yield values[start:stop]


def build_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Build a list array from flat values and the length of each list."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_list_array(lists: pa.ChunkedArray) -> list[np.ndarray]:
    """Split a list column into one NumPy array per row."""
    end_offsets = np.cumsum(pc.list_value_length(lists).to_numpy())
    return np.split(pc.list_flatten(lists).to_numpy(), end_offsets[:-1])


def _release_memory() -> None:
    """Release unused memory, which allocators otherwise retain in workers reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
