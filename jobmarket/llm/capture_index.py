"""Index the captures in WARC archives by URL key and timestamp using an external merge sort.

Each archive is read once to produce sorted runs. A sample of the captures is used to
range-partition the keys into equal-sized shards. Each shard receives its sorted chunk of every run
and merges the chunks with a loser tree. The sort key ends with the record's archive and offset, so
even a single URL's history can be split across shards.
"""

import hashlib
import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import partial
from itertools import batched, groupby
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from jobmarket.llm.loser_tree import merge_runs
from jobmarket.llm.tasks import Batches, build_list_array, map_batches
from jobmarket.llm.warc import EPOCH
from jobmarket.llm.warc_records import Record, resolve_location, scan_records
from jobmarket.operators.partitions import get_shuffle_partitions, repartition_by_key
from jobmarket.sources.storage import staged
from jobmarket.sources.tables import write_table

CAPTURE_SCHEMA = pa.schema(
    {
        "url_key": pa.string(),
        "captured_at": pa.int64(),
        "record_id": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
    }
)
# These columns form a unique, non-null sort key, so captures can be compared as plain tuples.
SORT_COLUMNS = CAPTURE_SCHEMA.names[:5]
RUN_SCHEMA = CAPTURE_SCHEMA.append(pa.field("run", pa.int64()))
RUN_CHUNK_SCHEMA = pa.schema(
    {"shard": pa.int32(), "captures": pa.list_(pa.struct(CAPTURE_SCHEMA))}
)

CAPTURE_TYPES = ("response", "resource", "revisit")
CAPTURES_PER_RUN = 100_000
CAPTURES_PER_SHARD = 250_000
CAPTURE_BATCH_SIZE = 512
SAMPLES_PER_SHARD = 20
DEFAULT_PORTS = {"http": 80, "https": 443}


def build_index(
    archives_df: DataFrame,
    output_dir: str,
    captures_per_shard: int = CAPTURES_PER_SHARD,
) -> DataFrame:
    """Build and return an index of the files whose full paths are in the ``archive`` column.

    The index is written to ``index.parquet`` in ``output_dir``. Rows are sorted by ``url_key`` and
    ``captured_at`` within and across files (in file name order), so each URL's history is
    contiguous. Payload size and digest are computed from the stored payload, or read from the
    headers for revisits. Non-capture records are skipped, and a corrupt archive fails the job.
    """
    locations_df = repartition_by_key(
        archives_df.select("archive").dropna(), "archive"
    ).distinct()
    with staged(
        archives_df.sparkSession,
        _map_arrow_batches(locations_df, _generate_sorted_runs, RUN_SCHEMA),
    ) as runs_df:
        n_captures = runs_df.count()
        n_shards = max(
            get_shuffle_partitions(runs_df), math.ceil(n_captures / captures_per_shard)
        )
        bounds = _compute_shard_bounds(runs_df, n_captures, n_shards)
        chunks_df = _map_arrow_batches(
            runs_df, partial(_split_runs_by_shard, bounds), RUN_CHUNK_SCHEMA
        )
        merged_df = _map_arrow_batches(
            chunks_df.repartitionById(n_shards, "shard"), _merge_shard, CAPTURE_SCHEMA
        )
        index_df = merged_df.withColumn(
            "captured_at", F.timestamp_micros("captured_at")
        )
        return write_table(index_df, output_dir, "index")


def get_capture_history(index_df: DataFrame, url: str) -> DataFrame:
    """Return captures matching the URL's canonical key, oldest first, skipping unrelated files."""
    return index_df.where(F.col("url_key") == url_key(url)).orderBy(*SORT_COLUMNS)


def url_key(url: str) -> str:
    """Return a SURT-style key that sorts pages by site, such as ``com,example)/jobs?a=1&b=2``.

    Case, scheme, user info, ``www``, default port, fragment and query parameter order are ignored.
    URLs that have no host or cannot be parsed are returned unchanged.
    """
    try:
        parts = urlsplit(url.lower())
        port = (
            ""
            if parts.port in (None, DEFAULT_PORTS.get(parts.scheme))
            else f":{parts.port}"
        )
    except ValueError:
        return url
    if not parts.hostname:
        return url
    host = ",".join(reversed(re.sub(r"^www\d*\.", "", parts.hostname).split(".")))
    query = "?" + "&".join(sorted(parts.query.split("&"))) if parts.query else ""
    return f"{host}{port}){parts.path or '/'}{query}"


def _map_arrow_batches(df: DataFrame, func, schema: pa.Schema) -> DataFrame:
    return map_batches(df, func, from_arrow_schema(schema))


def _generate_sorted_runs(batches: Batches) -> Batches:
    for batch in batches:
        for location in batch["archive"].to_pylist():
            for run_id, run in enumerate(
                batched(_read_captures(location), CAPTURES_PER_RUN)
            ):
                yield _to_record_batch(
                    [(*capture, run_id) for capture in sorted(run)], RUN_SCHEMA
                )


def _read_captures(location: str) -> Iterator[tuple]:
    file_system, path = resolve_location(location)
    with file_system.open_input_stream(path, None, buffer_size=2**22) as archive:
        for offset, length, record in scan_records(archive):
            if record.headers["warc-type"] in CAPTURE_TYPES:
                yield _parse_capture(record, location, offset, length)


def _parse_capture(record: Record, location: str, offset: int, length: int) -> tuple:
    def parse_optional_int(text: str | None) -> int | None:
        return int(text) if text else None

    headers, http = record.headers, record.http()
    url = headers["warc-target-uri"].strip("<>")
    if headers["warc-type"] == "revisit":
        size = parse_optional_int(http.headers.get("content-length"))
        digest = headers.get("warc-payload-digest", "").removeprefix("sha256:") or None
    else:
        size = len(http.block)
        digest = hashlib.sha256(http.block).hexdigest()
    return (
        url_key(url),
        (datetime.fromisoformat(headers["warc-date"]) - EPOCH)
        // timedelta(microseconds=1),
        headers["warc-record-id"],
        location,
        offset,
        length,
        url,
        headers["warc-type"],
        size,
        digest,
        parse_optional_int(headers.get("warc-page-id")),
        parse_optional_int(headers.get("warc-refers-to-page-id")),
    )


def _compute_shard_bounds(
    runs_df: DataFrame, n_captures: int, n_shards: int
) -> list[tuple]:
    """Return the lower bound of every shard except the first, without collecting the sample."""
    stride = max(1, n_captures // (n_shards * SAMPLES_PER_SHARD))
    min_keys_df = (
        runs_df.where(F.xxhash64("archive", "offset") % stride == 0)
        .select(F.struct(*SORT_COLUMNS).alias("key"))
        .repartitionByRange(n_shards, "key")
        .groupBy(F.spark_partition_id())
        .agg(F.min("key").alias("key"))
    )
    return sorted(tuple(row["key"]) for row in min_keys_df.collect())[1:]


def _split_runs_by_shard(bounds: list[tuple], batches: Batches) -> Batches:
    """Pack consecutive captures of a run and shard into one row so a shuffle keeps their order."""
    for batch in batches:
        shard_ids = (
            bisect_right(bounds, key)
            for key in _iter_tuples(batch.select(SORT_COLUMNS))
        )
        chunk_keys = zip(shard_ids, _iter_tuples(batch.select(["archive", "run"])))
        chunks = [
            (shard, len(list(group))) for (shard, _), group in groupby(chunk_keys)
        ]
        captures = (
            batch.select(CAPTURE_SCHEMA.names).cast(CAPTURE_SCHEMA).to_struct_array()
        )
        capture_lists = build_list_array(captures, [length for _, length in chunks])
        yield pa.record_batch(
            [[shard for shard, _ in chunks], capture_lists], schema=RUN_CHUNK_SCHEMA
        )


def _merge_shard(batches: Batches) -> Batches:
    chunks = [
        _iter_tuples(pa.RecordBatch.from_struct_array(chunk.values))
        for batch in batches
        for chunk in batch["captures"]
    ]
    for captures in batched(merge_runs(chunks), CAPTURE_BATCH_SIZE):
        yield _to_record_batch(captures, CAPTURE_SCHEMA)


def _iter_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    for start in range(0, len(batch), CAPTURE_BATCH_SIZE):
        yield from zip(*batch.slice(start, CAPTURE_BATCH_SIZE).to_pydict().values())


def _to_record_batch(
    rows: list[tuple] | tuple[tuple, ...], schema: pa.Schema
) -> pa.RecordBatch:
    return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)
