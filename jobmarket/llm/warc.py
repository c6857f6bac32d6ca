"""Write web pages to WARC archives with payload deduplication, and read the payloads back.

Tasks write archives directly, so the folder must be on storage accessible to both Spark and Arrow:
a shared mount, HDFS, S3 or GCS. Each task attempt uses unique file names. Only archives listed in
the manifest, which Spark commits, are valid, so failed or retried tasks add no duplicates.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket import __version__
from jobmarket.llm.tasks import Batches, apply_arrow_udf, map_batches
from jobmarket.llm.warc_records import (
    build_header_block,
    pack_record,
    resolve_location,
    unpack_record,
)
from jobmarket.operators.joins import broadcast_if_small
from jobmarket.sources import storage
from jobmarket.sources.tables import table_path, write_table

EPOCH = datetime.fromtimestamp(0, UTC)
ROWS_PER_CHUNK = 256
UNKNOWN_URL = "about:blank"
UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f<>]")
# WARC 1.1 profile for a revisit record whose payload is identical to another record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 256 * 2**20,
    compression_level: int = 4,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    time_column: str | None = None,
) -> DataFrame:
    """Write one record per row into a new folder, and return its manifest: ``(archive, records)``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes
    a ``response`` record and the others become ``revisit`` records. Null ids sort last, and
    duplicate rows are written as is. Null HTML becomes an empty payload, a null URL becomes
    ``about:blank``, and a missing timestamp defaults to the Unix epoch. Other columns are ignored.
    """
    spark = pages.sparkSession
    payload = F.coalesce(pages[html_column], F.lit("")).cast("binary")
    micros = F.unix_micros(pages[time_column]) if time_column else F.lit(None)
    hashed_pages = pages.select(
        F.struct(
            pages[id_column].cast("long").alias("id"),
            F.coalesce(micros, F.lit(0)).alias("micros"),
            F.coalesce(pages[url_column], F.lit(UNKNOWN_URL)).alias("url"),
        ).alias("page"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    originals = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(F.struct(F.isnull("page.id"), "page"))["page"].alias("original"),
            F.count("*"),
        )
        .toDF("digest", "original", "pages")
        .where(F.col("pages") > 1)
        .drop("pages")
    )
    is_revisit = ~F.col("page.id").eqNullSafe(F.col("original.id"))
    records = hashed_pages.join(
        broadcast_if_small(originals), "digest", "left"
    ).withColumn("original", F.when(is_revisit, F.col("original")))
    storage.make_folder(spark, folder)
    write = partial(
        _write_partition,
        storage.qualify_path(spark, folder),
        archive_bytes,
        compression_level,
    )
    manifest = map_batches(records, write, "archive string, records long")
    return write_table(manifest, folder, "manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "manifest"))


def fetch_payloads(captures: DataFrame, index: DataFrame) -> DataFrame:
    """Add a ``payload`` column to a subset of the capture index, reading only the needed records.

    Revisits resolve to the payload of a response with the same digest, or null if none is indexed.
    """
    payload_locations = (
        index.where(F.col("record_type") != "revisit")
        .groupBy("payload_digest")
        .agg(F.min(F.struct("archive", "offset", "length")).alias("payload"))
        .join(captures.select("payload_digest").distinct(), "payload_digest")
    )
    return (
        captures.drop("payload")
        .join(broadcast_if_small(payload_locations), "payload_digest", "left")
        .sortWithinPartitions("payload")
        .withColumn("payload", apply_arrow_udf(_read_payloads, "binary", "payload"))
    )


def _write_partition(
    folder: str, archive_bytes: int, level: int, batches: Batches
) -> Batches:
    file_system, path = resolve_location(folder)
    members = (
        pack_record(*_build_page_record(**row), level) for row in _iter_rows(batches)
    )
    for first_member in members:
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        with file_system.open_output_stream(
            f"{path}/{name}", None, buffer_size=2**20
        ) as archive:
            archive.write(pack_record(*_build_warcinfo_record(name), level))
            for member in chain([first_member], members):
                archive.write(member)
                n_records += 1
                if archive.tell() >= archive_bytes:
                    break
        yield pa.record_batch({"archive": [f"{folder}/{name}"], "records": [n_records]})


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_CHUNK):
            yield from batch.slice(start, ROWS_PER_CHUNK).to_pylist()


def _build_page_record(
    page: dict, payload: bytes, digest: str, original: dict | None
) -> tuple[dict, bytes]:
    record_id, url, date = _get_record_identifiers(page, digest)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": url,
        "WARC-Date": date,
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = build_header_block("HTTP/1.1 200 OK", http_headers)
    if not original:
        return headers, block + payload
    record_id, url, date = _get_record_identifiers(original, digest)
    return (
        headers
        | {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": url,
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["id"],
        },
        block,
    )


def _get_record_identifiers(page: dict, digest: str) -> tuple[str, str, str]:
    """Return a page's record id, URL and date.

    These are deterministic, so a revisit can derive them for the response it refers to.
    """
    url = UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), page["url"])
    date = _format_warc_date(EPOCH + timedelta(microseconds=page["micros"]))
    record_key = f"{url} {date} {page['id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>", url, date


def _build_warcinfo_record(filename: str) -> tuple[dict, bytes]:
    return (
        {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Date": _format_warc_date(datetime.now(UTC)),
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        },
        f"software: jobmarket/{__version__}\r\nformat: WARC File Format 1.1\r\n".encode(),
    )


def _format_warc_date(timestamp: datetime) -> str:
    return timestamp.isoformat().replace("+00:00", "Z")


def _read_payloads(places: pa.Array) -> pa.Array:
    payloads = []
    for location, entries in groupby(
        places.to_pylist(), lambda entry: entry and entry["archive"]
    ):
        if location is None:
            payloads.extend(None for _ in entries)
            continue
        file_system, path = resolve_location(location)
        with file_system.open_input_file(path) as archive:
            members = (
                archive.read_at(entry["length"], entry["offset"]) for entry in entries
            )
            payloads.extend(unpack_record(member).http().block for member in members)
    return pa.array(payloads, pa.binary())
