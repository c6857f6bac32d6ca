import gzip
import hashlib
import io
from itertools import chain

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobmarket.llm import queries
from jobmarket.llm.capture_index import build_index, get_capture_history, url_key
from jobmarket.llm.loser_tree import merge_runs
from jobmarket.llm.warc import fetch_payloads, read_manifest, write_archives
from jobmarket.llm.warc_records import pack_record, scan_records
from tests.builders import timestamp_at, make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    random_text,
    with_conflicting_columns,
    write_tables,
)


def sha256_hex(html: str) -> str:
    return hashlib.sha256(html.encode()).hexdigest()


@given(st.lists(st.lists(st.integers(0, 30)).map(sorted), max_size=12))
def test_loser_tree_merges_runs_in_sorted_order(runs):
    assert list(merge_runs(runs)) == sorted(chain(*runs))


@pytest.mark.parametrize(
    ("url", "key"),
    [
        (
            "https://me@WWW.Jobs.Example.com:443/A?b=2&a=1#top",
            "com,example,jobs)/a?a=1&b=2",
        ),
        ("http://example.com:8080", "com,example:8080)/"),
        ("http://[broken", "http://[broken"),
        ("about:blank", "about:blank"),
    ],
)
def test_url_key_canonicalization(url, key):
    assert url_key(url) == key


def test_deduplicates_payloads_of_at_least_100_bytes(spark, tmp_path):
    long_html, short_html = "é" * 50, "x" * 99
    pages = [
        (7, "u", long_html),
        (3, "v", long_html),
        (5, None, long_html),
        (1, "u", short_html),
        (2, "u", short_html),
    ]
    result = queries.warc_round_trip(
        spark, write_tables(tmp_path, pages=[*pages, (9, "", None)])
    )
    assert collect_sorted(result.drop("url_key")) == [
        (1, 99, sha256_hex(short_html), "response", None),
        (2, 99, sha256_hex(short_html), "response", None),
        (3, 100, sha256_hex(long_html), "response", None),
        (5, 100, sha256_hex(long_html), "revisit", 3),
        (7, 100, sha256_hex(long_html), "revisit", 3),
        (9, 0, sha256_hex(""), "response", None),
    ]


def test_edge_case_pages_round_trip_byte_for_byte(spark, tmp_path):
    # The URL and the last page contain WARC syntax to check that they cannot inject headers or records.
    url = "http://a.example/\r\nWARC-Type: revisit ü"
    injection_payload = "\r\n\r\nWARC/1.1\r\n\r\n" * 9
    rows = [
        (page_id, url, html)
        for page_id, html in enumerate([*EDGE_CASE_TEXTS * 2, injection_payload])
    ]
    rows = [(None, None, injection_payload), *rows, rows[-1]]
    archive_dir = str(tmp_path / "with space")
    write_archives(
        with_conflicting_columns(make_df(spark, SCHEMAS["pages"], rows)), archive_dir
    )
    index_df = build_index(read_manifest(spark, archive_dir), archive_dir)
    payloads = collect_sorted(fetch_payloads(index_df, index_df), "page_id", "payload")
    assert payloads == [(page_id, (html or "").encode()) for page_id, _, html in rows]
    revisits = collect_sorted(
        index_df.where(F.col("record_type") == "revisit"), "page_id", "refers_to"
    )
    assert revisits == [(None, 18), (15, 6), (16, 7), (17, 8)]


def test_index_is_sorted_across_shards_and_splits_hot_key(spark, tmp_path):
    def make_url(page_id: int) -> str:
        return (
            f"http://site{page_id % 17}.example/{page_id}"
            if page_id % 2
            else "http://hot.example/"
        )

    rows = [
        (n, make_url(n), random_text(n, 20), timestamp_at(seconds=n * 37 % 600 / 2))
        for n in range(600)
    ]
    pages_df = make_df(spark, SCHEMAS["pages"] + ", seen timestamp", rows).repartition(
        3
    )
    manifest_df = write_archives(
        pages_df, str(tmp_path), archive_bytes=20_000, time_column="seen"
    )
    # Simulate a partial file left by a failed task attempt.
    (tmp_path / "pages-lost.warc.gz").write_bytes(b"\x1f\x8b")
    index_df = build_index(manifest_df, str(tmp_path), captures_per_shard=50)

    assert manifest_df.count() > 6
    first_archive = gzip.open(
        manifest_df.first()["archive"].removeprefix("file:")
    ).read()
    assert first_archive.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    shards = [
        pq.read_table(file) for file in sorted(tmp_path.glob("index.parquet/part-*"))
    ]
    keys = [
        (row["url_key"], row["captured_at"])
        for shard in shards
        for row in shard.to_pylist()
    ]
    assert len(keys) == 600 and keys == sorted(keys) and max(map(len, shards)) < 100
    history = [
        row["page_id"]
        for row in get_capture_history(index_df, "https://www.HOT.example").collect()
    ]
    assert history == sorted(range(0, 600, 2), key=lambda page_id: page_id * 37 % 600)


def test_truncated_archive_raises():
    record = pack_record({"WARC-Type": "resource"}, b"content", 1)
    assert [parsed.block for *_, parsed in scan_records(io.BytesIO(record * 2))] == [
        b"content"
    ] * 2
    with pytest.raises(ValueError, match="ends inside"):
        list(scan_records(io.BytesIO(record + record[:-3])))
