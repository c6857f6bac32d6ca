"""Tests for CSV exports. Malformed values are synthetic."""

import codecs
import csv
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from jobmarket.schemas import COMPANIES, DATE, LONG, TEXT, build_struct
from jobmarket.sources import storage
from jobmarket.sources.csv_files import BYTE_ORDER_MARK, read_csv, write_csv
from tests.builders import make_df, collect_sorted
from tests.comparison import to_row_multiset

SPECIAL_CHARS = ["a", "Я", ",", '"', "\\", "\n", "\r", " ", "#", "\0", BYTE_ORDER_MARK]
VALUES = [
    "".join(parts) for n in (0, 1, 2, 3) for parts in product(SPECIAL_CHARS, repeat=n)
]
VALUES += [None, "NA", "null", "\\N", "\N{GRINNING FACE}", "long " * 20_000]


def test_round_trip_preserves_strings_except_empty_becomes_null(spark, tmp_path):
    path = tmp_path / "companies.csv"
    rows = [(n, value, value) for n, value in enumerate(VALUES)]
    assert write_csv(make_df(spark, COMPANIES, rows), str(path), files=3) == len(rows)

    result = read_csv(spark, str(path), COMPANIES.schema)
    assert to_row_multiset(result) == Counter(
        (n, value or None, value or None) for n, value, _ in rows
    )

    stdlib_rows = []
    for part in path.glob("part-*"):
        assert part.read_bytes().startswith(codecs.BOM_UTF8 + b"id,name,website\n")
        with part.open(encoding="utf-8-sig", newline="") as csv_file:
            stdlib_rows += [
                (int(row["id"]), row["name"]) for row in csv.DictReader(csv_file)
            ]
    assert sorted(stdlib_rows) == [(n, value or "") for n, value, _ in rows]


def test_reads_spreadsheet_csv_with_bom_and_crlf(spark, tmp_path):
    path = tmp_path / "saved.csv"
    path.write_bytes(codecs.BOM_UTF8 + b"id,day,note\r\n1,soon,NA\r\n2,,\r\n")
    df = read_csv(spark, str(path), build_struct(id=LONG, day=DATE, note=TEXT))
    assert collect_sorted(df) == [(1, None, "NA"), (2, None, None)]


def test_empty_export_overwrites_previous_export(spark, tmp_path):
    path = str(tmp_path / "companies.csv")
    write_csv(make_df(spark, COMPANIES, [(1, "Acme", None)]), path)
    assert write_csv(make_df(spark, COMPANIES, []), path) == 0
    assert read_csv(spark, path, COMPANIES.schema).collect() == []
    archived_parts = tmp_path.glob(
        "companies.csv/_history/changes/*/replaced/part-*.csv"
    )
    assert any("Acme" in part.read_text() for part in archived_parts)


def test_failed_export_preserves_previous_export(spark, tmp_path):
    path = str(tmp_path / "companies.csv")
    df = make_df(spark, COMPANIES, [(1, "Acme", None)])
    write_csv(df, path)
    failing_df = df.repartition(2).withColumn(
        "name", F.raise_error(F.col("name")).cast("string")
    )
    with pytest.raises(Exception, match="Acme"):
        write_csv(failing_df, path)
    assert collect_sorted(read_csv(spark, path, COMPANIES.schema)) == [
        (1, "Acme", None)
    ]


def test_export_after_interrupted_commit_leaves_no_stale_rows(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "companies.csv")
    original_move = storage.move

    def fail_on_archive(spark, source, target):
        if "/replaced/" in target:
            raise OSError("stopped")
        original_move(spark, source, target)

    write_csv(make_df(spark, COMPANIES, [(1, "First", None)]), path)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(storage, "move", fail_on_archive)
        write_csv(make_df(spark, COMPANIES, [(2, "Second", None)]), path)
    write_csv(make_df(spark, COMPANIES, [(3, "Third", None)]), path)
    assert collect_sorted(read_csv(spark, path, COMPANIES.schema)) == [
        (3, "Third", None)
    ]


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(make_df(spark, COMPANIES, []), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"
