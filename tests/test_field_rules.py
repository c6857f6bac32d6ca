"""Tests for posting cleaning rules against hand-computed values and Python's string functions."""

import re
import sys
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobmarket.functions import fields, text
from jobmarket.ingest.postings import clean_batch, preview, get_invalid_postings
from jobmarket.schemas import POSTINGS
from tests.builders import make_df, posting, collect_sorted
from tests.odd_tables import HOMOGLYPH_EXCEL, NBSP


@pytest.fixture(scope="module")
def applied(spark):
    def apply_rule(rule, values) -> dict:
        df = make_df(spark, "value STRING", [(value,) for value in values])
        return dict(df.select("value", rule(F.col("value"))).collect())

    return apply_rule


def test_whitespace_matches_python_isspace(spark):
    expected = {code for code in range(sys.maxunicode) if chr(code).isspace()}
    characters = make_df(
        spark, "code INT, c STRING", [(code, chr(code)) for code in range(0xD800)]
    )
    for is_blank in (text.strip("c") == "", text.clean_text("c").isNull()):
        assert {row.code for row in characters.where(is_blank).collect()} == expected


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.text(f"aZЯİΣ \t\n{NBSP}\x1f–—()[];", max_size=12), min_size=60, max_size=60
    )
)
def test_text_rules_match_python_reference(applied, values):
    def extract_position(value):
        title = " ".join(value.split())
        return re.sub(r"\(.*?\)|\[.*?\]", "", title).strip() or title or None

    assert applied(text.clean_text, values) == {
        v: " ".join(v.split()) or None for v in values
    }
    assert applied(fields.skill_name, values) == {
        v: re.sub("[–—]", "-", v.strip().lower()) for v in values
    }
    assert applied(lambda col: fields.position(text.clean_text(col)), values) == {
        v: extract_position(v) for v in values
    }


def test_position_strips_bracketed_text_non_greedily(applied):
    expected = {
        "Junior Analyst (Tashkent)": "Junior Analyst",
        "BI [remote] Developer": "BI  Developer",
        "A (b (c) d)": "A  d)",
        "Analyst (open": "Analyst (open",
        "(intern)": "(intern)",
        None: None,
    }
    assert applied(fields.position, expected) == expected


def test_country_and_city_use_first_two_comma_separated_parts(applied):
    expected = {
        None: ("Uzbekistan", ""),
        " Tashkent ": ("Uzbekistan", "Tashkent"),
        "A, B  b, C": ("A", "B  b"),
        ",B": ("", "B"),
        "A,": ("A", ""),
    }
    assert (
        applied(lambda name: F.struct(*fields.split_country_and_city(name)), expected)
        == expected
    )


def test_publish_date_parses_iso_prefix_without_time_zone_conversion(applied):
    expected = {
        "2025-09-02T01:30:00+0500": date(2025, 9, 2),
        "2024-02-29": date(2024, 2, 29),
        "2025-02-29": None,
        "2025-9-2T01": None,
        " 2025-09-02": None,
        "0000-01-01": None,
        "2025": None,
        "": None,
    }
    assert applied(fields.publish_date, expected) == expected


def test_only_russian_letters_count_as_untranslated(applied):
    expected = {
        HOMOGLYPH_EXCEL: True,
        "Ё": True,
        "excel": False,
        "ўқ": False,
        None: None,
    }
    assert applied(text.has_russian_letter, expected) == expected


@pytest.mark.parametrize(
    ("roles", "specializations", "category"),
    [
        ([{"name": " Data  Analyst"}, {"name": "Second"}], None, "Data Analyst"),
        ([{"name": None}], [{"profarea_name": "Older"}], None),
        ([], [{"profarea_name": "", "name": "X"}], "X"),
        (None, [{"profarea_name": " ", "name": "X"}], None),
        (None, [], None),
    ],
)
def test_category_prefers_roles_over_specializations(
    spark, roles, specializations, category
):
    document = posting(
        1, "1", professional_roles=roles, specializations=specializations
    )
    assert (
        clean_batch(make_df(spark, POSTINGS, [document])).first().category == category
    )


def test_skills_text_preserves_order_and_duplicates(spark):
    rows = [posting(1, "1", skills=["SQL", "R", " sql ", " ", None]), posting(2, "2")]
    batch = clean_batch(make_df(spark, POSTINGS, rows))
    assert collect_sorted(batch, "h_id", "skills") == [(1, "sql;r;sql"), (2, "")]


def test_deduplicates_by_numeric_id_keeping_lowest_seq(spark):
    rows = [
        posting(9, "7", "Later"),
        posting(3, "007", "First"),
        posting(1, "7\n", "Unusable"),
    ]
    postings = make_df(spark, POSTINGS, rows + rows)
    assert collect_sorted(clean_batch(postings), "h_id", "title") == [(7, "First")]
    assert collect_sorted(get_invalid_postings(postings).distinct(), "seq") == [(1,)]


def test_preview_is_in_arrival_order_and_skips_later_versions(spark):
    rows = [
        posting(seq, id)
        for seq, id in [(8, "1"), (2, "5"), (3, "5"), (6, "3"), (4, "9")]
    ]
    preview_rows = preview(make_df(spark, POSTINGS, rows), n=3).collect()
    assert [(row.seq, row.h_id) for row in preview_rows] == [(2, 5), (4, 9), (6, 3)]
