from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobmarket.llm.fingerprints import Fingerprinter, estimate_similarity
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)


def test_collision_rate_approximates_generalized_jaccard_similarity(spark):
    text = random_text(1, 300, vocabulary=80)
    pairs = [
        ("a " * 9 + "b", "a " + "b " * 9),
        ("a " * 100, "A " * 25),
        (text, apply_random_edits(text, 1, 60)),
        (text, random_text(2, 150, vocabulary=80)),
        (text, text),
        ("a b c", "d e f"),
    ]
    fingerprinter = Fingerprinter(samples=4096)
    df = make_df(spark, "one string, other string", pairs)
    similarity = estimate_similarity(F.col("a"), F.col("b"))
    fingerprints_df = df.withColumns(
        {"a": fingerprinter.of_text("one"), "b": fingerprinter.of_text("other")}
    )
    for left, right, actual in fingerprints_df.select(
        "one", "other", similarity
    ).collect():
        a = Counter(left.lower().split())
        b = Counter(right.lower().split())
        assert actual == pytest.approx((a & b).total() / (a | b).total(), abs=0.025)


def test_fingerprint_depends_only_on_full_text(spark):
    fingerprinter = Fingerprinter()
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + " tail" * 9000]
    df = with_conflicting_columns(make_documents_df(spark, texts * 2)).repartition(5)
    scalar_results = [
        fingerprint
        for _, fingerprint in collect_sorted(
            df.select("doc_id", fingerprinter.of_text("text"))
        )
    ]
    arrays_df = make_df(spark, "texts array<string>", [(None,), (texts,)])
    [(null_result,), (array_result,)] = collect_sorted(
        arrays_df.select(fingerprinter.of_each("texts"))
    )
    assert null_result == [] and scalar_results == array_result * 2
    assert array_result[:3] == [bytes(256)] * 3
    assert len(set(array_result[2:])) == len(texts) - 2


def test_empty_input_returns_no_fingerprints(spark):
    assert (
        make_documents_df(spark, []).select(Fingerprinter().of_text("text")).collect()
        == []
    )
