"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re

from pyspark.sql import functions as F

from jobmarket.llm import queries
from jobmarket.llm.identifiers import KINDS, find_identifiers
from jobmarket.llm.pii import DisclosurePolicy, sanitize
from jobmarket.llm.spans import format_spans
from tests.builders import make_df, collect_sorted
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_rows,
    with_conflicting_columns,
)


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    luhn_values = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(match)))
    )
    return (
        12 <= len(extract_digits(match)) <= 19
        and sum(sum(divmod(v, 10)) for v in luhn_values) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text: str) -> str:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return ",".join(
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    )


def sanitize_texts(spark, texts, **policy_kwargs) -> list[str]:
    result = sanitize(
        with_conflicting_columns(make_documents_df(spark, texts)),
        DisclosurePolicy(**policy_kwargs),
    )
    return [text for _, text in collect_sorted(result, "row.doc_id", "sanitized")]


def test_identifiers_match_reference_regexes(spark):
    fragments = [
        *" .-+@_(🙂é\n",
        "a",
        "a@b.c",
        "1",
        "255.",
        "256.",
        "0007.",
        "1.2.3.4",
        "+1 (555) 01",
    ]
    fragments += ["4111 1111 1111 1111", "000000", "99999999999."]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    spans_df = make_documents_df(spark, texts).select(
        "doc_id", format_spans(find_identifiers(F.col("text")))
    )
    expected = [find_reference_spans(text) for text in texts]
    assert collect_sorted(spans_df) == list(enumerate(expected))
    assert all(",".join(expected).count(kind) > 100 for kind in KINDS)


def test_redacts_identifiers_and_quasi_identifiers(spark):
    filler = " ".join(["write to the office at noon"] * 3)
    clean_texts = [filler] * 40 + ["Jones is at the office"] * 20
    texts = [
        f"write to Zorblat Jones at zj@mail.example {filler} ZORBLAT, Quux",
        "the xylophonist at 77b ZJ@mail.example +1 (555) 010-0199",
    ]
    assert sanitize_texts(spark, texts + clean_texts) == [
        f"write to [NAME] Jones at [EMAIL] {filler} [NAME], [NAME]",
        "the [REMOVED] at [NUMBER] [EMAIL] [PHONE]",
        *clean_texts,
    ]


def test_redacts_quasi_identifier_at_any_distance_from_identifier(spark):
    filler = " ".join(["write to the office at noon"] * 3)
    texts = [f"Zorblat zj@mail.example {filler}"] * 9 + [
        f"Zorblat {filler} zj@mail.example"
    ]
    clean_texts = [f"Zorblat {filler}", *[filler] * 500]
    assert sanitize_texts(spark, texts + clean_texts) == [
        *[f"[NAME] [EMAIL] {filler}"] * 9,
        f"[NAME] {filler} [EMAIL]",
        *clean_texts,
    ]


def test_counts_cooccurrence_regardless_of_term_position(spark):
    filler = " ".join(["write to the office at noon"] * 3)
    near_text = f"Zorblat zj@mail.example {filler} Quux"
    far_text = f"Zorblat Quux {filler} zj@mail.example"
    assert sanitize_texts(spark, [near_text] * 2 + [far_text] * 8 + [filler] * 100) == [
        *[f"[NAME] [EMAIL] {filler} [NAME]"] * 2,
        *[f"[NAME] [NAME] {filler} [EMAIL]"] * 8,
        *[filler] * 100,
    ]


def test_duplicate_texts_count_once_toward_min_documents(spark):
    texts = ["Lund Once a@b.example"] * 2 + ["Lund a@b.example"] + ["other"] * 20
    assert sanitize_texts(spark, texts, min_documents=2)[:3] == [
        *["[NAME] Once [EMAIL]"] * 2,
        "[NAME] [EMAIL]",
    ]


def test_redacted_terms_match_brute_force_scoring(spark):
    rng = random.Random(0)
    addresses = [f"p{i}@mail.example" for i in range(25)]
    texts = []
    for _ in range(400):
        owners = rng.sample(range(25), rng.choice([0, 0, 0, 1, 2]))
        words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(30)]
        words += [addresses[owner] for owner in owners]
        words += [
            f"p{owner}" for owner in [*owners, rng.randrange(200)] if rng.randrange(2)
        ]
        texts.append(" ".join(rng.sample(words, len(words))))
    texts += texts[:40]
    inverted_index = {}
    for doc_id, text in enumerate(texts):
        for word in [*text.split(), *re.findall(r"\w+", text)]:
            inverted_index.setdefault(word, set()).add(doc_id)

    def compute_information_share(term: str, address: str) -> float:
        prior = len(inverted_index[address]) / len(texts)
        posterior = len(inverted_index[term] & inverted_index[address]) / len(
            inverted_index[term]
        )
        return math.log(posterior / prior) / -math.log(prior)

    def redact_word(word: str, words: list[str]) -> str:
        if word in addresses:
            return "[EMAIL]"
        should_redact = any(
            compute_information_share(word, token) > 0.7
            for token in words
            if token in addresses
        )
        return "[NUMBER]" if should_redact else word

    expected = [
        " ".join(redact_word(word, text.split()) for word in text.split())
        for text in texts
    ]
    assert sanitize_texts(spark, texts, max_share=0.7) == expected


def test_threshold_is_fraction_of_identifier_self_information(spark):
    # The address occurs in 2 of 64 texts: 5 bits of self-information. Its PMI is 4 bits with Lund, 3 with Oslo.
    pii_texts = ["Lund Oslo a@b.example", "Lund Oslo Once a@b.example"]
    clean_texts = ["Lund Oslo"] * 2 + ["Oslo"] * 4 + ["other"] * 56
    assert sanitize_texts(
        spark, pii_texts + clean_texts, max_share=0.7, min_documents=2
    ) == [
        "[NAME] Oslo [EMAIL]",
        "[NAME] Oslo Once [EMAIL]",
        *clean_texts,
    ]


def test_handles_edge_cases_overlapping_spans_and_many_identifiers(spark):
    many_emails = "".join(f"🙂 p{i}@mail.example;" for i in range(5000))
    pii_texts = [many_emails, "10.0.0.1@mail.example", "10.0.0.1@mail.example"]
    assert sanitize_texts(spark, [*EDGE_CASE_TEXTS, *pii_texts]) == [
        *EDGE_CASE_TEXTS,
        "🙂 [EMAIL];" * 5000,
        "[EMAIL]",
        "[EMAIL]",
    ]


def test_sanitizes_single_row_with_null_id(spark):
    result = sanitize(
        make_df(spark, "doc_id long, text string", [(None, "at 10.0.0.1")])
    )
    assert collect_sorted(result, "row.doc_id", "sanitized") == [(None, "at [IP]")]


def test_pii_report_matches_reference_on_sample_documents(spark, medium_dir):
    result = queries.personal_data(spark, medium_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    texts_by_id = {
        row["doc_id"]: row["text"] for row in read_rows(medium_dir, "documents")
    }
    report = result.collect()
    assert len(report) == len(texts_by_id) and any(
        "term:" in row["spans"] for row in report
    )
    for row in report:
        reference_spans = find_reference_spans(texts_by_id[row["doc_id"]])
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            reference_spans.count(kind) for kind in KINDS
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(reference_spans.encode()).hexdigest()
        )
        assert (
            ",".join(span for span in row["spans"].split(",") if "term" not in span)
            == reference_spans
        )
        assert reference_spans or not row["spans"]
