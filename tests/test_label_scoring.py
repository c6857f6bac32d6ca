"""Tests that scoring with many labels matches a reference naive Bayes implementation."""

import math
import random
from collections import Counter
from functools import partial
from pathlib import Path

from jobmarket.models import classifiers
from tests.builders import make_df, collect_sorted

EXAMPLES_SCHEMA = "id LONG, split STRING, label STRING, terms ARRAY<STRING>"


def random_rows(n_rows: int, n_labels: int, n_terms: int) -> list[tuple]:
    rng = random.Random(0)
    vocabulary = [f"term {i}" for i in range(40)]
    return [
        (
            i,
            "train",
            f"label {rng.randrange(n_labels)}",
            rng.sample(vocabulary, n_terms),
        )
        for i in range(n_rows)
    ]


def test_predictions_match_reference_naive_bayes(spark, monkeypatch):
    monkeypatch.setattr(classifiers, "SCORES_AT_ONCE", 40)
    train = random_rows(90, n_labels=30, n_terms=3)
    test_terms = [[], ["unseen"], *([f"term {i}", "unseen"] for i in range(40))]
    rows = train + [
        (100 + i, "test", None, terms) for i, terms in enumerate(test_terms)
    ]
    label_counts = Counter(label for _, _, label, _ in train)
    pair_counts = Counter(
        (label, term) for _, _, label, terms in train for term in terms
    )
    term_counts = Counter(term for _, term in pair_counts.elements())
    weight = classifiers.OWN_SHARE
    score_unit = classifiers.SCORE_UNIT

    def score(terms: list[str], label: str) -> int:
        seen = (term for term in terms if term in term_counts)
        lifts = (
            pair_counts[label, t] / (3 * label_counts[label]) / (term_counts[t] / 270)
            for t in seen
        )
        factors = [
            label_counts[label],
            *(1 + lift * weight / (1 - weight) for lift in lifts),
        ]
        return sum(math.floor(math.log(factor) / score_unit) for factor in factors)

    expected = [
        (id, max(sorted(label_counts), key=partial(score, terms)))
        for id, _, _, terms in rows
    ]
    predicted = classifiers.predict_labels(
        make_df(spark, EXAMPLES_SCHEMA, rows), "label", "predicted"
    )
    assert collect_sorted(predicted, "id", "predicted") == expected
