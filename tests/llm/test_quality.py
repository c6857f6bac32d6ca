import zlib

import numpy as np

from jobmarket.llm import queries
from jobmarket.llm.quality import text_statistics, train_classifier
from jobmarket.llm.rule_ensemble import evaluate_rule, fit_rules
from tests.builders import make_df, collect_sorted
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_rows,
    with_conflicting_columns,
    write_tables,
)

LABELS_SCHEMA = "doc_id long, quality int"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_sparse_rule_ensemble_learns_conjunction_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 3000))))
    true_labels = (features["a"] > 0.5) & (features["b"] <= 0.4)
    model = fit_rules(features, (true_labels ^ (rng.random(3000) < 0.05)).astype(float))
    weighted_sum = sum(
        weight * evaluate_rule(rule, features) for rule, weight in model.weights.items()
    )
    assert np.mean((model.intercept + weighted_sum > 0) == true_labels) > 0.99
    assert len(model.weights) < 30
    assert {"a", "b"} <= set(str(model).splitlines()[1].split())


def test_computes_text_statistics(spark):
    [stats] = (
        make_documents_df(spark, ["Go go go, 42!\nend\nend"])
        .select(text_statistics("text"))
        .first()
    )
    assert stats.asDict() == {
        "words": 6,
        "chars_per_word": 21 / 6,
        "words_per_line": 2,
        "short_word_share": 1,
        "repeated_word_share": 1 / 6,
        "repeated_line_share": 1 / 3,
        "closed_line_share": 1 / 3,
        "capital_share": 1 / 21,
        "digit_share": 2 / 21,
        "symbol_share": 1 / 21,
        "stops_per_word": 0,
        "commas_per_word": 1 / 6,
    }


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    result = queries.quality_scores(spark, medium_dir)
    assert not {"Exchange", "ArrowEvalPython"} & set(get_physical_plan(result).split())
    scores = collect_sorted(result)
    labels = read_rows(medium_dir, "labels")
    assert all(held_out == is_held_out(doc_id) for doc_id, held_out, _, _ in scores)
    predictions = {
        doc_id: prediction for doc_id, held_out, _, prediction in scores if held_out
    }
    for quality in (0, 1):
        doc_ids = [row["doc_id"] for row in labels if row["quality"] == quality]
        assert (
            np.mean(
                [
                    predictions[doc_id] == quality
                    for doc_id in doc_ids
                    if doc_id in predictions
                ]
            )
            > 0.75
        )

    for row in labels:
        row["quality"] ^= is_held_out(row["doc_id"])
    flipped_labels_dir = write_tables(
        tmp_path, documents=read_rows(medium_dir, "documents"), labels=labels
    )
    assert collect_sorted(queries.quality_scores(spark, flipped_labels_dir)) == scores


def test_handles_edge_case_rows_and_labels_with_capped_training_sample(spark):
    high_quality_texts = [random_text(seed, 50) + "." for seed in range(40)]
    texts = [
        *high_quality_texts,
        *(text.upper().replace(" ", "!! ") for text in high_quality_texts),
        *EDGE_CASE_TEXTS,
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, texts))
    label_rows = [(doc_id, int(doc_id < 40)) for doc_id in range(80)]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [*label_rows, *label_rows[:5], (0, 0), (1, None), (None, 1), (999, 0)],
    )
    classifier = train_classifier(
        documents_df.union(documents_df),
        with_conflicting_columns(labels_df),
        max_training_rows=50,
    )
    scores = [
        score
        for _, score in collect_sorted(
            documents_df.select("doc_id", classifier.score("text"))
        )
    ]
    assert min(scores[:40]) > 0.5 > max(scores[40:80])
    assert all(0 <= score <= 1 for score in scores)
    assert scores[80] == scores[81]


def test_score_is_constant_with_fewer_than_two_classes(spark):
    documents_df = make_documents_df(spark, ["a", None])
    for label_rows, expected in (([], 0.5), ([(0, 1), (1, 1)], 0.75)):
        classifier = train_classifier(
            documents_df, make_df(spark, LABELS_SCHEMA, label_rows)
        )
        assert np.allclose(
            collect_sorted(documents_df.select(classifier.score("text"))), expected
        )
