import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobmarket.llm import queries
from jobmarket.llm.ngram_join import drop_near_duplicates, jaccard_join
from jobmarket.llm.queries_sql import NGRAM_JACCARD_JOIN_SQL
from jobmarket.llm.set_trie import Sets, build_trie, match_similar_sets
from jobmarket.llm.shingles import SimilarityConfig
from tests.builders import make_df, collect_sorted
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    apply_random_edits,
    make_documents_df,
    random_text,
    spy_on_unresolved_counts,
    with_conflicting_columns,
)


def cluster_by_brute_force(
    texts: list[str | None], similarity: SimilarityConfig = SimilarityConfig()
) -> list[tuple]:
    def extract_shingles(text: str) -> set[tuple]:
        words = re.findall(
            r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
        )
        starts = range(max(len(words) - similarity.width + 1, bool(words)))
        return {tuple(words[start : start + similarity.width]) for start in starts}

    shingle_sets = [extract_shingles(text or "") for text in texts]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a
        and b
        and (overlap := len(a & b))
        >= similarity.threshold * (len(a) + len(b) - overlap)
    ]
    components = find_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingles), *components[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def as_sets(sets: list[set[int]]) -> Sets:
    elements = [np.array(sorted(values), np.int64) for values in sets]
    return Sets(elements, np.array([len(values) for values in sets]))


SETS_STRATEGY = st.lists(
    st.builds(
        lambda length, changes: set(range(length)) ^ changes | {200},
        st.sampled_from([3, 60, 64, 150]),
        st.sets(st.integers(0, 160), max_size=12),
    ),
    min_size=1,
    max_size=8,
)


@settings(deadline=None)
@given(
    SETS_STRATEGY,
    SETS_STRATEGY,
    st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(9, 10), Fraction(1)]),
)
def test_trie_search_matches_brute_force(indexed_sets, probe_sets, threshold):
    expected = [
        [len(a & b) >= threshold * len(a | b) for b in probe_sets] for a in indexed_sets
    ]
    assert (
        match_similar_sets(
            as_sets(indexed_sets), as_sets(probe_sets), threshold
        ).tolist()
        == expected
    )


def test_sets_with_common_prefix_share_trie_edge():
    root = build_trie(as_sets([{1, 2, 3, 4}, {1, 2}, {1, 2, 5}]))
    assert (root.edge.tolist(), root.ends, root.smallest, root.longest_rest) == (
        [1, 2],
        [1],
        2,
        2,
    )
    assert sorted(child.edge.tolist() for child in root.children) == [[3, 4], [5]]


def test_sample_documents_match_sql(spark, medium_dir):
    result = queries.ngram_jaccard_join(spark, medium_dir)
    assert "n_links" in result.columns
    assert_matches_sql(result, NGRAM_JACCARD_JOIN_SQL, medium_dir)


def test_join_matches_brute_force_on_clusters_chains_and_edge_cases(
    spark, many_partitions
):
    base_text = random_text(1, 120)
    shared_prefix = random_text(2, 90)
    chain_words = random_text(3, 400).split()
    near_duplicates = [
        apply_random_edits(base_text, seed, seed % 4) for seed in range(60)
    ]
    prefixed_texts = [
        f"{shared_prefix} {random_text(seed, seed % 30)}" for seed in range(10, 50)
    ]
    chain = [
        " ".join(chain_words[start : start + 104]) for start in range(200, -1, -10)
    ]
    threshold_cases = [
        " ".join(random_text(4, 104).split()[:length]) for length in (104, 84, 67)
    ]
    short_texts = [
        "a b c",
        "A\tb  C",
        "a b",
        "É b c",
        "é b c",
        "a b c d e",
        "a b c d e a b c d e",
    ]
    texts = [
        *near_duplicates,
        *prefixed_texts,
        *chain,
        *threshold_cases,
        *short_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts.append(apply_random_edits(EDGE_CASE_TEXTS[-1], 5, 100))
    random.Random(0).shuffle(texts)
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts)
    ).repartition(3)
    expected = cluster_by_brute_force(texts)
    assert (
        collect_sorted(jaccard_join(documents_df, count_links=True, block_members=16))
        == expected
    )
    assert collect_sorted(jaccard_join(documents_df, block_members=8)) == [
        row[:3] for row in expected
    ]


def test_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    base_text = random_text(1, 200)
    unresolved_counts = spy_on_unresolved_counts(monkeypatch)
    cluster_df = make_documents_df(
        spark, (apply_random_edits(base_text, seed, 1) for seed in range(400))
    )
    assert set(
        collect_sorted(jaccard_join(cluster_df, block_members=32), "component_id")
    ) == {(0,)}
    assert max(unresolved_counts, default=0) <= 32


def test_counts_cluster_core_links_without_pairwise_comparison(spark, monkeypatch):
    base_text = random_text(1, 200)
    unresolved_counts = spy_on_unresolved_counts(monkeypatch)
    core_texts = [apply_random_edits(base_text, seed, 1) for seed in range(300)]
    border_texts = [
        apply_random_edits(base_text, seed, 3 + seed % 4) for seed in range(300, 320)
    ]
    texts = [*core_texts, *border_texts, *core_texts[:5], *border_texts[:5]]
    result = jaccard_join(
        make_documents_df(spark, texts), count_links=True, block_members=32
    )
    assert collect_sorted(result) == cluster_by_brute_force(texts)
    assert max(unresolved_counts) <= len(border_texts)


def test_custom_config_matches_brute_force_on_small_vocabulary(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    texts = [random_text(seed, 3 + seed % 25, vocabulary=5) for seed in range(150)]
    similarity = SimilarityConfig(width=2, threshold=Fraction(3, 5))
    result = jaccard_join(
        make_documents_df(spark, texts), similarity, count_links=True, block_members=32
    )
    assert collect_sorted(result) == cluster_by_brute_force(texts, similarity)


def test_drop_near_duplicates_handles_null_and_duplicate_ids(spark):
    text = random_text(1, 200)
    other_text = random_text(2, 200)
    expected = [
        (None, text),
        (1, text),
        (3, other_text),
        (4, None),
        (5, None),
        (6, ""),
        (7, ""),
    ]
    rows = [
        *expected,
        (1, text),
        (2, apply_random_edits(text, 1, 1)),
        (2, text),
        (8, other_text),
    ]
    documents_df = with_conflicting_columns(
        make_df(spark, "text string, doc_id long", [row[::-1] for row in rows])
    )
    result = drop_near_duplicates(documents_df)
    assert result.columns == documents_df.columns
    assert collect_sorted(result, "doc_id", "text") == expected


def test_rejects_zero_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=Fraction(0))
