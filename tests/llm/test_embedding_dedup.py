from itertools import product

import numpy as np
import pytest

from jobmarket.llm import links
from jobmarket.llm.cap_filters import (
    NUM_SUBSPACES,
    CapFilters,
    ProductCode,
    unit_vectors,
)
from jobmarket.llm.embedding_dedup import find_near_duplicate_vectors
from jobmarket.llm.vector_sketches import STRIDE, may_be_similar, compute_sketches
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    SCHEMAS,
    find_connected_components,
    spy_on_unresolved_counts,
    with_conflicting_columns,
)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = unit_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_list_decoding_returns_exactly_the_filters_above_threshold():
    code = ProductCode(words=5, seed=(1, 2))
    threshold = 1.6
    vectors = unit_vectors(np.random.default_rng(0).standard_normal((200, 64)))
    subspace_scores = code.part_scores(vectors)
    scores = np.column_stack(
        [
            sum(
                subspace_scores[subspace, :, codeword]
                for subspace, codeword in enumerate(codewords)
            )
            for codewords in product(range(code.words), repeat=NUM_SUBSPACES)
        ]
    )
    expected_mask = scores >= np.minimum(scores.max(axis=1, keepdims=True), threshold)
    assert sorted(zip(*code.decode(vectors, threshold))) == sorted(
        zip(*np.nonzero(expected_mask))
    )


@pytest.mark.parametrize(
    ("dimensions", "words"), [(3, 4), (64, 5), (64, 40), (384, 10)]
)
def test_filters_have_high_recall_and_low_fanout_at_threshold(dimensions, words):
    rng = np.random.default_rng(5)
    filters = CapFilters()
    left = unit_vectors(rng.standard_normal((2000, dimensions)))
    right = make_vectors_at_cosine(left, filters.min_cosine, rng)
    left_matches, right_matches = (
        set(zip(*filters.passed_by(side, words))) for side in (left, right)
    )
    assert len({row for row, _ in left_matches & right_matches}) >= 0.99 * len(left)
    assert len(left_matches) < 50 * len(left)


@pytest.mark.parametrize("dimensions", [5, 64, 385])
@pytest.mark.parametrize("cosine", [0.5, 0.98, 0.99999])
def test_sketches_have_no_false_negatives_at_threshold(dimensions, cosine):
    rng, n_pairs = np.random.default_rng(3), 500
    # Worst case: the vectors differ only in the coordinates stored in the sketch.
    vectors = np.zeros((2 * n_pairs, dimensions))
    base_vectors = unit_vectors(
        rng.standard_normal(vectors[:n_pairs, ::STRIDE].shape) ** 3
    )
    vectors[:, ::STRIDE] = np.concatenate(
        [base_vectors, make_vectors_at_cosine(base_vectors, cosine, rng)]
    )
    assert (
        may_be_similar(compute_sketches(vectors), dimensions, cosine)
        .diagonal(n_pairs)
        .all()
    )


def test_only_vectors_with_similar_sketches_are_bucketed(spark, monkeypatch):
    rng = np.random.default_rng(4)
    bucketed_ids = set()
    original_find_links = links.Linker.find_links

    def find_links_spy(linker, bucketed_df, compare):
        bucketed_ids.update(
            vec_id for (vec_id,) in bucketed_df.select("member.id").collect()
        )
        return original_find_links(linker, bucketed_df, compare)

    monkeypatch.setattr(links.Linker, "find_links", find_links_spy)
    base_vectors = unit_vectors(rng.standard_normal((500, 64)))
    vectors = np.concatenate(
        [make_vectors_at_cosine(base_vectors[:10], 0.99, rng), base_vectors]
    )
    df = make_df(spark, SCHEMAS["embeddings"], list(enumerate(vectors.tolist())))
    result = find_near_duplicate_vectors(df).where("n_links > 0")
    assert collect_sorted(result, "vec_id", "component_id") == [
        (n, n % 10) for n in range(20)
    ]
    assert bucketed_ids == set(range(20))


def test_no_false_positives_and_high_recall_with_dense_cluster(spark, many_partitions):
    rng = np.random.default_rng(1)
    base_vectors = unit_vectors(rng.standard_normal((600, 64)))
    cluster_cosines = rng.uniform(0.985, 0.9999, (300, 1))
    cluster = make_vectors_at_cosine(
        np.repeat(base_vectors[:1], 300, axis=0), cluster_cosines, rng
    )
    near = make_vectors_at_cosine(base_vectors[:100], 0.985, rng)
    far = make_vectors_at_cosine(base_vectors[100:200], 0.979, rng)
    vectors = np.concatenate(
        [base_vectors, near, far, cluster, base_vectors[:20], 3 * base_vectors[:20]]
    ).astype(np.float32)
    labels = np.arange(len(vectors)) % 2
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))

    cosines = unit_vectors(vectors) @ unit_vectors(vectors).T
    adjacency = np.triu((cosines >= 0.98) & (labels[:, None] == labels), 1)
    components = find_connected_components(
        range(len(rows)), np.argwhere(adjacency).tolist()
    )
    result = find_near_duplicate_vectors(
        make_df(spark, SCHEMAS["embeddings"], rows),
        group_column="label",
        block_members=64,
    )
    actual = collect_sorted(result)
    assert [(vec_id, root, is_kept) for vec_id, _, root, is_kept in actual] == [
        (vec_id, root, vec_id == root) for vec_id, (root, _) in components.items()
    ]
    assert all(n_links <= components[vec_id][1] for vec_id, n_links, _, _ in actual)
    assert (
        sum(n_links for _, n_links, _, _ in actual)
        >= CapFilters().recall * 2 * adjacency.sum()
    )


def test_counts_dense_cluster_links_without_all_pairs_comparison(spark, monkeypatch):
    rng = np.random.default_rng(2)
    unresolved_counts = spy_on_unresolved_counts(monkeypatch)
    cluster = make_vectors_at_cosine(
        np.repeat(unit_vectors(rng.random((1, 64))), 500, axis=0), 0.999, rng
    )
    df = make_df(spark, SCHEMAS["embeddings"], list(enumerate(cluster.tolist())))
    result = find_near_duplicate_vectors(df, block_members=64)
    assert set(collect_sorted(result, "n_links", "component_id")) == {(499, 0)}
    assert max(unresolved_counts, default=0) <= 64


def test_invalid_vectors_have_no_links_and_repeated_rows_are_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    isolated_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 10)
    ]
    isolated_rows += [
        (30, [1.0, 2.0], None),
        (31, [1.0, 2.0], None),
        (32, [1.0, 2.0, 0.0], 1),
    ]
    isolated_rows += [(33, [1.0, 2.0], 2)]
    linked_rows = [(1, [1.0, 2.0], 1), (2, [1e30, 2e30], 1), (3, [1e-30, 2e-30], 1)]
    df = make_df(
        spark,
        SCHEMAS["embeddings"],
        [(None, [1.0, 2.0], 1), *linked_rows, linked_rows[2], *isolated_rows],
    )
    assert collect_sorted(
        find_near_duplicate_vectors(with_conflicting_columns(df), group_column="label")
    ) == [
        (None, 0, None, True),
        (1, 3, 1, True),
        *[(vec_id, 3, 1, False) for vec_id in (2, 3, 3)],
        *[(vec_id, 0, vec_id, True) for vec_id, _, _ in isolated_rows],
    ]
