from collections import Counter, defaultdict

import pytest

from jobmarket.llm import mixing, queries
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, read_rows, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


@pytest.mark.parametrize(
    ("share", "targets"),
    [(1.0, [0, 30, 0, 360, 610]), (0.03, [0, 10, 0, 10, 10]), (9, None)],
)
def test_redistributes_excess_until_no_source_exceeds_cap(spark, share, targets):
    source_rows = [(0, 5.0), (10, 1.0), (70, None), (120, 1.0), (800, 1.0)]
    allocated_df = mixing.allocate_targets(
        make_df(spark, "source_size long, weight double", source_rows), share, 3
    )
    actual = [target for _, _, target in collect_sorted(allocated_df)]
    assert actual == pytest.approx(targets or [0, 30, 0, 360, 2400])


def test_assigns_cyclic_weights_in_code_point_order(spark):
    sources = make_df(
        spark, "source string", [("b",), (None,), ("Z",), ("é",), ("a",), ("b",)]
    )
    weights = mixing.assign_cyclic_weights(sources, (1, 2, 3))
    assert collect_sorted(weights) == [
        (None, 2),
        ("Z", 1),
        ("a", 2),
        ("b", 3),
        ("é", 1),
    ]


def test_sampled_size_per_source_is_within_half_a_document_of_target(spark, small_dir):
    documents = {row["doc_id"]: row for row in read_rows(small_dir, "documents")}
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, small_dir).collect():
        assert row["size"] == len(documents[row["doc_id"]]["text"].encode().split())
        rows_by_source[documents[row["doc_id"]]["source"]].append(row)
    assert sum(map(len, rows_by_source.values())) == len(documents)

    target_weight_ratios = set()
    for source_index, (_, rows) in enumerate(sorted(rows_by_source.items())):
        sizes, target = [row["size"] for row in rows], rows[0]["target"]
        assert rows[0]["source_size"] == sum(sizes)
        assert abs(sum(row["taken"] for row in rows) - target) <= max(sizes) / 2
        assert all(abs(row["repeats"] - target / sum(sizes)) < 1 for row in rows)
        assert target <= 3 * sum(sizes)
        if target < 3 * sum(sizes):
            target_weight_ratios.add(round(target / (source_index % 3 + 1), 6))
    assert len(target_weight_ratios) == 1
    sources = [rows[0] for rows in rows_by_source.values()]
    totals = [
        sum(source[name] for source in sources) for name in ("target", "source_size")
    ]
    assert totals[0] == pytest.approx(totals[1])


def test_sample_depends_on_seed_but_not_partitioning(spark, many_partitions):
    rows = [(n, "large" if n >= 10 else None, "two words") for n in range(200)]
    documents = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    weights = make_df(spark, "source string, weight int", [("large", 1), (None, 1)])

    def get_sample_counts(n_partitions: int, seed: int) -> Counter:
        size = mixing.word_count("text")
        mixed_df = mixing.apply_mix_plan(
            mixing.plan_mix(
                documents.repartition(n_partitions), weights, size, seed=seed
            )
        )
        assert mixed_df.columns == documents.columns
        return Counter(doc_id for (doc_id,) in collect_sorted(mixed_df, "doc_id"))

    baseline = get_sample_counts(1, seed=0)
    assert baseline == get_sample_counts(7, seed=0) != get_sample_counts(1, seed=1)
    assert [baseline[doc_id] for doc_id in range(10)] == [
        3
    ] * 10 and baseline.total() == 200


def test_plan_mix_handles_edge_case_rows(spark):
    rows = [(doc_id, "odd", text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "few", "a b"),
        (20, "few", "c"),
        (20, "few", "c"),
        (30, "empty", None),
    ]
    documents = make_df(spark, DOCUMENTS_SCHEMA, [*rows, (40, "unweighted", "a")])
    weights = make_df(
        spark, "source string, weight int", [("odd", 1), ("few", 1), ("empty", 1)]
    )
    plan = mixing.plan_mix(documents, weights, mixing.word_count("text"))
    repeats = collect_sorted(plan, "row.doc_id", "repeats")
    assert [repeats[0], *repeats[-4:]] == [
        (None, 3),
        (20, 3),
        (20, 3),
        (30, 0),
        (40, 0),
    ]
    assert dict(repeats)[len(EDGE_CASE_TEXTS) - 1] == 1
