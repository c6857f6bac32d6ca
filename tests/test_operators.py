"""Test the generic operators against brute-force results on random data with skew and nulls."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql import functions as F

from jobmarket.operators.as_of import join_as_of
from jobmarket.operators.components import connected_components
from jobmarket.operators.dictionaries import (
    InlineDictionary,
    TableDictionary,
    load_dictionaries,
)
from jobmarket.operators.median import medians
from jobmarket.operators.ordering import (
    PARTITION_ID_COLUMN,
    number_rows,
    with_running_total,
    range_partition_with_index,
)
from jobmarket.operators.pairs import frequent_pairs
from jobmarket.operators.versions import build_version_history
from jobmarket.schemas import DICTIONARIES
from tests.builders import make_df, collect_sorted
from tests.comparison import to_row_multiset

pytestmark = pytest.mark.usefixtures("many_partitions")

GROUPED_SCHEMA = "kind STRING, place BIGINT, value BIGINT"


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture
def groups(rng) -> dict[str | None, list[tuple]]:
    """Return ``GROUPED_SCHEMA`` rows grouped by ``kind`` and sorted by ``place``."""
    rows_by_kind = defaultdict(list)
    for place in sorted(rng.sample(range(-(10**12), 10**12), 600)):
        kind = rng.choice(
            ["crowded"] * 6 + [None, "", "a", f"rare {rng.randrange(40)}"]
        )
        rows_by_kind[kind].append((kind, place, rng.randrange(50)))
    return rows_by_kind


@pytest.fixture
def grouped(spark, rng, groups):
    rows = [row for group in groups.values() for row in group]
    rng.shuffle(rows)
    return make_df(spark, GROUPED_SCHEMA, rows)


def test_range_partitioning_splits_skewed_group(grouped):
    partitioned_df = range_partition_with_index(grouped, ["kind", "place"])
    assert (
        partitioned_df.where("kind = 'crowded'")
        .select(PARTITION_ID_COLUMN)
        .distinct()
        .count()
        >= 4
    )


def test_global_row_numbering(grouped):
    numbered_rows = number_rows(grouped, [F.desc("value"), "place"], "n").collect()
    numbered_rows.sort(key=lambda row: (-row.value, row.place))
    assert [row.n for row in numbered_rows] == list(range(1, 601))


def test_row_numbering_within_groups(grouped, groups):
    expected = [
        (*row, n) for group in groups.values() for n, row in enumerate(group, start=1)
    ]
    numbered_df = with_running_total(
        grouped, F.lit(1), ["place"], within=["kind"]
    ).drop("total")
    assert to_row_multiset(numbered_df) == Counter(expected)


def test_running_totals_within_groups(grouped, groups):
    expected = [
        (*row, running_total, sum(value for *_, value in group))
        for group in groups.values()
        for row, running_total in zip(group, accumulate(value for *_, value in group))
    ]
    assert to_row_multiset(
        with_running_total(grouped, "value", ["place"], ["kind"])
    ) == Counter(expected)


def test_medians_ignore_nulls_and_average_middle_values(grouped, groups):
    expected = []
    for kind, group in groups.items():
        values = [value for *_, value in group if value >= 10]
        stats = (
            [min(values), statistics.median(values), max(values)]
            if values
            else [None] * 3
        )
        expected.append((kind, len(group), len(values), *stats))
    with_nulls_df = grouped.withColumn(
        "value", F.when(F.col("value") >= 10, F.col("value"))
    )
    assert to_row_multiset(medians(with_nulls_df, "value", by=["kind"])) == Counter(
        expected
    )


@pytest.mark.parametrize("max_rows_per_window", [10_000, 30, 0])
def test_version_history_is_independent_of_window_size(spark, rng, max_rows_per_window):
    states_by_key = {1: ["a", None], 2: ["steady"], 3: ["a"] * 20 + ["b"]}
    keys = [rng.choice([1, 1, 2, 2, 3, rng.randrange(4, 60)]) for _ in range(600)]
    rows = [
        (key, seq, rng.choice(states_by_key.get(key, ["a", None])))
        for seq, key in enumerate(keys)
    ]

    expected = []
    for key in set(keys):
        key_rows = [row for row in rows if row[0] == key]
        runs = [
            (state, [seq for _, seq, _ in run])
            for state, run in groupby(key_rows, lambda r: r[2])
        ]
        end_seqs = [seqs[0] for _, seqs in runs[1:]] + [None]
        for version, ((state, seqs), end_seq) in enumerate(
            zip(runs, end_seqs), start=1
        ):
            expected.append((key, version, state, seqs[0], end_seq, len(seqs)))

    observations_df = make_df(
        spark, "id BIGINT, seq BIGINT, title STRING", rows + rng.sample(rows, 80)
    )
    history_df = build_version_history(
        observations_df, "id", "seq", ["title"], max_rows_per_window
    )
    assert to_row_multiset(history_df) == Counter(expected)


def test_connected_components_on_chain_star_and_random_graphs(spark, rng):
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((399, leaf) for leaf in range(300, 400)),
        *((rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(70)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )

    edges_df = make_df(spark, "one INT, other INT", [*edges, (1, None)])
    assert collect_sorted(connected_components(edges_df)) == expected


@pytest.mark.parametrize(
    ("min_count", "max_short_basket"), [(3, 100), (3, 4), (3, 1), (1, 4)]
)
def test_frequent_pair_counts_are_exact_for_long_baskets(
    spark, rng, min_count, max_short_basket
):
    baskets = [rng.sample(range(12), rng.randrange(5)) for _ in range(80)]
    baskets += [rng.sample(range(40), rng.randrange(5, 25)) for _ in range(8)] + [
        range(60)
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    n_nonempty = sum(map(bool, baskets))
    expected = sorted(
        (*pair, n, n_nonempty) for pair, n in pair_counts.items() if n >= min_count
    )

    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = make_df(spark, "basket BIGINT, item BIGINT", rows)
    assert (
        collect_sorted(frequent_pairs(basket_items_df, min_count, max_short_basket))
        == expected
    )


def test_as_of_join_matches_latest_quote_with_unbounded_lookback(spark, rng):
    def date_at(offset_days):
        return date(2023, 1, 1) + timedelta(offset_days)

    quotes = [("daily", date_at(n)) for n in rng.sample(range(100, 400), 200)]
    quotes += [("seldom", date_at(n)) for n in (-4000, 250)]
    rows = [
        (rng.choice(["daily", "seldom", "unquoted", None]), date_at(n))
        for n in range(0, 900, 2)
    ]
    rows.append(("daily", None))
    expected = [
        (
            key,
            as_of,
            max(
                (q for k, q in quotes if k == key and as_of and q <= as_of),
                default=None,
            ),
        )
        for key, as_of in rows
    ]
    joined_df = join_as_of(
        make_df(spark, "code STRING, day DATE", rows),
        make_df(spark, "code STRING, since DATE", quotes),
        "code",
        "day",
        "since",
    )
    assert to_row_multiset(joined_df) == Counter(expected)


@pytest.mark.parametrize(
    ("max_inline", "kind"), [(4, InlineDictionary), (3, TableDictionary)]
)
def test_inline_and_table_dictionaries_apply_mapping_once(spark, max_inline, kind):
    entries = [
        ("d", "a", "b"),
        ("d", "b", "a"),
        ("d", "", "empty"),
        ("another", "c", "wrong"),
    ]
    dictionaries = load_dictionaries(
        make_df(spark, DICTIONARIES, entries), ["d", "absent"], max_inline
    )
    dictionary = dictionaries["d"]
    assert isinstance(dictionary, kind)

    df = make_df(spark, "id INT, v STRING", list(enumerate(["a", "A", "", "c", None])))

    def collect_values(result_df):
        return [value for _, value in collect_sorted(result_df, "id", "v")]

    assert collect_values(dictionary.translate(df, "v")) == [
        "b",
        "A",
        "empty",
        "c",
        None,
    ]
    assert collect_values(dictionary.translate(df, "v", default="?")) == [
        "b",
        "?",
        "empty",
        "?",
        "?",
    ]
    assert collect_values(dictionary.keep_listed(df, "v")) == ["a", ""]
    assert collect_values(dictionaries["absent"].keep_listed(df, "v")) == []

    arrays_df = make_df(
        spark,
        "id INT, v ARRAY<STRING>",
        [(1, ["c", "b", "a", "b"]), (2, []), (3, None)],
    )
    assert collect_values(dictionary.translate_list(arrays_df, "v", "id")) == [
        ["c", "a", "b", "a"],
        [],
        None,
    ]
