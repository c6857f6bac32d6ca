"""Small test corpora. All texts, addresses and credentials are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobmarket.llm.links import Linker
from tests.builders import arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünïcödé \xa0ТЕКСТ  ΟΔΟΣ İ 漢字\u3000 🙂🙂 e\u0301 \x00\x1c end ",
    "it's  they'll \n\n 12,345.6 <|endoftext|>  <|endoftext|>   x",
    "x" * 50_000,
    "7" * 50_000,
    " ".join(f"w{i % 9973}" for i in range(60_000)),
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    *"id row size digest member copies bucket rank count label score ids offset shard".split(),
    *"spans term entity draw weight target repeats page payload stays rows group vector".split(),
    "odd.name",
]


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def jumble(seed: int) -> str:
    """Generate a short random string of characters that tokenizers treat specially."""
    fragments = [
        *" \n\t\xa0\u2003\u3000\x85\x1c'sÉé1!.,-яΣİJ\u030c🙂\u0558",
        "  ",
        " the",
        "ll",
    ]
    rng = random.Random(seed)
    return "".join(rng.choices([*fragments, "<|endoftext|>"], k=rng.randrange(30)))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for edit_index in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit_index}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.select("*", *extra_columns)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_tables(folder: Path, **rows: Sequence[dict | tuple]) -> str:
    """Write the four corpus tables as Parquet files. Unspecified tables are empty."""
    for name, ddl in SCHEMAS.items():
        table = arrow_table(StructType.fromDDL(ddl), rows.get(name, []))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def find_connected_components(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to (minimum ID in its connected component, node degree)."""
    neighbours = {node: set() for node in ids}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack.extend(neighbours[node])
    return {node: (roots[node], len(neighbours[node])) for node in ids}


def spy_on_unresolved_counts(monkeypatch) -> list[int]:
    """Record how many members of each bucket still require all-pairs comparison."""
    counts = []
    original_find_links = Linker.find_links

    def find_links_spy(linker: Linker, bucketed_df: DataFrame, compare) -> DataFrame:
        unresolved_counts_df = (
            bucketed_df.where(~F.col("settled")).groupBy(linker.bucket).count()
        )
        counts.extend(row["count"] for row in unresolved_counts_df.collect())
        return original_find_links(linker, bucketed_df, compare)

    monkeypatch.setattr(Linker, "find_links", find_links_spy)
    return counts
