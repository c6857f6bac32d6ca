import hashlib
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jobmarket.llm import queries
from jobmarket.llm.bpe import BytePairCodec, MergeTable
from jobmarket.llm.word_memo import WordTokenCache, get_tokenizer_path
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    jumble,
    make_documents_df,
    read_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def merges(path) -> MergeTable:
    model = json.loads(Path(path).read_bytes())["model"]
    return MergeTable(model["vocab"], model["merges"])


def encode_with_reference(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None)
@given(word=st.text("aaeinst.=", max_size=200))
def test_scan_and_heap_merges_match_reference(library, merges, word):
    char_ids = [library.token_to_id(char) for char in word]
    expected = [token.id for token in library.model.tokenize(word)]
    assert merges.by_scan(list(char_ids)) == merges.by_heap(list(char_ids)) == expected


def test_cache_eviction_does_not_change_token_ids(library):
    cache = WordTokenCache(
        lambda words: [encode_with_reference(library, word) for word in words],
        max_bytes=300,
    )
    for batch in range(30):
        texts = [jumble(20 * batch + i) for i in range(20)]
        encoded = cache.encode(pa.array(["cut off", *texts])[1:])
        assert encoded.to_pylist() == [
            encode_with_reference(library, text) for text in texts
        ]
        assert cache.words.nbytes <= 300


def test_edge_case_texts_match_reference_and_round_trip(spark, path, library):
    codec = BytePairCodec(path)
    texts = [*EDGE_CASE_TEXTS * 2, *map(jumble, range(1000))]
    encoded_df = with_conflicting_columns(make_documents_df(spark, texts)).withColumn(
        "ids", codec.encode("text")
    )
    assert collect_sorted(encoded_df.select("doc_id", "ids", codec.decode("ids"))) == [
        (doc_id, encode_with_reference(library, text), text or "")
        for doc_id, text in enumerate(texts)
    ]


def test_decoding_arbitrary_ids_matches_reference(spark, path, library):
    rng = random.Random(2)
    id_lists = [
        [rng.randrange(limit) for _ in range(30)] for limit in (256, 60_000) * 50
    ]
    df = make_df(
        spark,
        "n long, ids array<int>",
        list(enumerate([*id_lists, None, [None, -1, 64]])),
    )
    decoded = collect_sorted(df.select("n", BytePairCodec(path).decode("ids")))
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert decoded == list(enumerate([*expected, "", "a"]))


def test_sample_document_digests_match_reference(spark, small_dir, library):
    def compute_digests(text: str) -> tuple:
        ids = np.array(encode_with_reference(library, text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        (row["doc_id"], *compute_digests(row["text"]))
        for row in read_rows(small_dir, "documents")
    ]
    assert collect_sorted(queries.bpe_round_trip(spark, small_dir)) == sorted(expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(get_tokenizer_path(queries.WORD_TOKENIZER))
