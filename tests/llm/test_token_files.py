import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobmarket.llm import queries
from jobmarket.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)
from jobmarket.llm.word_memo import get_tokenizer_path
from tests.builders import make_df, collect_sorted
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    jumble,
    make_documents_df,
    random_text,
    read_rows,
    with_conflicting_columns,
)


def expected_token_stream(rows: list[tuple], tokenizer_name: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    sequences = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in rows
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    return [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, sequences)
    ]


@pytest.mark.parametrize("by_word", [True, False])
def test_edge_case_rows_round_trip_as_contiguous_token_stream(spark, tmp_path, by_word):
    rows = [(None, "no id"), (-(2**62), "a"), *enumerate(EDGE_CASE_TEXTS)]
    rows += [(99, "a"), (99, "a"), (99, "b")]
    rows += [(seed, jumble(seed)) for seed in range(100, 2000)]
    documents_df = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows[::-1])
    )
    write_token_files(
        documents_df,
        str(tmp_path),
        get_tokenizer_path(queries.WORD_TOKENIZER),
        1,
        by_word,
    )
    expected = expected_token_stream(rows, queries.WORD_TOKENIZER)
    assert collect_sorted(read_token_files(spark, str(tmp_path))) == expected

    stream = [token for *_, ids in expected for token in ids]
    for start, stop in ((2, 40), (len(stream) - 9, len(stream) + 5), (10**9, 10**10)):
        slices = collect_sorted(
            read_token_range(spark, str(tmp_path), start, stop), "start", "ids"
        )
        assert [token for _, ids in slices for token in ids] == stream[start:stop]


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_supports_predicate_pushdown_and_column_pruning(
    spark, tmp_path, encoding, stored_as
):
    documents_df = make_documents_df(
        spark, (random_text(seed, 100) for seed in range(600))
    )
    layout = TokenFileLayout(encoding, row_group_bytes=40_000, page_bytes=8_000)
    tokenizer_path = get_tokenizer_path(queries.BYTE_TOKENIZER)
    write_token_files(
        documents_df, str(tmp_path), tokenizer_path, 50256, True, layout, shards=2
    )

    footers = [
        pq.read_metadata(file)
        for file in sorted(tmp_path.glob("tokens.parquet/part-*"))
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert len(footers) == 2 and len(row_groups) > 4
    assert all(stored_as in group.column(3).encodings for group in row_groups)
    assert all(
        group.column(0).has_column_index and group.column(3).has_offset_index
        for group in row_groups
    )
    bounds = [
        getattr(group.column(0).statistics, stat)
        for group in row_groups
        for stat in ("min", "max")
    ]
    assert bounds == sorted(bounds)

    plan = get_physical_plan(
        read_token_files(spark, str(tmp_path)).where(F.col("doc_id") == 7).drop("ids")
    )
    assert "EqualTo(doc_id,7)" in plan and "ids:array" not in plan


def test_checksums_match_reference_on_sample_documents(spark, small_dir):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")
    )
    assert collect_sorted(queries.token_file_round_trip(spark, small_dir)) == [
        (*metadata, zlib.crc32(np.array(ids, "<u4")))
        for *metadata, ids in expected_token_stream(rows, queries.WORD_TOKENIZER)
    ]
