import re

import pytest

import corpus_pipeline
from jobmarket.catalog import get_module_queries
from jobmarket.llm import queries
from jobmarket.llm.bpe import BytePairCodec
from jobmarket.llm.word_memo import get_tokenizer_path
from jobmarket.sources.tables import write_table
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_rows,
    with_conflicting_columns,
    write_tables,
)


def test_pipeline_applies_every_stage(spark, small_dir, tmp_path):
    documents = read_rows(small_dir, "documents")
    labels = read_rows(small_dir, "labels")
    high_quality_ids = {row["doc_id"] for row in labels if row["quality"] == 1}
    base_doc = next(
        row
        for row in documents
        if row["doc_id"] in high_quality_ids and row["n_chars"] > 3000
    )
    text = " ".join(reversed(base_doc["text"].split(" ")))
    # The email address and the uppercase text are synthetic test data.
    synthetic_rows = [
        (1000, f"{text} Write to nobody@mail.example today.", "en", "tiny", 1),
        (1001, text, "en", "tiny", 1),
        (1002, text.upper().replace(" ", "!! "), "en", "tiny", 1),
    ]
    edge_case_rows = [
        (None, base_doc["text"]),
        *enumerate(EDGE_CASE_TEXTS, 2000),
        synthetic_rows[0],
    ]
    data_dir = write_tables(
        tmp_path,
        documents=[*documents, *synthetic_rows, *edge_case_rows],
        labels=labels,
    )

    df = input_df = with_conflicting_columns(
        queries.read_table(spark, data_dir, "documents")
    )
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        df = write_table(stage(spark, df, data_dir), data_dir, name)
        stage_outputs.append(df)
    assert all(output_df.dtypes == input_df.dtypes for output_df in stage_outputs[:-1])

    filtered, deduped, redacted, mixed = (
        collect_sorted(output_df, "doc_id", "text") for output_df in stage_outputs[:-1]
    )
    assert [doc_id for doc_id, _ in filtered if doc_id in (1000, 1001, 1002)] == [
        1000,
        1000,
        1001,
    ]
    assert len(high_quality_ids & dict(filtered).keys()) > 0.95 * len(high_quality_ids)
    assert [doc_id for doc_id, _ in deduped if doc_id in (1000, 1001)] == [1000]
    assert len(redacted) == len(deduped) and "[EMAIL]" in dict(redacted)[1000]
    assert all(
        a == b for a, b in zip(deduped, redacted) if not re.search("[0-9@]", a[1] or "")
    )
    assert collect_sorted(stage_outputs[2].where("doc_id = 1000"), "n_chars") == [
        (len(dict(redacted)[1000]),)
    ]
    assert (
        set(mixed) < set(redacted) and [doc_id for doc_id, _ in mixed].count(1000) == 3
    )
    decoded_col = BytePairCodec(get_tokenizer_path(queries.BYTE_TOKENIZER)).decode(
        "ids"
    )
    assert collect_sorted(df.select("doc_id", decoded_col)) == [
        (doc_id, text or "") for doc_id, text in mixed
    ]


@pytest.mark.parametrize(
    "query", [*get_module_queries(queries).values(), corpus_pipeline.run]
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []
